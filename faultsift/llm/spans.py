"""Finding, joining and masking stretches of text with Spark's own functions.

A span has ``start`` and ``end`` in code points (end exclusive) and a ``kind``. Patterns
are written so that Java's matcher neither recurses nor rescans on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,rank:int,kind:string>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value), empty for null.

    The text between matches and the matches themselves come from one split and one
    extraction; their lengths add up to the positions.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.filter(F.zip_with(between, found, lambda b, m: F.struct(F.length(b).alias("gap"), m.alias("value"))), lambda x: x["value"].isNotNull())
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    placed = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def of_kind(text: Column, pattern: str, kind: str, rank: int, valid: Callable[[Column], Column] | None = None) -> Column:
    """Spans of one kind; ``valid`` judges each match's text and failing matches are dropped."""
    found = matches(text, pattern)
    if valid is not None:
        found = F.filter(found, lambda m: valid(m["value"]))
    return F.transform(
        found, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"))
    )


def in_order(*groups: Column) -> Column:
    """All spans of several arrays by start, then rank, then end."""
    keyed = F.transform(F.concat(*groups), lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"]))
    return F.transform(
        F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["rank"].alias("rank"), s["kind"].alias("kind"))
    )


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans have the kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column, mask: Callable[[Column], Column] | str) -> Column:
    """``text`` with every span, in order of start, replaced by a mask; overlapping ones count as one."""
    shown = (lambda s: F.lit(mask)) if isinstance(mask, str) else mask
    parts = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] < done["at"], done["parts"])
            .otherwise(F.concat(done["parts"], F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), shown(s))))
            .alias("parts"),
        ),
        lambda done: F.concat(done["parts"], F.array(F.substring(text, done["at"] + 1, F.length(text)))),
    )
    return F.when(F.size(spans) > 0, F.array_join(parts, "")).otherwise(text)


def texts_of(docs, id_col: str, text_col: str, extra: Sequence[Column] = ()):
    """(doc_id, text_key, text): the id and a hash of the text tell rows apart that repeat an id."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"), *extra)
