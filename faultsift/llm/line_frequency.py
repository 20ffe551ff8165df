"""Quality rules with line frequencies across the documents of a host.

Lines that many different documents of one host share are furniture: menus, notices,
licences. Lines are normalised and hashed, and the distinct texts that hold each are
counted per host, so exact copies of one document count once. Lines above the limit are
removed, and documents that lose most of their text are rejected, as are documents that
fail the rules on their own text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsift.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
WINDOW = 5


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a window of five words found at least twice in the array."""
    count = F.size(words) - WINDOW + 1
    shifted = [F.slice(words, F.lit(i + 1), F.greatest(count, F.lit(0))) for i in range(WINDOW)]
    hashes = F.transform(F.arrays_zip(*shifted), lambda w: F.xxhash64(w))

    def covered(hashed: Column) -> Column:
        placed = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            size = F.size(s)
            after = F.zip_with(F.slice(s, F.lit(1), size - 1), F.slice(s, F.lit(2), size - 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
            return F.sort_array(F.array_distinct(F.flatten(F.filter(after, lambda p: p.isNotNull()))))

        def length(starts: Column) -> Column:
            steps = F.zip_with(starts, F.slice(starts, F.lit(2), F.size(starts)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return bound(bound(placed, repeats), length)

    found = bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(count > 1, found).otherwise(F.lit(0)).cast("long")


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case with digits as zeros and white space evened out."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), SPACE, " ")))


def host_name(host: Column) -> Column:
    """A host as a key; null hosts get one of their own."""
    return F.coalesce(F.concat(F.lit("="), host.cast("string")), F.lit(""))


def common_lines(texts: DataFrame, share: float, least_texts: int) -> DataFrame:
    """(host, line) of lines above the limits, from rows (host, text_key, lines) with hashed lines."""
    sizes = texts.select("host", "text_key").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("texts"))
    held = texts.select("host", "text_key", F.explode(F.array_distinct("lines")).alias("line")).distinct()
    return stored(
        held.groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > least_texts)
        .join(sizes, "host")
        .where(F.col("n") > F.col("texts") * share)
        .select("host", "line"),
        "common-lines",
    )


def remove_common_lines(docs: DataFrame, text_col: str = "text", host_col: str = "source", share: float = 0.02, least_texts: int = 20) -> DataFrame:
    """``docs`` without the lines that ``judge_quality`` counts as common; all rows and columns stay."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keys = [host_name(F.col(host_col)).alias("host"), F.xxhash64(text).alias("text_key")]
    written = lambda line: line.rlike(NOT_SPACE)
    hashes = F.transform(F.filter(F.split(text, "\n"), written), line_hash)
    texts = stored(docs.select(*keys, hashes.alias("lines")).dropDuplicates(["host", "text_key"]), "line-hashes")
    held = texts.select("host", "text_key", F.explode(F.array_distinct("lines")).alias("line"))
    gone = held.join(common_lines(texts, share, least_texts), ["host", "line"]).groupBy("host", "text_key").agg(F.collect_set("line").alias("gone"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *keys)
    inner = F.col("row").getField(text_col)
    rest = F.filter(F.split(inner, "\n"), lambda x: ~(written(x) & F.array_contains("gone", line_hash(x))))
    left = F.when(F.col("gone").isNull(), inner).otherwise(F.array_join(rest, "\n"))
    columns = [left.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns]
    return rows.join(gone, ["host", "text_key"], "left").select(*columns)


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    share: float = 0.02,
    least_texts: int = 20,
    depleted: float = 0.5,
) -> DataFrame:
    """Counts and verdict of every row.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols (of
    ``#*$%&|<>``), n_dup_lines (lines with a word that repeat an earlier one),
    n_repeat_words (words in five-word windows found twice or more), base_failed (under
    10 words, or over a fifth of the words in repeated windows), n_common_lines (lines
    removed), common_chars (their length) and kept. ``remove_common_lines`` gives the
    remaining texts.

    A line is removed if more than ``share`` of its host's distinct texts, and more than
    ``least_texts``, hold it; a document is kept if it passes the base rules and loses no
    more than the part ``depleted`` of its line length. A null text has no words and
    fails. Null hosts form one host. Rows stay one for one. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), host_name(F.col(host_col)).alias("host"), text.alias("text")
    )
    words = F.filter(F.split("text", SPACE), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(NOT_SPACE))
    counted = rows.select(
        "doc_id",
        "host",
        F.xxhash64("text").alias("text_key"),
        bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_window_words(w).alias("repeated"))).alias("w"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(
            lines,
            lambda ls: F.struct(
                (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("dup"),
                F.transform(ls, lambda x: F.struct(line_hash(x).alias("line"), F.length(x).alias("chars"))).alias("lines"),
            ),
        ).alias("l"),
    )
    counted = stored(counted, "line-hashes")

    common = common_lines(counted.select("host", "text_key", F.col("l.lines.line").alias("lines")), share, least_texts)
    # Rows with equal text and host lose the same lines, so the loss is found once for them.
    distinct = counted.dropDuplicates(["host", "text_key"]).select("host", "text_key", F.explode("l.lines").alias("x"))
    lost = (
        distinct.select("host", "text_key", "x.line", "x.chars")
        .join(common, ["host", "line"])
        .groupBy("host", "text_key")
        .agg(F.count(F.lit(1)).alias("n_common_lines"), F.sum("chars").alias("common_chars"))
    )
    n_words, repeated = F.col("w.n"), F.col("w.repeated")
    failed = (n_words < 10) | (100 * repeated > 20 * n_words)
    total = F.aggregate("l.lines.chars", F.lit(0).cast("long"), lambda a, b: a + b)
    gone = F.coalesce("common_chars", F.lit(0).cast("long"))
    return counted.join(lost, ["host", "text_key"], "left").select(
        "doc_id",
        n_words.alias("n_words"),
        "word_chars",
        "n_symbols",
        F.col("l.dup").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (gone <= total * depleted)).alias("kept"),
        F.coalesce("n_common_lines", F.lit(0).cast("long")).alias("n_common_lines"),
        gone.alias("common_chars"),
    )
