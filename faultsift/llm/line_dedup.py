"""Removal of long lines that many documents share.

Texts are cut into lines, lines are normalised and hashed, and the distinct documents that
hold each hash are counted. Lines held by too many documents leave all of them but the one
with the greatest id. Only hashes and positions travel for this; the texts are joined with
the positions to drop, and put together again from the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsift.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case; other letters stay."""
    bare = F.btrim(line, F.lit(SPACES))
    # For ASCII text lower() does the same as translate(), much faster.
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 40, least_docs: int = 5
) -> DataFrame:
    """Every input row as the struct ``row`` with n_lines, n_dropped and ``kept_text``.

    Lines whose key has at least ``least_chars`` characters and is found in at least
    ``least_docs`` documents are dropped, except in the document with the greatest id that
    holds it, which keeps all its copies. A null or empty text is one empty line. Rows stay
    one for one; rows with the same id count as one document, and so do all rows without an
    id, which never are the one to keep a line. Other columns are ignored, whatever their
    names. Keys are told apart by 128 bits of hashes.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    id_ = F.col(id_col)
    keys = [id_.alias("id"), F.xxhash64(text).alias("text_key")]
    lines = docs.select(*keys, F.posexplode(F.split(text, "\n")).alias("at", "line"))
    long_lines = lines.select("id", "text_key", "at", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= least_chars)
    hashed = long_lines.select("id", "text_key", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    hashed = stored(hashed, "line-hashes")

    # Pairs of line and document first: a line in very many documents is counted in many tasks.
    pairs = hashed.select("h1", "h2", "id").distinct()
    shared = pairs.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= least_docs)
    # Written, so that Spark can split a very common line between tasks when it joins them.
    shared = stored(shared, "shared-lines")
    dropped = (
        hashed.join(shared, ["h1", "h2"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "text_key")
        .agg(F.collect_set("at").alias("gone"))
    )

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *keys).alias("r")
    same = F.col("r.id").eqNullSafe(F.col("d.id")) & (F.col("r.text_key") == F.col("d.text_key"))
    split = F.split(F.coalesce(F.col("row").getField(text_col).cast("string"), F.lit("")), "\n")
    cut = rows.join(dropped.alias("d"), same, "left").select("row", "gone", split.alias("lines"))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone")), lambda i: F.get("lines", i))
    return cut.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(F.when(F.col("gone").isNull(), F.col("lines")).otherwise(kept), "\n").alias("kept_text"),
    )
