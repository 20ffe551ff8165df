"""Corpus preparation: from raw documents to token ids of a training mixture.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder of tables) and
returns a DataFrame that is written as Parquet and read again as the next step's input.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsift.llm.corpus_jobs import MIX_WEIGHTS, held_out, text_domain
from faultsift.llm.crf_language import UNKNOWN, identify_language
from faultsift.llm.mixture import mix
from faultsift.llm.secret_links import redact_secrets
from faultsift.llm.simhash import near_duplicate_groups
from faultsift.llm.storage import stored
from faultsift.llm.trie_bpe import encode_and_decode
from faultsift.sources.tables import read_table

#: Least share of a text's words that must be in its language.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: without letters, or without a main language.

    A missing ``lang`` becomes the recognised one, by which the mixture then budgets.
    """
    found = identify_language(docs, docs.where(~held_out(F.col("doc_id"))))
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    columns = [lang if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns]
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(*columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, its first row.

    Rows are told apart by number, so repeated rows leave one, and rows that share an id but
    not their text don't go for each other.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("n"), row), "numbered")
    groups = near_duplicate_groups(numbered.select("n", "row.text"), id_col="n")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("n"))
    return numbered.join(first, "n", "left_semi").select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the text by their kind in brackets; every document stays."""
    return redact_secrets(docs)


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents to meet the target shares; one chosen for several passes appears as often."""
    chosen = mix(docs, text_domain(F.col("text")), MIX_WEIGHTS)
    passes = chosen.groupBy("doc_id", "text_key").agg(F.max("epoch").alias("last"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    return rows.join(passes, same).select("row", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: (doc_id, lang, source, n_tokens, ids)."""
    coded = encode_and_decode(docs)
    return coded.select("row.doc_id", "row.lang", "row.source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("secret redaction", without_secrets),
    ("training mixture", training_mix),
    ("tokenization", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
