"""The corpus operators applied to whole tables, with results condensed to counts and digests.

Each job takes (spark, folder of tables) and reads ``documents``, ``pages``, ``labels`` or
``embeddings`` there. Digests are SHA-256 in lowercase hexadecimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsift.llm.crf_language import identify_language
from faultsift.llm.host_reputation import filter_urls
from faultsift.llm.line_dedup import drop_shared_lines
from faultsift.llm.line_frequency import judge_quality
from faultsift.llm.mixture import mix
from faultsift.llm.pii_boosting import find_personal_data
from faultsift.llm.prefix_trie import conversation_trie
from faultsift.llm.secret_links import find_secrets
from faultsift.llm.simhash import near_duplicate_groups
from faultsift.llm.spans import count_kind, listed
from faultsift.llm.substring_dedup import remove_repeated_passages
from faultsift.llm.tokenizer_alignment import align_tokenizers
from faultsift.llm.topk_search import top_k
from faultsift.llm.trie_bpe import encode_and_decode
from faultsift.sources.tables import read_table

#: Hosts and paths whose verdict is given: (verdict, host/path prefix).
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Target shares of the training mixture.
MIX_WEIGHTS = {"domain": {"long": 0.6, "short": 0.4}, "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def held_out(doc_id: Column) -> Column:
    """The third of the documents that language models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def text_domain(text: Column) -> Column:
    """The kind of text by length: ``long`` from 4,000 characters on, else ``short``."""
    return F.when(F.length(text) >= 4000, F.lit("long")).otherwise(F.lit("short"))


def passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document, those in passages of an earlier one, and a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, tables, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _digest(F.col("kept_text")).alias("kept_sha256"))


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the certain ones, and all spans."""
    found = find_secrets(read_table(spark, tables, "documents"))
    counts = [count_kind(F.col("base"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, _digest(listed(F.col("base"))).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Text counts per document and whether quality rules and shared lines leave it in."""
    return judge_quality(read_table(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the reputation of its host.

    Outcomes come from the labels of documents; a page shows the document whose number
    its path holds. A page is bad if its document is toxic or of low quality.
    """
    pages = read_table(spark, tables, "pages")
    number = F.regexp_extract("url", r"://[^/?#]*/[^/?#]*/([0-9]{1,18})", 1).try_cast("long")
    bad = F.greatest(F.col("toxic"), 1 - F.col("quality"))
    labels = read_table(spark, tables, "labels").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    outcomes = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", "bad")
    return filter_urls(pages, outcomes, URL_RULES)


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token count per document and digests of its ids and of the text decoded from them."""
    coded = encode_and_decode(read_table(spark, tables, "documents").select("doc_id", "text"))
    return coded.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_k(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables, "documents")
    found = identify_language(docs.select("doc_id", "text"), docs.where(~held_out(F.col("doc_id"))))
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the certain ones, and all spans."""
    found = find_personal_data(read_table(spark, tables, "documents"))
    counts = [count_kind(F.col("base"), k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, _digest(listed(F.col("base"))).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def training_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of a training mixture with target shares, one row per pass."""
    docs = read_table(spark, tables, "documents")
    return mix(docs, text_domain(F.col("text")), MIX_WEIGHTS, budget=0.8)


def shared_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of each document, those dropped as shared by many documents, and a digest of the rest."""
    found = drop_shared_lines(read_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_lines", "n_dropped", _digest(F.col("kept_text")).alias("kept_sha256"))


def shared_conversation_starts(spark: SparkSession, tables: str) -> DataFrame:
    """Trie of all conversations, each forked from the first one of its group of twenty.

    A fork takes none to three turns of that conversation, by the checksum of its own id.
    """
    turns = read_table(spark, tables, "conversations")
    c = F.col("conv_id")
    forks = turns.where(c.isNotNull()).select("conv_id").distinct()
    return conversation_trie(turns, forks.select(c, (c - c % 20).alias("base_id"), (F.crc32(c.cast("string")) % 4).alias("head")))


def tokenizer_links(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, scored by how common the matches are."""
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(_digest(F.col("groups")))
    found, _ = align_tokenizers(read_table(spark, tables, "documents"), groups=digest)
    return found.withColumnRenamed("groups", "groups_sha256")
