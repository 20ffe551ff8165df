"""Feature building over the measurement, clock and side tables.

Each function takes the session and the folder holding the tables and returns a
DataFrame: column checks, join accounting, deduplication, sentinel fill, the
clock principal components and the assembled model rows.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from faultsift.functions.scores import in_holdout
from faultsift.operators import prepare as pp
from faultsift.operators.features import (
    assembled_array,
    components_frame,
    feature_stages,
    fit_date_components,
)
from faultsift.session import fresh_dir
from faultsift.sources.tables import HAPPY, MAGIC, TEST_DATE, TEST_NUMERIC, TRAIN_DATE, TRAIN_NUMERIC, read_table

log = logging.getLogger(__name__)

PCA_K_FOREST = 150
PCA_K_BOOSTING = 400


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def side_columns(happy: DataFrame, magic: DataFrame) -> list[str]:
    """Side feature columns in model order: happy, then magic, each in table order."""
    return pp.feature_columns(happy) + pp.feature_columns(magic)


def model_feature_columns(numeric: DataFrame, happy: DataFrame, magic: DataFrame) -> list[str]:
    """Measurement columns, then happy, then magic columns."""
    return pp.feature_columns(numeric) + side_columns(happy, magic)


# ---------------------------------------------------------------- column checks


def feature_column_list(spark: SparkSession, root: str) -> DataFrame:
    """Feature columns of each input table in vector order, leaving out the key, the label and
    the excluded clock column by exact name."""
    names = (TRAIN_NUMERIC, TRAIN_DATE, HAPPY, MAGIC)
    return pp.column_listing(spark, dict(zip(names, _read(spark, root, *names))), pp.feature_columns)


def feature_columns_by_substring(spark: SparkSession, root: str) -> DataFrame:
    """Feature columns picked by dropping every column whose name contains an excluded token,
    so a name that merely contains "Id" is dropped too."""
    names = (TRAIN_NUMERIC, TRAIN_DATE, HAPPY, MAGIC)
    return pp.column_listing(spark, dict(zip(names, _read(spark, root, *names))), pp.feature_columns_by_substring)


def train_test_schema_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Stored type and position of every column in each training/scoring pair, so one fitted
    transform is only applied where both sides agree."""
    trn, tsn, trd, tsd = _read(spark, root, TRAIN_NUMERIC, TEST_NUMERIC, TRAIN_DATE, TEST_DATE)
    return pp.schema_alignment(spark, {"numeric": (trn, tsn), "date": (trd, tsd)})


def empty_column_scan(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the four measurement and clock tables with no usable value, which vector
    assembly cannot take."""
    names = (TRAIN_NUMERIC, TEST_NUMERIC, TRAIN_DATE, TEST_DATE)
    parts = [pp.empty_columns(n, df) for n, df in zip(names, _read(spark, root, *names))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- side tables and joins


def side_key_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Side-table ids that occur more than once, with how many distinct rows they carry; each
    repeat multiplies rows in the inner joins."""
    happy, magic = _read(spark, root, HAPPY, MAGIC)
    return pp.side_key_repeats(HAPPY, happy).unionByName(pp.side_key_repeats(MAGIC, magic))


def side_tables_combined(spark: SparkSession, root: str) -> DataFrame:
    """magic_features joined once with happy_features: Id, magic columns, happy columns."""
    happy, magic = _read(spark, root, HAPPY, MAGIC)
    return magic.join(happy, "Id").select("Id", *pp.feature_columns(magic), *pp.feature_columns(happy))


def join_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and ids kept after each inner join of the feature build, for training and scoring
    units, and the ids each join loses."""
    trn, tsn, trd, tsd, happy, magic = _read(spark, root, TRAIN_NUMERIC, TEST_NUMERIC, TRAIN_DATE, TEST_DATE, HAPPY, MAGIC)
    def steps(dates):
        return [("happy", happy), ("magic", magic), ("dates", dates)]

    return pp.join_steps("train", trn.select("Id"), steps(trd.select("Id"))).unionByName(
        pp.join_steps("test", tsn.select("Id"), steps(tsd.select("Id")))
    )


# ---------------------------------------------------------------- fill and vectors


def sentinel_fill(spark: SparkSession, root: str) -> DataFrame:
    """train_date with every numeric clock gap as the sentinel; other columns as stored."""
    (dates,) = _read(spark, root, TRAIN_DATE)
    return pp.fill_sentinel(dates, pp.feature_columns(dates))


def date_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every unit's clock columns as one filled array, for training and scoring units."""
    trd, tsd = _read(spark, root, TRAIN_DATE, TEST_DATE)
    cols = pp.feature_columns(trd)
    def pick(df, name):
        return df.select(F.lit(name).alias("set"), "Id", pp.filled_array(cols).alias("dates"))

    return pick(trd, "train").unionByName(pick(tsd, "test"))


def numeric_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled unit's measurements, happy and magic side features as one filled array."""
    trn, happy, magic = _read(spark, root, TRAIN_NUMERIC, HAPPY, MAGIC)
    cols = model_feature_columns(trn, happy, magic)
    joined = pp.inner_chain(trn, [happy, magic])
    return joined.select("Id", F.col("Response").cast("double").alias("label"), pp.filled_array(cols).alias("features"))


# ---------------------------------------------------------------- principal components


def date_pca_fit(spark: SparkSession, root: str, k_max: int = PCA_K_FOREST) -> DataFrame:
    """Components of the filled training clocks: loadings and variance shares."""
    (trd,) = _read(spark, root, TRAIN_DATE)
    dc = fit_date_components(trd, k_max)
    rows = [(i + 1, float(dc.variance_share[i]), [float(x) for x in dc.loadings[:, i]]) for i in range(dc.k)]
    schema = StructType(
        [
            StructField("component", IntegerType()),
            StructField("variance_share", DoubleType()),
            StructField("loadings", ArrayType(DoubleType())),
        ]
    )
    return spark.createDataFrame(rows, schema)


def date_pca_projection(spark: SparkSession, root: str, k_max: int = PCA_K_FOREST) -> DataFrame:
    """Training and scoring units' filled clocks projected on components fitted on training
    clocks only."""
    trd, tsd = _read(spark, root, TRAIN_DATE, TEST_DATE)
    dc = fit_date_components(trd, k_max)
    def pick(df, name):
        return components_frame(dc, df).select(F.lit(name).alias("set"), "Id", "components")

    return pick(trd, "train").unionByName(pick(tsd, "test"))


def component_join(spark: SparkSession, root: str, k_max: int = PCA_K_FOREST) -> DataFrame:
    """Labelled units with their clock components attached by key; units without clocks drop out."""
    trn, trd = _read(spark, root, TRAIN_NUMERIC, TRAIN_DATE)
    dc = fit_date_components(trd, k_max)
    return trn.select("Id", "Response").join(components_frame(dc, trd), "Id")


def model_rows(
    numeric: DataFrame, happy: DataFrame, magic: DataFrame, dates: DataFrame, dc, feature_cols: list[str]
) -> tuple[DataFrame, PipelineModel]:
    """Joined rows with a ``features`` vector, and the chain that made it."""
    joined = pp.inner_chain(numeric, [happy, magic, dates])
    chain = PipelineModel(stages=feature_stages(feature_cols, dc))
    return chain.transform(joined), chain


def feature_vectors_with_components(spark: SparkSession, root: str, k_max: int = PCA_K_FOREST) -> DataFrame:
    """The full model input of each joined labelled unit: filled measurements, side features,
    then its clock components."""
    trn, happy, magic, trd = _read(spark, root, TRAIN_NUMERIC, HAPPY, MAGIC, TRAIN_DATE)
    dc = fit_date_components(trd, k_max)
    rows, _ = model_rows(trn, happy, magic, trd, dc, model_feature_columns(trn, happy, magic))
    return assembled_array(rows.select("Id", F.col("Response").cast("double").alias("label"), "features"))


# ---------------------------------------------------------------- training and scoring rows


def _wide_rows(numeric: DataFrame, happy: DataFrame, magic: DataFrame, dates: DataFrame) -> tuple[DataFrame, list, list]:
    feats = model_feature_columns(numeric, happy, magic)
    clocks = pp.feature_columns(dates)
    joined = pp.inner_chain(numeric, [happy, magic, dates])
    return joined, feats, clocks


def training_rows_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Labelled rows, repeated feature tuples collapsed to the lowest Id, gaps filled.

    Writes them to ``rows`` under ``out`` or else a new folder, and to ``counts`` beside
    them how many rows there were before and after collapsing, from each row's number of copies.
    """
    trn, happy, magic, trd = _read(spark, root, TRAIN_NUMERIC, HAPPY, MAGIC, TRAIN_DATE)
    joined, feats, clocks = _wide_rows(trn, happy, magic, trd)
    raw = joined.select("Id", "Response", pp.raw_array(feats).alias("f"), pp.raw_array(clocks).alias("d"))
    kept = pp.dedup_lowest(raw, ["f", "d"])
    out = out or fresh_dir(spark, "training-rows")
    kept.select(
        "Id",
        F.col("Response").cast("double").alias("label"),
        pp.fill_array("f").alias("features"),
        pp.fill_array("d").alias("dates"),
        "copies",
    ).write.mode("errorifexists").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    before = F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_before")
    rows.agg(before, F.count(F.lit(1)).alias("rows_after")).write.parquet(f"{out}/counts")
    return rows.drop("copies")


def dedup_counts(spark: SparkSession, root: str) -> tuple[int, int]:
    """Joined training rows before and after collapsing repeated feature tuples."""
    row = dedup_row_counts(spark, root).first()
    return int(row["rows_before"]), int(row["rows_after"])


def scoring_rows_build(spark: SparkSession, root: str) -> DataFrame:
    """Scoring rows built like training rows but never deduplicated across Ids."""
    tsn, happy, magic, tsd = _read(spark, root, TEST_NUMERIC, HAPPY, MAGIC, TEST_DATE)
    joined, feats, clocks = _wide_rows(tsn, happy, magic, tsd)
    raw = joined.select("Id", pp.raw_array(feats).alias("f"), pp.raw_array(clocks).alias("d")).dropDuplicates()
    return raw.select("Id", pp.fill_array("f").alias("features"), pp.fill_array("d").alias("dates"))


def feature_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Labelled units collapsed by identical measurements to the lowest Id and its label, with
    the number of copies."""
    (trn,) = _read(spark, root, TRAIN_NUMERIC)
    kept = pp.dedup_lowest(trn, [pp.raw_array(pp.feature_columns(trn)).alias("f")])
    return kept.select("Id", "Response", "copies")


def dedup_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Identical measurement tuples carrying both labels."""
    (trn,) = _read(spark, root, TRAIN_NUMERIC)
    groups = trn.groupBy(pp.raw_array(pp.feature_columns(trn)).alias("f")).agg(
        F.min("Id").alias("first_id"),
        F.min_by("Response", "Id").alias("first_label"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Response") == 1).alias("positives"),
    )
    return groups.where((F.col("positives") > 0) & (F.col("positives") < F.col("rows"))).select(
        "first_id", "first_label", "rows", "positives"
    )


def dedup_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row: joined training rows, and distinct tuples of all their feature columns."""
    trn, happy, magic, trd = _read(spark, root, TRAIN_NUMERIC, HAPPY, MAGIC, TRAIN_DATE)
    joined = pp.inner_chain(trn, [magic, happy, trd])
    cols = pp.feature_columns(joined)
    per_tuple = joined.groupBy(pp.raw_array(cols).alias("t")).agg(F.count(F.lit(1)).alias("c"))
    return per_tuple.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("rows_before"), F.count(F.lit(1)).alias("rows_after")
    )


def holdout_split(spark: SparkSession, root: str, seed: int = 451) -> DataFrame:
    """Every labelled unit with its seeded 80/20 holdout flag (MD5 of "<seed>:<Id>")."""
    (trn,) = _read(spark, root, TRAIN_NUMERIC)
    return trn.select("Id", "Response", in_holdout("Id", seed).alias("in_holdout"))
