"""Importing raw CSV files as typed tables, with faulty lines set aside.

Types follow from column names, not from the data, so training and scoring files of one
kind always get the same types and no pass is spent on inferring them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from faultsift import EXCLUDED_CLOCK
from faultsift.session import fresh_dir

LINE = "_line"
#: Columns that are not measurements or clocks; all others are doubles.
TYPES = {
    "Id": LongType(),
    "id_diff_prev": LongType(),
    "id_diff_next": LongType(),
    "Response": IntegerType(),
    "n_stations": IntegerType(),
    "line_mask": IntegerType(),
    "same_start_count": IntegerType(),
    EXCLUDED_CLOCK: StringType(),
}


def import_csv(spark: SparkSession, name: str, path: str, out: str) -> DataFrame:
    """Write the good lines of a CSV file or folder to ``<out>/tables/<name>`` and return them.

    A line with too few or too many fields, or a field that does not fit its column's
    type, goes as read to ``<out>/quarantine/table_name=<name>``.
    """
    header = spark.read.option("header", True).csv(path).columns
    schema = StructType([StructField(c, TYPES.get(c, DoubleType())) for c in header])
    lines = (
        spark.read.schema(StructType([*schema.fields, StructField(LINE, StringType())]))
        .options(header=True, mode="PERMISSIVE", columnNameOfCorruptRecord=LINE)
        .csv(path)
    )
    faulty = F.col(LINE).isNotNull()
    lines.where(~faulty).drop(LINE).write.mode("errorifexists").parquet(f"{out}/tables/{name}")
    # The parser only finds faults in the columns it reads, so all are read here too.
    lines.where(faulty).select(F.col(LINE).alias("line"), F.struct(*header).alias("fields")).write.mode(
        "errorifexists"
    ).parquet(f"{out}/quarantine/table_name={name}")
    return spark.read.schema(schema).parquet(f"{out}/tables/{name}")


def column_summary(name: str, table: DataFrame, rejected: int) -> DataFrame:
    """One row per column: its type, how many values it has, and its extremes, from one scan."""
    found = []
    for i, f in enumerate(table.schema.fields, start=1):
        text = isinstance(f.dataType, StringType)
        number = F.lit(None).cast("double") if text else F.col(f"`{f.name}`").cast("double")
        found.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count(f"`{f.name}`").alias("filled"), F.min(number).alias("lowest"), F.max(number).alias("highest"),
        ).alias(f"c{i}"))
    rows = table.agg(*found).select(F.explode(F.array(*[f"c{i + 1}" for i in range(len(found))])).alias("c"))
    return rows.select(F.lit(name).alias("table_name"), "c.*", F.lit(rejected).cast("long").alias("rejected"))


def import_report(spark: SparkSession, files: Mapping[str, str], out: str | None = None) -> DataFrame:
    """Import each CSV (table name to path) under ``out``, or else a new folder, and describe every column."""
    out = out or fresh_dir(spark, "csv-import")
    parts = []
    for name, path in files.items():
        table = import_csv(spark, name, path, out)
        rejected = spark.read.parquet(f"{out}/quarantine/table_name={name}").count()
        parts.append(column_summary(name, table, rejected))
    return reduce(DataFrame.unionByName, parts)
