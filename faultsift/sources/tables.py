"""Reading the input tables.

Tables live as ``<root>/<name>.parquet``. Parquet scans get filter pushdown and
column pruning from Catalyst; callers select only the columns they need.
CSV input is read with a header and
either an explicit schema or type inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Measurement, clock, side, roster and model-run tables of the project.
TRAIN_NUMERIC = "train_numeric"
TEST_NUMERIC = "test_numeric"
TRAIN_DATE = "train_date"
TEST_DATE = "test_date"
MAGIC = "magic_features"
HAPPY = "happy_features"
ROSTER = "sample_submission"
RUNS = "runs"
HOLDOUT_PREDS = "holdout_preds"
SUBMISSION_PREDS = "submission_preds"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV file or folder with a header line.

    With a schema, every column is read as text and bound by its header name, then
    cast to the schema's type: reordered columns land correctly and no inference
    pass is needed (a missing column raises). Without one, types are inferred per
    file, which costs an extra pass and can give train and scoring files
    different types; pass a schema at scale.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    raw = reader.option("inferSchema", False).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
