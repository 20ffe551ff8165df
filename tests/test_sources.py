"""CSV reading binds columns by header name and keeps an all-empty column."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from faultsift.operators import prepare as pp
from faultsift.sources.tables import csv_scan

SCHEMA = StructType(
    [
        StructField("Id", LongType()),
        StructField("L0_S0_D1", DoubleType()),
        StructField("L3_S46_D4135", StringType()),
    ]
)


def test_reordered_header_binds_by_name(spark, tmp_path):
    path = tmp_path / "dates.csv"
    path.write_text("L3_S46_D4135,L0_S0_D1,Id\n,1.5,7\n,,8\n")
    df = csv_scan(spark, str(path), SCHEMA)
    rows = {r["Id"]: r["L0_S0_D1"] for r in df.collect()}
    assert rows == {7: 1.5, 8: None}


def test_inferred_empty_column_is_string_and_excluded(spark, tmp_path):
    path = tmp_path / "dates.csv"
    path.write_text("Id,L0_S0_D1,L3_S46_D4135\n7,1.5,\n8,,\n")
    df = csv_scan(spark, str(path))
    assert dict(df.dtypes)["L3_S46_D4135"] == "string"
    assert pp.feature_columns(df) == ["L0_S0_D1"]
    filled = pp.fill_sentinel(df, pp.feature_columns(df))
    assert filled.where(F.col("Id") == 8).first()["L0_S0_D1"] == 9999999.0
    empty = pp.empty_columns("dates", df).collect()
    assert [(r["column_name"], r["data_type"]) for r in empty] == [("L3_S46_D4135", "string")]


def test_all_nan_column_and_empty_table_count_as_empty(spark):
    df = spark.createDataFrame(
        [(1, float("nan"), 1.0), (2, None, float("nan"))], "Id long, a double, b double"
    )
    assert [r["column_name"] for r in pp.empty_columns("t", df).collect()] == ["a"]
    empty = spark.createDataFrame([], "Id long, a double")
    assert sorted(r["column_name"] for r in pp.empty_columns("t", empty).collect()) == ["Id", "a"]
