"""Intermediate tables that several branches of a job read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from faultsift.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared working folder and read it back.

    The result no longer depends on executors or shuffle files, its columns are
    compressed, and the planner sees its true size.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
