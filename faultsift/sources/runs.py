"""The run store: saved model runs kept apart by ``run_id`` partitions.

A run is one model fit. Its holdout scores, scoring-unit scores and catalogue row
are written under ``<root>/<dataset>/run_id=<id>/`` with the run's ``run_ts`` on
every row. Folder names sort by text, which is not time order (hours and minutes
are unpadded), so the newest run is always chosen by the stored ``run_ts``.
Reading one run is a partition filter, so only that run's files are scanned.

``publish_run`` saves a run's tables together: each under a folder of this attempt first, and
then one catalogue row that names the attempt. Only that row makes them visible, so a run
that stops before it leaves nothing that readers see, and can be done again.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from faultsift.session import has_files, path_exists

HOLDOUT = "holdout_preds"
SUBMISSION = "submission_preds"
CATALOG = "runs"


def run_name(start: _dt.datetime) -> str:
    """Folder name of a run started at ``start``: date, then hour and minute unpadded."""
    return f"{start.date().isoformat()}-{start.hour}-{start.minute}"


def newest_run(runs: DataFrame) -> DataFrame:
    """One row (run_id, run_ts) for the run with the greatest run_ts.

    Equal run_ts values are broken by the greater run_id so the choice is stable.
    """
    best = F.max_by(F.struct("run_id", "run_ts"), F.struct("run_ts", "run_id"))
    return runs.agg(best.alias("r")).select("r.run_id", "r.run_ts").where(F.col("run_id").isNotNull())


def newest_run_id(runs: DataFrame) -> str | None:
    """The newest run's id, fetched as one value so later scans can prune by it."""
    row = newest_run(runs).first()
    return None if row is None else row["run_id"]


def only_run(df: DataFrame, run_id: str | None) -> DataFrame:
    """Rows of one run; a literal filter, so Parquet partitions and row groups prune."""
    if run_id is None:
        return df.where(F.lit(False))
    return df.where(F.col("run_id") == F.lit(run_id))


def existing_runs(spark: SparkSession, folder: str, run_ids: list[str]) -> list[str]:
    """Which of ``run_ids`` already have a partition folder under ``folder``."""
    return [r for r in run_ids if path_exists(spark, f"{folder.rstrip('/')}/run_id={r}")]


def write_runs(df: DataFrame, folder: str, run_ids: list[str]) -> None:
    """Append rows partitioned by run_id, refusing to touch a run that exists.

    ``run_ids`` names the runs in ``df``. If any already has a partition under
    ``folder`` nothing is written and ``FileExistsError`` is raised, so a run is
    never mixed with another write of the same name.
    """
    spark = df.sparkSession
    clash = existing_runs(spark, folder, run_ids)
    if clash:
        raise FileExistsError(f"runs already saved under {folder}: {', '.join(sorted(clash))}")
    df.write.mode("append").partitionBy("run_id").parquet(folder)


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read a run-partitioned folder; run_id is the text in the folder's name, as in ``0012``."""
    found = spark.read.parquet(folder).schema
    schema = StructType([StructField("run_id", StringType()) if f.name == "run_id" else f for f in found])
    return spark.read.schema(schema).parquet(folder)


def published_runs(spark: SparkSession, store: str) -> DataFrame | None:
    """The catalogue of ``store``, one row per run; None if no run was ever published.

    Should two attempts at one run have ended at the same time, the one with the earlier run_ts counts.
    """
    folder = f"{store}/{CATALOG}"
    # A catalogue write that was broken off leaves folders without a file.
    if not path_exists(spark, folder) or not has_files(spark, f"{folder}/run_id=*/attempt=*/*.parquet"):
        return None
    rows = read_runs(spark, folder)
    first = rows.groupBy("run_id").agg(F.min_by("attempt", F.struct("run_ts", "attempt")).alias("attempt"))
    return rows.join(first, ["run_id", "attempt"])


def publish_run(store: str, run_id: str, tables: dict[str, DataFrame], entry: DataFrame) -> None:
    """Save ``tables`` (by name) and then the one-row catalogue ``entry``, which makes them visible.

    Raises ``FileExistsError`` before anything is written if the run is published already.
    """
    spark = entry.sparkSession
    known = published_runs(spark, store)
    if known is not None and not only_run(known, run_id).isEmpty():
        raise FileExistsError(f"run {run_id} already saved in {store}")
    place = f"run_id={run_id}/attempt=try-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{store}/{name}/{place}")
    # One file, which appears under its name only when it is complete.
    entry.coalesce(1).write.mode("errorifexists").parquet(f"{store}/{CATALOG}/{place}")


def published_rows(spark: SparkSession, store: str, name: str, run_id: str | None = None) -> DataFrame:
    """Rows of a table of all published runs, or of one of them, with its run_id."""
    known = published_runs(spark, store)
    if known is None:
        raise FileNotFoundError(f"no run is published in {store}")
    attempts = known.select("run_id", "attempt")
    rows = read_runs(spark, f"{store}/{name}")
    if run_id is not None:
        attempts, rows = only_run(attempts, run_id), only_run(rows, run_id)
    return rows.join(attempts, ["run_id", "attempt"], "left_semi").drop("attempt")
