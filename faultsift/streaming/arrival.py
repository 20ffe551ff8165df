"""Per-run holdout quality kept current while score rows arrive as a stream.

Rows are read with Structured Streaming. Two stateful steps keep exactly what the
exact metrics need and nothing more:

1. ``dropDuplicates`` on the whole row, so a row repeated in a later batch is
   counted once;
2. a streaming aggregation to counts per (run, distinct score, measurable), the
   same pre-aggregation the batch metrics sweep.

Both live in the checkpointed state store, so a stopped query resumes where it
left off: files read before the stop are not read again and no row is counted
twice. Each micro-batch hands on only the counts that it changed. They are appended to a
table of counts, from which the runs they belong to are measured again (exact AUC and
best exclusive cut, via the batch operators); the other runs keep their line. The
leaderboard is written as a new, never overwritten, result folder; the newest finished
folder is the current answer.

Counts only ever grow, so the greatest one appended for a score is the current one. A
batch that stopped half-way and runs again therefore changes nothing but what was missing.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsift.functions.scores import failure_score
from faultsift.operators import holdout as ho
from faultsift.operators import metrics as mt
from faultsift.operators import thresholds as th
from faultsift.session import fresh_dir, written
from faultsift.sources.tables import HOLDOUT_PREDS

RESULT_PREFIX = "batch="
#: Folders that the table of counts is dealt into by run.
COUNT_PARTS = 16


def arrival_counts(stream: DataFrame) -> DataFrame:
    """Streaming counts per (run_id, score, measurable) of distinct rows."""
    rows = stream.select("run_id", "Id", "label", "probabilities").dropDuplicates(
        ["run_id", "Id", "label", "probabilities"]
    )
    tagged = rows.withColumn("score", failure_score("probabilities")).withColumn(
        "ok", F.coalesce(ho.measurable(), F.lit(False))
    )
    label = F.col("label")
    return tagged.groupBy("run_id", "score", "ok").agg(
        F.count_if(label == 1.0).alias("pos"),
        F.count_if(label == 0.0).alias("neg"),
        F.count(F.lit(1)).alias("rows"),
    )


def leaderboard_from_counts(counts: DataFrame) -> DataFrame:
    """run_id, n_rows, n_invalid, positives, auc, best_t, best_mcc from count rows."""
    valid = counts.where("ok").select("run_id", "score", "pos", "neg")
    runs = counts.groupBy("run_id").agg(
        F.sum(F.when(F.col("ok"), F.col("rows")).otherwise(0)).alias("n_rows"),
        F.sum(F.when(F.col("ok"), 0).otherwise(F.col("rows"))).alias("n_invalid"),
        F.sum(F.when(F.col("ok"), F.col("pos")).otherwise(0)).alias("positives"),
    )
    swept = written(mt.sweep(valid), "sweep")
    auc = mt.auc_from_sweep(swept).select("run_id", "auc")
    best = th.pick_best(mt.curve_from_sweep(swept, False), "threshold", True).select(
        "run_id", F.col("threshold").alias("best_t"), F.col("mcc").alias("best_mcc")
    )
    return runs.join(auc, "run_id", "left").join(best, "run_id", "left").select(
        "run_id",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_invalid").cast("long").alias("n_invalid"),
        F.col("positives").cast("long").alias("positives"),
        "auc",
        "best_t",
        "best_mcc",
    )


def current_counts(changed: DataFrame, folder: str) -> DataFrame:
    """Append ``changed`` to the counts in ``folder`` and return all counts of the runs it touches."""
    spark, own = changed.sparkSession, f"{folder}/change={uuid.uuid4().hex}"
    dealt = changed.withColumn("part", F.pmod(F.xxhash64("run_id"), F.lit(COUNT_PARTS)).cast("int"))
    dealt.write.partitionBy("part").parquet(own)
    schema, dealt = dealt.schema, spark.read.schema(dealt.schema).parquet(own)
    parts = [r["part"] for r in dealt.select("part").distinct().collect()]  # at most COUNT_PARTS
    saved = spark.read.schema(schema).parquet(folder).where(F.col("part").isin(parts))
    touched = dealt.select(F.col("run_id").alias("touched")).distinct()
    whole = saved.join(touched, F.col("run_id").eqNullSafe(F.col("touched")), "left_semi")
    return whole.groupBy("run_id", "score", "ok").agg(*[F.max(c).alias(c) for c in ("pos", "neg", "rows")])


def publish(changed: DataFrame, batch_id: int, work: str) -> None:
    """Measure the runs that a micro-batch touched and write the new leaderboard."""
    spark, results = changed.sparkSession, f"{work}/results"
    counts = written(current_counts(changed, f"{work}/counts"), "counts")
    board = leaderboard_from_counts(counts)
    earlier = newest_finished(spark, results)
    if earlier:
        touched = counts.select(F.col("run_id").alias("touched")).distinct()
        same = F.col("run_id").eqNullSafe(F.col("touched"))
        board = board.unionByName(spark.read.parquet(earlier).join(touched, same, "left_anti"))
    board.write.parquet(f"{results}/{RESULT_PREFIX}{batch_id:012d}-{uuid.uuid4().hex}")


def newest_finished(spark: SparkSession, results: str) -> str | None:
    """The folder of the newest micro-batch whose leaderboard is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{results}/{RESULT_PREFIX}*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return max((f"{results}/{s.getPath().getParent().getName()}" for s in found or []), default=None)


def run_stream(
    spark: SparkSession, source: str, work: str, files_per_batch: int | None = None, schema=None
) -> DataFrame:
    """Process every file now in ``source`` (resuming from ``work``) and return
    the current leaderboard. Call again after more files arrive, or after a stop."""
    schema = schema or spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = arrival_counts(reader.parquet(source))
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(partial(publish, work=work))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    newest = newest_finished(spark, f"{work}/results")
    if newest is None:
        raise FileNotFoundError(f"the stream over {source} produced no batch")
    return spark.read.parquet(newest)


def run_arrival_leaderboard(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the saved holdout rows of ``root`` and return the per-run leaderboard.

    The table path is given as a one-character glob so the file source treats its
    folder as the base, whether the table is one file or a folder of files.
    """
    base = root.rstrip("/")
    schema = spark.read.parquet(f"{base}/{HOLDOUT_PREDS}.parquet").schema
    source = f"{base}/{HOLDOUT_PREDS}.parque[t]"
    return run_stream(spark, source, work or fresh_dir(spark, "arrival"), schema=schema)
