"""What jobs leave beside their result, and how per-run tables reach the score rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from faultsift.operators import thresholds as th
from faultsift.operators.ordering import percentile_edges
from faultsift.plans import build, runs
from faultsift.sources import runs as rs


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_training_rows_come_with_their_counts(spark, sf, tmp_path):
    rows = build.training_rows_build(spark, sf, out=str(tmp_path / "t"))
    counts = spark.read.parquet(str(tmp_path / "t/counts")).first()
    assert tuple(counts) == build.dedup_counts(spark, sf)
    assert counts["rows_after"] == rows.count()


def test_wide_rows_are_hashed_not_sorted(spark, sf):
    plan = build.feature_dedup(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_decision_job_saves_its_report(spark, sf, tmp_path):
    out = str(tmp_path / "d")
    decided = runs.decision_job(spark, sf, out=out)
    report = spark.read.parquet(f"{out}-report").first()
    assert report == runs.latest_run_report(spark, sf).first()
    scores = runs.roster_alignment(spark, sf)
    flagged = scores.where(F.col("score") > report["t_blend"]).count()
    assert decided.where("Response = 1").count() == flagged


def test_run_names_keep_their_text(spark, tmp_path):
    out = str(tmp_path / "r")
    rs.write_runs(spark.createDataFrame([("0012", 1)], "run_id string, Id long"), out, ["0012"])
    assert [(r["run_id"], r["Id"]) for r in rs.read_runs(spark, out).collect()] == [("0012", 1)]


def test_inclusive_decisions_flag_the_cut_itself(spark):
    rows = spark.createDataFrame([(0.5, 0.5), (0.4, 0.5), (None, 0.5)], "score double, threshold double")
    assert [r["decision"] for r in th.decide(rows, inclusive=True).collect()] == [1, 0, None]
    assert [r["decision"] for r in th.decide(rows).collect()] == [0, 0, None]


def test_planned_size_of_per_run_tables_does_not_follow_the_rows(spark, data_dir):
    def size(scale):
        rows = spark.read.parquet(os.path.join(data_dir, scale, "holdout_preds.parquet"))
        scores = rows.select("run_id", F.col("probabilities")[1].alias("score"))
        edges = percentile_edges(scores, ["run_id"], "score", [i / 64 for i in range(1, 64)], "e")
        return edges._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()

    assert size("sf0.1") < 1.5 * size("sf0.01") < 1_000_000


def test_score_rows_are_not_shuffled_by_run_alone(spark, sf):
    plan = runs.threshold_decisions(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
