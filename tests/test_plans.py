"""Plan shape: no Python UDF anywhere on the query paths."""

from __future__ import annotations

import json
import os

import pytest

from faultsift.operators import metrics, thresholds
from faultsift.plans import build, runs

QUERIES = [
    runs.run_leaderboard, runs.latest_run_report, runs.threshold_comparison_per_run, runs.score_order,
    runs.binned_auc, runs.row_cut_threshold, build.training_rows_build, build.join_loss_report,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_udf(spark, data_dir, query):
    df = query(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


SWEEPS = [runs.score_order, runs.row_cut_threshold, runs.binned_auc, runs.mcc_curve_exclusive]


def _window_partition_sizes(df) -> list[int]:
    """Partition-key lengths of every window operator in the physical plan."""
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return [len(n.get("partitionSpec", [])) for n in nodes if n.get("class", "").endswith(".WindowExec")]


def test_window_check_sees_a_global_window(spark, data_dir):
    # The run catalogue ranks the small runs table with one global window.
    assert 0 in _window_partition_sizes(runs.run_catalog(spark, os.path.join(data_dir, "sf0.001")))


@pytest.mark.parametrize("query", SWEEPS, ids=lambda q: q.__name__)
def test_no_window_without_partition_key(spark, data_dir, query):
    sizes = _window_partition_sizes(query(spark, os.path.join(data_dir, "sf0.001")))
    assert sizes and 0 not in sizes


@pytest.mark.parametrize("sweep", [metrics.sweep, thresholds.grid_curve], ids=lambda f: f.__name__)
def test_sweeps_never_sort_a_run_in_one_task(spark, sweep):
    # Reports write their sweeps, so these plans aren't part of theirs.
    counts = spark.createDataFrame([("a", 0.2, 1, 3), ("a", 0.7, 2, 1)], "run_id string, score double, pos long, neg long")
    sizes = _window_partition_sizes(sweep(counts))
    assert sizes and 0 not in sizes
