"""Run reports on a small hand-built table folder with awkward runs.

Made-up rows for the test: run c is the newest but has no holdout rows, run b has
only passes, run a has a NaN score, a bad label, a short probability array and a
repeated row.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cases import preds
from faultsift.operators.metrics import binned_auc, roc_auc, score_counts
from faultsift.plans import runs
from faultsift.plans.runs import unit_scores


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(
        [("a", dt.datetime(2026, 1, 1), "forest"), ("b", dt.datetime(2026, 1, 2), "boosting"),
         ("c", dt.datetime(2026, 1, 3), "boosting")],
        "run_id string, run_ts timestamp, model string",
    ).write.parquet(str(root / "runs.parquet"))
    hold = [
        ("a", 1, 1.0, [0.1, 0.9]), ("a", 1, 1.0, [0.1, 0.9]), ("a", 2, 0.0, [0.8, 0.2]),
        ("a", 3, 0.0, [0.4, 0.6]), ("a", 4, 1.0, [0.5, float("nan")]), ("a", 5, 2.0, [0.5, 0.5]),
        ("a", 6, 0.0, [0.3]), ("b", 7, 0.0, [0.9, 0.1]), ("b", 8, 0.0, [0.7, 0.3]),
    ]
    spark.createDataFrame(hold, "run_id string, Id long, label double, probabilities array<double>").write.parquet(
        str(root / "holdout_preds.parquet"))
    sub = [("c", 10, [0.4, 0.6]), ("c", 11, [0.9, 0.1]), ("a", 10, [0.2, 0.8])]
    spark.createDataFrame(sub, "run_id string, Id long, probabilities array<double>").write.parquet(
        str(root / "submission_preds.parquet"))
    spark.createDataFrame([(10, 0), (11, 0), (12, 0)], "Id long, Response int").write.parquet(
        str(root / "sample_submission.parquet"))
    return str(root)


def test_newest_without_holdout_reports_nulls(spark, folder):
    row = runs.latest_run_report(spark, folder).collect()
    assert len(row) == 1 and row[0]["run_id"] == "c" and row[0]["n_rows"] == 0
    assert all(row[0][c] is None for c in ("auc", "t_incl", "t_excl", "t_grid", "t_blend", "mcc_blend"))
    auc = runs.holdout_auc(spark, folder).first()
    assert (auc["positives"], auc["negatives"], auc["auc"]) == (0, 0, None)
    assert runs.best_threshold_exclusive(spark, folder).count() == 0


def test_decisions_are_null_without_a_tuned_cut(spark, folder):
    rows = {r["Id"]: r["Response"] for r in runs.decision_job(spark, folder).collect()}
    assert rows == {10: None, 11: None, 12: None}
    probs = {r["Id"]: r["probability"] for r in runs.probability_export(spark, folder).collect()}
    assert probs == {10: 0.6, 11: 0.1, 12: None}


def test_per_run_metrics_with_invalid_rows_and_one_class(spark, folder):
    bal = {r["run_id"]: (r["n"], r["positives"], r["negatives"]) for r in runs.class_balance(spark, folder).collect()}
    assert bal == {"a": (3, 1, 2), "b": (2, 0, 2)}
    aucs = {r["run_id"]: r["auc"] for r in runs.auc_per_run(spark, folder).collect()}
    assert aucs == {"a": 1.0, "b": None}
    board = {r["run_id"]: r for r in runs.run_leaderboard(spark, folder).collect()}
    # b and c both lack an AUC; the later run_ts (c) ranks first among them.
    assert board["c"]["n_rows"] == 0 and board["c"]["auc"] is None and board["c"]["rank"] == 2
    assert board["b"]["rank"] == 3
    assert board["a"]["n_invalid"] == 3 and board["a"]["rank"] == 1
    reasons = {(r["run_id"], r["reason"]): r["rows"] for r in runs.score_validation(spark, folder).collect()}
    assert reasons == {("a", "nan_score"): 1, ("a", "bad_label"): 1, ("a", "short_vector"): 1}
    cuts = {r["run_id"]: r for r in runs.threshold_comparison_per_run(spark, folder).collect()}
    assert set(cuts) == {"a", "b"} and cuts["b"]["mcc_excl"] == 0.0


def test_runs_with_invalid_scores_only_stay_in_decision_counts(spark):
    nan = float("nan")
    scored = preds(spark, [("r", 1, None, nan), ("r", 2, None, None), ("q", 1, None, 0.3), ("q", 1, None, nan)])
    found = {(r.run_id, r.Id): r.score for r in unit_scores(scored).collect()}
    assert found == {("r", 1): None, ("r", 2): None, ("q", 1): 0.3}


def test_binned_auc_with_two_heavy_neighbours(spark):
    rows = [("r", i, float(i % 50 == 0), i / 20_000) for i in range(4_000)]
    rows += [("r", 10_000 + i, 1.0, 0.50001) for i in range(900)] + [("r", 20_000 + i, 0.0, 0.5) for i in range(900)]
    counts = score_counts(preds(spark, rows).selectExpr("run_id", "label", "probabilities[1] as score"))
    found, exact = binned_auc(counts).first(), roc_auc(counts).first()
    assert abs(found.auc - exact.auc) < 0.02 and found.bins <= 1000
