"""Queries compared with DuckDB running the library's reference SQL."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from faultsift.plans import build, build_sql, runs, runs_sql

PAIRS = {
    "class_balance": (runs.class_balance, runs_sql.CLASS_BALANCE),
    "confusion_at_threshold": (runs.confusion_at_threshold, runs_sql.CONFUSION_AT_HALF),
    "mcc_at_threshold": (runs.mcc_at_threshold, runs_sql.MCC_AT_HALF),
    "holdout_accuracy": (runs.holdout_accuracy, runs_sql.HOLDOUT_ACCURACY),
    "auc_per_run": (runs.auc_per_run, runs_sql.AUC_PER_RUN),
    "holdout_auc": (runs.holdout_auc, runs_sql.HOLDOUT_AUC),
    "mcc_curve_exclusive": (runs.mcc_curve_exclusive, runs_sql.MCC_CURVE_EXCLUSIVE),
    "mcc_curve_inclusive": (runs.mcc_curve_inclusive, runs_sql.MCC_CURVE_INCLUSIVE),
    "best_threshold_inclusive": (runs.best_threshold_inclusive, runs_sql.BEST_THRESHOLD_INCLUSIVE),
    "best_threshold_exclusive": (runs.best_threshold_exclusive, runs_sql.BEST_THRESHOLD_EXCLUSIVE),
    "best_threshold_grid": (runs.best_threshold_grid, runs_sql.BEST_THRESHOLD_GRID),
    "blended_threshold": (runs.blended_threshold, runs_sql.BLENDED_THRESHOLD),
    "threshold_comparison_per_run": (runs.threshold_comparison_per_run, runs_sql.THRESHOLD_COMPARISON_PER_RUN),
    "latest_run_report": (runs.latest_run_report, runs_sql.LATEST_RUN_REPORT),
    "run_leaderboard": (runs.run_leaderboard, runs_sql.RUN_LEADERBOARD),
    "submission_decision_counts": (runs.submission_decision_counts, runs_sql.SUBMISSION_DECISION_COUNTS),
    "threshold_decisions": (runs.threshold_decisions, runs_sql.THRESHOLD_DECISIONS),
    "latest_run_holdout": (runs.latest_run_holdout, runs_sql.LATEST_RUN_HOLDOUT),
    "positive_probability": (runs.positive_probability, runs_sql.POSITIVE_PROBABILITY),
    "score_validation": (runs.score_validation, runs_sql.SCORE_VALIDATION),
    "run_catalog": (runs.run_catalog, runs_sql.RUN_CATALOG),
    "score_order": (runs.score_order, runs_sql.SCORE_ORDER),
    "score_preview": (runs.score_preview, runs_sql.SCORE_PREVIEW),
    "roster_alignment": (runs.roster_alignment, runs_sql.ROSTER_ALIGNMENT),
    "probability_export": (runs.probability_export, runs_sql.PROBABILITY_EXPORT),
    "decision_export": (runs.decision_export, runs_sql.DECISION_EXPORT),
    "decision_job": (runs.decision_job, runs_sql.DECISION_JOB),
    "decision_rule_gap": (runs.decision_rule_gap, runs_sql.DECISION_RULE_GAP),
    "run_partitioned_write": (runs.run_partitioned_write, runs_sql.RUN_PARTITIONED_WRITE),
    "side_key_repeats": (build.side_key_repeats, build_sql.SIDE_KEY_REPEATS),
    "side_tables_combined": (build.side_tables_combined, build_sql.SIDE_TABLES_COMBINED),
    "holdout_split": (build.holdout_split, build_sql.HOLDOUT_SPLIT),
    "feature_dedup": (build.feature_dedup, build_sql.FEATURE_DEDUP),
    "dedup_label_conflicts": (build.dedup_label_conflicts, build_sql.DEDUP_LABEL_CONFLICTS),
    "join_loss_report": (build.join_loss_report, build_sql.JOIN_LOSS_REPORT),
    "sentinel_fill": (build.sentinel_fill, build_sql.SENTINEL_FILL),
    "date_feature_vectors": (build.date_feature_vectors, build_sql.DATE_FEATURE_VECTORS),
    "numeric_feature_vectors": (build.numeric_feature_vectors, build_sql.NUMERIC_FEATURE_VECTORS),
    "training_rows_build": (build.training_rows_build, build_sql.TRAINING_ROWS_BUILD),
    "scoring_rows_build": (build.scoring_rows_build, build_sql.SCORING_ROWS_BUILD),
    "dedup_row_counts": (build.dedup_row_counts, build_sql.DEDUP_ROW_COUNTS),
    "feature_column_list": (build.feature_column_list, build_sql.FEATURE_COLUMN_LIST),
    "feature_columns_by_substring": (build.feature_columns_by_substring, build_sql.FEATURE_COLUMNS_BY_SUBSTRING),
    "train_test_schema_alignment": (build.train_test_schema_alignment, build_sql.TRAIN_TEST_SCHEMA_ALIGNMENT),
}


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, data_dir, name):
    query, sql = PAIRS[name]
    for folder in _folders(data_dir):
        assert_same(query(spark, folder), folder, sql)
