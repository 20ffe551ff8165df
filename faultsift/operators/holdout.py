"""Saved score rows: the failure score, validation, and a run's measurable holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultsift.functions.scores import failure_score

SHORT_VECTOR = "short_vector"
NULL_SCORE = "null_score"
NAN_SCORE = "nan_score"
OUT_OF_RANGE = "out_of_range"
BAD_LABEL = "bad_label"


def measurable(score: str = "score", label: str = "label") -> F.Column:
    """A row counts in metrics when its score is a number and its label is 0 or 1."""
    s = F.col(score)
    return s.isNotNull() & ~F.isnan(s) & F.col(label).isin(0.0, 1.0)


def holdout_set(holdout_preds: DataFrame) -> DataFrame:
    """Every run's measurable holdout rows: (run_id, Id, label, score).

    Identical repeated rows count once and rows that cannot be measured are left
    out. Only the four needed columns are read; the distinct runs as a hash
    aggregate on the row, with map-side combining of the repeats.
    """
    return (
        holdout_preds.select("run_id", "Id", "label", "probabilities")
        .withColumn("score", failure_score("probabilities"))
        .where(measurable())
        .dropDuplicates(["run_id", "Id", "label", "probabilities"])
        .select("run_id", "Id", "label", "score")
    )


def left_out_rows(holdout_preds: DataFrame) -> DataFrame:
    """Distinct stored rows that the holdout set leaves out, per run."""
    return (
        holdout_preds.select("run_id", "Id", "label", "probabilities")
        .withColumn("score", failure_score("probabilities"))
        .where(~F.coalesce(measurable(), F.lit(False)))
        .dropDuplicates(["run_id", "Id", "label", "probabilities"])
    )


def invalid_reason(probabilities: str = "probabilities", label: str = "label") -> F.Column:
    """Why a saved holdout row cannot be measured; null for a valid row.

    The first matching reason applies: a missing or short probability array, a
    null score, a NaN score, a score outside [0, 1], then a label other than 0/1.
    """
    p = F.col(probabilities)
    s = failure_score(probabilities)
    n = F.size(p)
    return (
        F.when(p.isNull() | n.isNull() | (n < 2), F.lit(SHORT_VECTOR))
        .when(s.isNull(), F.lit(NULL_SCORE))
        .when(F.isnan(s), F.lit(NAN_SCORE))
        .when((s < 0) | (s > 1), F.lit(OUT_OF_RANGE))
        .when(~F.coalesce(F.col(label).isin(0.0, 1.0), F.lit(False)), F.lit(BAD_LABEL))
    )


def split_valid(holdout_preds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, quarantined rows with a ``reason`` column)."""
    tagged = holdout_preds.withColumn("reason", invalid_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine
