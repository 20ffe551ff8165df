"""Holdout metrics as distributed aggregations.

Inputs are measurable holdout rows (run_id, Id, label, score) from
``holdout.holdout_set``, or their counts per distinct score from ``score_counts``.
Every metric is grouped by run, so all runs are measured in one pass; results
are small DataFrames (one row per run, or per run and cut).

Conventions: label 1 is a failure (positive). A unit is flagged at cut t when
``score > t`` (exclusive) or ``score >= t`` (inclusive).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultsift.functions.scores import mcc
from faultsift.operators.ordering import running_totals
from faultsift.session import written

RUN = ("run_id",)


def score_counts(holdout: DataFrame, part: Sequence[str] = RUN) -> DataFrame:
    """Positives and negatives per (run, distinct score): (part, score, pos, neg).

    This pre-aggregation is what every sweep works on; at most one row per
    distinct score, however many rows share it.
    """
    label = F.col("label")
    return holdout.groupBy(*part, "score").agg(
        F.count_if(label == 1.0).alias("pos"),
        F.count_if(label == 0.0).alias("neg"),
    )


def class_balance(holdout: DataFrame, part: Sequence[str] = RUN) -> DataFrame:
    """(part, n, positives, negatives)."""
    label = F.col("label")
    return holdout.groupBy(*part).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(label == 1.0).alias("positives"),
        F.count_if(label == 0.0).alias("negatives"),
    )


def confusion(flagged: F.Column, label: str = "label") -> list[F.Column]:
    """Aggregates tp, fp, fn, tn for a boolean ``flagged`` column."""
    label = F.col(label)
    return [
        F.count_if(flagged & (label == 1.0)).alias("tp"),
        F.count_if(flagged & (label == 0.0)).alias("fp"),
        F.count_if(~flagged & (label == 1.0)).alias("fn"),
        F.count_if(~flagged & (label == 0.0)).alias("tn"),
    ]


def confusion_at(holdout: DataFrame, t: float, part: Sequence[str] = RUN) -> DataFrame:
    """(part, tp, fp, fn, tn) with failure predicted when ``score > t``."""
    return holdout.groupBy(*part).agg(*confusion(F.col("score") > F.lit(float(t))))


def with_mcc(df: DataFrame) -> DataFrame:
    """Add ``mcc`` from the tp, fp, fn, tn columns."""
    return df.withColumn("mcc", mcc("tp", "fp", "fn", "tn"))


def sweep(counts: DataFrame, part: Sequence[str] = RUN) -> DataFrame:
    """Running positive/negative counts in ascending score order, per run.

    Adds cum_pos, cum_neg (including the row's score) and tot_pos, tot_neg.
    """
    return running_totals(counts, part, "score", ["pos", "neg"])


def curve_from_sweep(swept: DataFrame, inclusive: bool, part: Sequence[str] = RUN) -> DataFrame:
    """Confusion counts and MCC at every distinct score used as a cut.

    Exclusive cut t flags scores above t, so units at or below t (the running sum
    including t) are predicted to pass. Inclusive cut flags t itself too, so only
    scores strictly below t pass.
    """
    below_p = F.col("cum_pos") - (F.col("pos") if inclusive else F.lit(0))
    below_n = F.col("cum_neg") - (F.col("neg") if inclusive else F.lit(0))
    return with_mcc(
        swept.select(
            *part,
            F.col("score").alias("threshold"),
            (F.col("tot_pos") - below_p).alias("tp"),
            (F.col("tot_neg") - below_n).alias("fp"),
            below_p.alias("fn"),
            below_n.alias("tn"),
        )
    )


def mcc_curve(counts: DataFrame, inclusive: bool, part: Sequence[str] = RUN) -> DataFrame:
    """(part, threshold, tp, fp, fn, tn, mcc) at every distinct score."""
    return curve_from_sweep(sweep(counts, part), inclusive, part)


def auc_from_sweep(swept: DataFrame, part: Sequence[str] = RUN) -> DataFrame:
    """(part, positives, negatives, auc): exact ROC AUC with ties counting half.

    Each positive at score s beats the negatives strictly below s and ties half
    of those at s: sum of pos * (cum_neg - neg / 2) over P * N. Null when a class
    is absent.
    """
    pair_wins = F.sum(F.col("pos").cast("double") * (F.col("cum_neg") - F.col("neg") / 2.0))
    agg = swept.groupBy(*part).agg(
        pair_wins.alias("_wins"),
        F.first("tot_pos").alias("positives"),
        F.first("tot_neg").alias("negatives"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        *part,
        "positives",
        "negatives",
        F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"),
    )


def roc_auc(counts: DataFrame, part: Sequence[str] = RUN) -> DataFrame:
    """Exact ROC AUC per run from score counts."""
    return auc_from_sweep(sweep(counts, part), part)


def binned_auc(counts: DataFrame, max_bins: int = 1000, part: Sequence[str] = RUN) -> DataFrame:
    """Approximate ROC AUC from at most ``max_bins`` bins of consecutive scores.

    Bin edges are percentiles of the scores of each run's positive rows, taken from
    running counts, and every edge score has a bin of its own, so no bin joins a score that many
    positives share with its neighbours. The ROC
    points at bin edges are joined by straight lines, which counts every pair
    inside one bin as half a win: the error is at most half the largest share of
    positives in one bin. The bin table has at most ``max_bins`` rows per run, so
    the final ordered pass is bounded regardless of data size.
    """
    parts = max_bins // 2
    positives = running_totals(counts.where("pos > 0").select(*part, "score", "pos"), part, "score", ["pos"])
    # A score is an edge if one of the shares 1/parts, 2/parts, ... of the positives is reached at it.
    reached = F.expr(f"cum_pos * {parts} div tot_pos")
    before = F.expr(f"(cum_pos - pos) * {parts} div tot_pos")
    edge = F.when((reached > before) & (before < parts - 1), F.col("score"))
    edges = written(positives.groupBy(*part).agg(F.collect_set(edge).alias("_e")), "auc-edges")
    below = F.size(F.filter(F.col("_e"), lambda e: e < F.col("score")))
    bins = (
        counts.join(edges, list(part))
        .withColumn("_bin", below * 2 + F.array_contains("_e", F.col("score")).cast("int"))
        .groupBy(*part, "_bin")
        .agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    )
    above = Window.partitionBy(*part).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*part)
    per_bin = bins.select(
        *part,
        "p",
        "n",
        F.coalesce(F.sum("p").over(above), F.lit(0)).alias("p_above"),
        F.sum("p").over(whole).alias("all_p"),
        F.sum("n").over(whole).alias("all_n"),
    )
    area = F.sum(F.col("n").cast("double") * (F.col("p_above") + F.col("p") / 2.0))
    return (
        per_bin.groupBy(*part)
        .agg(area.alias("_a"), F.first("all_p").alias("all_p"), F.first("all_n").alias("all_n"),
             F.count(F.lit(1)).alias("bins"))
        .where((F.col("all_p") > 0) & (F.col("all_n") > 0))
        .select(
            *part,
            (F.col("_a") / (F.col("all_p").cast("double") * F.col("all_n").cast("double"))).alias("auc"),
            F.col("bins").cast("int").alias("bins"),
        )
    )


def accuracy(rows: DataFrame, part: Sequence[str] = RUN) -> DataFrame:
    """(part, n, accuracy, error) of the model's own 0/1 ``prediction`` against ``label``."""
    hit = (F.col("prediction").cast("double") == F.col("label")).cast("double")
    return (
        rows.groupBy(*part)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))
        .withColumn("error", F.lit(1.0) - F.col("accuracy"))
    )
