"""Choosing decision thresholds by Matthews correlation, per run.

Three searches, all on counts per distinct score (``metrics.score_counts``):

* inclusive: candidates are the distinct scores, ``score >= t`` flags; highest t
  wins ties (the forest job's rule);
* exclusive: candidates are the distinct scores, ``score > t`` flags; highest t
  wins ties (the decision job's sweep, cutting only between distinct scores);
* grid: 500 fixed points from 0.1 to 0.5, ``score > t`` flags; lowest t wins ties.

The blend is the mean of the exclusive and grid cuts, with its MCC measured at the
blend itself. MCC values within ``MCC_TOLERANCE`` count as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultsift.functions.scores import GRID_POINTS, MCC_TOLERANCE, grid_value, with_grid_cell
from faultsift.operators.metrics import RUN, curve_from_sweep, sweep, with_mcc
from faultsift.session import written

COUNTS = ("tp", "fp", "fn", "tn")


def pick_best(curve: DataFrame, order: str, highest: bool, part: Sequence[str] = RUN) -> DataFrame:
    """The row with the greatest mcc per group; ties (within tolerance) go to the
    highest or lowest ``order`` value. Two small aggregations, no per-group sort.
    ``curve`` is read twice, so pass one that is cheap to read."""
    part = list(part)
    best = written(curve.groupBy(*part).agg(F.max("mcc").alias("_best")), "best")
    near = curve.join(best, part).where(F.col("mcc") >= F.col("_best") - F.lit(MCC_TOLERANCE))
    cols = [c for c in curve.columns if c not in part]
    pick = F.max_by if highest else F.min_by
    return near.groupBy(*part).agg(pick(F.struct(*cols), F.col(order)).alias("_r")).select(*part, "_r.*")


def best_cut(counts: DataFrame, inclusive: bool, part: Sequence[str] = RUN, swept: DataFrame | None = None) -> DataFrame:
    """(part, threshold, mcc, tp, fp, fn, tn) of the best distinct-score cut.

    ``swept`` may pass an already computed (and materialised) sweep of ``counts``.
    """
    swept = written(sweep(counts, part), "sweep") if swept is None else swept
    curve = curve_from_sweep(swept, inclusive, part)
    return pick_best(curve, "threshold", True, part).select(*part, "threshold", "mcc", *COUNTS)


def grid_curve(counts: DataFrame, part: Sequence[str] = RUN) -> DataFrame:
    """Confusion counts and MCC at each of the 500 grid points, per run.

    Each distinct score is assigned the number of grid points below it; a point i
    flags exactly the scores whose cell exceeds i. Counts per cell, then a running
    sum over at most 500 rows per run, give every point in one pass over the data.
    """
    part = list(part)
    cells = with_grid_cell(counts, "score", "grid_index").groupBy(*part, "grid_index").agg(
        F.sum("pos").alias("p"), F.sum("neg").alias("n")
    )
    totals = counts.groupBy(*part).agg(F.sum("pos").alias("all_p"), F.sum("neg").alias("all_n"))
    points = totals.select(*part, "all_p", "all_n", F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))).alias("grid_index"))
    upto = Window.partitionBy(*part).orderBy("grid_index").rowsBetween(Window.unboundedPreceding, 0)
    joined = points.join(cells, [*part, "grid_index"], "left").na.fill(0, ["p", "n"])
    passed_p = F.sum("p").over(upto)
    passed_n = F.sum("n").over(upto)
    return with_mcc(
        joined.select(
            *part,
            "grid_index",
            grid_value("grid_index").alias("threshold"),
            (F.col("all_p") - passed_p).alias("tp"),
            (F.col("all_n") - passed_n).alias("fp"),
            passed_p.alias("fn"),
            passed_n.alias("tn"),
        )
    )


def best_grid(counts: DataFrame, part: Sequence[str] = RUN) -> DataFrame:
    """(part, grid_index, threshold, mcc, tp, fp, fn, tn) of the best grid point."""
    return pick_best(written(grid_curve(counts, part), "grid"), "grid_index", False, part).select(
        *part, "grid_index", "threshold", "mcc", *COUNTS
    )


def counts_at(counts: DataFrame, cuts: DataFrame, cut: str = "threshold", part: Sequence[str] = RUN) -> DataFrame:
    """Confusion counts and MCC at each group's own cut (``score > cut`` flags).

    ``cuts`` has one row per group; it is written, then joined to the per-score counts,
    which are far fewer than rows.
    """
    part = list(part)
    flagged = F.col("score") > F.col(cut)
    pos, neg = F.col("pos"), F.col("neg")
    agg = counts.join(written(cuts.select(*part, cut), "cuts"), part).groupBy(*part).agg(
        F.sum(F.when(flagged, pos).otherwise(0)).alias("tp"),
        F.sum(F.when(flagged, neg).otherwise(0)).alias("fp"),
        F.sum(F.when(flagged, 0).otherwise(pos)).alias("fn"),
        F.sum(F.when(flagged, 0).otherwise(neg)).alias("tn"),
    )
    return with_mcc(agg)


def blended(excl: DataFrame, grid: DataFrame, counts: DataFrame, part: Sequence[str] = RUN) -> DataFrame:
    """(part, t_excl, t_grid, threshold, mcc, tp, fp, fn, tn) at the mean of the two cuts."""
    part = list(part)
    cuts = (
        excl.select(*part, F.col("threshold").alias("t_excl"))
        .join(grid.select(*part, F.col("threshold").alias("t_grid")), part)
        .withColumn("threshold", (F.col("t_excl") + F.col("t_grid")) / 2.0)
    )
    at = counts_at(counts, cuts, "threshold", part)
    return cuts.join(at, part).select(*part, "t_excl", "t_grid", "threshold", "mcc", *COUNTS)


def all_cuts(counts: DataFrame, part: Sequence[str] = RUN, swept: DataFrame | None = None) -> DataFrame:
    """Every tuned cut per run with its MCC, sharing one sweep for both sweeps.

    Columns: part, t_incl, mcc_incl, t_excl, mcc_excl, t_grid, mcc_grid,
    t_blend, mcc_blend.
    """
    part = list(part)
    swept = written(sweep(counts, part), "sweep") if swept is None else swept
    incl = pick_best(curve_from_sweep(swept, True, part), "threshold", True, part)
    excl = pick_best(curve_from_sweep(swept, False, part), "threshold", True, part)
    grid = best_grid(counts, part)
    blend = blended(excl, grid, counts, part)
    return (
        incl.select(*part, F.col("threshold").alias("t_incl"), F.col("mcc").alias("mcc_incl"))
        .join(excl.select(*part, F.col("threshold").alias("t_excl"), F.col("mcc").alias("mcc_excl")), part)
        .join(grid.select(*part, F.col("threshold").alias("t_grid"), F.col("mcc").alias("mcc_grid")), part)
        .join(blend.select(*part, F.col("threshold").alias("t_blend"), F.col("mcc").alias("mcc_blend")), part)
    )


def decide(
    scored: DataFrame, cut: str = "threshold", score: str = "score", out: str = "decision", inclusive: bool = False
) -> DataFrame:
    """0/1 decision per row, ``score > cut``, or ``score >= cut`` for a cut tuned that way;
    null when the score is null or NaN."""
    s = F.col(score)
    flagged = s >= F.col(cut) if inclusive else s > F.col(cut)
    return scored.withColumn(
        out, F.when(s.isNull() | F.isnan(s) | F.col(cut).isNull(), F.lit(None)).otherwise(flagged.cast("int"))
    )


def cut_stability(holdout: DataFrame, resamples: int = 20, seed: int = 17, part: Sequence[str] = RUN) -> DataFrame:
    """How much the best exclusive cut moves between halves of each run's holdout.

    Each of ``resamples`` rounds splits every run's holdout rows in two by MD5 of
    '<seed>:<round>:<Id>' and tunes the exclusive cut on each half. Rows are
    replicated once per round (a fixed factor), every (run, round, half) is one
    group of the ordinary sweep, and the spread of the cuts is aggregated per run:
    (part, halves, t_min, t_max, t_mean, t_stddev, mcc_mean).
    """
    part = list(part)
    rounds = F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))).alias("resample")
    tagged = holdout.select(*part, "Id", "label", "score", rounds)
    key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("resample").cast("string"), F.col("Id").cast("string")))
    tagged = tagged.withColumn("half", (F.substring(key, 1, 1) < F.lit("8")).cast("int"))
    groups = [*part, "resample", "half"]
    label = F.col("label")
    counts = tagged.groupBy(*groups, "score").agg(
        F.count_if(label == 1.0).alias("pos"), F.count_if(label == 0.0).alias("neg")
    )
    cuts = best_cut(counts, inclusive=False, part=groups)
    return cuts.groupBy(*part).agg(
        F.count(F.lit(1)).alias("halves"),
        F.min("threshold").alias("t_min"),
        F.max("threshold").alias("t_max"),
        F.avg("threshold").alias("t_mean"),
        F.stddev_samp("threshold").alias("t_stddev"),
        F.avg("mcc").alias("mcc_mean"),
    )
