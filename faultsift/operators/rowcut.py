"""The sweep over sorted rows, which also cuts between equal scores.

A per-row sweep walks the holdout rows in ascending score order and evaluates MCC
after every row, including between rows with the same score, so it can report an
MCC that no threshold reaches. This module computes that sweep exactly, with a
fixed order among equal scores: failures after passes, which is the most
favourable order and so the upper bound such a sweep can report. It needs no row-level sort: inside one group of equal scores MCC is
``(a + b j) / sqrt((c - j)(d + j))`` in the number j of rows cut, whose single
stationary point is solved in closed form, so each group checks at most four
candidate cuts per stretch of passes and of failures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsift.functions.scores import mcc
from faultsift.operators.metrics import RUN, sweep


def _stretch(n: Column, a: Column, b: Column, c: Column, d: Column, counts) -> Column:
    """Best (mcc, j) for j = 1..n on one stretch; counts(j) gives (tp, fp, fn, tn)."""
    num = a * (c - d) - 2.0 * b * c * d
    den = b * (c - d) + 2.0 * a
    star = F.when(den != 0, num / den)
    fl = F.floor(F.least(F.greatest(star, F.lit(0.0)), n.cast("double") + 1)).cast("long")
    cands = F.array(F.lit(1).cast("long"), n.cast("long"), fl, fl + 1)
    cands = F.filter(cands, lambda j: j.isNotNull() & (j >= 1) & (j <= n))
    scored = F.transform(cands, lambda j: F.struct(mcc(*counts(j)).alias("mcc"), j.alias("j")))
    return F.array_max(scored)


def row_cut_best(counts: DataFrame, part: Sequence[str] = RUN) -> DataFrame:
    """(part, threshold, mcc, position, tp, fp, fn, tn) of the best row cut.

    Ties in MCC go to the later cut; the final cut, all
    rows below, scores 0, so the result is never negative.
    """
    part = list(part)
    s = sweep(counts, part)
    P, N = F.col("tot_pos").cast("double"), F.col("tot_neg").cast("double")
    bp = (F.col("cum_pos") - F.col("pos")).cast("double")
    bn = (F.col("cum_neg") - F.col("neg")).cast("double")
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")

    passes = _stretch(
        F.col("neg"),
        (P - bp) * bn - (N - bn) * bp,
        P,
        P + N - bp - bn,
        bn + bp,
        lambda j: (P - bp, N - bn - j, bp, bn + j),
    )
    fails = _stretch(
        F.col("pos"),
        (P - bp) * (bn + neg) - (N - bn - neg) * bp,
        -N,
        P + N - bp - bn - neg,
        bn + neg + bp,
        lambda j: (P - bp - j, N - bn - neg, bp + j, bn + neg),
    )
    rows_before = bp + bn
    per_score = s.select(
        *part,
        F.col("score").alias("threshold"),
        P.alias("all_p"),
        N.alias("all_n"),
        bp.alias("bp"),
        bn.alias("bn"),
        neg.alias("negs"),
        rows_before.alias("before"),
        passes.alias("a"),
        fails.alias("f"),
    )
    a_mcc, f_mcc = F.col("a.mcc"), F.col("f.mcc")
    take_fail = F.col("a").isNull() | (F.col("f").isNotNull() & (f_mcc >= a_mcc))
    j = F.when(take_fail, F.col("f.j") + F.col("negs")).otherwise(F.col("a.j"))
    cut = per_score.select(
        *part,
        "threshold",
        F.when(take_fail, f_mcc).otherwise(a_mcc).alias("mcc"),
        (F.col("before") + j).cast("long").alias("position"),
        # rows at or below the cut pass; positives among them:
        (F.col("bp") + F.greatest(j - F.col("negs"), F.lit(0))).alias("_fn"),
        (F.col("bn") + F.least(j, F.col("negs"))).alias("_tn"),
        "all_p",
        "all_n",
    )
    best = cut.groupBy(*part).agg(F.max_by(F.struct("mcc", "threshold", "position", "_fn", "_tn", "all_p", "all_n"),
                                           F.struct("mcc", "position")).alias("r"))
    return best.select(
        *part,
        "r.threshold",
        "r.mcc",
        "r.position",
        (F.col("r.all_p") - F.col("r._fn")).cast("long").alias("tp"),
        (F.col("r.all_n") - F.col("r._tn")).cast("long").alias("fp"),
        F.col("r._fn").cast("long").alias("fn"),
        F.col("r._tn").cast("long").alias("tn"),
    )
