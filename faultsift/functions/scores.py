"""Scalar column expressions: failure score, Matthews correlation, seeded
hash split and the fixed threshold grid.

Everything here is a native Spark expression (no Python UDF), so it is evaluated
inside generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two MCC values closer than this are treated as equal when picking a threshold.
MCC_TOLERANCE = 1e-12

# The decision job's fixed threshold grid: 500 points from 0.1 to 0.5, both ends
# included, point i = 0.1 + i * (0.4 / 499) evaluated in doubles.
GRID_LO = 0.1
GRID_HI = 0.5
GRID_POINTS = 500
GRID_SPAN = 0.4
GRID_STEP = GRID_SPAN / (GRID_POINTS - 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def failure_score(probabilities: str | Column = "probabilities") -> Column:
    """Element 1 (0-based) of a saved [P(pass), P(fail)] pair, as stored.

    Null when the array is null or has fewer than two elements; NaN stays NaN.
    """
    return F.try_element_at(_col(probabilities), F.lit(2)).cast("double")


def model_class(probabilities: str | Column = "probabilities") -> Column:
    """The model's own 0/1 choice: 1 when P(fail) > P(pass), so a tie predicts 0."""
    p = _col(probabilities)
    return (F.try_element_at(p, F.lit(2)) > F.try_element_at(p, F.lit(1))).cast("int")


def mcc(tp: str | Column, fp: str | Column, fn: str | Column, tn: str | Column) -> Column:
    """Matthews correlation from four counts, in doubles; 0 when the denominator is 0.

    Counts are cast to double first, so products of counts in the millions neither
    overflow nor raise under ANSI arithmetic.
    """
    tp, fp, fn, tn = (_col(c).cast("double") for c in (tp, fp, fn, tn))
    denom = (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)
    return F.when(denom == 0, F.lit(0.0)).otherwise((tp * tn - fp * fn) / F.sqrt(denom))


def split_hash(key: str | Column, seed: int) -> Column:
    """First 8 lowercase hex characters of MD5 over '<seed>:<key>'."""
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))), 1, 8)


def in_holdout(key: str | Column, seed: int) -> Column:
    """Seeded 80/20 holdout membership; 'cccccccc' marks 80% of the hash range.

    The split depends only on the key and seed, never on partitioning or row
    order, so recomputation after a lost executor lands every row on the same side.
    """
    return split_hash(key, seed) >= F.lit("cccccccc")


def grid_value(i: str | Column) -> Column:
    """Grid point i as 0.1 + i * (0.4 / 499) in doubles."""
    return F.lit(GRID_LO) + _col(i).cast("double") * F.lit(GRID_STEP)


def with_grid_cell(df: DataFrame, score: str, out: str = "cell") -> DataFrame:
    """Add `out` = number of grid points strictly below `score` (0..500).

    A unit is flagged at grid point i exactly when i < cell, so counts per cell
    give every grid point's confusion counts with one aggregation. The cell is
    estimated arithmetically and then corrected against the exact grid values, so
    rounding in the estimate never moves a score to the wrong side of a point.
    """
    s = F.col(score)
    ratio = F.least(F.greatest((s - F.lit(GRID_LO)) / F.lit(GRID_STEP), F.lit(-1.0)), F.lit(float(GRID_POINTS)))
    df = df.withColumn(out, F.least(F.greatest(F.floor(ratio).cast("int") + 1, F.lit(0)), F.lit(GRID_POINTS)))
    e = F.col(out)
    for _ in range(2):
        df = df.withColumn(out, F.when((e > 0) & (grid_value(e - 1) >= s), e - 1).otherwise(e))
    for _ in range(2):
        df = df.withColumn(out, F.when((e < GRID_POINTS) & (grid_value(e) < s), e + 1).otherwise(e))
    return df
