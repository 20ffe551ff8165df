"""Running sums and row positions in value order, without one task per group.

A plain ``Window.partitionBy(run).orderBy(score)`` puts a whole run into one task,
and one run may hold a large share of all rows. Here each group's value range is
cut into buckets at approximate percentiles (a mergeable sketch, so no group is
gathered), the window runs per (group, bucket), and each bucket adds the totals of
the buckets before it. The edges only balance the work; they never change the
result, provided every use sees the same edges, which is why they are written once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultsift.session import written

DEFAULT_BUCKETS = 64


def _probs(buckets: int) -> list[float]:
    return [i / buckets for i in range(1, buckets)]


def percentile_edges(df: DataFrame, part: Sequence[str], value: str, probs: Sequence[float], name: str,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of ``value`` per group, computed once and written.

    Sketch merging follows shuffle fetch order, so two evaluations of the same
    percentile plan can differ slightly. Every bucket assignment must see the same
    edges, so they are written (one small row per group) before any use.
    """
    if not probs:
        edges = df.select(*part).distinct().withColumn(name, F.array().cast("array<double>"))
    else:
        edges = df.groupBy(*part).agg(F.percentile_approx(value, list(probs), accuracy).alias(name))
    return written(edges, "edges")


def _edges(df: DataFrame, part: Sequence[str], value: str, buckets: int, name: str) -> DataFrame:
    return percentile_edges(df, part, value, _probs(buckets), name)


def _count_below(edges: str, value: Column) -> Column:
    return F.coalesce(F.size(F.filter(F.col(edges), lambda e: e < value)), F.lit(0))


def running_totals(
    df: DataFrame,
    part: Sequence[str],
    order: str,
    values: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``cum_<v>`` (inclusive running sum in ``order``) and ``tot_<v>`` per group.

    ``df`` must hold one row per (part, order) value, e.g. counts per distinct
    score, so equal values never straddle two buckets.
    """
    part = list(part)
    edges = _edges(df, part, order, buckets, "_edges")
    bucketed = df.join(edges, part).withColumn("_b", _count_below("_edges", F.col(order))).drop("_edges")

    per_bucket = bucketed.groupBy(*part, "_b").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*part)
    offsets = per_bucket.select(
        *part,
        "_b",
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values],
        *[F.sum(f"_t_{v}").over(whole).alias(f"tot_{v}") for v in values],
    )

    running = Window.partitionBy(*part, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = bucketed.join(offsets, [*part, "_b"]).select(
        *df.columns,
        *[(F.sum(v).over(running) + F.col(f"_o_{v}")).alias(f"cum_{v}") for v in values],
        *[F.col(f"tot_{v}") for v in values],
    )
    return out


def ordered_positions(
    df: DataFrame,
    part: Sequence[str],
    key: str,
    tiebreak: Sequence[str],
    sub_key: str,
    out: str = "position",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add a 1-based row position per group in order (key, *tiebreak).

    Rows whose key equals a percentile edge form their own bucket; such a bucket
    holds one key value, possibly a huge tie, so it is split again by percentiles
    of ``sub_key`` (the first tiebreak column). Every bucket therefore holds about
    1/buckets of its group and no task sorts a whole run or a whole tie.
    """
    part = list(part)
    edges = _edges(df, part, key, buckets, "_e")
    x = (
        df.join(edges, part)
        .withColumn(
            "_b",
            _count_below("_e", F.col(key)) * 2 + F.exists(F.col("_e"), lambda e: e == F.col(key)).cast("int"),
        )
        .withColumn("_tie", F.exists(F.col("_e"), lambda e: e == F.col(key)))
        .drop("_e")
    )
    sub_edges = _edges(x.where("_tie"), [*part, "_b"], sub_key, buckets, "_se")
    x = (
        x.join(sub_edges, [*part, "_b"], "left")
        .withColumn("_s", F.coalesce(_count_below("_se", F.col(sub_key)), F.lit(0)))
        .drop("_se", "_tie")
    )
    sizes = x.groupBy(*part, "_b", "_s").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part).orderBy("_b", "_s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, "_b", "_s", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o"))
    inner = Window.partitionBy(*part, "_b", "_s").orderBy(key, *tiebreak)
    return x.join(offsets, [*part, "_b", "_s"]).select(
        *df.columns, (F.row_number().over(inner) + F.col("_o")).alias(out)
    )
