"""Reports and side features that follow units through their stations.

Column names carry the route: ``L3_S29_F3315`` is a measurement and ``L3_S29_D3316`` a
clock of station 29 on line 3. A station counts as visited when at least one of its
values is there (neither null nor NaN).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultsift import EXCLUDED_CLOCK
from faultsift.operators import prepare as pp
from faultsift.session import fresh_dir, written
from faultsift.sources.tables import TEST_DATE, TRAIN_DATE, TRAIN_NUMERIC, read_table

ORDER_FEATURES = ("Id", "start_time", "id_diff_prev", "id_diff_next", "same_start_count")
ROUTE_FEATURES = ("Id", "n_stations", "line_mask", "mean_step", "max_gap")


def columns_by_station(columns: Sequence[str], kind: str) -> dict[str, list[str]]:
    """Columns of one kind (``F`` measurement, ``D`` clock) under their station, such as ``L3_S29``."""
    found: dict[str, list[str]] = {}
    for column in columns:
        name = re.fullmatch(rf"(L\d+_S\d+)_{kind}\d+", column)
        if name and column != EXCLUDED_CLOCK:
            found.setdefault(name[1], []).append(column)
    return found


def _there(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def station_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Failures among the units that passed each station, beside those that skipped it.

    One scan counts every station at once; a rate without units is null.
    """
    units = read_table(spark, root, TRAIN_NUMERIC)
    stations = columns_by_station(units.columns, "F")
    if not stations:
        raise ValueError(f"{TRAIN_NUMERIC} has no measurement column")
    seen = units.select(
        (F.col("Response") == 1).alias("failed"),
        *[F.exists(pp.raw_array(cols), _there).alias(name) for name, cols in stations.items()],
    )
    totals = [F.count(F.lit(1)).alias("units"), F.count_if("failed").alias("failures")]
    counts = seen.agg(*totals, *[
        F.struct(F.lit(name).alias("station"), F.count_if(name).alias("visited"),
                 F.count_if(F.col(name) & F.col("failed")).alias("visited_failures")).alias(name)
        for name in stations
    ])
    rows = counts.select("units", "failures", F.explode(F.array(*stations)).alias("s")).select("units", "failures", "s.*")
    rows = rows.withColumn("skipped", F.col("units") - F.col("visited")).withColumn(
        "skipped_failures", F.col("failures") - F.col("visited_failures")
    )
    return rows.select(
        "station",
        "visited", "visited_failures", F.try_divide("visited_failures", "visited").alias("visited_rate"),
        "skipped", "skipped_failures", F.try_divide("skipped_failures", "skipped").alias("skipped_rate"),
    )


def routes(dates: DataFrame) -> DataFrame:
    """Each unit's first clock, stations, lines, and steps between clocks: one row per row."""
    stations = columns_by_station(dates.columns, "D")
    visited = {name: F.exists(pp.raw_array(cols), _there) for name, cols in stations.items()}
    lines: dict[int, list[Column]] = {}
    for name, seen in visited.items():
        lines.setdefault(int(name[1:name.index("_")]), []).append(seen)
    n_stations = sum((seen.cast("int") for seen in visited.values()), F.lit(0))
    line_mask = sum((F.array_contains(F.array(*seen), True).cast("int") * (1 << line) for line, seen in lines.items()), F.lit(0))
    clocks = pp.raw_array([c for cols in stations.values() for c in cols])
    rows = dates.select(
        "Id", n_stations.alias("n_stations"), line_mask.alias("line_mask"),
        F.sort_array(F.filter(clocks, _there)).alias("clocks"),
    )
    later = F.slice("clocks", F.lit(2), F.greatest(F.size("clocks") - 1, F.lit(0)))
    earlier = F.slice("clocks", F.lit(1), F.greatest(F.size("clocks") - 1, F.lit(0)))
    rows = rows.withColumn("steps", F.zip_with(later, earlier, lambda a, b: a - b))
    total = F.aggregate("steps", F.lit(0.0), lambda a, b: a + b)
    return rows.select(
        "Id", F.array_min("clocks").alias("start_time"), "n_stations", "line_mask",
        F.try_divide(total, F.size("steps")).alias("mean_step"), F.array_max("steps").alias("max_gap"),
    )


def with_start_order(units: DataFrame) -> DataFrame:
    """Add the Id differences to the units started just before and after, and how many units
    started in the same tenth.

    Units are dealt into ranges of the start order and written, so each task orders one
    range; the ids at the ends of neighbouring ranges, two per range, link them.
    """
    order = [F.col("start_time"), F.col("Id"), F.col("set").desc()]
    ranged = written(units.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "start-order")
    place = F.struct("start_time", "Id", F.col("set") == "test")
    ends = ranged.groupBy("range").agg(F.min_by("Id", place).alias("first"), F.max_by("Id", place).alias("last"))
    ranges = Window.orderBy("range")
    ends = written(
        ends.select("range", F.lag("last").over(ranges).alias("before"), F.lead("first").over(ranges).alias("after")), "range-ends"
    )
    within = Window.partitionBy("range").orderBy(*order)
    tenth = F.floor(F.col("start_time") * 10).alias("tenth")
    together = ranged.groupBy(tenth).agg(F.count(F.lit(1)).cast("int").alias("same_start_count"))
    return (
        ranged.select("*", tenth, F.lag("Id").over(within).alias("previous"), F.lead("Id").over(within).alias("next"))
        .join(ends, "range")
        .join(together, "tenth")
        .withColumn("id_diff_prev", F.col("Id") - F.coalesce("previous", "before"))
        .withColumn("id_diff_next", F.coalesce("next", "after") - F.col("Id"))
        .select(*units.columns, "id_diff_prev", "id_diff_next", "same_start_count")
    )


def side_features_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Start-order and route features of every training and scoring unit, from its clocks.

    Writes them under ``out`` or else a new folder as two side tables that the model jobs
    can join: ``start_order`` and ``routes``. Units without clocks have no place in the order.
    """
    out = out or fresh_dir(spark, "side-features")
    units = routes(read_table(spark, root, TRAIN_DATE)).withColumn("set", F.lit("train")).unionByName(
        routes(read_table(spark, root, TEST_DATE)).withColumn("set", F.lit("test"))
    )
    ordered = with_start_order(units.where("start_time is not null"))
    every = ordered.unionByName(units.where("start_time is null"), allowMissingColumns=True)
    every.select("set", *ORDER_FEATURES, *ROUTE_FEATURES[1:]).write.mode("errorifexists").parquet(f"{out}/units")
    kept = spark.read.parquet(f"{out}/units")
    kept.select(*ORDER_FEATURES).write.parquet(f"{out}/start_order")
    kept.select(*ROUTE_FEATURES).write.parquet(f"{out}/routes")
    return kept.select(
        "set", "Id", "start_time", "id_diff_prev", "id_diff_next", "same_start_count",
        "n_stations", "line_mask", "mean_step", "max_gap",
    )
