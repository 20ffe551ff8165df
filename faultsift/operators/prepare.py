"""Preparing wide measurement tables: picking feature columns, checking schemas,
joining side tables, deduplicating repeated units and filling gaps.

Column lists come from table schemas (metadata, no data scan). Joins are inner
equi-joins on ``Id`` left to Catalyst and AQE: every input is hash-partitioned
on ``Id`` once and a chain of joins on the same key reuses that partitioning;
a hot key is split by AQE's skew-join handling. No side is broadcast by force,
because side tables grow with the units they describe.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, NumericType, StringType, StructField, StructType

from faultsift import EXCLUDED_CLOCK, SENTINEL

KEY = "Id"
LABEL = "Response"
NOT_FEATURES = (KEY, LABEL, EXCLUDED_CLOCK)


# ---------------------------------------------------------------- columns


def feature_columns(df: DataFrame, exclude: Iterable[str] = NOT_FEATURES) -> list[str]:
    """Columns in stored order except those named exactly in ``exclude``."""
    drop = set(exclude)
    return [c for c in df.columns if c not in drop]


def feature_columns_by_substring(df: DataFrame, tokens: Iterable[str] = NOT_FEATURES) -> list[str]:
    """Columns in stored order except any whose name contains a token (case-sensitive)."""
    tokens = list(tokens)
    return [c for c in df.columns if not any(t in c for t in tokens)]


def numeric_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Those of ``cols`` with a numeric type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in cols if isinstance(types[c], NumericType)]


def column_listing(spark: SparkSession, tables: dict[str, DataFrame], picker=feature_columns) -> DataFrame:
    """(table_name, position, column_name) of each table's picked columns."""
    rows = [(name, i + 1, c) for name, df in tables.items() for i, c in enumerate(picker(df))]
    schema = StructType(
        [StructField("table_name", StringType()), StructField("position", IntegerType()), StructField("column_name", StringType())]
    )
    return spark.createDataFrame(rows, schema)


def schema_alignment(spark: SparkSession, pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per pair and column name: both stored types and positions, and whether types match."""
    rows = []
    for pair, (train, test) in pairs.items():
        a = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(train.schema.fields)}
        b = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(test.schema.fields)}
        for name in list(a) + [n for n in b if n not in a]:
            pa, ta = a.get(name, (None, None))
            pb, tb = b.get(name, (None, None))
            rows.append((pair, name, ta, tb, pa, pb, ta is not None and ta == tb))
    schema = StructType(
        [
            StructField("pair", StringType()),
            StructField("column_name", StringType()),
            StructField("train_type", StringType()),
            StructField("test_type", StringType()),
            StructField("train_position", IntegerType()),
            StructField("test_position", IntegerType()),
            StructField("same", BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def empty_columns(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, data_type) of columns with no usable value.

    One aggregation pass counts the usable (non-null, non-NaN) values of every
    column at once; the one-row result is unpivoted into rows.
    """
    fields = df.schema.fields
    usable = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        ok = c.isNotNull()
        if f.dataType.simpleString() in ("double", "float"):
            ok = ok & ~F.isnan(c)
        usable.append(F.count_if(ok).alias(f"u{i}"))
    counts = df.agg(*usable)
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                             F.col(f"u{i}").alias("usable"))
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("c")
    )
    return stacked.where(F.col("c.usable") == 0).select(
        F.lit(name).alias("table_name"), "c.column_name", "c.data_type"
    )


# ---------------------------------------------------------------- values


def filled(c: str, value: float = SENTINEL) -> F.Column:
    """Column ``c`` as double with null and NaN replaced by ``value``."""
    x = F.col(f"`{c}`").cast("double")
    return F.when(x.isNull() | F.isnan(x), F.lit(value)).otherwise(x)


def fill_sentinel(df: DataFrame, cols: Sequence[str] | None = None, value: float = SENTINEL) -> DataFrame:
    """Replace null and NaN in numeric columns (all but the key by default).

    Double columns stay double; other numeric columns become double so the
    sentinel fits (it overflows short types). Non-numeric columns are untouched.
    """
    cols = numeric_columns(df, [c for c in df.columns if c != KEY] if cols is None else cols)
    chosen = set(cols)
    return df.select(*[filled(c, value).alias(c) if c in chosen else F.col(f"`{c}`") for c in df.columns])


def filled_array(cols: Sequence[str], value: float = SENTINEL) -> F.Column:
    """Array of the columns as doubles, null and NaN replaced by ``value``."""
    return F.array(*[filled(c, value) for c in cols]) if cols else F.array().cast("array<double>")


def raw_array(cols: Sequence[str]) -> F.Column:
    """Array of the columns as doubles, gaps kept (used as a dedup key)."""
    return F.array(*[F.col(f"`{c}`").cast("double") for c in cols]) if cols else F.array().cast("array<double>")


def fill_array(arr: str | F.Column, value: float = SENTINEL) -> F.Column:
    """Replace null and NaN elements of a double array."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.transform(a, lambda x: F.when(x.isNull() | F.isnan(x), F.lit(value)).otherwise(x))


# ---------------------------------------------------------------- joins


def inner_chain(base: DataFrame, sides: Sequence[DataFrame], key: str = KEY) -> DataFrame:
    """Inner-join ``base`` to each side in turn on ``key``, one key column kept.

    Unmatched units vanish and a repeated side key gives one row per match.
    """
    out = base
    for side in sides:
        out = out.join(side, key)
    return out


def side_key_repeats(name: str, side: DataFrame, key: str = KEY) -> DataFrame:
    """Keys occurring in more than one row: (table_name, Id, copies, distinct_rows).

    Whole rows are counted first (map-side combined, so a heavily repeated key
    shrinks before the shuffle), then grouped by key.
    """
    per_row = side.groupBy(*side.columns).agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_c").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("copies") > 1)
        .select(F.lit(name).alias("table_name"), key, "copies", "distinct_rows")
    )


def join_steps(set_name: str, base: DataFrame, steps: Sequence[tuple[str, DataFrame]], key: str = KEY) -> DataFrame:
    """Rows and distinct keys after each inner join of a chain, and keys lost per step.

    The joins are never materialised: each table is reduced to its row count per
    key, the counts are joined by key, and the rows after step k are the sum over
    keys of the product of counts up to k. One aggregation gives every step.
    """
    counts = base.groupBy(key).agg(F.count(F.lit(1)).alias("_c0"))
    for i, (_, side) in enumerate(steps, start=1):
        counts = counts.join(side.groupBy(key).agg(F.count(F.lit(1)).alias(f"_c{i}")), key, "left")
    aggs = []
    mult = F.lit(1).cast("long")
    for i in range(len(steps) + 1):
        mult = mult * F.coalesce(F.col(f"_c{i}"), F.lit(0))
        aggs += [F.sum(mult).alias(f"rows{i}"), F.count_if(mult > 0).alias(f"ids{i}")]
    one = counts.agg(*aggs)
    names = ["base"] + [n for n, _ in steps]
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("step"),
                F.lit(n).alias("step_name"),
                F.coalesce(F.col(f"rows{i}"), F.lit(0)).cast("long").alias("rows_after"),
                F.col(f"ids{i}").alias("ids_after"),
                (F.lit(0).cast("long") if i == 0 else F.col(f"ids{i - 1}") - F.col(f"ids{i}")).alias("ids_lost"),
            )
            for i, n in enumerate(names)
        ]
    )
    return one.select(F.explode(rows).alias("s")).select(F.lit(set_name).alias("set"), "s.*")


# ---------------------------------------------------------------- dedup and split


def dedup_lowest(df: DataFrame, by: Sequence[str | F.Column], key: str = KEY, keep: Sequence[str] = (LABEL,)) -> DataFrame:
    """One row per distinct ``by`` tuple, keeping the lowest key and its own ``keep`` values.

    Nulls equal nulls and NaN equals NaN in the grouping. ``copies`` counts the
    rows of the group. Partial aggregation collapses repeats on the map side, so
    even a very large group of copies never meets in one task unreduced; with numeric
    ``key`` and ``keep`` it hashes the wide rows and never sorts them.
    """
    by_cols = [F.col(b) if isinstance(b, str) else b for b in by]
    own = [F.min_by(c, key).alias(c) for c in keep]
    return df.groupBy(*by_cols).agg(F.min(key).alias(key), *own, F.count(F.lit(1)).alias("copies"))


__all__ = [
    "KEY",
    "LABEL",
    "NOT_FEATURES",
    "column_listing",
    "dedup_lowest",
    "empty_columns",
    "feature_columns",
    "feature_columns_by_substring",
    "fill_array",
    "fill_sentinel",
    "filled",
    "filled_array",
    "inner_chain",
    "join_steps",
    "numeric_columns",
    "raw_array",
    "schema_alignment",
    "side_key_repeats",
]
