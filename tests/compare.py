"""Helpers to compare a Spark result with DuckDB's answer to reference SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table of ``sf_dir`` registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple((0,) if x[0] == "v" and x[1] is None else (1, repr(x)) for x in row)


def _close(a, b, tol) -> bool:
    if a[0] == "f" and b[0] in ("f", "v") and b[1] is not None:
        return math.isclose(a[1], float(b[1]), rel_tol=tol, abs_tol=tol)
    if b[0] == "f" and a[0] == "v" and a[1] is not None:
        return math.isclose(float(a[1]), b[1], rel_tol=tol, abs_tol=tol)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    if a[0] == "v" and b[0] == "v" and hasattr(a[1], "isoformat") and hasattr(b[1], "isoformat"):
        return a[1].replace(tzinfo=None) == b[1].replace(tzinfo=None)
    return a == b


def assert_same(spark_df, sf_dir: str, sql: str, tol: float = 1e-9) -> int:
    """Rows of ``spark_df`` equal DuckDB's rows for ``sql`` as multisets, by column name."""
    cols, rows = duck(sf_dir, sql)
    got = spark_df.select(*cols).collect()
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_close(x, y, tol) for x, y in zip(ra, rb)), f"{ra} != {rb}"
    return len(a)
