"""Exact search for the highest inner products, pruned block by block.

Each query is compared with all vectors. Vectors are ordered by where their greatest and
least components stand, so that similar ones lie together, and dealt into ranges of bounded
size. Consecutive vectors of a range form blocks that keep the greatest and least value of
every component. These give the most that any vector of the block can score for a query.

A query first finds the k-th best score within its own block. It is then sent only to ranges
that can reach that score. There it visits blocks from the highest bound down, scores a
block's vectors through its matrix, and stops when the next bound lies below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultsift.llm.storage import stored

BLOCK = 256
#: Most queries of a group, and summaries of ranges in a sector, which bound a task's memory.
GROUP_QUERIES = 8_192
SECTOR_RANGES = 1_024
_NONE = np.iinfo(np.int64).min

_LONGS = pa.list_(pa.int64())
_BOUNDS = pa.schema([("part", pa.int64()), ("most", _LONGS), ("least", _LONGS)])
_VISIT = pa.schema([("part", pa.int64()), ("asker", pa.int32()), ("row", pa.int64()), ("vec_id", pa.int64()), ("v", _LONGS), ("floor", pa.int64())])


def _matrix(table: pa.Table | pa.RecordBatch, name: str, width: int) -> np.ndarray:
    """The vectors of a column, shorter ones filled with zeros."""
    vectors = table.column(name).to_pylist()
    if any(len(v) != width for v in vectors):
        vectors = [v + [0] * (width - len(v)) for v in vectors]
    return np.array(vectors, dtype=np.int64).reshape(len(vectors), width)


def _width(*columns: pa.Array | pa.ChunkedArray) -> int:
    return max((len(v) for c in columns for v in c.to_pylist()), default=0)


def _kind(vectors: np.ndarray, queries: np.ndarray) -> type:
    """Doubles where they hold every inner product exactly, as they multiply faster."""
    limit = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(vectors.shape[1], 1)
    return np.float64 if limit < 2**53 else np.int64


def _bounds(queries: np.ndarray, most: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The most that a vector between ``least`` and ``most`` can score, per query and block."""
    return np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The greatest and least value of every component in each range's share of a batch."""
    for batch in batches:
        parts, vectors = batch.column("part").to_numpy(), _matrix(batch, "v", _width(batch.column("v")))
        for part in np.unique(parts):
            own = vectors[parts == part]
            made = [[part], [own.max(axis=0).tolist()], [own.min(axis=0).tolist()]]
            yield pa.RecordBatch.from_pydict(dict(zip(_BOUNDS.names, made)), schema=_BOUNDS)


def _floors(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The queries, each with the k-th best score among the other rows of its own block."""
    for batch in batches:
        vectors = _matrix(batch, "v", _width(batch.column("v")))
        vectors = vectors.astype(_kind(vectors, vectors))
        asks = np.flatnonzero(batch.column("asks").to_numpy(zero_copy_only=False))
        floors = np.full(len(asks), _NONE)
        for start in np.unique(asks // BLOCK * BLOCK):
            own = np.flatnonzero(asks // BLOCK * BLOCK == start)
            block = vectors[start : start + BLOCK]
            if len(block) > k:
                scores = (vectors[asks[own]] @ block.T).astype(np.int64)
                scores[np.arange(len(own)), asks[own] - start] = _NONE
                floors[own] = np.partition(scores, -k, axis=1)[:, -k]
        found = batch.select(["row", "vec_id", "v"]).take(pa.array(asks))
        yield pa.RecordBatch.from_arrays([*found.columns, pa.array(floors)], ["row", "vec_id", "v", "floor"])


def _route(summaries: pa.Table, queries: pa.Table) -> pa.Table:
    """Each query once for every range that can reach its floor."""
    if not summaries.num_rows or not queries.num_rows:
        return pa.table([pa.array([], f.type) for f in _VISIT], schema=_VISIT)
    width = _width(summaries.column("most"), queries.column("v"))
    most, least, asked = _matrix(summaries, "most", width), _matrix(summaries, "least", width), _matrix(queries, "v", width)
    kind = _kind(np.concatenate([most, least]), asked)
    bounds = _bounds(asked.astype(kind), most.astype(kind), least.astype(kind))
    query, place = np.nonzero(bounds >= queries.column("floor").to_numpy()[:, None])
    query, part = np.unique([query, summaries.column("part").to_numpy()[place]], axis=1)
    sent = queries.select(["asker", "row", "vec_id", "v", "floor"]).take(pa.array(query))
    return sent.add_column(0, "part", pa.array(part))


def best_of_range(
    rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, query_rows: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The k best (ids, scores) per query, highest first, ties to the smaller id.

    Unfilled places score ``_NONE``. Blocks that cannot reach a query's floor are left out.
    """
    kind = _kind(vectors, queries)
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    starts = np.arange(0, len(ids), BLOCK)
    bounds = _bounds(queries, np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts))
    order = np.argsort(-bounds, axis=1, kind="stable")
    top = np.full((len(queries), k), _NONE), np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(starts)):
        blocks = order[active, step]
        going = bounds[active, blocks] >= np.maximum(top[0][active, -1], floors[active])
        active, blocks = active[going], blocks[going]
        if not len(active):
            break
        for b in np.unique(blocks):
            asking = active[blocks == b]
            part = slice(starts[b], starts[b] + BLOCK)
            scores = (queries[asking] @ vectors[part].T).astype(np.int64)
            scores[rows[part] == query_rows[asking, None]] = _NONE
            better = (scores >= top[0][asking, -1:]).any(axis=1)
            asking, scores = asking[better], scores[better]
            scores = np.concatenate([top[0][asking], scores], axis=1)
            names = np.concatenate([top[1][asking], np.broadcast_to(ids[part], (len(asking), len(ids[part])))], axis=1)
            best = np.lexsort((names, -scores.astype(np.float64) if kind is np.float64 else ~scores), axis=1)[:, :k]
            top[0][asking], top[1][asking] = np.take_along_axis(scores, best, 1), np.take_along_axis(names, best, 1)
    return top[1], top[0]


def _search(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    names = ["row", "query_id", "vec_id", "score"]
    if not left.num_rows or not right.num_rows:
        return pa.table([pa.array([], pa.int64())] * 4, names=names)
    left, width = left.sort_by("row"), _width(left.column("v"), right.column("v"))
    rows, ids, query_rows, query_ids, floors = (
        t.column(c).to_numpy() for t, c in ((left, "row"), (left, "vec_id"), (right, "row"), (right, "vec_id"), (right, "floor"))
    )
    found, scores = best_of_range(rows, ids, _matrix(left, "v", width), query_rows, _matrix(right, "v", width), floors, k)
    real = (scores != _NONE) & (scores >= floors[:, None])
    asked = np.repeat(np.arange(len(query_rows)), k)[real.ravel()]
    return pa.table([query_rows[asked], query_ids[asked], found[real], scores[real]], names=names)


def _every(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def in_ranges(vectors: DataFrame, is_query: Column, scale: int, id_col: str, vector_col: str, range_rows: int) -> DataFrame:
    """Usable vectors as integers, similar ones together: (part, row, vec_id, v, asks), written once."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    # The number splits vectors that are alike over several ranges.
    order = [F.array_position("v", F.array_max("v")), F.array_position("v", F.array_min("v")), F.col("number")]
    numbered = rows.withColumn("number", F.monotonically_increasing_id())
    dealt = numbered.repartitionByRange(max(1, -(-rows.count() // range_rows)), *order).sortWithinPartitions(*order)
    place = F.spark_partition_id().cast("long").alias("part"), F.monotonically_increasing_id().alias("row")
    return stored(dealt.select(*place, "vec_id", "v", "asks"), "vector-ranges")


def visits(ranges: DataFrame, k: int) -> DataFrame:
    """(part, asker, row, vec_id, v, floor): every query with each range that can hold one of its k best."""
    summaries = stored(ranges.select("part", "v").mapInArrow(_summaries, from_arrow_schema(_BOUNDS)), "range-bounds")
    queries = stored(ranges.mapInArrow(partial(_floors, k=k), "row long, vec_id long, v array<long>, floor long"), "queries")
    groups, sectors = max(1, -(-queries.count() // GROUP_QUERIES)), max(1, -(-summaries.count() // SECTOR_RANGES))
    asking = queries.withColumn("asker", F.pmod(F.hash("row"), F.lit(groups))).withColumn("sector", _every(sectors))
    offered = summaries.withColumn("sector", F.pmod(F.hash("part"), F.lit(sectors))).withColumn("asker", _every(groups))
    key = "sector", "asker"
    return offered.groupBy(*key).cogroup(asking.groupBy(*key)).applyInArrow(_route, from_arrow_schema(_VISIT))


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    range_rows: int = 16_384,
) -> DataFrame:
    """For each row that ``is_query`` picks, its k best other rows: (query_id, rank, vec_id, score).

    Components are turned into the integer floor(scale * x), and scores are integer inner
    products. Equal scores go to the smaller id. Rows with a null id, a null vector, or
    null or non-finite components take no part. Shorter vectors count as if filled with
    zeros. Rows that share an id are candidates and queries of their own: a query leaves out
    only its own row. Other columns are ignored. ``range_rows`` bounds the vectors of a task.
    """
    ranges = in_ranges(vectors, is_query, scale, id_col, vector_col, range_rows)
    asking = stored(visits(ranges, k), "visits")
    # A range is sent once for each group of queries that visit it.
    groups = asking.select("part", F.col("asker").alias("group")).distinct()
    candidates = ranges.select("part", "row", "vec_id", "v").join(groups, "part")
    found = candidates.groupBy("part", "group").cogroup(asking.groupBy("part", "asker")).applyInArrow(
        partial(_search, k=k), "row long, query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
