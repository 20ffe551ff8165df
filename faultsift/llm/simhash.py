"""Near-duplicate groups by SimHash fingerprints.

Every text gets a 64-bit fingerprint: a bit is set if it is set in over half of the
hashes of the text's word shingles. Texts whose fingerprints differ in at most
``radius`` bits are linked, and linked texts form groups.

The comparison is exact and runs on distinct fingerprints in tiles: NumPy takes the
exclusive or of two tiles and counts bits, and skips a pair of tiles whose population
counts lie further apart than the radius. Fingerprints within ``radius`` bits agree
fully on at least two of ``radius + 2`` bit blocks, so tiles are cut from fingerprints
that share two blocks; others can never be linked. A block pair shared by very many
fingerprints is cut into several tiles by population count and hash, and each pair of
tiles is a unit of work of its own. Only a spanning set of links leaves a tile pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from faultsift.llm.components import connected
from faultsift.llm.storage import stored

HASH_SEED = 42
#: Fingerprints compared in one NumPy operation, and most of one unit of work.
TILE = 512
UNIT = 8192
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text, 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, total, _CHUNK):
        part = np.fromiter(hashes, dtype="<u8", count=min(_CHUNK, total - start))
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """One row (doc_id, fingerprint as signed 64-bit integer) per input row."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(partial(_fingerprints, shingle=shingle), "doc_id long, fingerprint long")


def _merge(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of each linked pair; ``root`` holds each row's group, its least row."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever pairs within ``radius`` bits connect, at most one per row."""
    bits = np.bitwise_count(prints)
    order = np.argsort(bits, kind="stable")
    prints, bits = prints[order], bits[order].astype(np.int16)
    root = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        row_end = min(i + TILE, len(prints))
        for j in range(i, len(prints), TILE):
            if bits[j] - bits[row_end - 1] > radius:
                break
            near = np.bitwise_count(prints[i:row_end, None] ^ prints[None, j : j + TILE]) <= radius
            left, right = np.nonzero(near)
            root = _merge(root, left + i, right + j)
    linked = np.nonzero(root != np.arange(len(prints)))[0]
    return prints[linked], prints[root[linked]]


def _link_units(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of each unit of work; rows arrive sorted by unit, and a unit is bounded."""
    names = ["a", "b"]

    def links(units: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        cuts = np.nonzero((units[1:] != units[:-1]).any(axis=1))[0] + 1
        found = [spanning_links(np.unique(part), radius) for part in np.split(prints, cuts) if len(part) > 1]
        both = [np.concatenate([x[k] for x in found]) if found else np.empty(0, np.uint64) for k in (0, 1)]
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in both], names)

    held_units, held = np.empty((0, 3), np.int64), np.empty(0, np.uint64)
    for batch in batches:
        units = np.stack([batch.column(k).to_numpy() for k in range(3)], axis=1)
        units = np.concatenate([held_units, units])
        prints = np.concatenate([held, batch.column(3).to_numpy().view(np.uint64)])
        if not len(units):
            continue
        last = int(np.argmax((units == units[-1]).all(axis=1)))
        if last:
            yield links(units[:last], prints[:last])
        held_units, held = units[last:], prints[last:]
    if len(held) > 1:
        yield links(held_units, held)


def _blocks(radius: int) -> list[Column]:
    """The values of every pair of bit blocks, one number each."""
    count = radius + 2
    edges = [64 * i // count for i in range(count + 1)]

    def mask(i: int) -> int:
        value = ((1 << (edges[i + 1] - edges[i])) - 1) << edges[i]
        return value - (1 << 64) if value >= 1 << 63 else value

    return [F.col("fingerprint").bitwiseAND(F.lit(mask(i) | mask(j))) for i, j in combinations(range(count), 2)]


def fingerprint_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints that span every group within ``radius`` bits."""
    shared = distinct.select("fingerprint", F.posexplode(F.array(*_blocks(radius))).alias("pair", "value"))
    sizes = shared.groupBy("pair", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Units of a crowded value: rows meet rows whose population count is within the
    # radius, in every hash part.
    parts = F.ceil(F.col("n") / F.lit(UNIT / 2)).cast("long")
    bits = F.bit_count("fingerprint").cast("long")
    own = bits * F.col("parts") + F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    others = F.sequence((bits - radius) * F.col("parts"), (bits + radius + 1) * F.col("parts") - 1)
    pairs = F.transform(others, lambda t: F.struct(F.least(t, F.col("own")).alias("lo"), F.greatest(t, F.col("own")).alias("hi")))
    alone = F.array(F.struct(F.lit(0).cast("long").alias("lo"), F.lit(0).cast("long").alias("hi")))
    rows = (
        shared.join(sizes, ["pair", "value"])
        .withColumn("parts", parts)
        .withColumn("own", own)
        .select("pair", "value", "fingerprint", F.explode(F.when(F.col("n") <= UNIT, alone).otherwise(pairs)).alias("u"))
        .select(F.xxhash64("pair", "u.lo", "u.hi").alias("unit"), "value", F.col("pair").cast("long").alias("pair"), "fingerprint")
    )
    keys = ["unit", "value", "pair"]
    dealt = rows.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(partial(_link_units, radius=radius), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Each row's fingerprint and group: (doc_id, fingerprint as 16 hex digits, component_id).

    ``component_id`` is the smallest id in the group, the row's own if it stands alone.
    Null, empty and blank texts have fingerprint zero and link like any other. Repeated
    rows stay repeated; rows with a null id are grouped but never name a group, so a
    group of such rows has a null ``component_id``. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = connected(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
