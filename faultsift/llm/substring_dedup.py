"""Removal of passages that an earlier document already holds.

A passage is a run of at least ``length`` words. Documents are joined on seeds and the
matches extended:

1. Each window of ``length`` words selects one seed, the word group with the least hash
   in it (winnowing). Equal windows select equal seeds, so two documents that share a
   long enough passage share its seeds, at about one seed per five words.
2. Seeds of one document only are dropped. For the others, the whole run of windows
   that select the seed is compared by hash with that of the first document: if they
   agree, the match extends over the run both ways.
3. Where they disagree around a shared seed, the match ends nearby or is with another
   document: only there single windows are compared to find how far it reaches.
4. Overlapping matches join into maximal repeats, whose words are removed.

Every group is reduced to its least document id before it is joined back, so a passage
held by very many documents costs one row for each, never a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from faultsift.llm.storage import stored

SEED_WORDS = 5
#: Words whose seeds are found in one go.
WORD_SHARE = 100_000
#: A place packs a window's start and the number of windows in its run into one number.
_RUN = 64


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _odd(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _groups(hashes: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    total = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for j, factor in enumerate(_odd(seed, size)):
        total += hashes[j : j + len(total)] * factor
    return _mixed(total)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def _last_least(values: np.ndarray, span: int) -> np.ndarray:
    """The place of the least of every ``span`` consecutive values, the last one if several are equal."""
    places, size = np.arange(len(values)), 1
    while size < span:
        step = min(size, span - size)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] <= values[left], right, left)
        size += step
    return places


def seeds(hashes: np.ndarray, length: int, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Seeds of documents that lie one after another in ``hashes``, ``sizes`` words each.

    Returns each seed's document number and hash, the hash of its run of windows, and
    the run's place in the document.
    """
    ends = np.cumsum(sizes)
    starts = np.concatenate([np.arange(e - n, e - length + 1) for e, n in zip(ends, sizes)])  # no window leaves its document
    size = min(SEED_WORDS, length)
    grams = _groups(hashes, size, 1)
    chosen = _last_least(grams, length - size + 1)[starts]
    first = np.concatenate([[0], np.nonzero(chosen[1:] != chosen[:-1])[0] + 1])
    counts = np.diff(np.append(first, len(chosen)))
    within = np.arange(len(chosen)) - np.repeat(first, counts)
    runs = np.add.reduceat(_groups(hashes, length, 2)[starts] * _odd(3, length)[within], first)
    owner = np.searchsorted(ends, starts[first], side="right")
    return owner, grams[chosen[first]], _mixed(runs), (starts[first] - (ends - sizes)[owner]) * _RUN + counts


def _seed_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    def found(ids: list[int], words: list[bytes], sizes: list[int]) -> pa.RecordBatch:
        owner, seed, run, place = seeds(_hashes(words), length, np.array(sizes))
        columns = np.array(ids, dtype=np.int64)[owner], seed.view(np.int64), run.view(np.int64), place
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "seed", "run", "place"])

    for batch in batches:
        ids, words, sizes = [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = words_of(text.as_py())
            if doc is not None and len(own) >= length:
                ids.append(doc)
                words += own
                sizes.append(len(own))
            if len(words) >= WORD_SHARE:
                yield found(ids, words, sizes)
                ids, words, sizes = [], [], []
        if ids:
            yield found(ids, words, sizes)


def _within(places: list[int] | None, words: int, length: int) -> np.ndarray:
    """Distinct places whose windows lie within a text of so many words."""
    runs = np.unique(np.array(places or [], dtype=np.int64))
    return runs[runs // _RUN + runs % _RUN + length - 1 <= words]


def _window_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The hash of every single window in the given runs."""
    for batch in batches:
        for doc, text, places in zip(*(c.to_pylist() for c in batch.columns)):
            hashes = _hashes(words_of(text))
            runs = _within(places, len(hashes), length)
            if not len(runs):
                continue
            sizes = runs % _RUN
            starts = np.repeat(runs // _RUN, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            both = [_groups(hashes, length, seed)[starts].view(np.int64) for seed in (4, 5)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (np.full(len(starts), doc, dtype=np.int64), *both, starts * _RUN + 1)],
                ["doc_id", "w1", "w2", "place"],
            )


def repeated_words(count: int, places: list[int] | None, length: int) -> np.ndarray:
    """Which of ``count`` words lie in the windows at ``places``."""
    runs = _within(places, count, length)
    edges = np.zeros(count + 1, dtype=np.int64)
    np.add.at(edges, runs // _RUN, 1)
    np.add.at(edges, runs // _RUN + runs % _RUN + length - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def _kept_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, places in zip(*(c.to_pylist() for c in batch.columns)):
            words = words_of(text)
            gone = repeated_words(len(words), places, length)
            kept = words if not places else [w for w, out in zip(words, gone.tolist()) if not out]
            rows.append((doc, len(words), int(gone.sum()), b" ".join(kept).decode("utf-8", "surrogatepass")))
        columns = list(zip(*rows)) or [[]] * 4
        types = pa.int64(), pa.int64(), pa.int64(), pa.string()
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_words", "n_removed", "kept_text"]
        )


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13
) -> DataFrame:
    """Texts without the passages that a document with a smaller id holds.

    Returns (doc_id, n_words, n_removed, kept_text) for every input row; kept words are
    joined by one space. Matches are judged on the input, so a passage removed from one
    document still counts against later ones. Null, empty and short texts lose nothing.
    Rows with a null id neither lose words nor count as a source; rows that repeat an id
    do not count against each other. An id should name one text: of several texts with one
    id, each loses the words at the places found in any of them. Other columns are ignored.
    """
    if not SEED_WORDS <= length < _RUN:
        raise ValueError(f"length must lie between {SEED_WORDS} and {_RUN - 1}")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(partial(_seed_rows, length=length), "doc_id long, seed long, run long, place long")
    run_of_first = F.min_by("run", "doc_id").alias("first_run")
    shared = stored(
        found.groupBy("seed")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), run_of_first, F.min("run").alias("r1"), F.max("run").alias("r2"))
        .where("first < last")
        .select("seed", "first", "first_run", (F.col("r1") == F.col("r2")).alias("agree")),
        "shared-seeds",
    )
    # Whoever has the first document's run repeats all of it. Only the others, and the
    # first itself if there are others, are compared window by window.
    repeats_first = (F.col("run") == F.col("first_run")) & (F.col("doc_id") > F.col("first"))
    hits = stored(
        found.join(shared, "seed").where(repeats_first | ~F.col("agree")).select("doc_id", "place", repeats_first.alias("agree")),
        "seed-matches",
    )
    unsure = hits.where("not agree").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    windows = stored(
        rows.join(unsure, "doc_id")
        .select("doc_id", "text", "places")
        .mapInArrow(partial(_window_rows, length=length), "doc_id long, w1 long, w2 long, place long"),
        "windows",
    )
    # Written down, so that the join below reads plain rows and Spark can split its hot keys.
    firsts = stored(
        windows.groupBy("w1", "w2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last"),
        "shared-windows",
    )
    reached = windows.join(firsts, ["w1", "w2"]).where("doc_id > first").select("doc_id", "place")
    repeats = (
        hits.where("agree").select("doc_id", "place").union(reached).groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    )
    return (
        rows.join(repeats, "doc_id", "left")
        .select("doc_id", "text", "places")
        .mapInArrow(partial(_kept_rows, length=length), "doc_id long, n_words long, n_removed long, kept_text string")
    )
