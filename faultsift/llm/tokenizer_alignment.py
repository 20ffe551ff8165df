"""Alignment of two tokenizers, scored by how common each pair of tokens is in the corpus.

Where a token of both tokenizers ends at the same byte, the text is cut; tokens between two
cuts form a group and are linked. An inverted index holds for every linked pair a bitmap of
the documents it occurs in. Documents are numbered, and only words of 64 documents with a
bit set are kept. A document's number of links goes into the bitmaps of several planes, one
for each binary digit. The planes of a word are merged by OR and their bits counted, which
gives the number of documents of each pair. The postings then carry the scores of pairs back
to the documents.

Words recur, so each distinct stretch of text is encoded and aligned once in a while and
remembered.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, KeysView
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultsift.llm.storage import stored
from faultsift.llm.trie_bpe import WORD_PATTERN

#: Neither tokenizer has a token that goes on from other text into these characters.
CUT = re.compile(r"(?<=\S)(?=[ \t\n])")
#: Characters worked on at once, and remembered with their alignment (each stretch counts 50 more).
TEXT_SHARE = 2_000_000
REMEMBERED = 20_000_000
#: A pair is one number: the first tokenizer's id times 2^20 and the second one's id.
ID_BITS = 20
#: Links of a group from which on they are counted by distinct pairs.
LARGE_GROUP = 10_000
DOCS = pa.schema([("n", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
                  ("pair", pa.int64()), ("plane", pa.int32()), ("bits", pa.int64())])
DOCS_SQL = "n long, n_a long, n_b long, n_groups long, n_links long, groups string, pair long, plane int, bits long"


class Aligner:
    """Two tokenizers and the stretches of text they have been aligned on."""

    def __init__(self, ranks: str, pieces: str):
        with open(ranks, "rb") as file:
            id_of = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.a = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=id_of, special_tokens={})
        self.size_a = np.zeros(max(id_of.values()) + 1, np.int64)
        self.size_a[list(id_of.values())] = list(map(len, id_of))
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.size_b = np.array(list(map(len, self.bytes_b)), np.int64)
        self.spelling = [f"{i}{mark}" for i in range(max(len(self.size_a), len(self.size_b))) for mark in ",|;"]
        self.space = self.b.piece_to_id("▁")
        crossing = any(re.search(r"\S[ \t\n]", p.decode("utf-8", "replace")) for p in self.bytes_b)
        self.cut = re.compile("$^") if crossing else CUT
        self.known: dict[str, tuple] = {}
        self.held = 0

    def _pieces(self, stretches: list[str]) -> list[list[int]]:
        """Ids of the second tokenizer, which puts a space before whatever it encodes."""
        spaced = [s[0] == " " for s in stretches]
        found = self.b.encode([s[1:] if own else s for s, own in zip(stretches, spaced)], num_threads=1)
        # Of an empty text it makes nothing, so a single space stays to be named.
        return [(ids or [self.space]) if own else ids[1:] for ids, own in zip(found, spaced)]

    def learn(self, stretches: KeysView[str]) -> None:
        """Remember each new stretch's token counts, groups as text, and linked pairs; None if bytes differ."""
        new = list(stretches - self.known.keys())
        pieces = self._pieces(new)
        same = [b"".join([self.bytes_b[i] for i in ids]) == s.encode() for s, ids in zip(new, pieces)]
        self.known |= dict.fromkeys(new)
        self.held += sum(map(len, new)) + 50 * len(new)
        new, pieces = [s for s, ok in zip(new, same) if ok], [ids for ids, ok in zip(pieces, same) if ok]
        if not new:
            return
        ranks = [self.a.encode_ordinary(s) for s in new]
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ranks, pieces))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ranks, pieces))
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        # Stretches lie end to end here, and each of them ends in a cut.
        cuts = end_a[end_b[np.searchsorted(end_b, end_a)] == end_a]
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        last_a, last_b = np.cumsum(np.bincount(group_a)), np.cumsum(np.bincount(group_b))

        # Each group's tokens, the first tokenizer's first, with what follows each of them.
        spelled = np.empty(len(a) + len(b), np.int64)
        first_b = np.r_[0, last_b[:-1]]
        spelled[np.arange(len(a)) + first_b[group_a]] = 3 * a + (np.arange(1, len(a) + 1) == last_a[group_a])
        spelled[np.arange(len(b)) + last_a[group_b]] = 3 * b + 2 * (np.arange(1, len(b) + 1) == last_b[group_b])
        words = [self.spelling[k] for k in spelled.tolist()]

        partners = np.diff(last_b, prepend=0)[group_a]
        by_stretch = np.repeat(np.arange(len(new)), n_a)
        large = np.diff(last_a, prepend=0)[group_a] * partners > LARGE_GROUP
        few = np.where(large, 0, partners)
        at = np.arange(int(few.sum())) - np.repeat(np.cumsum(few) - few - first_b[group_a], few)
        pairs = np.repeat(a << ID_BITS, few) | b[at]
        n_pairs = _sums(by_stretch, few, len(new))
        n_groups = np.bincount(by_stretch[last_a - 1], minlength=len(new))
        pairs_end, words_end = np.cumsum(n_pairs).tolist(), np.cumsum(n_a + n_b).tolist()
        ones = np.ones(int(n_pairs.max()), np.int64).tobytes()
        pairs, from_pair, from_word = pairs.tobytes(), 0, 0
        for k, counts in enumerate(zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_pairs.tolist())):
            text = "".join(words[from_word : words_end[k]])
            self.known[new[k]] = (*counts, text, pairs[8 * from_pair : 8 * pairs_end[k]], ones[: 8 * counts[3]])
            from_pair, from_word = pairs_end[k], words_end[k]
        for group in np.unique(group_a[large]).tolist():
            # A pair that recurs in a large group is multiplied, not listed again.
            ours, theirs = (np.unique(ids[which == group], return_counts=True) for ids, which in ((a, group_a), (b, group_b)))
            found = (ours[0][:, None] << ID_BITS | theirs[0]).ravel()
            times = (ours[1][:, None] * theirs[1]).ravel()
            stretch = new[by_stretch[last_a[group] - 1]]
            *counts, n_links, text, known, known_times = self.known[stretch]
            self.known[stretch] = (*counts, n_links + int(times.sum()), text, known + found.tobytes(), known_times + times.tobytes())

    def forget(self) -> None:
        """Drop the stretches learned first until no more than half the limit is held."""
        if self.held > REMEMBERED:
            for stretch in list(self.known):
                del self.known[stretch]
                self.held -= len(stretch) + 50
                if self.held <= REMEMBERED // 2:
                    break


def _sums(group: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the values of each group from 0 to ``size``."""
    return np.bincount(group, weights=values, minlength=size).astype(np.int64)


def _postings(doc: np.ndarray, pair: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Bitmap words of each pair, from documents' numbers with their linked pairs."""
    order = np.lexsort((doc, pair))
    doc, pair, times = doc[order], pair[order], times[order]
    start = np.flatnonzero(np.r_[True, (np.diff(pair) != 0) | (np.diff(doc) != 0)])
    times, doc, pair = np.add.reduceat(times, start), doc[start], pair[start]
    word = doc >> 6
    start = np.flatnonzero(np.r_[True, (np.diff(pair) != 0) | (np.diff(word) != 0)])
    place = (doc & 63).astype(np.uint64)
    for plane in range(int(times.max()).bit_length()):
        bits = np.bitwise_or.reduceat((times >> plane & 1).astype(np.uint64) << place, start)
        some = np.flatnonzero(bits)
        columns = {"n": word[start][some], "pair": pair[start][some], "plane": np.full(len(some), plane, np.int32), "bits": bits[some].view(np.int64)}
        yield pa.RecordBatch.from_arrays([pa.array(columns[f.name]) if f.name in columns else pa.nulls(len(some), f.type) for f in DOCS], schema=DOCS)


def _index_share(aligner: Aligner, numbers: np.ndarray, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
    parts = [aligner.cut.split(" " + t) if t else [] for t in texts]
    order = {stretch: k for k, stretch in enumerate(set().union(*parts))}
    aligner.learn(order.keys())
    found = [aligner.known[stretch] for stretch in order]
    broken = np.array([x is None for x in found], bool)
    found = [x or (0, 0, 0, 0, "", b"", b"") for x in found]

    size = np.fromiter(map(len, parts), np.int64, len(parts))
    doc = np.repeat(np.arange(len(parts)), size)
    stretch = np.fromiter((order[s] for p in parts for s in p), np.int64, int(size.sum()))
    good = _sums(doc, broken[stretch], len(parts)) == 0
    doc, stretch = doc[good[doc]], stretch[good[doc]]
    counts = [_sums(doc, np.array([x[k] for x in found], np.int64)[stretch], len(parts)) for k in range(4)]
    groups = ["".join([aligner.known[s][4] for s in p])[:-1] if ok else "" for p, ok in zip(parts, good)]
    none = [pa.nulls(len(parts), f.type) for f in list(DOCS)[6:]]
    yield pa.RecordBatch.from_arrays([pa.array(numbers), *map(pa.array, counts), pa.array(groups, pa.string()), *none], schema=DOCS)

    if len(stretch):
        pairs, times = (np.frombuffer(b"".join([x[k] for x in found]), np.int64) for k in (5, 6))
        length = np.array([len(x[5]) // 8 for x in found], np.int64)
        first = np.cumsum(length) - length
        many = length[stretch]
        at = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many - first[stretch], many)
        yield from _postings(numbers[np.repeat(doc, many)], pairs[at], times[at])
    aligner.forget()


@lru_cache(maxsize=1)
def _aligner(ranks: str, pieces: str) -> Aligner:
    return Aligner(SparkFiles.get(ranks), SparkFiles.get(pieces))


def _index(batches: Iterator[pa.RecordBatch], ranks: str, pieces: str) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(ranks, pieces)
    for batch in batches:
        numbers, size = batch.column(0).to_numpy(), 0
        texts: list[str | None] = []
        for end, text in enumerate(batch.column(1), 1):
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= TEXT_SHARE or end == batch.num_rows:
                start = end - len(texts)
                for made in _index_share(aligner, numbers[start:end], texts):
                    # Documents come first; postings belong to no single one.
                    ids = batch.column(2).slice(start, len(texts)) if start < end else pa.nulls(made.num_rows, batch.column(2).type)
                    start = end
                    yield made.append_column("doc_id", ids)
                texts, size = [], 0


def _word_scores(table: pa.Table) -> pa.Table:
    """Sums over the postings of one word of 64 documents."""
    columns = {name: table.column(name).to_numpy() for name in ("n", "plane", "bits", "n_docs", "best")}
    bits = np.unpackbits(np.ascontiguousarray(columns["bits"]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    total, best = ((columns[c].astype(np.int64) << columns["plane"]) @ bits.astype(np.int64) for c in ("n_docs", "best"))
    return pa.table({"n": columns["n"][0] * 64 + np.arange(64), "n_best": best, "count_sum": total})


def pair_counts(postings: DataFrame) -> DataFrame:
    """(pair, n_docs, n_links) of bitmap words (pair, plane, n, bits)."""
    n_links = F.sum(F.expr("shiftleft(cast(bit_count(bits) as long), plane)"))
    merged = postings.groupBy("pair", "n").agg(F.bit_or("bits").alias("docs"), n_links.alias("links"))
    return merged.groupBy("pair").agg(F.sum(F.bit_count("docs")).alias("n_docs"), F.sum("links").alias("n_links"))


def align_tokenizers(
    docs: DataFrame, ranks: str | None = None, pieces: str | None = None, id_col: str = "doc_id", text_col: str = "text", groups: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Alignment of every document, and the index of linked token pairs.

    ``ranks`` is a byte-level vocabulary as ranks, ``pieces`` a sentence-piece model with byte
    fallback; by default byte_bpe_50k.tiktoken and piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names. Both encode a space and the whole text, special tokens as plain text.

    The first result has one row per input row: doc_id, n_a and n_b (tokens), n_groups,
    n_links (pairs of tokens in a group), n_best (links to the partner that shares most
    documents with the first tokenizer's token, ties included), count_sum (over links, the
    documents that hold the pair) and groups (``a1,a2|b1;a3|b2,b3``). ``groups`` may name
    another expression over that column, to store less. Null and empty texts, and those
    that a tokenizer can't give back byte for byte, have no tokens: zeros and an empty text.
    Each row is a document of its own, whatever its id. Other columns are ignored.

    The second has a, b, n_docs and n_links of every pair.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = [ranks or os.path.join(folder, "byte_bpe_50k.tiktoken"), pieces or os.path.join(folder, "piece_bpe_32k.model")]
    for path in files:
        docs.sparkSession.sparkContext.addFile(path)
    rows = docs.select(F.monotonically_increasing_id().alias("n"), F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("doc_id"))
    names = [os.path.basename(path) for path in files]
    made = rows.mapInArrow(partial(_index, ranks=names[0], pieces=names[1]), f"{DOCS_SQL}, doc_id {rows.schema['doc_id'].dataType.simpleString()}")
    made = stored(made.withColumn("groups", F.col("groups") if groups is None else groups), "alignments")

    postings = made.where("pair is not null").select("pair", "plane", "n", "bits")
    counts = stored(pair_counts(postings).withColumn("a", F.shiftright("pair", ID_BITS)), "pairs")
    best = F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a"))
    scores = postings.join(counts.select("pair", "n_docs", best.cast("int").alias("best")), "pair")
    scores = scores.groupBy("n").applyInArrow(_word_scores, "n long, n_best long, count_sum long")
    none = F.lit(0).cast("long")
    found = made.where("pair is null").drop("pair", "plane", "bits").join(scores, "n", "left")
    found = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups")
    return found, counts.select("a", F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1)).alias("b"), "n_docs", "n_links")
