"""Byte-level BPE encoding and decoding over a trie of distinct words.

In a BPE encoding every prefix of a word is encoded by the encoding of a shorter prefix
and one last token: the token that ends there and that BPE would leave standing beside
the one before it. So the last token of each prefix is all the state that is needed. The
distinct words of a batch are put into a trie, which is walked depth first: each node's
last token is found once, from the nodes above it, however many words pass through it.
Following last tokens back from a word's node gives its token ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: How byte-level BPE cuts text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space as the pattern above sees it. No word goes on across the start of white
#: space, so stretches cut there can be encoded apart, and each distinct one once.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
STRETCH = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Distinct stretches whose ids are remembered between batches.
REMEMBERED = 700_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCoder:
    """Encodes and decodes with a byte-level vocabulary given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        data = json.loads(vocabulary)
        letters = _byte_letters()
        spelled = data["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in word) for word, i in spelled.items()}
        self.id_of = {word: i for i, word in self.bytes_of.items()}
        self.bytes_of |= {i: word.encode() for word, i in self.added.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"])
        self.merges = {(spelled[a], spelled[b]): (rank, spelled[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.single = [self.id_of[bytes([b])] for b in range(256)]
        self.length = {i: len(word) for i, word in self.bytes_of.items()}
        sizes: dict[bytes, set[int]] = {}
        for word in filter(lambda word: len(word) > 1, self.id_of):
            sizes.setdefault(word[-2:], set()).add(len(word))
        #: By its last two bytes, how long a token can be.
        self.sizes = {end: sorted(found) for end, found in sizes.items()}
        self.words = regex.compile(WORD_PATTERN)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.stands: dict[tuple[int | None, int], bool] = {}
        self.known = {word: array("i", [i]) for word, i in self.added.items()}

    def _merged(self, word: bytes) -> list[int]:
        """BPE by its definition, for one or two tokens' bytes."""
        ids = [self.id_of[bytes([b])] for b in word]
        while len(ids) > 1:
            ranked = [(self.merges[p], k) for k, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
            if not ranked:
                break
            (_, made), at = min(ranked)
            ids[at : at + 2] = [made]
        return ids

    def _stands(self, before: int | None, token: int) -> bool:
        """Whether BPE leaves ``token`` as it is right after ``before`` (None: at a word's start)."""
        lead = b"" if before is None else self.bytes_of[before]
        return self._merged(lead + self.bytes_of[token]) == ([token] if before is None else [before, token])

    def learn(self, words: set[str]) -> dict[str, list[int]]:
        """Find the ids of words in one depth-first walk of their trie.

        Words in the order of their bytes are the trie in depth-first order: each one leaves
        the way down to the word before it where their bytes part, and goes on from there.
        """
        found: dict[str, list[int]] = {}
        stands, id_of, sizes, single = self.stands, self.id_of.get, self.sizes, self.single
        # last[n] is the last token of the first n bytes on the way down.
        last: list[int | None] = [None]
        before, word_of = b"", {word.encode("utf-8", "surrogatepass"): word for word in words}
        for word in sorted(word_of):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                pair = last[-1], single[word[end - 1]]
                fits = stands.get(pair)
                if fits is None:
                    fits = stands[pair] = self._stands(*pair)
                if not fits:
                    for size in sizes.get(word[end - 2 : end], ()):
                        token = id_of(word[end - size : end]) if size <= end else None
                        if token is not None:
                            pair = last[end - size], token
                            fits = stands.get(pair)
                            if fits is None:
                                fits = stands[pair] = self._stands(*pair)
                            if fits:
                                break
                last.append(pair[1])
            ids, at, length = [], len(word), self.length
            while at:
                ids.append(last[at])
                at -= length[ids[-1]]
            found[word_of[word]] = ids[::-1]
            before = word
        return found

    def encode_all(self, texts: list[str]) -> Iterator[array]:
        """Token ids of each text; special tokens written out in a text become their own id."""
        parts = [self._stretches(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {word: array("i", [i]) for word, i in self.added.items()}
        known = self.known
        new = {stretch: self.words.findall(stretch) for stretch in set().union(*parts).difference(known)}
        ids_of = self.learn(set().union(*new.values()).difference(known))
        for stretch, words in new.items():
            known[stretch] = array("i", [i for w in words for i in ids_of.get(w) or known[w]])
        for text in parts:
            yield array("i", b"".join(map(known.__getitem__, text)))

    def _stretches(self, text: str) -> list[str]:
        if self.cut is None or not any(t in text for t in self.added):
            return STRETCH.findall(text)
        return [w for part in self.cut.split(text) for w in ([part] if part in self.added else STRETCH.findall(part))]

    def decode(self, ids: array) -> str:
        """The text of token ids, special tokens written out; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _coder(name: str) -> BytePairCoder:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return BytePairCoder(file.read())


#: Characters encoded in one go, so that a batch's texts, words and ids fit in memory together.
TEXT_SHARE = 4_000_000


def _coded(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    coder = _coder(name)
    for batch in batches:
        start, size = 0, 0
        for end in range(1, batch.num_rows + 1):
            size += len(batch.column(1)[end - 1].as_py() or "")
            if size < TEXT_SHARE and end < batch.num_rows:
                continue
            part = batch.slice(start, end - start)
            ids = list(coder.encode_all([t or "" for t in part.column(1).to_pylist()]))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            flat = np.concatenate([np.frombuffer(x, dtype=np.int32) for x in ids])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(offsets, flat), pa.array(map(coder.decode, ids), pa.string())],
                ["row", "ids", "decoded"],
            )
            start, size = end, 0


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text") -> DataFrame:
    """Every input row as the struct ``row``, its token ``ids``, and the text ``decoded`` from them.

    ``vocabulary`` is the path of a byte-level BPE vocabulary in JSON, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names; Spark hands the file
    to the executors. Whole texts are encoded. Null and empty texts have no ids and
    decode to an empty text. Rows, repeated or not, stay one for one, and ``row`` keeps
    all their columns whatever their names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs.sparkSession.sparkContext.addFile(path)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).cast("string").alias("text"))
    made = StructType([rows.schema["row"], StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    return rows.mapInArrow(partial(_coded, name=os.path.basename(path)), made)
