"""Language identification by a linear-chain conditional random field over words.

Each word gets a score per language from its affixes, letter n-grams and, for words of a
learned lexicon, the word itself; learned transition weights tie neighbouring words
together. Forward-backward then gives every word's language probabilities in context, so
a text that switches language is labelled word by word. A text's language is the one
with the greatest summed probability over its words.

The model is fitted on a bounded sample of labelled texts. Training chains splice pieces
of different languages, from which the field learns how text switches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from faultsift.llm.storage import stored

UNKNOWN = "und"
FEATURES = 1 << 16
#: Words of one chain; longer texts are labelled chain by chain.
CHAIN = 64
#: Characters labelled in one go, and distinct words remembered between goes.
TEXT_SHARE = 4_000_000
REMEMBERED = 700_000


def core_of(word: str) -> str:
    """A word in lower case without the marks around it; empty if it has no letters."""
    core = word.lower().strip(".,;:!?\"'()[]{}|*$%&#<>-0123456789")
    return core if any(map(str.isalpha, core)) else ""


def word_features(core: str, lexicon: frozenset[str]) -> list[int]:
    """Hashed letter n-grams, longer affixes and lexicon entry of a word's core."""
    if not core:
        return []
    text = f"^{core}$"
    found = {text[i : i + n] for n in (2, 3) for i in range(len(text) - n + 1)}
    found |= {f"<{core[:3]}", f"<{core[:4]}", f">{core[-3:]}", f">{core[-4:]}"}
    if core in lexicon:
        found.add(f"={core}")
    return [crc32(f.encode("utf-8", "surrogatepass")) % FEATURES for f in found]


def posteriors(emission: np.ndarray, transition: np.ndarray, valid: np.ndarray):
    """Forward-backward over chains: word probabilities, pair probabilities summed, log-likelihood norms.

    ``emission`` has shape (chains, words, languages); ``valid`` marks real words, which
    come first in each chain.
    """
    chains, steps, labels = emission.shape
    high = emission.max(axis=2, keepdims=True)
    local, move = np.exp(emission - high), np.exp(transition)
    forward, norm = np.empty_like(local), np.ones((chains, steps), local.dtype)
    backward = np.ones_like(local)
    for t in range(steps):
        x = local[:, t] / labels if t == 0 else (forward[:, t - 1] @ move) * local[:, t]
        norm[:, t] = x.sum(axis=1)
        forward[:, t] = x / norm[:, t, None]
    for t in range(steps - 2, -1, -1):
        x = (backward[:, t + 1] * local[:, t + 1]) @ move.T / norm[:, t + 1, None]
        backward[:, t] = np.where(valid[:, t + 1, None], x, 1)
    words = forward * backward
    words /= words.sum(axis=2, keepdims=True)
    return words, (forward, backward, local, move, norm)


@dataclass(frozen=True)
class LanguageField:
    """A fitted field: languages, feature weights, transition weights and lexicon."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transition: np.ndarray
    lexicon: frozenset[str] = field(repr=False)

    def scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Score per language of each word's core, and whether it has letters."""
        found = [word_features(w, self.lexicon) for w in words]
        sizes = np.array([len(f) for f in found], dtype=np.int64)
        out = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        if sizes.any():
            some = sizes > 0
            starts = (np.cumsum(sizes) - sizes)[some]
            out[some] = np.add.reduceat(self.weights[np.concatenate([f for f in found if f])], starts)
        return out, sizes > 0


def fit(sample: list[tuple[str, list[str]]], rounds: int = 80, seed: int = 7) -> LanguageField | None:
    """Fit a field to (language, words) pieces by gradient ascent on the chains' likelihood."""
    sample = [(lang, [core_of(w) for w in words]) for lang, words in sample]
    languages = tuple(sorted({lang for lang, words in sample if words}))
    if not languages:
        return None
    counts = Counter(w for _, words in sample for w in words)
    lexicon = frozenset(w for w, n in counts.items() if w and n >= 3)
    rng = np.random.default_rng(seed)
    # Chains of spliced pieces: cut every text into short runs, shuffle, and join them up.
    pieces = []
    for lang, words in sorted(sample):
        while words:
            size = int(rng.integers(4, CHAIN))
            pieces.append((languages.index(lang), words[:size]))
            words = words[size:]
    stream = [(lang, w) for i in rng.permutation(len(pieces)) for lang, words in [pieces[i]] for w in words]
    index = {w: i for i, w in enumerate(dict.fromkeys(w for _, w in stream))}
    chains = -(-len(stream) // CHAIN)
    fill = chains * CHAIN - len(stream)
    word = np.array([index[w] for _, w in stream] + [0] * fill).reshape(chains, CHAIN)
    label = np.array([lang for lang, _ in stream] + [0] * fill).reshape(chains, CHAIN)
    valid = (np.arange(chains * CHAIN) < len(stream)).reshape(chains, CHAIN)

    found = [word_features(w, lexicon) for w in index]
    owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
    flat = np.array([x for f in found for x in f], dtype=np.int64)
    count = len(languages)
    truth = np.eye(count)[label] * valid[..., None]
    both = valid[:, 1:] & valid[:, :-1]
    seen_moves = np.zeros((count, count))
    np.add.at(seen_moves, (label[:, :-1][both], label[:, 1:][both]), 1)

    weights, transition = np.zeros((FEATURES, count)), np.zeros((count, count))
    squares = np.full_like(weights, 1e-8), np.full_like(transition, 1e-8)
    for _ in range(rounds):
        by_word = np.stack([np.bincount(owner, weights[flat, k], len(found)) for k in range(count)], axis=1)
        emission = by_word[word] * valid[..., None]
        words, (forward, backward, local, move, norm) = posteriors(emission, transition, valid)
        error = (truth - words * valid[..., None]).reshape(-1, count)
        by_word = np.stack([np.bincount(word.ravel(), error[:, k], len(found)) for k in range(count)], axis=1)
        slope = np.stack([np.bincount(flat, by_word[owner, k], FEATURES) for k in range(count)], axis=1) - 0.1 * weights
        after = backward[:, 1:] * local[:, 1:] / norm[:, 1:, None] * both[..., None]
        expected = np.einsum("cti,ctj->ij", forward[:, :-1], after) * move
        turn = seen_moves - expected - 0.1 * transition
        for value, step, square in ((weights, slope, squares[0]), (transition, turn, squares[1])):
            square += step**2
            value += 0.3 * step / np.sqrt(square)
    return LanguageField(languages, weights.astype(np.float32), transition.astype(np.float32), lexicon)


def labelled_sample(docs: DataFrame, text_col: str, lang_col: str, id_col: str, per_language: int) -> list[tuple[str, list[str]]]:
    """Up to ``per_language`` texts of each language, chosen by id hash, with one run of words from anywhere in each.

    Hashes are first counted in narrow steps, which tells how far a language's sample reaches.
    Only rows up to there are sorted, however many a language has.
    """
    place = F.xxhash64("id")
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    )
    rows = rows.withColumn("step", F.shiftright(place, 48))
    steps = rows.groupBy("lang", "step").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("step")) - F.col("n")
    needed = steps.withColumn("before", before).where(F.col("before") < per_language)
    reach = stored(needed.groupBy("lang").agg(F.max("step").alias("last")), "sample-reach")
    words = F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), " ")
    start = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.size("words") - 2 * CHAIN, F.lit(1))) + 1
    near = rows.join(reach, "lang").where("step <= last").withColumn("words", words)
    near = near.select("id", "lang", F.slice("words", start.cast("int"), F.lit(2 * CHAIN)).alias("words"))
    order = Window.partitionBy("lang").orderBy(place, "id", "words")
    found = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("lang", "words").collect()
    return [(r["lang"], r["words"]) for r in found]


def _label(batches: Iterator[pa.RecordBatch], model: LanguageField | None) -> Iterator[pa.RecordBatch]:
    # The table row of every word and of every core, which many words share.
    known: dict[str, int] = {}
    cores: dict[str, int] = {}
    tables: list = []

    def labelled(texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text."""
        nonlocal known, cores, tables
        if model is None:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        if len(known) > REMEMBERED:
            known, cores, tables = {}, {}, []
        split = [(t or "").split() for t in texts]
        stripped = {w: core_of(w) for w in set().union(*split).difference(known)}
        new = list(set(stripped.values()).difference(cores))
        if new:
            cores |= {c: len(cores) + i for i, c in enumerate(new)}
            made = model.scores(new)
            tables = [np.concatenate([a, b]) for a, b in zip(tables, made)] if tables else list(made)
        known |= {w: cores[c] for w, c in stripped.items()}
        count = len(model.languages)
        sizes = np.array([len(words) for words in split], dtype=np.int64)
        if not sizes.sum():
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        word = np.fromiter((known[w] for words in split for w in words), dtype=np.int64, count=sizes.sum())
        chains = -(-sizes // CHAIN)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat((np.cumsum(chains) - chains) * CHAIN, sizes)
        emission = np.zeros((chains.sum() * CHAIN, count), dtype=np.float32)
        valid = np.zeros(len(emission), dtype=bool)
        emission[place], valid[place] = tables[0][word], True
        shape = (-1, CHAIN, count)
        found = posteriors(emission.reshape(shape), model.transition, valid.reshape(-1, CHAIN))[0].reshape(-1, count)[place]
        found *= tables[1][word][:, None]
        sums = np.stack([np.bincount(owner, found[:, k], len(sizes)) for k in range(count)], axis=1)
        totals = sums.sum(axis=1)
        best = sums.argmax(axis=1)
        score = np.divide(sums.max(axis=1), totals, out=np.zeros(len(sizes)), where=totals > 0)
        return [model.languages[b] if t > 0 else UNKNOWN for b, t in zip(best, totals)], np.clip(score, 0, 1).tolist()

    for batch in batches:
        start, size = 0, 0
        for end in range(1, batch.num_rows + 1):
            size += len(batch.column(1)[end - 1].as_py() or "")
            if size >= TEXT_SHARE or end == batch.num_rows:
                part = batch.slice(start, end - start)
                langs, scores = labelled(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["row", "lang_pred", "score"]
                )
                start, size = end, 0


def identify_language(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 400,
) -> DataFrame:
    """Every row of ``docs`` as the struct ``row`` with ``lang_pred`` and ``score``.

    The field is fitted on up to ``per_language`` rows of each language of ``labelled``,
    enough because it learns letter patterns and not texts; whole texts are then
    labelled. ``score`` is the share of the text's words, weighted by probability, that
    is in the predicted language. Texts that are null or have no letter are ``und`` with
    score 0, as is every text if nothing is labelled. Equal languages go to the first in
    the alphabet. Rows stay one for one, and ``row`` keeps all columns whatever their names.
    """
    model = fit(labelled_sample(labelled, text_col, lang_col, id_col, per_language))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).cast("string").alias("text"))
    made = StructType([rows.schema["row"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(partial(_label, model=model), made)
