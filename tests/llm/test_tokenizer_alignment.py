"""Token links against alignments of whole texts, encoded by the tokenizers' own libraries."""

import hashlib
import os
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from faultsift.llm import tokenizer_alignment as module
from faultsift.llm.corpus_jobs import tokenizer_links
from faultsift.llm.tokenizer_alignment import align_tokenizers

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


def letters():
    """The letter that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def plain(docs):
    """Rows of the alignment, and {(a, b): (documents, links)}, by the definition."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_of = letters()
    aligned = []
    for i, text in docs:
        whole = f" {text}".encode()
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(t)) for t in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode() for t in b for p in [second.id_to_piece(t)]]
        if not (b"".join(bytes_a) == b"".join(bytes_b) == whole):
            a, b = [], []
        ends, groups = [{}, {}], defaultdict(lambda: ([], []))
        for side, tokens in enumerate((bytes_a[: len(a)], bytes_b[: len(b)])):
            at = 0
            for k, token in enumerate(tokens):
                at += len(token)
                ends[side][k] = at
        cuts = sorted(set(ends[0].values()) & set(ends[1].values()))
        for side, tokens in enumerate((a, b)):
            for k, token in enumerate(tokens):
                groups[cuts[bisect_left(cuts, ends[side][k])]][side].append(token)
        aligned.append((i, a, b, [groups[c] for c in cuts], Counter((x, y) for c in cuts for x in groups[c][0] for y in groups[c][1])))
    held, total = Counter(), Counter()
    for *_, links in aligned:
        held.update(links.keys())
        total.update(links)
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    rows = []
    for i, a, b, groups, links in aligned:
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        n_best = sum(n for (x, y), n in links.items() if held[x, y] == best[x])
        rows.append((i, len(a), len(b), len(groups), sum(links.values()), n_best, sum(n * held[p] for p, n in links.items()), text))
    return sorted(rows, key=repr), {p: (held[p], total[p]) for p in held}


def found(spark, docs):
    rows, pairs = align_tokenizers(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, pair string, n int"))
    assert rows.columns == COLUMNS
    return sorted(map(tuple, rows.collect()), key=repr), {(r.a, r.b): (r.n_docs, r.n_links) for r in pairs.collect()}


def test_odd_texts(spark):
    texts = ["Unbelievable headline", "Unbelievable headline", None, "", " ", "  ", "\n", "a ", " a", "a  b\n\n\n c\t\td", "x;\r\n y\r\r\n", "<|endoftext|> <s>", "naïve ÉCOLE ﬁne", "日本語　の 文章", "🙂🙂 ok", "a b   c\x1c d\x0b\x0c e",
             "▁ a▁b", "0123456789 " * 50, "ab" * 3000, "é ́", "don't  we'LL", "﻿x", "a\x00b", "\t\ta\n \tb"]
    docs = list(enumerate(texts)) + [(1, "again and again " * 70), (None, "no id")] + [(100 + i, f"common words {i}") for i in range(200)]
    assert found(spark, docs) == plain(docs)


def test_empty_table(spark):
    assert found(spark, []) == ([], {})


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").where("length(text) < 9000").collect()]
    assert found(spark, docs) == plain(docs)
    got = tokenizer_links(spark, folder)
    assert got.columns == [*COLUMNS[:-1], "groups_sha256"]
    texts = dict((r[0], (r[1:5], r[7])) for r in plain(docs)[0])
    for row in got.where("n_a > 0").collect():
        if row.doc_id in texts:
            assert (tuple(row[1:5]), row.groups_sha256) == (texts[row.doc_id][0], hashlib.sha256(texts[row.doc_id][1].encode()).hexdigest())


def test_pairs_of_a_large_group_are_multiplied(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    stretches = dict.fromkeys([" Unbelievable", "\n日本語の文章🙂🙂", " " + "zqx" * 40, " ", " a"]).keys()

    def links():
        aligner = module.Aligner(f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
        aligner.learn(stretches)
        found = {}
        for stretch, (*counts, groups, pairs, times) in aligner.known.items():
            total = Counter()
            for pair, n in zip(np.frombuffer(pairs, np.int64).tolist(), np.frombuffer(times, np.int64).tolist()):
                total[pair] += n
            found[stretch] = counts, groups, total
        return found

    listed = links()
    monkeypatch.setattr(module, "LARGE_GROUP", 0)
    assert links() == listed
    assert max(max(total.values()) for *_, total in listed.values()) > 1
