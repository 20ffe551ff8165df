"""Shared lines against a plain loop over all documents."""

import hashlib
import re
from collections import defaultdict

from faultsift.llm.corpus_jobs import shared_line_removal
from faultsift.llm.line_dedup import drop_shared_lines

SCHEMA = "doc_id long, text string, n_dropped string, row string"


def plain(docs, least_chars=40, least_docs=5):
    """(id, text) -> (lines, dropped, kept text), by the definition."""
    def key(line):
        bare = re.sub(r"^[\x20\t-\r]+|[\x20\t-\r]+$", "", line)
        return re.sub("[A-Z]", lambda m: m[0].lower(), bare)

    held = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least_chars:
                held[key(line)].add(i)
    found = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held[key(x)]) < least_docs or i == max((d for d in held[key(x)] if d is not None), default=-1)]
        found.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(found, key=repr)


def found(spark, docs, **limits):
    rows = spark.createDataFrame([(i, t, "other", None) for i, t in docs], SCHEMA)
    result = drop_shared_lines(rows, **limits)
    assert result.columns == ["row", "n_lines", "n_dropped", "kept_text"]
    return sorted(((r.row.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in result.collect()), key=repr)


def test_shared_lines_leave_all_but_the_last_document(spark):
    notice = "All rights of this made-up notice are reserved by its author."
    accents = "É" * 39 + "A"
    docs = [(i, f"own {i}\n {notice.upper()}\t\n\n{notice}\r\nend") for i in range(6)]
    docs += [(10 + i, accents) for i in range(5)] + [(20 + i, accents.lower()) for i in range(4)]
    docs += [(30, None), (31, ""), (32, "\n\n"), (33, notice[:39]), (None, notice), (None, notice), (3, notice), (3, notice)]
    docs += [(40, "\n".join(f"{notice} {k}" for k in range(5000)))] + [(41 + i, f"{notice} 7\n{notice} 4999") for i in range(4)]
    assert found(spark, docs) == plain(docs)


def test_limits_and_ties(spark):
    docs = [(1, "abc\nabc\nd"), (2, "ABC "), (3, "ab"), (3, "abc"), (4, "ab")]
    for chars in (0, 1, 3, 4):
        for least in (1, 2, 3, 4):
            assert found(spark, docs, least_chars=chars, least_docs=least) == plain(docs, chars, least)


def test_empty_table(spark):
    assert found(spark, []) == []


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    expected = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in plain(docs)]
    got = shared_line_removal(spark, folder)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert sum(row[2] for row in expected) > 0
