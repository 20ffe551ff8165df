"""The corpus operators against brute force on small tables, made up for the tests, with odd rows."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultsift.llm.components import connected
from faultsift.llm.crf_language import identify_language, labelled_sample
from faultsift.llm.host_reputation import filter_urls
from faultsift.llm.line_frequency import judge_quality
from faultsift.llm.mixture import mix
from faultsift.llm.pii_boosting import find_personal_data
from faultsift.llm.secret_links import find_secrets, redact_secrets
from faultsift.llm.simhash import fingerprint, near_duplicate_groups
from faultsift.llm.spans import listed
from faultsift.llm.substring_dedup import remove_repeated_passages
from faultsift.llm.topk_search import in_ranges, top_k, visits
from faultsift.llm.trie_bpe import encode_and_decode

# Columns that operators use inside are present in the input as well, with other contents.
SCHEMA = "doc_id long, text string, lang string, source string, place string, seed string, row string, n string"
PASSAGE = " ".join(f"w{i}" for i in range(30))
TEXTS = [
    f"start {PASSAGE} end",
    f"other words {PASSAGE}\nand more",
    f"start {PASSAGE} end",
    "w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15 alone",
    "",
    None,
    " \t\n ",
    "x" * 50_000,
    "a b " * 4_000,
    "Ünïcode 😀 tëxt <|endoftext|> don't  stop\r\n\n  now 12345 ½",
]


def table(spark, texts=TEXTS, start=0):
    rows = [(start + i, t, "en" if i % 2 else None, "s" if i % 3 else None, "p", "q", "r", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd(spark):
    """The texts, one row repeated and one with a null id."""
    docs = table(spark)
    return docs.union(docs.where("doc_id = 1")).union(spark.createDataFrame([(None, TEXTS[0], *[None] * 6)], SCHEMA))


@pytest.fixture(scope="module")
def docs(spark):
    return odd(spark)


def test_passages_are_removed_from_later_documents(docs):
    found = remove_repeated_passages(docs).collect()
    assert len(found) == len(TEXTS) + 2
    first = {}
    words = {i: (t or "").encode().split() for i, t in enumerate(TEXTS)}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for row in found:
        own = words[row.doc_id if row.doc_id is not None else 0]
        gone = [False] * len(own)
        for k in range(len(own) - 12):
            if row.doc_id is not None and first[tuple(own[k : k + 13])] < row.doc_id:
                gone[k : k + 13] = [True] * 13
        assert (row.n_words, row.n_removed) == (len(own), sum(gone))
        assert row.kept_text == b" ".join(w for w, g in zip(own, gone) if not g).decode()


def test_fingerprints_link_exactly_within_the_radius(docs):
    found = near_duplicate_groups(docs).collect()
    prints = {i: fingerprint(t) for i, t in enumerate(TEXTS)}
    groups = {i: i for i in prints}
    for _ in prints:
        groups = {i: min(groups[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    for row in found:
        i = 0 if row.doc_id is None else row.doc_id
        assert (row.fingerprint, row.component_id) == (f"{prints[i]:016x}", groups[i])


def test_chains_of_links_form_one_group(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_tokens_equal_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in encode_and_decode(docs).select("row.text", "ids", "decoded").collect():
        expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == tokenizer.decode(expected, skip_special_tokens=False)


def best_by_hand(rows, query, k=10):
    """Scores and ids of the k best rows other than the query's own."""
    return sorted((-int(rows[query][1] @ v), i) for n, (i, v) in enumerate(rows) if n != query)[:k]


def test_search_returns_the_exact_best(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=6).round(1).tolist(), "x", 1) for i in range(300)]
    rows += [(i, v, None, None) for i, v in ((50, rows[50][1]), (7, [9.0] * 6), (7, [8.0] * 6), (320, [2.0, 1.0]))]
    odd = [(301, None), (302, [1.0, None, 0.0]), (303, [float("nan")] * 6), (304, [float("inf")] * 6), (None, [1.0] * 6)]
    # Columns that the search uses inside are present as well, with other contents.
    vectors = spark.createDataFrame([*rows, *((*r, None, None) for r in odd)], "vec_id long, embedding array<double>, part string, row long")
    whole = [(i, np.floor(1024 * np.array(v + [0.0] * (6 - len(v)))).astype(int)) for i, v, *_ in rows]
    expected = Counter()
    for n, (i, _) in enumerate(whole):
        if i % 50 == 0:
            expected.update((i, rank, j, -score) for rank, (score, j) in enumerate(best_by_hand(whole, n), 1))
    for size in (16_384, 40):
        found = top_k(vectors, F.col("vec_id") % 50 == 0, range_rows=size).collect()
        assert Counter(map(tuple, found)) == expected


def test_search_skips_ranges_that_cannot_hold_a_match(spark):
    rng = np.random.default_rng(8)
    centres = np.eye(8) * 10
    rows = [(i, (centres[i % 8] + rng.normal(size=8) / 10).tolist()) for i in range(4_000)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 100 == 0
    ranges = in_ranges(vectors, asks, 1024, "vec_id", "embedding", 500)
    count = ranges.select("part").distinct().count()
    assert count > 4 and visits(ranges, 10).count() < 40 * count / 2
    whole = [(i, np.floor(1024 * np.array(v)).astype(int)) for i, v in rows]
    expected = {(q, j, -score) for q in range(0, 4_000, 100) for score, j in best_by_hand(whole, q)}
    assert {(r.query_id, r.vec_id, r.score) for r in top_k(vectors, asks, range_rows=500).collect()} == expected


def test_language_of_held_out_texts(spark):
    # Invented words with the letter habits of two languages.
    rng = np.random.default_rng(3)
    word = {"xx": lambda: "".join(rng.choice(["tha", "ing", "wer"], 2)), "yy": lambda: "".join(rng.choice(["ção", "oes", "lho"], 2))}
    rows = [(i, " ".join(word[lang]() for _ in range(30)), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    labelled = spark.createDataFrame(rows[:60], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([*rows[60:], (90, None, "xx"), (91, "12 34 !", "xx")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_language(asked, labelled).select("row.doc_id", "lang_pred", "score").collect()}
    assert all(found[i].lang_pred == lang and 0.9 < found[i].score <= 1 for i, _, lang in rows[60:])
    assert [(found[i].lang_pred, found[i].score) for i in (90, 91)] == [("und", 0.0)] * 2
    assert {r.lang_pred for r in identify_language(asked, labelled.limit(0)).collect()} == {"und"}


def test_weak_credential_parts_need_company(spark):
    # Made-up credentials.
    opaque = "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bD1fG3hJ5"
    texts = ["login=worker9 password: 'hunter22x'", "login=worker9 and nothing else", f"see {opaque} here", f"login=worker9 {opaque}", "token=abc", None]
    docs = table(spark, texts)
    found = {r.doc_id: (r.b, r.f) for r in find_secrets(docs).select("doc_id", listed(F.col("base")).alias("b"), listed(F.col("found")).alias("f")).collect()}
    assert found[0] == ("assign:14:34", "account:0:13,assign:14:34")
    assert found[1] == found[2] == found[4] == found[5] == ("", "")
    assert found[3] == ("", "account:0:13,opaque:14:50")
    hidden = redact_secrets(docs)
    assert hidden.columns == docs.columns
    assert {r.doc_id: r.text for r in hidden.collect()} == dict(enumerate(["[account] [assign]'", *texts[1:3], "[account] [opaque]", *texts[4:]]))


def test_rules_find_well_formed_personal_data(spark):
    # Made-up personal data.
    texts = ["é a.b@c.de_x@y.zz 10.0.0.256 10.0.0.25", "4111 1111 1111 1111 or 4111 1111 1111 1112", "+1 (555) 010-9999.", "9" * 30_000, None]
    found = find_personal_data(table(spark, texts)).select("doc_id", listed(F.col("base")).alias("b")).collect()
    assert {r.doc_id: r.b for r in found} == {0: "email:2:10,email:10:17,ip:29:38", 1: "card:0:19", 2: "phone:0:17", 3: "", 4: ""}


def test_quality_counts_and_shared_lines(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    own = [" ".join(letters[i % 26] * (i // 26 + 1) + x for x in letters[:12]) for i in range(90)]
    texts = [*TEXTS, *(f"{line}\nhome about us" for line in own)]
    for row in judge_quality(table(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if counts[w] > 1:
                covered |= set(range(i, i + 5))
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert row.kept == (not row.base_failed)
        assert row.n_common_lines == (row.doc_id >= len(TEXTS))


def test_url_rules_and_host_reputation(spark):
    urls = ["http://a.bad.com/en/1", "HTTP://X.Example.ORG/es/2?q", "ftp://example.org/en/15", "no scheme", None, "http://good.com/en/3", "http://org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = [("http://a.bad.com/", 1)] * 60 + [("http://good.com/", 0)] * 60
    outcomes = spark.createDataFrame(labelled, "url string, bad int")
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, outcomes, rules).collect()}
    assert found == {
        0: ("a.bad.com", "/en/1", None, "block"),
        1: ("x.example.org", "/es/2", "example.org/es/", "block"),
        2: ("example.org", "/en/15", "example.org/en/1", "block"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("good.com", "/en/3", None, "allow"),
        6: ("org", "", None, "allow"),
    }


def test_mixture_meets_shares_and_passes_shortages_to_siblings(spark):
    rows = [(i, "w " * 10, "en" if i < 100 else "de", "s", *["x"] * 4) for i in range(110)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix(docs, F.lit("web"), {"lang": {"en": 0.5, "de": 0.5}}, budget=0.5, max_epochs=2).collect()
    tokens = Counter()
    for r in found:
        tokens[r.lang] += r.n_tokens
    assert tokens == {"de": 200, "en": 350}  # German gives all it has twice; English takes the rest
    assert len({(r.doc_id, r.epoch) for r in found}) == len(found)


def test_empty_tables(spark):
    none = table(spark).limit(0)
    assert remove_repeated_passages(none).count() == near_duplicate_groups(none).count() == encode_and_decode(none).count() == 0
    assert find_secrets(none).count() == find_personal_data(none).count() == judge_quality(none).count() == 0
    assert mix(none, F.lit("web"), {}).count() == 0
    assert top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_language_sample_takes_the_first_by_hash(spark):
    rows = [(i, f"word{i} more", "xx" if i % 10 else "yy") for i in range(200)] + [(300, "12", "xx"), (301, None, "xx"), (302, "text", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    hashed = docs.where("doc_id < 200").select("lang", F.split("text", " ").alias("words"), F.xxhash64("doc_id").alias("h")).collect()
    expected = [(r.lang, r.words) for lang in ("xx", "yy") for r in sorted((r for r in hashed if r.lang == lang), key=lambda r: r.h)[:25]]
    assert sorted(labelled_sample(docs, "text", "lang", "doc_id", 25)) == sorted(expected)
