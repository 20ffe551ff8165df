"""Steps of corpus preparation."""

import numpy as np

from corpus_pipeline import known_language, one_of_each_group, token_ids, training_mix


def test_documents_without_lang_join_the_mixture_by_their_recognised_one(spark):
    # Invented words with the letter habits of two languages.
    rng = np.random.default_rng(3)
    parts = {"en": ["tha", "ing", "wer"], "es": ["ción", "oes", "lho"]}
    rows = []
    for i in range(160):
        lang = ("en", "es")[i % 2]
        text = " ".join("".join(rng.choice(parts[lang], 2)) for _ in range(30))
        rows.append((i, text, None if i >= 120 else lang, "s", len(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: ("en", "es")[i % 2] for i in range(160)}
    chosen = {r.doc_id for r in training_mix(spark, kept, "").collect()}
    assert len(chosen & set(range(120, 160))) > 20


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(400))
    own = " ".join(f"other{i * i}" for i in range(50))
    texts = [(1, long), (1, long), (2, long), (2, own), (3, f"{long} end"), (None, long), (None, "a third text of its own"), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    kept = one_of_each_group(spark, docs.coalesce(1), "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted([(1, long), (2, own), (None, "a third text of its own"), (4, None)], key=repr)


def test_token_ids_of_every_document(spark):
    docs = spark.createDataFrame([(1, "one two", "en", "s", 7), (2, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: (r.lang, r.n_tokens, len(r.ids)) for r in token_ids(spark, docs, "").collect()}
    assert found == {1: ("en", 2, 2), 2: (None, 0, 0)}
