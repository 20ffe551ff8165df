"""Personal data in formats that the rules do not know."""

from pyspark.sql import functions as F

from faultsift.llm import pii_boosting
from faultsift.llm.pii_boosting import find_personal_data


def test_formats_outside_the_rules_are_found(spark):
    # Made-up addresses, numbers and digests.
    plain = []
    for i in range(150):
        verb = ("mail", "see", "call", "try")[i % 4]
        plain += [
            f"{verb} {'a.b' if i % 2 else 'user'}{i if i % 3 else ''}@{'mail.' * (i % 2)}example.com today",
            f"{verb} +1 ({200 + i}) 555-{1000 + 7 * i} today",
            f"{verb} {'c0ffee' * 2}{10**9 + 7919 * i}{'badcafe' * 2} today",
            f"They {verb}{i if i % 3 else ''} at noon. Then they left on 2024-03-{i % 28 + 1:02d} again.",
        ]
    hidden = {
        "write to jane.roe (at) example (dot) org now": "jane.roe (at) example (dot) org",
        "write to joe7 at mail dot example dot net. Thanks": "joe7 at mail dot example dot net",
        "call (212) 555-0147 today": "(212) 555-0147",
    }
    texts = plain + [t for t in hidden for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    likely = F.filter("found", lambda s: s["kind"] == "likely")
    found = find_personal_data(docs).select("doc_id", likely.alias("s")).collect()
    assert len(found) == len(texts)
    added = {(texts[r.doc_id], tuple(texts[r.doc_id][s.start : s.end] for s in r.s)) for r in found if r.s}
    assert added == {(text, (value,)) for text, value in hidden.items()}


def test_calibration_counts_every_certain_proposal_that_is_not_fitted(spark, monkeypatch):
    # Made-up addresses and dates.
    texts = [f"ask user{i}@example.com" if i % 2 else f"on 2024-03-{i % 28 + 1:02d} again" for i in range(600)]
    seen = []
    monkeypatch.setattr(pii_boosting, "_least_score", lambda counts, precision: seen.extend(counts))
    find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), sample_size=100)
    assert (sum(c[1] for c in seen) <= 300, sum(c[2] for c in seen)) == (True, 500)
