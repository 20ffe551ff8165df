"""Hosts that are judged by what is above them."""

from pyspark.sql import functions as F

from faultsift.llm.host_reputation import filter_urls, suffix_and_domain


def verdicts(spark, hosts, labelled, **options):
    pages = spark.createDataFrame([(i, f"http://{h}/x") for i, h in enumerate(hosts)], "page_id long, url string")
    outcomes = spark.createDataFrame([(f"http://{h}/", bad) for h, bad, n in labelled for _ in range(n)], "url string, bad int")
    return {r.host: (r.verdict, r.bad_rate_bound is None) for r in filter_urls(pages, outcomes, **options).collect()}


def test_hosts_without_outcomes_inherit_from_their_domain(spark):
    labelled = [(f"{x}.spam.com", 1, 20) for x in "abc"] + [(f"{x}.fine.com", 0, 20) for x in "abcdef"]
    found = verdicts(spark, ["new.spam.com", "new.fine.com", "new.other.net"], labelled)
    assert found == {"new.spam.com": ("block", False), "new.fine.com": ("allow", False), "new.other.net": ("allow", True)}


def test_sites_under_a_suffix_of_two_labels_are_apart(spark):
    labelled = [(f"{x}.spam.co.uk", 1, 20) for x in "abc"] + [(f"{x}.fine.co.uk", 0, 20) for x in "abc"]
    hosts = ["new.spam.co.uk", "new.fine.co.uk"]
    found = verdicts(spark, hosts, labelled)
    assert found == {"new.spam.co.uk": ("block", False), "new.fine.co.uk": ("allow", False)}


def test_the_longest_suffix_counts(spark):
    hosts = ["www.a.co.uk", "a.co.uk", "co.uk", "x.y.city.k.jp", "www.example.com", "org", ""]
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    found = [tuple(r) for r in rows.select(*suffix_and_domain(F.col("host"), ["co.uk", "k.jp", "city.k.jp"])).collect()]
    assert found == [("co.uk", "a.co.uk")] * 2 + [("co.uk", "co.uk"), ("city.k.jp", "y.city.k.jp"), ("com", "example.com"), ("org", "org"), ("", "")]
