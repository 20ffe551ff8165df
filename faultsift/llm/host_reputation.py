"""URL filtering by rules and by host reputation with empirical-Bayes shrinkage.

Outcomes of labelled pages (1: bad) are counted per host. Few pages say little about a
host, so its rate is shrunk towards that of its registered domain, and the domain's
towards that of its suffix: each level's rate is the mean of a beta prior for the level
below, whose strength follows from how far the groups of that level differ beyond chance.
A host is blocked if even the lower bound of its posterior bad rate exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsift.llm.storage import stored

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Common public suffixes of several labels, by country. Sites are registered one label
#: below them. The list is not complete: publicsuffix.org has all, which can be passed instead.
SUFFIXES = tuple(
    f"{name}.{country}"
    for country, names in {
        "ar": "com edu gob net org",
        "au": "com edu gov id net org",
        "br": "com edu gov net org",
        "cn": "ac com edu gov net org",
        "co": "com edu gov net org",
        "hk": "com edu gov net org",
        "id": "ac co go or web",
        "il": "ac co gov net org",
        "in": "ac co edu gov net org",
        "jp": "ac co ed go gr lg ne or",
        "kr": "ac co go ne or re",
        "mx": "com edu gob net org",
        "my": "com edu gov net org",
        "nz": "ac co geek govt net org school",
        "pl": "com edu gov net org",
        "sg": "com edu gov net org",
        "th": "ac co go in or",
        "tr": "com edu gov net org",
        "tw": "com edu gov net org",
        "ua": "com edu gov net org",
        "uk": "ac co gov ltd me net nhs org plc police sch",
        "za": "ac co gov net org web",
    }.items()
    for name in names.split()
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), _CAPITALS, _CAPITALS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null where none fits.

    A rule (verdict, host/path) fits its host and all subdomains if the path starts with
    the rule's. Rules become one expression, which suits lists of up to some hundreds.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(said)).otherwise(verdict)
    return rule, verdict


def suffix_and_domain(host: Column, suffixes: Sequence[str] = SUFFIXES) -> tuple[Column, Column]:
    """The longest of ``suffixes`` that ends the host, else its last label; and that with one label more."""
    suffix, domain = F.substring_index(host, ".", -1), F.substring_index(host, ".", -2)
    for labels in sorted({s.count(".") + 1 for s in suffixes} - {1}):
        end = F.substring_index(host, ".", -labels)
        fits = end.isin([s for s in suffixes if s.count(".") + 1 == labels])
        suffix, domain = F.when(fits, end).otherwise(suffix), F.when(fits, F.substring_index(host, ".", -labels - 1)).otherwise(domain)
    return suffix, domain


def _strength(groups: DataFrame, weakest: float = 2.0, strongest: float = 1000.0) -> float:
    """Pages that a parent's rate is worth as a prior, by the method of moments.

    ``groups`` has pages ``n``, bad pages ``bad`` and the parent's rate ``prior``. Groups
    that differ no more than chance allows get the strongest prior.
    """
    noise = F.col("prior") * (1 - F.col("prior"))
    row = groups.where("n > 0").agg(
        F.sum(F.col("n") * (F.col("bad") / F.col("n") - F.col("prior")) ** 2).alias("spread"),
        F.sum(noise).alias("chance"),
        F.sum(noise * (F.col("n") - 1)).alias("room"),
    ).first()
    if not row["room"] or row["spread"] <= row["chance"]:
        return strongest
    share = min(1.0, (row["spread"] - row["chance"]) / row["room"])
    return min(strongest, max(weakest, 1 / share - 1))


def _shrunk(groups: DataFrame) -> DataFrame:
    """``groups`` with the posterior ``rate`` and ``pages``, the weight of prior and data."""
    strength = _strength(groups)
    pages = F.col("n") + strength
    return groups.withColumn("rate", (F.col("bad") + strength * F.col("prior")) / pages).withColumn("pages", pages)


def host_rates(outcomes: DataFrame, sureness: float = 1.645, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Posterior bad rate per host from rows (host, bad): host, n, bad, rate and its lower ``bound``.

    The bound lies ``sureness`` posterior standard deviations below the rate. Rows with a
    null ``bad`` only add their host, which inherits the rate of its domain or suffix.
    Hosts of a suffix without any outcome are left out, as nothing is known of them.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    suffix, domain = suffix_and_domain(F.col("host"), suffixes)
    hosts = stored(hosts.withColumns({"domain": domain, "suffix": suffix}), "host-outcomes")
    pages, bad = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    prior = (bad + 0.5) / (pages + 1)

    def level(name: str) -> DataFrame:
        keys = ["suffix"] if name == "suffix" else ["suffix", "domain"]
        return hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    def above(groups: DataFrame, parents: DataFrame, *keys: str) -> DataFrame:
        return _shrunk(groups.join(parents.select(*keys, F.col("rate").alias("prior")), list(keys)))

    tops = _shrunk(level("suffix").where("n > 0").withColumn("prior", F.lit(prior)))
    domains = above(level("domain"), tops, "suffix")
    rated = above(hosts, domains, "suffix", "domain")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("pages") + 1))
    return rated.select("host", "n", "bad", "rate", F.greatest(F.lit(0.0), F.col("rate") - sureness * deviation).alias("bound"))


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    limit: float = 0.35,
    id_col: str = "page_id",
    url_col: str = "url",
    suffixes: Sequence[str] = SUFFIXES,
) -> DataFrame:
    """Host, path, rule and verdict of every page: ``allow`` or ``block``.

    ``outcomes`` has rows (url, bad) of labelled pages. The longest fitting rule decides;
    without one, a page is blocked if the lower bound of its host's bad rate exceeds
    ``limit``. Hosts without outcomes are judged by those of their domain or suffix; where
    these have none either, pages are allowed and ``bad_rate_bound`` is null. A url that is
    null or has no ``://`` has an empty host and path; empty hosts share one reputation.
    ``suffixes`` lists the public suffixes of several labels, such as ``co.uk``.
    Rows stay one for one. Other columns are ignored.
    """
    url = F.col(url_col).cast("string")
    labelled = outcomes.select(host_of(F.col("url")).alias("host"), F.col("bad").cast("long").alias("bad"))
    asked = pages.select(host_of(url).alias("host")).distinct().withColumn("bad", F.lit(None).cast("long"))
    rates = stored(host_rates(labelled.unionByName(asked), suffixes=suffixes), "host-rates")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    rule, said = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bound") > limit, F.lit("block")).otherwise(F.lit("allow"))
    return rows.join(rates.select("host", "bound"), "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(said, learned).alias("verdict"), F.col("bound").alias("bad_rate_bound")
    )
