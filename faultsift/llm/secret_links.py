"""Secret scanning that links the parts of a credential.

Assigned secrets, access key ids and long hexadecimal strings are reported wherever they
stand. Other parts of a credential are too common to report alone: names of accounts,
opaque strings, and addresses of services. These weak candidates are joined, by the
interval they cover, with the other parts that lie within the same scope, and are
reported only if complementary parts complete a credential:

- an opaque string beside an account name, an access key id or a service address,
- an account name beside a secret,
- a service address beside both an account name or access key id and a secret.

The join first reduces the parts of a scope-sized stretch to the outermost position of
each sort, so a text full of parts yields a few rows per stretch and never all pairs. A
part belongs to every stretch that it covers, so long ones reach as far as short ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultsift.llm.spans import in_order, masked, of_kind, texts_of
from faultsift.llm.storage import stored

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_ID = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Weak candidates: an account name, an opaque string of mixed characters, a service address.
ACCOUNT = r"""(?i:\b(?:user(?:name)?|login|account|client_?id|access_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}"""
OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,64}[0-9])(?=[a-z0-9+/_-]{0,64}[A-Z])(?=[A-Z0-9+/_-]{0,64}[a-z])[A-Za-z0-9+/_-]{32,}+"
ADDRESS = r"""(?:postgres(?:ql)?|mysql|mongodb|redis|amqp|https?|s3|ftp)://[^\x20\x09-\x0D"'<>]++"""
#: Characters between parts that still belong together.
SCOPE = 240

#: What each kind of span is a part of.
_PART = {"assign": "secret", "hex": "secret", "access": "account", "account": "account", "opaque": "secret", "endpoint": "endpoint"}


def _linked(rows: DataFrame, scope: int) -> DataFrame:
    """Weak candidates that complementary parts complete, by row of ``rows``."""
    part = F.element_at(F.create_map(*[F.lit(x) for pair in _PART.items() for x in pair]), F.col("s.kind"))
    keys = ["doc_key", "text_key"]
    spans = (
        rows.where("size(weak) > 0")
        .select(*keys, F.explode(F.array_distinct(F.concat("base", "weak"))).alias("s"))
        .select(*keys, "s", part.alias("part"))
        .distinct()
    )
    cells = lambda more: F.explode(F.sequence(F.floor(F.col("s.start") / scope) - more, F.floor(F.col("s.end") / scope) + more)).alias("cell")
    strong = F.col("s.kind").isin("assign", "hex", "access")
    outer = spans.select(*keys, "s", "part", cells(0)).groupBy(*keys, "cell", "part").agg(F.min("s.start").alias("first"), F.max("s.end").alias("reach"))
    weak = spans.where(~strong).select(*keys, "s", "part", cells(1))
    near = (F.col("o.first") - F.col("w.s.end") <= scope) & (F.col("w.s.start") - F.col("o.reach") <= scope)
    other = F.col("o.part") != F.col("w.part")
    met = (
        weak.alias("w")
        .join(outer.alias("o"), [*keys, "cell"])
        .where(near & other)
        .groupBy(*keys, F.col("w.s").alias("s"))
        .agg(F.collect_set("o.part").alias("parts"))
    )
    has = lambda p: F.array_contains("parts", p)
    complete = (
        F.when(F.col("s.kind") == "opaque", has("account") | has("endpoint"))
        .when(F.col("s.kind") == "account", has("secret"))
        .otherwise(has("account") & has("secret"))
    )
    return met.where(complete).groupBy(*keys).agg(F.collect_set("s").alias("linked"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Secrets of every row: (doc_id, text_key, base, found), arrays of spans by start.

    ``base`` holds assigned secrets of six or more characters, access key ids and long
    hexadecimal strings; ``found`` adds the linked weak candidates. A null text counts as
    empty and has no spans. Rows stay one for one; those that repeat both id and text
    get equal spans. ``text_key`` is a hash of the text. Other columns are ignored.
    """
    text = F.col("text")
    value = lambda m: F.length(F.regexp_extract(m, ASSIGNED, 1)) >= 6
    base = in_order(of_kind(text, ASSIGNED, "assign", 0, value), of_kind(text, ACCESS_ID, "access", 1), of_kind(text, HEX, "hex", 2))
    weak = in_order(of_kind(text, ACCOUNT, "account", 3), of_kind(text, OPAQUE, "opaque", 4), of_kind(text, ADDRESS, "endpoint", 5))
    doc_key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    rows = texts_of(docs, id_col, text_col).select("doc_id", doc_key.alias("doc_key"), "text_key", base.alias("base"), weak.alias("weak"))
    rows = stored(rows, "credential-parts")
    return rows.join(_linked(rows, scope), ["doc_key", "text_key"], "left").select(
        "doc_id", "text_key", "base", F.when(F.col("linked").isNull(), F.col("base")).otherwise(in_order("base", "linked")).alias("found")
    )


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """``docs`` with every secret in the text replaced by its kind in brackets; all rows and columns stay."""
    found = find_secrets(docs, id_col, text_col, scope).where("size(found) > 0").select("doc_id", "text_key", "found").dropDuplicates(["doc_id", "text_key"])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    inner = F.col("row").getField(text_col)
    same = F.col("row").getField(id_col).cast("long").eqNullSafe(F.col("doc_id")) & (F.xxhash64(F.coalesce(inner.cast("string"), F.lit(""))) == F.col("text_key"))
    hidden = masked(inner, F.col("found"), lambda s: F.concat(F.lit("["), s["kind"], F.lit("]")))
    text = F.when(F.col("found").isNull(), inner).otherwise(hidden)
    columns = [text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns]
    return rows.join(found, same, "left").select(*columns)
