"""Personal data by rules and by boosted trees over proposed spans.

Rules find well-formed e-mail addresses, IPv4 addresses, card numbers and phone numbers.
For what they miss, generators with high recall propose spans, which may overlap: all
kinds of digit groups, dotted numbers, and addresses written with "at" and "dot". Each
proposal is described by its format and its context, and gradient-boosted trees judge
how much it looks like data that the rules confirmed. The trees never see the rules'
own checks (checksum, number range, plus sign), so they generalise from shape and
surroundings.

Only proposals whose nature is certain teach the trees: those that touch a confirmed span,
and those that provably are no personal data, such as digits inside hexadecimal strings.
All others are open, and the trees decide on them. The score from which they are accepted
is calibrated on certain proposals held out of the fit: the least one that keeps the
wanted precision there.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsift.llm.spans import in_order, matches, of_kind, texts_of
from faultsift.llm.storage import stored

_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Proposals: spelled-out addresses, and groups of digits with any separators. A name and
#: a word that ends a sentence are proposed as well, as examples of what is no address.
_DOT = r"(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?|\x20dot\x20)"
SPELLED = rf"(?i)(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++(?:\x20?(?:@|\(at\)|\[at\])\x20?|\x20at\x20)[A-Za-z0-9-]++(?:(?:{_DOT}[A-Za-z0-9-]++)++|\.\x20(?-i:(?=[A-Z])))"
DIGITS = r"(?<![0-9])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+"
#: Characters of context on each side that features look at.
CONTEXT = 24
#: Words that announce personal data.
CUES = r"(?i)\b(?:phone|tel|call|mobile|fax|mail|contact|card|account|iban|ssn|ip|address|reach)\b"
_YEAR, _MONTH, _DAY = "(?:19|20)[0-9]{2}", "(?:0[1-9]|1[0-2])", "(?:0[1-9]|[12][0-9]|3[01])"
#: Whole dates, with the hour if one follows, and decimal fractions.
DATE = rf"^(?:{_YEAR}([./-]){_MONTH}\1{_DAY}(?:\x20[0-9]{{2}})?|(?:{_DAY}([./-]){_MONTH}|{_MONTH}([./-]){_DAY})[./-]{_YEAR})$"
FRACTION = r"^0\.[0-9]+$"
#: Numbers written like cards, too long for a phone number.
CARD_LIKE = r"^(?:[0-9]{16,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})$"


def base_spans(text: Column) -> Column:
    """Spans that the rules confirm, by start."""
    digits = lambda m: F.regexp_replace(m, "[^0-9]", "")
    octets = lambda m: F.forall(F.split(m, r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(256)) <= 255)
    card = lambda m: F.length(digits(m)).between(12, 19) & F.call_function("luhn_check", digits(m))
    phone = lambda m: F.length(digits(m)).between(9, 15)
    return in_order(
        of_kind(text, EMAIL, "email", 0), of_kind(text, IP, "ip", 1, octets), of_kind(text, CARD, "card", 2, card), of_kind(text, PHONE, "phone", 3, phone)
    )


def _proposals(text: Column) -> Column:
    """Proposed spans with their text and context, which may overlap."""
    found = F.concat(matches(text, SPELLED), matches(text, DIGITS))
    before = lambda m: F.greatest(m["start"] - CONTEXT, F.lit(0))
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            m["value"].alias("value"),
            F.substring(text, before(m) + 1, m["start"] - before(m)).alias("left"),
            F.substring(text, m["end"] + 1, F.lit(CONTEXT)).alias("right"),
        ),
    )


def _disproved(p: Column) -> Column:
    """Whether a proposal provably is no personal data.

    So are digits inside a hexadecimal string of 24 or more characters, dates, fractions,
    numbers like a card's that fail its checksum, and words around the end of a sentence.
    """
    value = p["value"]
    around = F.concat(F.regexp_extract(p["left"], "[0-9a-f-]*$", 0), F.regexp_extract(p["right"], "^[0-9a-f-]*", 0))
    in_hex = value.rlike("^[0-9-]+$") & (F.length(around) + F.length(value) >= 24) & (F.regexp_count(around, F.lit("[a-f]")) >= 3)
    failed = value.rlike(CARD_LIKE) & ~F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", ""))
    return in_hex | failed | value.rlike(DATE) | value.rlike(FRACTION) | F.endswith(value, F.lit(". "))


def _read(p: Column) -> Column:
    """A proposal's text in one form: addresses with their signs, phone numbers without country code.

    So examples that the rules confirm resemble what they miss. A bare "at" is read as a
    sign only if a dot is spelled out too.
    """
    value = F.when(F.endswith(p["left"], F.lit("+")), F.regexp_replace(p["value"], r"^[0-9]{1,3}(?:[\x20.-]+(?=[(0-9])|(?=\())", "")).otherwise(p["value"])
    dotted = F.regexp_replace(value, r"(?i)\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?", ".")
    marked = F.regexp_replace(dotted, r"(?i)\x20?(?:@|\(at\)|\[at\])\x20?", "@")
    return F.when(dotted != value, F.regexp_replace(marked, r"(?i)\x20at\x20", "@")).otherwise(marked)


def _features() -> dict[str, Column]:
    """Format and context of a proposal ``p``."""
    value, left, right = _read(F.col("p")), F.col("p.left"), F.col("p.right")
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    number = lambda text: F.coalesce(text.try_cast("double"), F.lit(0.0))
    return {
        "length": F.length(value),
        "digits": F.regexp_count(value, F.lit("[0-9]")),
        "letters": F.regexp_count(value, F.lit("[A-Za-z]")),
        "dots": F.regexp_count(value, F.lit(r"\.")),
        "brackets": F.regexp_count(value, F.lit(r"[()]")),
        "dashes": F.regexp_count(value, F.lit("[-/]")),
        "groups": F.size(groups),
        "first_group": F.length(F.coalesce(F.get(groups, F.lit(0)), F.lit(""))),
        "largest_number": F.least(F.coalesce(F.array_max(F.transform(groups, number)), F.lit(0.0)), F.lit(1e6)),
        "at_sign": F.contains(value, F.lit("@")).cast("int"),
        "cue_before": left.rlike(CUES).cast("int"),
        "joined_before": left.rlike(r"[\p{L}0-9_./:=-]$").cast("int"),
        "joined_after": right.rlike(r"^[\p{L}0-9_/:=-]").cast("int"),
        "digits_around": F.regexp_count(F.concat(left, right), F.lit("[0-9]")),
    }


def _least_score(counts: list[tuple[int, int, int]], precision: float) -> int | None:
    """The least score, of 50 or more, from which on the precision holds.

    ``counts`` has each score in hundredths, highest first, with its right and all proposals.
    """
    right = total = 0
    least = None
    for score, hits, size in [*counts, (-1, 0, 0)]:
        # Scores between this one and the one above have the precision reached so far.
        if total and right >= precision * total:
            least = max(score + 1, 50)
        right, total = right + hits, total + size
        if score < 50:
            break
    return least


def _accepted(proposals: DataFrame, sample_size: int, precision: float) -> DataFrame | None:
    """Open proposals that score at least the calibrated threshold."""
    described = proposals.withColumns(_features()).withColumn("h", F.xxhash64("doc_key", "text_key", "p.start", "p.end"))
    # A third is never fitted, so that small tables keep proposals to calibrate on.
    sample = described.where("known is not null and h % 3 != 0").select("h", F.col("known").cast("double").alias("known"), *_features())
    sample = stored(sample.orderBy("h").limit(sample_size), "proposal-sample")
    fitted = sample.agg(F.max("h").alias("last"), F.min("known").alias("low"), F.max("known").alias("high")).first()
    if fitted["low"] == fitted["high"]:
        return None
    assembler = VectorAssembler(inputCols=list(_features()), outputCol="features")
    trees = GBTClassifier(labelCol="known", maxIter=15, maxDepth=4, stepSize=0.3, seed=11, minInstancesPerNode=5)
    model = trees.fit(assembler.transform(sample).select("features", "known"))
    score = F.floor(vector_to_array("probability")[1] * 100).alias("score")
    unseen = (F.col("h") % 3 == 0) | (F.col("h") > fitted["last"])
    span = F.struct("p.start", "p.end").alias("p")
    scored = model.transform(assembler.transform(described.where(F.col("known").isNull() | unseen)))
    scored = stored(scored.select("doc_key", "text_key", span, "known", score), "proposal-scores")
    counts = scored.where("known is not null").groupBy("score").agg(F.count_if("known").alias("right"), F.count(F.lit(1)).alias("total"))
    counts = [(r["score"], r["right"], r["total"]) for r in counts.orderBy(F.desc("score")).collect()]
    if sum(c[1] for c in counts) in (0, sum(c[2] for c in counts)):
        return None
    threshold = _least_score(counts, precision)
    if threshold is None:
        return None
    return scored.where(F.col("known").isNull() & (F.col("score") >= threshold)).select("doc_key", "text_key", "p")


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_size: int = 20_000, precision: float = 0.98
) -> DataFrame:
    """Personal data of every row: (doc_id, text_key, base, found), arrays of spans by start.

    ``base`` holds what the rules confirm; ``found`` adds accepted proposals of kind
    ``likely``. The trees are fitted on up to ``sample_size`` certain proposals chosen by
    hash and calibrated on all others; without examples of both sorts there is no model and
    nothing is added. A null text counts as empty. Rows stay one for one; those that repeat both
    id and text get equal spans. ``text_key`` is a hash of the text. Other columns are
    ignored.
    """
    text = F.col("text")
    doc_key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    rows = stored(
        texts_of(docs, id_col, text_col).select(
            "doc_id", doc_key.alias("doc_key"), "text_key", base_spans(text).alias("base"), _proposals(text).alias("proposals")
        ),
        "proposals",
    )
    # A proposal that touches a confirmed span is an example of personal data; null: open.
    touches = lambda p: F.exists("base", lambda b: (b["start"] < p["end"]) & (p["start"] < b["end"]))
    known = lambda p: F.when(_disproved(p), F.lit(False)).when(touches(p), F.lit(True))
    judged = F.transform("proposals", lambda p: F.struct(p.alias("p"), known(p).alias("known")))
    proposals = rows.where("size(proposals) > 0").select("doc_key", "text_key", F.explode(judged).alias("j")).select("doc_key", "text_key", "j.*").distinct()
    accepted = _accepted(proposals, sample_size, precision)
    if accepted is None:
        return rows.select("doc_id", "text_key", "base", F.col("base").alias("found"))
    likely = F.struct(F.col("p.start").alias("start"), F.col("p.end").alias("end"), F.lit(4).alias("rank"), F.lit("likely").alias("kind"))
    added = accepted.groupBy("doc_key", "text_key").agg(F.collect_set(likely).alias("added"))
    return rows.join(added, ["doc_key", "text_key"], "left").select(
        "doc_id", "text_key", "base", F.when(F.col("added").isNull(), F.col("base")).otherwise(in_order("base", "added")).alias("found")
    )
