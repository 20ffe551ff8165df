"""Mixing sources to target weights under a token budget.

Documents hang in a tree of domains, languages and sources. The budget runs down the tree
in proportion to the weights. No node gets more than its documents can give in
``max_epochs`` passes; what it cannot take goes to its siblings, and only what all
siblings together cannot take goes to the siblings of their parent. Every source then
gives whole passes over its documents and a last, partial one: the documents of a seeded
order up to the budget.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultsift.llm.storage import stored

TREE = ("domain", "lang", "source")
#: Documents that share one step of the seeded order; only one step of a source is sorted.
STEP_DOCS = 20_000


def share_out(children: DataFrame, parent: list[str], budget: Column) -> DataFrame:
    """Add ``given``: each child's part of its parent's budget by ``weight``, at most ``room``.

    Children fill up in order of room per weight. While children are full, the level of
    the others rises; afterwards it could only fall, so the greatest level is the right one.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), "name")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.greatest(budget - F.coalesce(F.sum("room").over(before), F.lit(0.0)), F.lit(0.0))
    level = F.max("level").over(Window.partitionBy(*parent))
    return (
        children.withColumn("level", left / F.sum("weight").over(rest)).withColumn("given", F.least("room", F.col("weight") * level)).drop("level")
    )


def leaf_budgets(leaves: DataFrame, total: float, weights: Mapping[str, Mapping[str, float]], max_epochs: int, evenness: float) -> DataFrame:
    """Add ``given`` tokens to leaves with ``tokens``, by the tree's weights."""
    budgets = leaves.withColumn("top", F.lit(0)).withColumn("given", F.lit(float(total)))
    done = ["top"]
    for name in TREE:
        named = weights.get(name, {})
        weight = F.pow("tokens", F.lit(1 - evenness))
        if named:
            listed = F.create_map(*[F.lit(x) for pair in named.items() for x in pair])
            weight = F.coalesce(F.try_element_at(listed, F.col(name)), F.lit(0.0)).cast("double")
        # Unlisted names take only what the listed ones leave over.
        weight = F.greatest(weight, F.lit(1e-9))
        nodes = budgets.groupBy(*done, name).agg(F.sum("tokens").alias("tokens"), F.first("given").alias("budget"))
        nodes = nodes.withColumns({"weight": weight, "room": F.col("tokens") * float(max_epochs), "name": F.col(name)})
        shared = share_out(nodes, done, F.col("budget")).select(*done, name, "given")
        done = [*done, name]
        budgets = budgets.drop("given").join(shared, done)
    return budgets.drop("top")


def mix(
    docs: DataFrame,
    domain: Column,
    weights: Mapping[str, Mapping[str, float]],
    budget: float = 1.0,
    max_epochs: int = 4,
    evenness: float = 0.3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """The chosen documents: one row (doc_id, text_key, domain, lang, source, epoch, n_tokens) per pass.

    ``budget`` is a multiple of all tokens (words between ASCII white space).
    ``weights`` gives shares by name for ``domain``, ``lang`` and ``source``; a level
    without shares weighs nodes by tokens to the power ``1 - evenness``. Names with a
    level's shares but not among them are used only once the others are exhausted. A
    source misses its budget by at most half a document. Null names form nodes of their
    own, called "". Null and empty texts have no tokens and are never chosen. Rows
    that repeat an id and text are chosen apart. ``text_key`` is a hash of the text.
    """
    name = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    text = F.col(text_col).cast("string")
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_key"),
        name(domain).alias("domain"),
        name(F.col(lang_col)).alias("lang"),
        name(F.col(source_col)).alias("source"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_tokens"),
    ).where("n_tokens > 0")
    rows = stored(rows, "token-counts")
    leaves = stored(rows.groupBy(*TREE).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("docs")), "leaves")
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    epochs = F.floor(F.col("given") / F.col("tokens") + 1e-9)
    plan = leaf_budgets(leaves, total * budget, weights, max_epochs, evenness).select(
        *TREE, epochs.alias("whole"), (F.col("given") - epochs * F.col("tokens")).alias("rest"), F.ceil(F.col("docs") / STEP_DOCS).alias("steps")
    )
    plan = stored(plan, "leaf-budgets")

    # The seeded order of the partial pass: by hash, dealt into steps of even size.
    place = F.xxhash64("doc_id", "text_key", "whole", F.lit(seed))
    step = F.floor((place.cast("double") / 2.0**64 + 0.5) * F.col("steps"))
    placed = rows.join(plan, list(TREE)).withColumn("place", place).withColumn("step", step)
    sums = placed.groupBy(*TREE, "step").agg(F.sum("n_tokens").alias("in_step"), F.first("rest").alias("rest"))
    upto = Window.partitionBy(*TREE).orderBy("step")
    cut = stored(
        sums.withColumn("upto", F.sum("in_step").over(upto))
        .where(F.col("upto") - F.col("in_step") < F.col("rest"))
        .groupBy(*TREE)
        .agg(F.max("step").alias("last_step"), F.max(F.col("upto") - F.col("in_step")).alias("before")),
        "cuts",
    )
    placed = placed.join(cut, list(TREE), "left")
    kept = ["doc_id", "text_key", *TREE, "n_tokens"]
    whole = placed.where("whole > 0").select(*kept, F.explode(F.sequence(F.lit(0).cast("long"), F.col("whole") - 1)).alias("epoch"))
    early = placed.where("step < last_step").select(*kept, F.col("whole").alias("epoch"))
    running = Window.partitionBy(*TREE).orderBy("place", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        placed.where("step = last_step")
        .withColumn("used", F.col("before") + F.coalesce(F.sum("n_tokens").over(running), F.lit(0)))
        .where("used + n_tokens / 2 <= rest")
        .select(*kept, F.col("whole").alias("epoch"))
    )
    return whole.unionByName(early).unionByName(last).select("doc_id", "text_key", *TREE, "epoch", "n_tokens")
