"""Connected groups of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultsift.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every neighbour above a node to the least of the node and its neighbours."""
    both = edges.union(edges.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (
        both.where("near > node")
        .join(least, "node")
        .select(F.col("near").alias("a"), F.least("node", "least").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its neighbours below it to the least of them; edges run downwards."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").select(
        F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e")
    ).select(F.col("e.a").alias("a"), F.col("e.least").alias("b")).where("a > b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Group the nodes of links (a, b): one row (node, root) per node that is not its own root.

    ``root`` is the least node of the group. Alternates two local rewirings until
    every group is a star around its root, which takes a number of rounds that grows
    with the logarithm of the longest chain. Links to oneself and null ends are dropped.
    """
    down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(links.where("a <> b").select(*down).distinct(), "links")
    mark = None
    while True:
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if row[0] == 0 or tuple(row) == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = tuple(row)
        edges = stored(_small_star(_large_star(edges)), "links")
