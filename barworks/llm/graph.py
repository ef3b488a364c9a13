"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.columns import written

# Links that one task takes at most; shuffling so few costs more than it saves.
FEW = 100_000


def _least(links: DataFrame) -> DataFrame:
    """Point the neighbours of each node ``a`` to the least of them and it."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a
    component is named by its least node.

    Each pass hangs every node's larger neighbours, then its smaller ones,
    on the least node around it.  Links get no more, and after a number of
    passes that grows with the logarithm of the longest path they all point
    to the component's least node: each larger node has one link, and no node
    is larger in one link and smaller in another."""
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a <> b").distinct(), "links")
    few = edges.count() <= FEW

    def gathered(table: DataFrame) -> DataFrame:
        return table.coalesce(1) if few else table

    while True:
        both = gathered(edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        larger = _least(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = _least(larger.filter("a <> b").distinct())
        smaller = gathered(hung.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            hung.select("a", F.col("m").alias("b"))))
        edges = written(smaller.filter("a <> b").distinct(), "links")
        ends = gathered(edges.select(F.col("a").alias("node"), F.lit(1).alias("larger")).union(
            edges.select("b", F.lit(0))))
        unsettled = ends.groupBy("node").agg(F.sum("larger").alias("n"), F.min("larger").alias("least"))
        if unsettled.filter("n > 1 OR n = 1 AND least = 0").isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
