"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import shuffled, staged


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component: columns ``node``, ``root``.

    ``links`` has two columns of the same orderable type. Each round hooks every node's larger
    neighbours, then its smaller ones, onto the smallest neighbour, which turns a component
    into a star within a few rounds whatever its shape. No neighbourhood is ever gathered in one
    place: a round takes minima by node and joins them back. Rounds are written to shared storage.
    """
    a, b = links.columns
    edges = staged(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    before = _digest(edges)
    while before[0]:
        edges = staged(_hook_smaller(_hook_larger(edges)), "links")
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges.unionByName(edges.select(F.col("root").alias("node"), "root").distinct())


def _hook_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (both.join(shuffled(least), "node").where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())


def _hook_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(shuffled(least), "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.unionByName(least.withColumnRenamed("least", "root")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges; a sum of hashes, so it doesn't depend on their order."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())
