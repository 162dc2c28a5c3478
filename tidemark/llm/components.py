"""Connected components of an edge table, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = edges.select(F.col("node").alias("u"), F.col("root").alias("v")).union(edges.select("root", "node"))
    lowest = both.groupBy("u").agg(F.min("v").alias("low"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("node"), F.least("u", "low").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = edges.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.union(lowest).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (node, root) that is not its component's smallest.

    Alternates large and small stars until no edge moves, which takes about the logarithm of
    the longest chain in rounds. Every round is written to the checkpoint folder.
    """
    edges = edges.where("node != root").select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen or state[0] == 0:
            return edges
        seen = state
        edges = _small_star(_large_star(edges)).checkpoint()
