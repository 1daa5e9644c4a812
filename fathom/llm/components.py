"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.session import stored


def _attach_to_smallest(edges: DataFrame) -> DataFrame:
    """Connect every neighbour of a node to the smallest node next to it, or to the node itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    larger = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    down = larger.filter("a != b")
    # Second half: a node hands its smaller neighbours on to the smallest of them.
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    handed = down.join(least, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return handed.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)`` that is not the smallest of its component.

    Every pass is a pair of joins on the edge table, so no task holds a component and a node with
    many neighbours is pre-aggregated. The number of passes grows with the logarithm of the
    longest path.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .filter("a != b").distinct(), "edges")
    before = state(current)
    while before[0]:
        current = stored(_attach_to_smallest(current), "edges")
        after = state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
