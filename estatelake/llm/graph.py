"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.common import staged


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours at the smallest node near them: the larger neighbours of a node, or all smaller ones."""
    near = edges if not large else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = near.join(lowest, "a")
    if large:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    own = lowest.filter("low < a").select("a", F.col("low").alias("b"))
    return moved.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(own).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node with an edge.

    ``edges`` has the columns a and b in either order; loops and repeats do no harm.  The number of
    rounds grows with the logarithm of the longest chain.
    """
    edges = staged(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "edges")
    state = None
    while True:
        edges = staged(_star(_star(edges, large=True), large=False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(edges.select("b", "b").distinct())
