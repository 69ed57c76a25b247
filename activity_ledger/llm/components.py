"""Connected components of a large graph by alternating star joins.

Each round links the neighbours of every node to the smallest of them, first
those above the node and then those below it.  The edges turn into stars
around each component's smallest node within a few rounds.  No task needs the
neighbours of a node together: their minimum is aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_ledger.llm.tables import keep


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    around = _both_ways(edges)
    lowest = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return around.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    linked = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.unionByName(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Map each node of an (a, b) edge table to its component's smallest node.

    Returns (node, component) for the nodes other than the smallest one.
    """
    before = None
    edges = edges.where("a <> b")
    while True:
        edges = keep(_small_star(_large_star(edges)), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
