"""Connected components of a link table, by alternating star operations in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permit_analytics.session import checkpoint_root


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of every node on the node's smallest neighbour: the larger ones, or the smaller ones."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if large:
        both = both.union(edges.select("b", "a"))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    moved = both.join(least, "node")
    if large:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("root").alias("b"))
    else:
        moved = (moved.select(F.col("other").alias("a"), F.col("root").alias("b"))
                 .union(least.select("node", "root")))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (a, b), where component is the smallest node reachable.

    Each turn is stored in the shared checkpoint folder; the number of turns grows with the logarithm of the longest
    path. Self-links and repeated links do no harm.
    """
    checkpoint_root(edges.sparkSession)
    current = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .where("a > b").distinct().checkpoint())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        current = _star(_star(current, True), False).checkpoint()
