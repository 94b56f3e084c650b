"""Smallest reachable label in a graph of links, for entity resolution at any chain length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import checkpointed


class ResolutionDidNotConverge(RuntimeError):
    pass


def smallest_reachable(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node`` and ``label``, the smallest node that each reaches; nodes that are smallest themselves are left out.

    ``links`` has two columns of one type, in any direction. Each round hangs all larger neighbours of a
    node on its smallest neighbour, and then the node itself, so that the way to the smallest node
    about halves: a chain of a thousand records takes some ten rounds. Both steps are minima with a
    map-side combine and joins that may split a busy node. Every round is checkpointed."""
    pairs = links.toDF("a", "b").where("a <> b")
    tree = checkpointed(pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    for _ in range(max_rounds):
        if _settled(tree):
            return tree.select("node", F.col("low").alias("label"))
        both = tree.unionByName(tree.select(F.col("low").alias("node"), F.col("node").alias("low")))
        nearest = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.join(nearest, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        nearest = larger.groupBy("node").agg(F.min("low").alias("least"))
        hung = larger.join(nearest, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("low")), F.struct(F.col("low").alias("node"), F.col("least").alias("low")))).alias("e"))
        tree = checkpointed(hung.select("e.*").where("node <> low").distinct())
    raise ResolutionDidNotConverge(f"labels still changing after {max_rounds} rounds")


def _settled(tree: DataFrame) -> bool:
    """Whether every node hangs on one node only, which hangs on none."""
    ends = tree.select(F.explode(F.array(
        F.struct(F.col("node").alias("x"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("low").alias("x"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e")).select("e.*")
    return ends.groupBy("x").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()
