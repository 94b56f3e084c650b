"""Connected components of a graph held as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import checkpointed


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node reachable from each node: columns ``node`` and ``component``.

    ``edges`` has two columns of one orderable type; order and repeats don't matter, and edges
    with a null end link nothing. Nodes that are the smallest of their component are left out,
    so a graph without edges gives no rows.

    Each round ties the larger neighbours of every node to its smallest neighbour, then the
    smaller ones, until all nodes point at their smallest. Minima are aggregated before rows
    move, and a node with very many edges is split by the join. Raises if ``max_rounds`` rounds
    don't settle the graph.
    """
    pairs = edges.toDF("a", "b").where("a <> b")
    links = checkpointed(pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    before = _state(links)
    for _ in range(max_rounds):
        if not before[0]:
            return links.toDF("node", "component")
        # Every link seen from both ends; the minimum of a node and its neighbours is the new centre.
        ends = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = ends.groupBy("node").agg(F.min("low").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = ends.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("low")), F.struct(F.col("low").alias("node"), F.col("least").alias("low")))).alias("link")
        )
        links = checkpointed(small.select("link.*").where("node <> low").distinct())
        after = _state(links)
        if after == before:
            return links.toDF("node", "component")
        before = after
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _state(links: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "low")
    return tuple(links.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.pmod(hashed, F.lit(1 << 31)))).first())
