"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardframe.llm.batches import stored


def components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b, both long) the smallest node it is connected to: node, root.

    Every round hangs each node's larger neighbours, then the node itself, below its smallest
    neighbour, until nothing changes. Rounds grow with the logarithm of the longest path. A node
    with very many edges is reduced by partial minima, never gathered. Each round is stored, so
    that lost executors cost no more than the round.
    """

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("least"))

    links, before = edges.select("a", "b").filter("a <> b"), None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).select("a", F.least("a", "least").alias("least"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        low = smallest(large)
        links = stored(
            large.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(low.select("a", F.col("least").alias("b"))).filter("a <> b").distinct(),
            "components",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(links.select("b", "b").distinct())
        before = now
