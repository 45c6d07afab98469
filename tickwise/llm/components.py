"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component.

    ``links`` has two long columns ``a`` and ``b``. Returns ``node`` and ``root``,
    one row for each node that is larger than its component's smallest; an empty
    table of links gives an empty result.

    Alternates the two star operations of Kiveris et al. (2014): every node hands
    its larger, then its smaller neighbours over to the smallest one it knows.
    Minima are combined before each shuffle, and each round is checkpointed, so
    neither a hub with many links nor a lost executor repeats earlier rounds.
    """
    edges = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .where("node > root").distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("root", "node")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return (edges.select(F.col("root").alias("hub"), F.col("node").alias("member"))
            .join(lowest, F.col("hub") == F.col("node"))
            .select(F.col("member").alias("node"), "root").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    moved = edges.join(lowest, "node").where("root > lowest").select(F.col("root").alias("node"), "lowest")
    return moved.union(lowest).toDF("node", "root").distinct()
