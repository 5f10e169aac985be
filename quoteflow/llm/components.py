"""Connected components of a link table, in a few joins per step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b); the root is its component's smallest node.

    Alternates two steps on the links until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise. Every step is a
    minimum per node and a join back, so a node with very many links is never gathered in one
    task, and the number of steps grows with the logarithm of the longest chain.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = work.keep(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lows = smallest(large)
        small = (large.join(lows, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lows.withColumnRenamed("low", "b")).distinct())
        following = work.keep(small, "links")
        now = following.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        edges, state = following, now
    return following.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        following.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
