"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.staging import written


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links(a, b): root is the smallest node
    that it is linked to, directly or over others.

    Stars: each node links its neighbours, first the larger and then the
    smaller ones, to the smallest of them, until only stars are left. A node
    with very many links is reduced before each shuffle. The smallest ones are
    stored before the join, as Spark can't split the join with an aggregate.
    """
    edges = written(links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).where("low < high").distinct(), "links")
    before = None
    while True:
        edges = written(_star(_star(edges, larger=True), larger=False), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return leaves.union(edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger neighbours (or else the others and the node
    itself) to the smallest of the node and its neighbours."""
    to_low = edges.select(F.col("high").alias("node"), F.col("low").alias("near"))
    seen = to_low.union(edges.select(F.col("low").alias("node"), F.col("high").alias("near"))) if larger else to_low
    least = written(seen.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least")), "least")
    moved = seen.join(least, "node")
    if larger:
        moved = moved.where("near > node").select(F.col("least").alias("low"), F.col("near").alias("high"))
    else:
        own = least.select(F.col("least").alias("low"), F.col("node").alias("high"))
        moved = moved.select(F.col("least").alias("low"), F.col("near").alias("high")).union(own)
    return moved.where("low < high").distinct()
