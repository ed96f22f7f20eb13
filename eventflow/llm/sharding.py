"""Balanced shards by longest-processing-time scheduling.

Documents of equal text form a group that must stay together. Groups go, from
the largest to the smallest, to the shard that holds the fewest bytes so far.
Scheduling one item per group would not scale, so only groups above a small
share of all bytes are scheduled alone; there can be only so many of them. The
others are first combined, by a hash of their text, into a fixed number of
bundles, and each bundle is scheduled as one item.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.staging import text_or_empty, written

#: Items of each kind for every shard: large groups at most, and bundles.
ITEMS_PER_SHARD = 1024
#: Blocks in which the rows of a shard are numbered side by side.
BLOCKS = 1024


def schedule(items: list[tuple[str, int]], shards: int) -> list[tuple[str, int]]:
    """(item, shard): items by falling size, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for item, size in sorted(items, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed.append((item, shard))
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per row of docs: doc_id, size (UTF-8 bytes of the text plus 1),
    text_crc32, shard and slot, the row's gapless number within its shard.

    A null text counts as empty. Equal texts, and so repeated rows, share a
    shard; a group of more than a shard's fair share makes its shard larger.
    An empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = text_or_empty()
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.sha2(text, 256).alias("text_key"),
        ).withColumn("bundle", F.pmod(F.xxhash64("text_key"), F.lit(shards * ITEMS_PER_SHARD)).cast("string")),
        "shard-rows",
    )
    groups = written(rows.groupBy("text_key", "bundle").agg(F.sum("size").alias("size")), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    # At most shards * ITEMS_PER_SHARD groups can be this large.
    alone = F.col("size") * (shards * ITEMS_PER_SHARD) >= total
    items = groups.groupBy(F.when(alone, F.col("text_key")).otherwise(F.col("bundle")).alias("item")).agg(F.sum("size").alias("size"))
    placed = spark.createDataFrame(schedule([tuple(x) for x in items.collect()], shards), "item string, shard int")
    single, bundled = placed.toDF("text_key", "own_shard"), placed.toDF("bundle", "bundle_shard")
    rows = (
        rows.join(F.broadcast(single), "text_key", "left")
        .join(F.broadcast(bundled), "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(BLOCKS)))
    )
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("shard", "block").agg(F.count("*").alias("rows")).select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_slot"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_key")
    return rows.join(F.broadcast(blocks), ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.row_number().over(within) - 1).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write the documents, whose doc_ids must be unique, as one folder per shard."""
    placed = assign_shards(docs, shards).select("doc_id", "shard")
    docs.join(placed, "doc_id").write.partitionBy("shard").parquet(path)
