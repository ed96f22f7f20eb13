"""Exact deduplication with an extendible-hash index on shared files.

Each text, without its white space, has a 64-bit key. Copies are folded
first: texts are compared byte for byte, in part before any shuffle, so even
a text that fills a third of the table reaches each task as a few rows. What
remains is one small entry for each distinct text.

The leading bits of the key address a directory. It doubles, by one more bit,
wherever a bucket holds more entries than its capacity. Its full depth grows
with the number of entries, so buckets fit at any size. Each task owns a range of keys, and so
whole buckets; entries that share a key but not their text form a chain. The
index is written to shared files, and every document looks itself up in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.staging import one_row_each, text_or_empty, without_spaces, written

#: Entries that a bucket holds before it splits.
BUCKET_CAPACITY = 4096
#: Numbers that hold a text's length and, counted down, its doc_id: the
#: greatest has the most characters and then the smallest doc_id.
ID_SPAN = "CAST(18446744073709551616 AS DECIMAL(38,0))"
LARGEST_ID = "CAST(9223372036854775807 AS DECIMAL(38,0))"


def keyed(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    return docs.select("doc_id", F.length(text).alias("n_chars"), without_spaces(text).alias("bytes")).withColumn("key", F.xxhash64("bytes"))


def full_depth(entries: int) -> int:
    """Bits after which the even spread of keys leaves a bucket an eighth to a
    quarter full, so splitting always ends before them."""
    return (entries // BUCKET_CAPACITY).bit_length() + 2


def slot(bits: int) -> Column:
    return F.shiftrightunsigned("key", 64 - bits)


def directory(entries: DataFrame, bits: int) -> DataFrame:
    """Bucket of each of the 2 ** bits directory slots: `first_slot` names the
    bucket, and `depth` is the number of bits that its keys share."""
    width = F.expr(f"shiftleft(1L, {bits} - depth)")
    first_of = lambda width: F.col("slot") - F.pmod("slot", width)
    slots = entries.groupBy(slot(bits).alias("slot")).agg(F.count("*").alias("entries"))
    depths = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits))))
    loads = written(depths.groupBy("depth", first_of(width).alias("first_slot")).agg(F.sum("entries").alias("load")), "bucket-loads")
    overfull = (F.col("load") > BUCKET_CAPACITY) & (F.col("depth") < bits)
    middle = F.expr(f"first_slot + shiftleft(1L, {bits} - depth - 1)")
    halves = loads.where(overfull).select((F.col("depth") + 1).alias("depth"), F.explode(F.array("first_slot", middle)).alias("first_slot"))
    reached = loads.where("depth = 0").select("depth", "first_slot").union(halves)
    buckets = loads.where(~overfull).join(reached, ["depth", "first_slot"], "left_semi")
    return buckets.select(F.explode(F.sequence("first_slot", F.col("first_slot") + width - 1)).alias("slot"), "depth", "first_slot")


def build_index(docs: DataFrame) -> DataFrame:
    """The index: one entry per distinct text with its bucket, key, place in
    the chain of its key, SHA-256, the doc_id that stays and the group's size."""
    rank = F.expr(f"CAST(n_chars * {ID_SPAN} + ({LARGEST_ID} - doc_id) AS DECIMAL(38,0))")
    folded = keyed(docs).groupBy("key", "bytes").agg(F.max(rank).alias("rank"), F.count("*").alias("group_size"))
    entries = written(
        folded.select(
            "key",
            F.sha2("bytes", 256).alias("text_sha256"),
            F.expr(f"CAST({LARGEST_ID} - rank % {ID_SPAN} AS BIGINT)").alias("keep_id"),
            "group_size",
        ),
        "text-entries",
    )
    chain = Window.partitionBy("key").orderBy("text_sha256")
    bits = full_depth(entries.count())
    # Spark broadcasts the stored directory if its files are small, and else joins by slot.
    index = (
        entries.withColumn("slot", slot(bits))
        .join(written(directory(entries, bits), "text-directory"), "slot")
        .repartitionByRange("key")
        .withColumn("chain", F.row_number().over(chain) - 1)
        .drop("slot")
    )
    return written(index, "text-index")


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id, keep_id, group_size, kept, text_sha256
    (of the text without white space), and the index's bucket and chain.

    Texts are equal when identical without their white space; the longest
    original stays, then the smallest doc_id. A null text counts as empty, and
    empty texts are equal. Of repeated rows one stays. A row without a doc_id
    never stays before one that has it. Other columns are ignored.
    """
    index = build_index(docs)
    lookups = keyed(docs).select("doc_id", "key", F.sha2("bytes", 256).alias("text_sha256"))
    repeat = Window.partitionBy("doc_id", "text_sha256").orderBy("key")
    return (
        lookups.join(index, ["key", "text_sha256"])
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(repeat) == 1))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256", F.col("first_slot").alias("bucket"), "depth", "chain")
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of docs that stay, whole."""
    key = F.struct("doc_id", F.sha2(without_spaces(text_or_empty()), 256).alias("text_sha256"))
    return one_row_each(docs, key, find_copies(docs).where("kept").select(F.struct("doc_id", "text_sha256")))
