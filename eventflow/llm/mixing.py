"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, read up to a few
times over. A document's virtual finish time is the number of its queue's
words up to its end, divided by the source's weight. Reading all queues by
that time serves the sources in proportion to their weights; the mix ends
when its budget of words is spent.

Positions in a queue come from sums over blocks of its shuffled order, so no
task reads a whole source, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.staging import text_or_empty, whole_row, words_of, written

#: Blocks into which the shuffled order of each source is cut (a power of 2).
BLOCK_BITS = 12


def queued(docs: DataFrame, carry: list[Column]) -> DataFrame:
    """docs with their size in words, queue and place in the shuffled order."""
    return docs.select(
        "doc_id",
        F.size(words_of(text_or_empty())).cast("long").alias("size"),
        # Sources in order of code points, documents without one last.
        F.coalesce(F.concat(F.lit("a"), "source"), F.lit("b")).alias("queue"),
        F.xxhash64("doc_id", F.lit("mix")).alias("place"),
        *carry,
    ).withColumn("block", F.shiftrightunsigned("place", 64 - BLOCK_BITS))


def targets(blocks: DataFrame, cycle: tuple[int, ...], share: float, passes: int) -> DataFrame:
    """Words to take from each queue: its part of the budget by weight, but at
    most `passes` times its size; what is cut off goes to the others.

    With time v as the moment at which the budget is spent, a queue gives
    weight * v words or is exhausted before. Queues sorted by the time at
    which they are exhausted yield v from running sums.
    """
    everything = Window.partitionBy()
    ranked = Window.orderBy("queue")
    by_end = Window.orderBy("ends", "queue")
    return (
        blocks.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), F.pmod(F.row_number().over(ranked) - 1, F.lit(len(cycle))) + 1))
        .withColumn("most", F.col("source_size") * passes)
        .withColumn("ends", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * share)
        .withColumn("exhausted", F.coalesce(F.sum("most").over(by_end.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("weights", F.sum("weight").over(by_end.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("time", (F.col("budget") - F.col("exhausted")) / F.col("weights"))
        .withColumn("end_time", F.coalesce(F.max(F.when(F.col("time") <= F.col("ends"), F.col("time"))).over(everything), F.max("ends").over(everything)))
        .select("queue", "source_size", "weight", F.least(F.col("weight") * F.col("end_time"), F.col("most").cast("double")).alias("target"))
    )


def mix(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), share: float = 1.0, passes: int = 3, carry: list[Column] | None = None) -> DataFrame:
    """One row per row of docs, with the words that the mix takes of it.

    Sources in order of code points, null last, have the weights of `cycle`
    in turn and share `share` of all words. Columns: doc_id, size,
    source_size, target (of its source), taken (words, counting repeats; the
    document at the end of a source's part is cut there), finish (virtual
    finish time of its first reading) and the columns of `carry`.

    A null or empty text has size 0 and gives nothing. Repeated rows are
    documents of their own. An empty table gives an empty result.
    """
    rows = queued(docs, carry or [])
    blocks = written(queued(docs, []).groupBy("queue", "block").agg(F.sum("size").alias("size")), "mix-blocks")
    before = Window.partitionBy("queue").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("queue", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("block_start")).join(targets(blocks, cycle, share, passes), "queue")
    within = Window.partitionBy("queue", "block").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("block_start") + F.sum("size").over(within)
    limit = F.round("target").cast("long")

    def read(k: int) -> Column:
        """Words taken in pass k, of those between the document's start and end."""
        left = limit - F.col("source_size") * k - F.col("end") + F.col("size")
        return F.greatest(F.lit(0), F.least(F.col("size"), left))

    return (
        rows.join(starts, ["queue", "block"])
        .withColumn("end", end)
        .withColumn("taken", sum((read(k) for k in range(1, passes)), read(0)))
        .withColumn("finish", F.col("end") / F.col("weight"))
        .drop("queue", "block", "place", "block_start")
    )


def mixed_documents(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), share: float = 1.0, passes: int = 3) -> DataFrame:
    """The mix itself: rows of docs, repeated or left out as their source's
    weight demands, in order of virtual finish time.

    Documents stay whole: one that the end of its source's part cuts is taken
    if at least half of it lies before the cut. Documents without words are
    kept once, as they cost nothing.
    """
    rows = mix(docs, cycle, share, passes, [whole_row(docs)])
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.round(F.col("taken") / F.col("size")).cast("int"))
    return (
        rows.withColumn("pass", F.explode(F.sequence(F.lit(0), copies)))
        .where(F.col("pass") < copies)
        .withColumn("finish", F.col("finish") + F.col("pass") * F.col("source_size") / F.col("weight"))
        .orderBy("finish", "doc_id")
        .select("doc.*")
    )
