"""Quality by a language model's perplexity.

An interpolated modified Kneser-Ney model predicts each byte of a text from
those before it. It is trained on trusted text: tasks count byte n-grams, and
the counts are summed in shards.

Texts are read in blocks. A block asks once for each n-gram that occurs in it,
so what is shuffled stays small beside the texts. Joins with the counts of
n-grams, from the shortest to the longest, give the smoothed probabilities
asked for; these return to their block, where every document is scored. No
task needs the whole model, however large it is.

Perplexities differ between languages, so each language has its own limit: a
quantile of the perplexities of its trusted documents, with a margin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.staging import text_or_empty, written
from eventflow.operators.sizing import broadcast_if_small

#: Bytes in an n-gram, at most 7.
ORDER = 4
#: Bytes of text in a block, about, and bytes whose n-grams are sorted at a time.
BLOCK, CHUNK = 2**25, 2**22
QUANTILE, MARGIN = 0.99, 1.1


def grams(text: str) -> np.ndarray:
    """Every byte of the text with those before it (zeros at the start), as one number."""
    data = np.frombuffer(bytes(ORDER - 1) + text.encode("utf-8", "replace"), np.uint8)
    found = np.zeros(len(data) - ORDER + 1, np.int64)
    for k in range(ORDER):
        found = (found << 8) | data[k : k + len(found)]
    return found


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """A task's rows in numbered blocks."""
    number, waiting, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= BLOCK:
            yield number, pa.Table.from_batches(waiting)
            number, waiting, size = number + 1, [], 0
    if waiting:
        yield number, pa.Table.from_batches(waiting)


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of each block and how often they occur in it."""
    for number, table in blocks(batches):
        found, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting, size = [], 0
        texts = table["text"]
        for i, text in enumerate(texts, 1):
            waiting.append(grams(text.as_py()))
            size += len(waiting[-1])
            if size >= CHUNK or i == len(texts):
                more, times = np.unique(np.concatenate(waiting), return_counts=True)
                found, place = np.unique(np.concatenate((found, more)), return_inverse=True)
                n = np.bincount(place, np.concatenate((n, times)), len(found)).astype(np.int64)
                waiting, size = [], 0
        yield pa.record_batch({"block": np.full(len(found), number), "gram": found, "n": n})


def discount(counts: DataFrame) -> Column:
    """Modified Kneser-Ney's discount of a count, from how many counts are 1 to 4."""
    n1, n2, n3, n4 = (x or 0 for x in counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first())
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    d1 = 1 - 2 * y * n2 / n1 if n1 else 0.5
    d2 = 2 - 3 * y * n3 / n2 if n2 else 1.0
    d3 = 3 - 4 * y * n4 / n3 if n3 else 1.5
    d1, d2, d3 = (min(max(d, 0.1), most) for d, most in ((d1, 0.9), (d2, 1.8), (d3, 2.7)))
    return F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)


def ending(width: int) -> Column:
    """The last `width` bytes of a gram."""
    return F.pmod("gram", F.lit(256**width)).alias("gram")


def trained(trusted: DataFrame) -> list[DataFrame]:
    """The model: counts(gram, n) of grams of 1 to ORDER bytes. Those of the
    longest are occurrences; a shorter gram counts the different bytes that
    it was found after."""
    found = trusted.select("text").mapInArrow(counted, "block long, gram long, n long")
    model = [written(found.groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts")]
    for width in range(ORDER - 1, 0, -1):
        model.insert(0, written(model[0].groupBy(ending(width)).agg(F.count("*").alias("n")), "gram-counts"))
    return model


def probabilities(asked: DataFrame, model: list[DataFrame]) -> DataFrame:
    """(gram, p) for the distinct grams of asked(gram): the probability of its
    last byte after the others. Each length adds its discounted share to what
    the next shorter one says; an unseen context leaves it all to that."""
    wanted = [asked.select("gram").distinct()]
    for width in range(ORDER - 1, 0, -1):
        wanted.insert(0, wanted[0].select(ending(width)).distinct())
    p = None
    for width, (grams_asked, counts) in enumerate(zip(wanted, model), 1):
        counts = counts.withColumn("cut", discount(counts))
        contexts = counts.groupBy(F.shiftright("gram", 8).alias("context")).agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("backoff"))
        rows = grams_asked.join(counts, "gram", "left").withColumn("context", F.shiftright("gram", 8)).join(contexts, "context", "left")
        if p is None:
            rows = rows.withColumn("p_shorter", F.lit(1 / 256))
        else:
            rows = rows.withColumn("shorter", ending(width - 1)).join(p.select(F.col("gram").alias("shorter"), F.col("p").alias("p_shorter")), "shorter")
        own = F.coalesce((F.col("n") - F.col("cut")) / F.col("total"), F.lit(0.0))
        p = rows.select("gram", (own + F.coalesce("backoff", F.lit(1.0)) * F.col("p_shorter")).alias("p"))
    return p


def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block as one compressed value."""
    for number, table in blocks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(table)
        yield pa.record_batch({"block": [number], "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Perplexities of a block's documents, from the probabilities of its grams."""
    for batch in batches:
        for rows, answers in zip(batch["rows"], batch["answers"]):
            table = pa.ipc.open_stream(rows.as_buffer()).read_all()
            known, p = (np.asarray(answers.values.field(name)) if answers.is_valid else np.zeros(0) for name in ("gram", "p"))
            order = np.argsort(known)
            known, log_p = known[order], np.log2(p[order])
            perplexities = []
            for text in table["text"]:
                found = grams(text.as_py())
                place = np.searchsorted(known, found)
                if len(found) and (place[-1] >= len(known) or (known[place.clip(max=len(known) - 1)] != found).any()):
                    raise ValueError("the documents changed between two readings")
                perplexities.append(float(2 ** -log_p[place].mean()) if len(found) else None)
            yield pa.record_batch({"doc_id": table["doc_id"].combine_chunks(), "language": table["language"].combine_chunks(), "perplexity": pa.array(perplexities, pa.float64())})


def perplexities(text: DataFrame, model: list[DataFrame]) -> DataFrame:
    """(doc_id, language, perplexity) for each row of text(doc_id, language, text)."""
    asked = written(text.mapInArrow(counted, "block long, gram long, n long").select("block", "gram"), "grams-asked")
    answers = asked.join(probabilities(asked, model), "gram").groupBy("block").agg(F.collect_list(F.struct("gram", "p")).alias("answers"))
    # Both sides grow with the table, so neither is broadcast at any size.
    together = text.mapInArrow(bundled, "block long, rows binary").join(answers.hint("merge"), "block", "left")
    return together.select("rows", "answers").mapInArrow(scored, "doc_id long, language string, perplexity double")


def classified(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id, lang, perplexity per byte, limit (of
    its language) and kept, whether the perplexity is within the limit.

    labels(doc_id, quality) names trusted documents by quality 1. A language
    without any has the limit of all trusted documents; a null lang is a
    language of its own. A null or empty text has no perplexity and isn't
    kept. Repeated rows and ties get equal results; without trusted text
    nothing is known and all other documents are kept. Other columns are
    ignored. docs is read more than once and must give its rows in the same
    order each time, as a stored table does; otherwise the job may fail.
    """
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    text = docs.select(F.col("doc_id"), F.coalesce("lang", F.lit("")).alias("language"), text_or_empty().alias("text"))
    scores = written(perplexities(text, trained(text.join(broadcast_if_small(trusted), "doc_id", "left_semi"))), "perplexities")
    known = scores.join(trusted, "doc_id", "left_semi")
    limit = (F.percentile_approx("perplexity", QUANTILE, 10_000) * MARGIN).alias("limit")
    overall = known.agg(limit).first()[0]
    limits = written(known.groupBy("language").agg(limit), "limits")
    # Few languages, one of which may have most documents: no shuffle by language.
    return (
        scores.join(broadcast_if_small(limits), "language", "left")
        .withColumn("limit", F.coalesce("limit", F.lit(overall).cast("double"), F.lit(float("inf"))))
        .select("doc_id", F.nullif("language", F.lit("")).alias("lang"), "perplexity", "limit", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False)).alias("kept"))
    )
