"""Near-duplicate documents by order min-hashing and banded alignment.

A text is the sequence of its windows of five words. Equal windows are told
apart by how often they have occurred before. Each of several hash functions
picks the two smallest windows of a text and keeps them in text order; two
texts that agree on such a pair share windows in the same order and become
candidates. That favours texts a few edits apart over texts that merely use
the same phrases.

Documents with the same words are folded first, so no bucket holds copies.
Within a bucket every two texts are compared, unless others already link them.
An inverted index of windows finds those that share enough, and an alignment
of all windows verifies them. Large buckets are cut into parts, and each pair
of parts is a cell of its own, so no task holds a whole one. Classes are the
connected components of verified links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.components import components
from eventflow.llm.staging import ids_as_text, one_row_each, row_hash, text_or_empty, written

WORDS = 5
SIMILARITY = 0.8
#: Hash functions; each picks two windows, so texts 0.8 alike agree on one in 1 - 0.36 ** 10 of cases.
SKETCHES = 10
#: A bucket of n texts has sqrt(n) / PART parts, so both the parts and the copies of a text grow slowly.
PART = 10

ODD = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.array([xxhash.xxh3_64_intdigest(str(i)) for i in range(SKETCHES)], np.uint64)[:, None]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD
    return x ^ (x >> np.uint64(29))


def windows(text: str) -> np.ndarray:
    """A distinct 64-bit number for each window of WORDS words, in text order.
    A shorter text is one window; a text without words has none."""
    words = text.encode("utf-8", "replace").split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    n = max(1, len(hashes) - WORDS + 1)
    found = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(hashes))):
        found = mixed(found + hashes[k : k + n])
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    if (ranked[1:] == ranked[:-1]).any():
        first = np.concatenate(([True], ranked[1:] != ranked[:-1]))
        places = np.arange(n)
        occurrence = np.empty(n, np.uint64)
        occurrence[order] = places - np.maximum.accumulate(np.where(first, places, 0))
        found = np.where(occurrence > 0, mixed(found + occurrence), found)
    return found


def sketch(found: np.ndarray) -> np.ndarray:
    """SKETCHES numbers, each of the two smallest windows under one hash
    function, in text order."""
    if not len(found):
        return np.zeros(0, np.int64)
    values = mixed(found ^ SEEDS)
    rows = np.arange(SKETCHES)
    one = values.argmin(axis=1)
    values[rows, one] = np.uint64(2**64 - 1)
    two = values.argmin(axis=1)
    pair = mixed(found[np.minimum(one, two)]) + found[np.maximum(one, two)]
    return mixed(pair + SEEDS[:, 0]).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Windows aligned in order, over all windows of both texts.

    Only pairs of places within a band can belong to an alignment of `least`:
    more windows would stay unaligned otherwise. As windows are distinct, the
    longest alignment is the longest rising run of their places.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    total = len(a) + len(b)
    band = total * (1 - least) / (1 + least)
    if abs(len(a) - len(b)) > band:
        return 0.0
    order = np.argsort(b)
    at = np.searchsorted(b, a, sorter=order).clip(max=len(b) - 1)
    places = order[at]
    matched = (b[places] == a) & (np.abs(places - np.arange(len(a))) <= band)
    run = places[matched]
    aligned = len(run) if (run[1:] > run[:-1]).all() else rising(run)
    return aligned / (total - aligned)


def rising(values: np.ndarray) -> int:
    """Length of the longest rising subsequence."""
    from bisect import bisect_left

    ends: list[int] = []
    for x in values.tolist():
        i = bisect_left(ends, x)
        ends[i : i + 1] = [x]
    return len(ends)


def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        digests = [xxhash.xxh3_128_hexdigest(b" ".join(t.encode("utf-8", "replace").split())) for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "row": batch["row"], "digest": digests, "sketch": [sketch(windows(t)) for t in batch["text"]]})


def windowed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as the lower halves of their windows' numbers."""
    for batch in batches:
        yield pd.DataFrame({"node": batch["node"], "windows": [windows(t).astype("<u4").tobytes() for t in batch["text"]]})


def linked(texts: list[np.ndarray], part: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join all texts of a cell which are alike, directly or over
    others. If the cell has two parts, only texts of different parts are compared."""
    lengths = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    terms = np.unique(np.concatenate(texts), return_inverse=True)[1]
    order = np.argsort(terms, kind="stable")
    owners = owner[order]
    first = np.concatenate(([0], np.cumsum(np.bincount(terms))))
    begin = np.concatenate(([0], np.cumsum(lengths)))
    two = part.min() != part.max()
    group = np.arange(len(texts))
    for i in np.flatnonzero(part == part.min()).tolist():
        own = terms[begin[i] : begin[i + 1]]
        n = first[own + 1] - first[own]
        places = np.arange(n.sum()) + np.repeat(first[own] - np.cumsum(n) + n, n)
        shared = np.bincount(owners[places], minlength=len(texts))
        enough = (shared >= SIMILARITY * (lengths + lengths[i] - shared)) & (group != group[i])
        enough &= (part != part[i]) if two else (np.arange(len(texts)) > i)
        others = np.flatnonzero(enough)
        for j in others[np.argsort(-shared[others], kind="stable")].tolist():
            if group[i] != group[j] and similarity(texts[i], texts[j]) >= SIMILARITY:
                group[group == group[j]] = group[i]
                yield i, j


def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of all cells in a partition that is sorted by cell."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        cell = rows[["bucket", "low", "high"]].to_numpy()
        ends = np.flatnonzero((cell[1:] != cell[:-1]).any(axis=1)) + 1
        nodes, part, data = rows["node"].to_numpy(), rows["part"].to_numpy(), rows["windows"].tolist()
        found = []
        for start, end in zip([0, *ends.tolist()], [*ends.tolist(), len(rows)]):
            if end - start > 1:
                texts = [np.frombuffer(x, "<u4") for x in data[start:end]]
                found += [(nodes[start + i], nodes[start + j]) for i, j in linked(texts, part[start:end])]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        # The last cell of a batch may go on in the next.
        cell = batch[["bucket", "low", "high"]].to_numpy()
        if waiting and (cell[-1] == waiting[0][["bucket", "low", "high"]].to_numpy()[-1]).all():
            waiting.append(batch)
            continue
        last = int(np.flatnonzero((cell != cell[-1]).any(axis=1))[-1]) + 1 if (cell != cell[-1]).any() else 0
        yield links(pd.concat([*waiting, batch[:last]], ignore_index=True))
        waiting = [batch[last:]]
    if waiting:
        yield links(pd.concat(waiting, ignore_index=True))


def links_between(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Verified links (a, b) that join all texts which are alike and share a
    bucket, from texts(node, text) and sketches(node, sketch)."""
    spread = sketches.select("node", F.explode("sketch").alias("bucket"))
    sizes = spread.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.sqrt("size") / PART)
    shared = written(spread.join(sizes, "bucket").select("node", "bucket", parts.alias("parts")), "near-buckets")
    # Both sides grow with the table, so neither is broadcast at any size.
    needed = texts.join(shared.select("node").distinct().hint("merge"), "node").dropDuplicates(["node"])
    found = written(needed.mapInPandas(windowed, "node long, windows binary"), "near-windows")
    cells = (
        shared.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("node", "bucket", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    dealt = cells.join(found.hint("merge"), "node").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "node")
    return dealt.mapInPandas(compared, "a long, b long").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def classified(docs: DataFrame) -> DataFrame:
    """The rows of near_classes, each with its row_hash as `row`."""
    text = docs.select("doc_id", text_or_empty().alias("text"), row_hash().alias("row"))
    rows = written(ids_as_text(text).mapInPandas(sketched, "doc_id string, row long, digest string, sketch array<long>").withColumn("doc_id", F.col("doc_id").cast("long")), "near-sketches")
    # Of rows with the same words, and later of a class, the smallest doc_id stands for all; a missing one comes last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("first")
    folded = written(rows.groupBy("digest").agg(first, F.count("*").alias("copies"), F.first("sketch").alias("sketch")).withColumn("node", F.col("first.row")), "near-texts")
    links = written(links_between(text.select(F.col("row").alias("node"), "text"), folded), "near-links")
    n_links = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    classes = written(
        folded.drop("sketch")
        .join(components(links), "node", "left")
        .join(n_links, "node", "left")
        .select("digest", "first", "copies", F.coalesce("root", "node").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links")),
        "near-classes",
    )
    whole = classes.groupBy("root").agg(F.sum("copies").alias("class_size"), F.min("first").alias("stays"))
    # Numbered before the join, which Spark can then split where one digest has very many rows.
    repeat = F.row_number().over(Window.partitionBy("row", "digest").orderBy("doc_id"))
    return (
        rows.select("doc_id", "row", "digest", repeat.alias("repeat"))
        .join(written(classes.join(whole, "root").select("digest", "n_links", "class_size", "stays"), "near-sizes"), "digest")
        .withColumn("kept", (F.col("row") == F.col("stays.row")) & (F.col("repeat") == 1))
        .select("doc_id", F.col("stays.doc_id").alias("class_id"), "n_links", "class_size", "kept", "row")
    )


def near_classes(docs: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id, class_id (the smallest doc_id of its
    class), n_links (links to texts of other words that hold the class
    together), class_size and kept (whether the row represents its class).

    A null text counts as empty; texts without words are one class, as are
    all texts with the same words. Texts of fewer than five words are only
    like texts with the same words. Rows without a doc_id, or with a repeated
    one, belong to the class of their text; one without never represents it if
    another can, and a class of such rows alone has no class_id. Of repeated
    rows all are returned, and one is kept. Other columns are ignored.
    """
    return classified(docs).drop("row")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of docs that represent their class, whole."""
    return one_row_each(docs, row_hash(), classified(docs).where("kept").select("row"))
