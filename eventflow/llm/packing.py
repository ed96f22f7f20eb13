"""Packing documents into training windows with their lexical neighbours.

A document's tokens, with a separator at the end, fill whole windows first.
What is left over shares windows with the remainders of related documents:
within a shard, an inverted index over token ids scores the remainders that
are still unused against a seed by BM25, and the best fill the seed's window;
the last one is cut where the window ends. Only a shard's last window can
have room left.

A shard holds a bounded number of documents. Before they are dealt to shards,
all documents are sorted by the token that a weighted min-hash picks: of all
tokens it may pick, it favours rare ones, and two documents pick the same one
the more often the more such tokens they share. So related documents meet in a
shard wherever they lie in the table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.staging import ids_as_text, text_or_empty, written
from eventflow.llm.tokens import TokenIds

WINDOW = 1024
SEPARATOR = 0
DOCUMENTS_PER_SHARD = 4096
#: A seed asks for its terms of highest weight, and takes from its best neighbours.
QUERY_TERMS = 12
#: BM25's usual parameters: saturation of term counts and weight of length.
K1, B = 1.2, 0.75
#: Shards that a task handles in turn.
SHARDS_PER_TASK = 16
HASH = np.uint32(2654435761)

PIECES = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Shard:
    """Remainders of a shard's documents with a BM25 index over their ids."""

    def __init__(self, rests: list[np.ndarray]) -> None:
        self.rests = rests
        self.used = np.array([len(r) == 0 for r in rests])
        lengths = np.array([len(r) for r in rests], np.int64)
        ids = np.concatenate(rests).astype(np.int64) if rests else np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(rests)), lengths)
        pairs, counts = np.unique(ids * len(rests) + owner, return_counts=True)
        terms, self.documents = np.divmod(pairs, max(1, len(rests)))
        n_terms = int(terms[-1]) + 1 if len(terms) else 0
        df = np.bincount(terms, minlength=n_terms)
        self.first = np.concatenate(([0], np.cumsum(df)))
        idf = np.log1p((len(rests) - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * lengths / max(1.0, lengths.mean() if len(lengths) else 1.0))
        self.weights = idf[terms] * counts * (K1 + 1) / (counts + norm[self.documents])
        # Terms of each document by falling weight, to ask with; one that occurs nowhere else finds nothing.
        useful = np.flatnonzero(df[terms] > 1)
        order = useful[np.lexsort((terms[useful], -self.weights[useful], self.documents[useful]))]
        self.query_terms = terms[order]
        self.query_first = np.searchsorted(self.documents[order], np.arange(len(rests) + 1))

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents that share the seed's telling terms, best first."""
        asked = self.query_terms[self.query_first[seed] : self.query_first[seed + 1]][:QUERY_TERMS]
        if not len(asked):
            return asked
        places = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in asked])
        places = places[~self.used[self.documents[places]]]
        found, at = np.unique(self.documents[places], return_inverse=True)
        scores = np.bincount(at, self.weights[places], len(found))
        return found[np.lexsort((found, -scores))]

    def windows(self) -> Iterator[list[tuple[int, int, int]]]:
        """Windows as pieces (document, start, end) of remainders."""
        begin = np.zeros(len(self.rests), np.int64)
        left = np.array([len(r) for r in self.rests], np.int64)
        order = np.lexsort((np.arange(len(left)), -left)).tolist()
        following = 0
        for seed in order:
            if self.used[seed]:
                continue
            self.used[seed] = True
            window = [(seed, int(begin[seed]), int(begin[seed] + left[seed]))]
            room = WINDOW - int(left[seed])
            near = iter(self.neighbours(seed).tolist()) if room else iter(())
            while room:
                other = next(near, None)
                if other is None:
                    # No related document is left: take the next unused one.
                    while following < len(order) and self.used[order[following]]:
                        following += 1
                    if following == len(order):
                        break
                    other = order[following]
                taken = min(room, int(left[other]))
                window.append((other, int(begin[other]), int(begin[other]) + taken))
                begin[other] += taken
                left[other] -= taken
                room -= taken
                self.used[other] = left[other] == 0
            yield window


def crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def telling_token(ids: np.ndarray) -> int:
    """The token that a weighted min-hash picks, with its hash in front, so
    that picks are spread evenly; 0 without tokens.

    Byte-pair merges are numbered from common to rare, so a token's id tells
    how rare it is, and its weight is the square of that."""
    if not len(ids):
        return 0
    ids = np.unique(ids)
    hashes = ids * HASH
    waits = -np.log((hashes + 1.0) / 2.0**32) / (ids + 1.0) ** 2
    picked = waits.argmin()
    return int(hashes[picked]) << 16 | int(ids[picked]) & 0xFFFF


def tokenised(encoder: TokenIds):
    """Per document: its token count, a checksum of each whole window, the
    remaining ids and a min-hash of them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode(text), np.uint32(SEPARATOR))
                whole = len(ids) // WINDOW * WINDOW
                rest = ids[whole:]
                near = telling_token(rest[:-1])  # without the separator
                rows.append((doc_id, len(ids), [crc(ids[i : i + WINDOW]) for i in range(0, whole, WINDOW)], rest.astype(encoder.dtype).tobytes(), near))
            yield pd.DataFrame(rows, columns=["doc_id", "doc_tokens", "whole", "rest", "near"])

    return run


def in_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of a partition, a shard at a time."""
    held = []
    for batch in batches:
        held.append(batch)
        while sum(map(len, held)) >= DOCUMENTS_PER_SHARD:
            rows = pd.concat(held, ignore_index=True)
            yield rows[:DOCUMENTS_PER_SHARD]
            held = [rows[DOCUMENTS_PER_SHARD:]]
    if sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)


def packed(dtype: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 32
        for rows in in_shards(batches):
            pieces = []
            doc_ids, tokens = rows["doc_id"].tolist(), rows["doc_tokens"].tolist()
            for i, sums in enumerate(rows["whole"]):
                for k, value in enumerate(sums):
                    pieces.append((doc_ids[i], k * WINDOW, WINDOW, int(value), tokens[i], sequence, 0))
                    sequence += 1
            rests = [np.frombuffer(x, dtype) for x in rows["rest"]]
            for window in Shard(rests).windows():
                offset = 0
                for i, start, end in window:
                    before = tokens[i] - len(rests[i])
                    pieces.append((doc_ids[i], before + start, end - start, crc(rests[i][start:end]), tokens[i], sequence, offset))
                    offset += end - start
                sequence += 1
            yield pd.DataFrame(pieces, columns=[c.split()[0] for c in PIECES.split(", ")])

    return run


def pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per piece of a document: doc_id, start and length in its token
    ids, ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens
    (with the separator), and the sequence_id and offset where it lies.

    tokenizer: path of a byte-level tokenizer's file, read once by the driver.
    A null or empty text is a separator alone. Repeated rows are packed each
    on its own. An empty table gives an empty result. Other columns are
    ignored.
    """
    encoder = TokenIds(tokenizer)
    text = docs.select("doc_id", text_or_empty().alias("text"))
    rows = written(ids_as_text(text).mapInPandas(tokenised(encoder), "doc_id string, doc_tokens long, whole array<long>, rest binary, near long"), "token-ids")
    shards = max(1, -(-rows.count() // DOCUMENTS_PER_SHARD))
    tasks = max(-(-shards // SHARDS_PER_TASK), min(shards, docs.sparkSession.sparkContext.defaultParallelism * 4))
    dealt = rows.repartitionByRange(tasks, "near", "doc_id", F.crc32("rest")).sortWithinPartitions("near", "doc_id", "rest")
    return dealt.mapInPandas(packed(encoder.dtype), PIECES).withColumn("doc_id", F.col("doc_id").cast("long"))
