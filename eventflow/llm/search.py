"""Ranked lexical search: for each query, the documents that score highest.

Documents are first reduced to how often they hold each of the queries' terms.
Each task then ranks its documents in shards. A term's posting list is
clustered by document similarity and cut into blocks, and each block stores
the greatest weight of every term among its documents. These summaries bound
what a block's documents can score, so a block is skipped only when none of
them could enter the list of the best; all others are scored exactly. The best
of all tasks are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from eventflow.llm.staging import written

#: Bytes of a text that separate terms become spaces; only A to Z change case.
FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Queries whose terms travel to the tasks together; more take further passes.
QUERIES_PER_PASS = 5000
#: Terms of the queries that a task ranks together.
TERMS_PER_GROUP = 4096
#: Weights (documents x terms) that a shard holds.
SHARD_CELLS = 12_000_000
BLOCK = 32
SKETCH = 16
#: Stands for a missing doc_id, which ranks last among equal scores.
NO_ID = 2**63 - 1


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters."""
    return text.translate(FOLDED).split()


def best_matches(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the `top` documents for each row of
    queries(item_id, text), highest score first, equal scores by doc_id.

    Only scores above 0 count, so a query may find fewer or none. A null text
    has no terms. Repeated queries are answered each on their own, repeated
    documents ranked each on their own; one without a doc_id comes last among
    equals. Empty tables give an empty result. Other columns are ignored.
    """
    kind = queries.schema["item_id"].dataType.simpleString()
    asked = batched(queries.select("item_id", F.col("text").cast("binary")).toLocalIterator(), QUERIES_PER_PASS)
    found = [written(best_of_block(docs, block, top, kind), "matches") for block in asked]
    if not found:
        found = [docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def best_of_block(docs: DataFrame, queries: tuple[Row, ...], top: int, kind: str) -> DataFrame:
    """The best matches of a bounded number of queries."""
    asked = [Counter(terms_of(q.text or b"")) for q in queries]
    codes = {term: i for i, term in enumerate(dict.fromkeys(t for terms in asked for t in terms))}
    index = written(counted(docs, codes), "term-counts")
    size = index.where("words > 0").agg(F.count("*").alias("documents"), F.sum("words").alias("words")).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # at most one row a term
    weights = np.zeros(len(codes))
    for term, n in held:
        weights[term] = math.floor(1000 * math.log((2 * size.documents + 2) / (2 * n + 1)))
    groups = grouped([{codes[t]: n for t, n in terms.items()} for terms in asked])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(group, weights, top) for group in groups]
        for batch in batches:
            for postings in shards(batch, size.documents, size.words, len(codes)):
                for group in best:
                    group.search(*postings)
        rows = [row for group in best for row in group.rows()]
        if rows:
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)], ["query", "doc_id", "score"])

    near = index.where(F.size("terms") > 0).mapInArrow(run, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)], f"query long, item_id {kind}")
    doc_id = F.when(F.col("doc_id") < NO_ID, F.col("doc_id")).alias("doc_id")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", doc_id, "score")


def counted(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """doc_id, words (all terms with repeats), and the terms of codes that the
    document holds, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, terms, counts = [], [], []
            for text in batch.column("text"):
                found = terms_of(text.as_py() or b"")
                held = {codes[t]: n for t, n in Counter(found).items() if t in codes}
                words.append(len(found))
                terms.append(list(held))
                counts.append(list(held.values()))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (terms, counts)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(words, pa.int64()), *lists], ["doc_id", "words", "terms", "counts"])

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(doc_id, F.col("text").cast("binary")).mapInArrow(run, "doc_id long, words long, terms array<int>, counts array<int>")


def grouped(asked: list[dict[int, int]]) -> list[dict[int, dict[int, int]]]:
    """Queries, numbered, in groups of a bounded number of terms."""
    groups: list[dict[int, dict[int, int]]] = []
    held: set[int] = set()
    for i, terms in enumerate(asked):
        if not groups or len(held | terms.keys()) > TERMS_PER_GROUP:
            groups.append({})
            held = set()
        groups[-1][i] = terms
        held |= terms.keys()
    return groups


def shards(batch: pa.RecordBatch, documents: int, words: int, n_terms: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Parts of a batch: its doc_ids, and a row, term and weight per posting.

    A term weighs more the more often a document holds it, less and less so,
    and less in a document of more than average length."""
    rows = max(BLOCK, SHARD_CELLS // max(1, min(n_terms, TERMS_PER_GROUP)))
    for first in range(0, batch.num_rows, rows):
        part = batch.slice(first, rows)
        lengths = np.array([25 + 75 * n * documents // words for n in part.column("words").to_pylist()], np.int64)
        row = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
        counts = part.column("counts").flatten().to_numpy().astype(np.int64)
        weight = 1_000_000_000 * counts // (1000 * counts + 8 * lengths[row])
        yield part.column("doc_id").to_numpy(), row, part.column("terms").flatten().to_numpy(), weight


class Best:
    """The best documents so far for a group of queries.

    Weights are whole numbers below 2**53 in sum, so float arithmetic on them
    is exact."""

    def __init__(self, group: dict[int, dict[int, int]], weights: np.ndarray, top: int) -> None:
        self.queries = list(group)
        self.terms = np.unique([t for terms in group.values() for t in terms]).astype(np.int64)
        self.factors = np.zeros((len(self.terms), len(group)))
        for i, terms in enumerate(group.values()):
            at = np.searchsorted(self.terms, list(terms))
            self.factors[at, i] = weights[list(terms)] * np.array(list(terms.values()))
        self.asked = [np.flatnonzero(column) for column in self.factors.T]
        # Rare terms first: they raise the scores to beat before long lists come.
        self.order = np.argsort(-weights[self.terms], kind="stable")
        self.top = top
        self.found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in group]
        self.least = np.ones(len(group))  # a score to be at least
        self.sketcher = np.random.default_rng(0).choice(np.float32([-1, 1]), (len(self.terms), SKETCH))

    def search(self, doc_ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> None:
        """Take the best of a shard's documents in."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1) if len(self.terms) else terms
        known = self.terms[at] == terms if len(self.terms) else np.zeros(0, bool)
        if not known.any():
            return
        rows, at = rows[known], at[known]
        matrix = np.zeros((len(doc_ids), len(self.terms)), np.float32)
        matrix[rows, at] = weights[known]
        sketches = matrix @ self.sketcher
        sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1)
        by_term = rows[np.argsort(at, kind="stable")]
        ends = np.cumsum(np.bincount(at, minlength=len(self.terms)))
        seen = np.zeros((len(self.queries), len(doc_ids)), bool)
        # A document that holds an earlier term of a query is done with, so
        # only the terms still to come count towards what others can score.
        ahead = self.factors.copy()
        most = matrix.max(axis=0)
        reach = most @ ahead
        for term in self.order:
            postings = by_term[ends[term - 1] if term else 0 : ends[term]]
            asking = np.flatnonzero((ahead[term] > 0) & (reach >= self.least))
            if len(postings) and len(asking):
                blocks = clustered(postings, sketches)
                if len(blocks) > 1:
                    terms = np.flatnonzero(ahead[:, asking].any(axis=1))
                    summaries = matrix[blocks[:, :, None], terms].max(axis=1)
                    bounds = summaries.astype(np.float64) @ ahead[np.ix_(terms, asking)]
                else:  # scoring its documents costs no more than a summary
                    bounds = np.full((1, len(asking)), np.inf)
                for i, open_blocks in zip(asking, (bounds >= self.least[asking]).T):
                    near = np.zeros(len(doc_ids), bool)
                    near[blocks[open_blocks]] = True
                    near = np.flatnonzero(near & ~seen[i])
                    seen[i, near] = True
                    if len(near):
                        self.take(i, doc_ids[near], matrix[near[:, None], self.asked[i]])
            reach -= most[term] * ahead[term]
            ahead[term] = 0

    def take(self, query: int, doc_ids: np.ndarray, weights: np.ndarray) -> None:
        """Score documents, given their weights of a query's terms, and keep
        the best."""
        scores = weights.astype(np.float64) @ self.factors[self.asked[query], query]
        good = scores >= self.least[query]
        if not good.any():
            return
        scores = np.concatenate([self.found[query][0], scores[good]])
        doc_ids = np.concatenate([self.found[query][1], doc_ids[good]])
        best = np.lexsort((doc_ids, -scores))[: self.top]
        self.found[query] = scores[best], doc_ids[best]
        if len(best) == self.top:
            self.least[query] = scores[best[-1]]

    def rows(self) -> Iterator[tuple[int, int, int]]:
        for query, (scores, doc_ids) in zip(self.queries, self.found):
            for score, doc_id in zip(scores, doc_ids):
                yield query, int(doc_id), int(score)


def clustered(postings: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """A posting list as blocks of similar documents: each document joins the
    most similar of some of them, spread over the list. The last block is
    filled up with its last document."""
    if len(postings) <= BLOCK:
        return postings.reshape(1, -1)
    near = sketches[postings] @ sketches[postings[::BLOCK]].T
    postings = postings[np.argsort(near.argmax(axis=1), kind="stable")]
    missing = -len(postings) % BLOCK
    return np.concatenate([postings, np.repeat(postings[-1:], missing)]).reshape(-1, BLOCK)
