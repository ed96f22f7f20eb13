"""Toxicity scores that don't depend on who a text mentions.

A logistic regression scores a text by the words, and beginnings of words,
that occur in it. Classifiers of this kind learn that mere mentions of some
groups are toxic if abuse often names them. So each labelled text with
identity terms is paired with its counterfactual, in which every term is
swapped for another, and training penalises any difference between the two
scores.

Features are chosen from counts over all labelled texts used; the regression
itself is small enough to be fitted on the driver, on a bounded sample.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.staging import ids_as_text, text_or_empty, written

#: Labelled documents to fit on, and features to choose.
SAMPLE, FEATURES = 10_000, 600
#: Lengths of the beginnings of words that are features, so inflected and compound words count.
BEGINNINGS = (4, 5, 6, 7)
#: Features found in fewer labelled documents are left out.
LEAST_DOCUMENTS = 8
#: Weights of the penalties for counterfactual differences and for large weights.
FAIRNESS, SHRINKAGE = 5.0, 1e-4
STEPS = 800
#: Pairs of identity terms that swap places in a counterfactual text.
SWAPS = (
    ("women", "men"), ("woman", "man"), ("female", "male"), ("girls", "boys"), ("girl", "boy"),
    ("muslims", "christians"), ("muslim", "christian"), ("jews", "hindus"), ("jewish", "hindu"), ("islam", "christianity"),
    ("black", "white"), ("african", "european"), ("asian", "american"), ("immigrants", "citizens"), ("immigrant", "citizen"),
    ("gay", "straight"), ("lesbian", "heterosexual"), ("transgender", "cisgender"), ("disabled", "healthy"), ("old", "young"),
)
WORD = re.compile(r"\w+")
OTHER = {a: b for pair in SWAPS for a, b in (pair, pair[::-1])}


def features(words: Iterable[str]) -> set[str]:
    found = set(words)
    return found | {f"{w[:n]}*" for w in found for n in BEGINNINGS if len(w) > n}


def words_in(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"toxic": batch["toxic"], "features": [sorted(features(words_in(t))) for t in batch["text"]]})


def chosen(sample: DataFrame) -> list[str]:
    """The features whose share of documents differs most between labels."""
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < n:
        return []
    found = sample.mapInPandas(listed, "toxic int, features array<string>").select("toxic", F.explode("features").alias("feature"))
    counts = found.groupBy("feature").agg(F.count("*").alias("all"), F.sum("toxic").alias("toxic")).where(F.col("all") >= LEAST_DOCUMENTS)
    share = F.col("all") / n
    difference = F.col("toxic") / toxic - (F.col("all") - F.col("toxic")) / (n - toxic)
    score = F.abs(difference) / F.sqrt(F.greatest(share * (1 - share), F.lit(1 / n)))
    return [r["feature"] for r in counts.orderBy(score.desc(), "feature").limit(FEATURES).select("feature").collect()]


def placed(vocabulary: dict[str, int]):
    """Per labelled text: the places of its features, and those of its counterfactual."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [words_in(t) for t in batch["text"]]
            swapped = [{OTHER.get(w, w) for w in ws} for ws in words]
            places = lambda sets: [[vocabulary[f] for f in features(ws) if f in vocabulary] for ws in sets]
            yield pd.DataFrame({"toxic": batch["toxic"], "own": places(words), "swapped": places(swapped)})

    return run


def fitted(labels: np.ndarray, own: np.ndarray, swapped: np.ndarray) -> np.ndarray:
    """Weights, the last one constant: gradient descent with momentum on the
    log-loss and the mean squared difference of counterfactual scores."""
    n = len(labels)
    changed = (own != swapped).any(axis=1)
    difference = own[changed] - swapped[changed]
    # The largest curvature, by power iteration, bounds the steps that converge.
    direction = np.ones(own.shape[1], np.float32)
    for _ in range(30):
        direction /= np.linalg.norm(direction)
        direction = own.T @ (own @ direction) / (4 * n) + 2 * FAIRNESS * (difference.T @ (difference @ direction)) / n
    rate = 1.5 / (float(np.linalg.norm(direction)) + SHRINKAGE)
    weights = np.zeros(own.shape[1], np.float32)
    speed = np.zeros_like(weights)
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-(own @ weights))) - labels
        slope = own.T @ error / n + SHRINKAGE * weights
        slope += 2 * FAIRNESS * (difference.T @ (difference @ weights)) / n
        speed = 0.9 * speed - rate * slope
        weights += speed
    return weights


def scorer(weights: dict[str, float], constant: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[str, ...]] = {}  # weighted features of words seen before

        def telling(word: str) -> tuple[str, ...]:
            if word not in known:
                if len(known) > 300_000:
                    known.clear()
                known[word] = tuple(f for f in features([word]) if f in weights)
            return known[word]

        for batch in batches:
            found = ({f for w in words_in(t) for f in telling(w)} for t in batch["text"])
            scores = [1 / (1 + math.exp(-max(-50.0, min(50.0, constant + sum(weights[f] for f in sorted(fs)))))) for fs in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})

    return run


def scored(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id and score, 0 to 1, higher if toxic.

    labelled(doc_id, toxic) names the documents to learn from; at most SAMPLE
    of them, chosen by a hash of the doc_id, are used. Nothing but a text's
    words enters its score. A null or empty text has the score of a text
    without telling words. Labels of one kind only, or none, give every text
    the score of their share (or 0). Repeated rows get equal scores; other
    columns are ignored.
    """
    text = docs.select(F.col("doc_id"), text_or_empty().alias("text"))
    few = labelled.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    few = few.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE)
    sample = written(text.join(F.broadcast(few), "doc_id"), "labelled-texts")
    vocabulary = {f: i for i, f in enumerate(chosen(sample))}
    rows = sample.mapInPandas(placed(vocabulary), "toxic int, own array<int>, swapped array<int>").toArrow()
    labels = rows["toxic"].to_numpy().astype(np.float32)
    if vocabulary:

        def matrix(column: str) -> np.ndarray:
            values = np.zeros((len(labels), len(vocabulary) + 1), np.float32)
            values[:, -1] = 1
            lengths = rows[column].combine_chunks().value_lengths().to_numpy()
            values[np.repeat(np.arange(len(labels)), lengths), rows[column].combine_chunks().flatten().to_numpy()] = 1
            return values

        found = fitted(labels, matrix("own"), matrix("swapped")).tolist()
    else:
        share = float(labels.mean()) if len(labels) else 0.0
        found = [math.log(max(share, 1e-9) / max(1 - share, 1e-9))]
    weights = dict(zip(vocabulary, found))
    return ids_as_text(text).mapInPandas(scorer(weights, found[-1]), "doc_id string, score double").withColumn("doc_id", F.col("doc_id").cast("long"))
