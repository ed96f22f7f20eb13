"""The corpus pipeline: from raw documents to packed training windows.

Each stage takes (spark, docs, data_dir) and works on all that the stage
before it kept. `run` writes every stage's result under the session's shared
checkpoint folder, so that a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.llm import exact_dedup, mixing, near_duplicates, packing, quality_rules
from eventflow.llm.queries import default_tokenizer
from eventflow.llm.staging import table, written


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules, weighed together, accept."""
    return quality_rules.good_documents(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.distinct_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.distinct_documents(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out until sources have their target weights."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in training windows."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
