"""Corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import exact_dedup, language_model, mixing, near_duplicates, packing, personal_data, pieces, quality_rules, search, sharding, toxicity, warc
from eventflow.llm.staging import table
from eventflow.session import new_work_dir


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, votes and verdict of the quality rules for every document."""
    return quality_rules.judged(table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_dedup.find_copies(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 8 shards of nearly equal bytes."""
    placed = sharding.assign_shards(table(spark, data_dir, "documents"), 8)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix(table(spark, data_dir, "documents")).orderBy("finish", "doc_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its class of near-duplicates."""
    return near_duplicates.near_classes(table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training windows of 1024 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives, and the history read back from them."""
    return warc.archived(table(spark, data_dir, "pages"), new_work_dir(spark, "archives"))


def text_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, a language model's perplexity and verdict."""
    return language_model.classified(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    return personal_data.listed(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document. A third of the documents, by a
    checksum of the doc_id, is held out: no label of these is learned."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labels = table(spark, data_dir, "labels").where(~held_out)
    scores = toxicity.scored(table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every benchmark item, the ten documents most like it in words."""
    return search.best_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's subword ids, of their spans, and of the
    text that the ids spell."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = pieces.encoded(table(spark, data_dir, "documents"), model)
    sums = tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.concat("starts", "ends"), 256).alias("spans_sha256"),
        "ids",
    )
    decoded = F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    return pieces.decoded(sums, model).select("doc_id", "n_tokens", "ids_sha256", decoded, "spans_sha256")
