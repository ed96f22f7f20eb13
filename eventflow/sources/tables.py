"""Named Parquet tables in a data folder (``<data_dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A Parquet file with one row group is read by one task however large
    it is; JSON-heavy jobs over such a file would then run on one core.
    Scans split into fewer partitions than the cluster has cores are
    redistributed (round robin); others pay nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, data_dir: str, name: str, spread_rows: bool = False) -> DataFrame:
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if spread_rows else df


def drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The publisher outbox: draft_id, source, created_at, body."""
    return read_table(spark, data_dir, "event_drafts", spread_rows=True)


def source_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """A generic events table (event_id, ts, user_id, event_type, value, props)."""
    return read_table(spark, data_dir, "events")


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpointed offsets of ingest queries, one row per batch and partition."""
    return read_table(spark, data_dir, "stream_progress")
