"""Topic sources: Kafka when its connector is on the classpath, otherwise a
folder of Parquet files holding Kafka's envelope columns (the file twin).

Both give the same columns, so every operator works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from eventflow.sources.tables import read_table

# Kafka's record envelope as Spark's Kafka source exposes it.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

DEFAULT_TOPIC = "user-events"


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``topic_records`` table of a data folder (one row per message)."""
    return read_table(spark, data_dir, "topic_records", spread_rows=True)


def read_topic_files(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic kept as Parquet envelope files."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_topic_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
) -> DataFrame:
    """Batch read of a Kafka topic, from the earliest offsets by default."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .load()
    )


def stream_topic_files(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Streaming read of envelope files arriving in ``folder``.

    Each new file is read once; the stream's checkpoint records which files
    were read, as Kafka offsets would be. ``min_partitions`` spreads each
    micro-batch over at least that many tasks (round robin), as Kafka's
    ``minPartitions`` does, for when a batch is a few large files.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(folder)
    return df.repartition(min_partitions) if min_partitions else df


def stream_topic_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a Kafka topic. A new query starts at the latest
    offsets; lost offsets do not fail it. ``min_partitions`` lets Spark
    split large topic partitions over more tasks, and
    ``max_offsets_per_trigger`` splits a backlog into several batches."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()
