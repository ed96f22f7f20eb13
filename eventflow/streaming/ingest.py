"""The ingest stream: topic messages to the versioned events table.

Each micro-batch is cleaned with the batch transform and written by
``foreachBatch`` as one table version, ``<table>/version=<batch id>/``.
Writing a version overwrites that folder, so a batch replayed after a
failure (Spark re-runs the last planned batch with the same offsets)
replaces its own partial output instead of adding rows twice. Rejected
records go to a quarantine table laid out the same way, and the kept and
rejected counts of each batch to ``<table>/_batches``.

A new checkpoint restarts batch ids at 0, which would overwrite old
versions, so starting a fresh checkpoint on a table that already holds
data is refused. With the Delta connector the batch is instead appended
to a Delta table, made idempotent by Delta's transaction identifiers.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventflow.operators.ingest import CLEAN_COLUMNS, parse_records
from eventflow.session import finished_folders

DEFAULT_TRIGGER = "10 seconds"
BATCH_COUNTS = "batch_id bigint, kept bigint, rejected bigint"


def _has_entries(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and holds anything (any Hadoop filesystem)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return len(fs.listStatus(hpath)) > 0


def _table_has_versions(spark: SparkSession, table_dir: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(s.getPath().getName().startswith("version=") for s in fs.listStatus(hpath))


def _write_version(df: DataFrame, table_dir: str, batch_id: int, sink_format: str, app_id: str) -> None:
    """Write one batch's rows so that a replay of the batch replaces them.

    Parquet: the folder ``version=<batch id>`` is overwritten. Delta: an
    append made idempotent by Delta's (txnAppId, txnVersion) pair, which
    skips a batch id already written by this query; new columns merge
    into the table schema.
    """
    if sink_format == "delta":
        (
            df.write.format("delta")
            .mode("append")
            .option("mergeSchema", "true")
            .option("txnAppId", app_id)
            .option("txnVersion", batch_id)
            .save(table_dir)
        )
    else:
        df.write.mode("overwrite").parquet(f"{table_dir}/version={batch_id}")


def write_batch(
    table_dir: str, quarantine_dir: str | None, sink_format: str = "parquet", app_id: str = "eventflow-ingest"
) -> Callable[[DataFrame, int], None]:
    """The foreachBatch function: clean one micro-batch, write it as a version."""

    def run(batch: DataFrame, batch_id: int) -> None:
        # One processing time for the whole batch: its kept and rejected rows.
        stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        parsed = parse_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Counted while the rows are written, without a job of its own.
            counts = Observation()
            counted = parsed.observe(
                counts, F.count(F.when(F.col("reason").isNull(), 1)).alias("kept"), F.count("reason").alias("rejected")
            )
            clean = counted.where(F.col("reason").isNull()).select(
                *[c for c in CLEAN_COLUMNS if c != "ingested_at"], stamp.alias("ingested_at")
            )
            _write_version(clean, table_dir, batch_id, sink_format, app_id)
            rejected = parsed.where(F.col("reason").isNotNull()).select(
                "topic", "partition", "offset", "json_str", "reason", stamp.alias("ingested_at")
            )
            if quarantine_dir:
                _write_version(rejected, quarantine_dir, batch_id, sink_format, app_id + "-rejects")
            row = batch.sparkSession.createDataFrame([(batch_id, counts.get["kept"], counts.get["rejected"])], BATCH_COUNTS)
            row.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/_batches/batch={batch_id}")
        finally:
            parsed.unpersist()

    return run


def start_ingest(
    spark: SparkSession,
    source: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    quarantine_dir: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    query_name: str | None = None,
    sink_format: str = "parquet",
) -> StreamingQuery:
    """Start the ingest stream over ``source`` (a streaming envelope
    DataFrame from ``eventflow.sources.topic``). Returns the running query.

    ``trigger`` is the processing-time interval; ``available_now`` instead
    reads everything available at start, in one or more batches, then
    stops (a bounded backfill). ``sink_format`` is "parquet" (version
    folders) or "delta" (when the Delta connector is present).
    """
    # Offsets are logged before a batch runs, so they also mark a query that stopped in its first batch.
    fresh_checkpoint = not _has_entries(spark, os.path.join(checkpoint_dir, "offsets"))
    if sink_format == "parquet" and fresh_checkpoint and _table_has_versions(spark, table_dir):
        raise RuntimeError(
            f"refusing to start a new checkpoint at {checkpoint_dir}: table {table_dir} already holds "
            "versions, and restarted batch ids would overwrite them"
        )
    app_id = f"eventflow-ingest:{checkpoint_dir}"
    writer = source.writeStream.foreachBatch(write_batch(table_dir, quarantine_dir, sink_format, app_id)).option(
        "checkpointLocation", checkpoint_dir
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def last_version(spark: SparkSession, table_dir: str, version: int | None = None) -> int:
    """The newest version whose write finished, at or before ``version``.

    Versions are written in order, so all before it are finished too."""
    versions = [v for v in finished_folders(spark, table_dir, "version") if version is None or v <= version]
    if not versions:
        raise FileNotFoundError(f"no committed versions under {table_dir}")
    return versions[-1]


def read_ingested(spark: SparkSession, table_dir: str, version: int | None = None, schema: StructType | None = None) -> DataFrame:
    """Read the table the ingest writes, optionally as of a version.

    Only versions whose write finished are read, so a reader never sees a
    batch that is still being written or was cut short. Spark finds the
    version folders itself and reads those asked for.

    The columns are those of the newest version read, so no other file is
    opened to learn them; a column that earlier versions lack reads NULL
    there. Pass ``schema`` to read columns that newer versions no longer have.
    """
    newest = last_version(spark, table_dir, version)
    columns = schema or spark.read.parquet(f"{table_dir}/version={newest}").schema
    return spark.read.schema(columns).parquet(table_dir).where(F.col("version") <= newest)


def batch_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Kept and rejected records per ingested batch."""
    return spark.read.parquet(f"{table_dir}/_batches").select("batch_id", "kept", "rejected")


def run_ingest(
    spark: SparkSession,
    source: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    quarantine_dir: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
) -> None:
    """Start the ingest stream and block until it is stopped."""
    start_ingest(spark, source, table_dir, checkpoint_dir, quarantine_dir, trigger).awaitTermination()
