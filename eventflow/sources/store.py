"""Versioned event tables described by their file log.

A table is a set of Parquet data files plus a log saying which commit
(version) added each file and which compaction removed it:

* rows    - one row per row of each data file, with ``file_path``;
* files   - one row per data file (path, table_path, added_version,
            removed_version, size_bytes, modification_time);
* commits - one row per committed version (table_path, version,
            commit_ts, operation, operation_parameters).

A snapshot reads only the live files; a read as of version V reads the
files added at or before V and not yet removed at V. Files that no
commit names are never read, though a plain directory listing would.

The file log is metadata: one row per file, small next to the rows. The
file list joined to the rows is broadcast when one count of the whole log
proves it small (``log_is_small``), so the rows are never shuffled to find
their file; beyond the bound Spark plans a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.sizing import MAX_BROADCAST_ROWS
from eventflow.sources.tables import read_table
from eventflow.streaming.ingest import last_version, read_ingested

# Data columns of the events table, in stored order.
DATA_COLUMNS = (
    "event_id",
    "user_id",
    "event_type",
    "product_id",
    "amount",
    "kafka_ts",
    "event_ts",
    "ingested_at",
    "session_id",
)

# Operations that write or drop rows a table already had, but append none.
REWRITES = ("OPTIMIZE", "DEDUPLICATE", "DELETE", "RESTORE")

# The columns shown in the live events list.
DISPLAY_COLUMNS = ("event_id", "user_id", "event_type", "product_id", "amount", "event_ts", "ingested_at")


@dataclass(frozen=True)
class EventTables:
    rows: DataFrame
    files: DataFrame
    commits: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "EventTables":
        return cls(
            rows=read_table(spark, data_dir, "event_store"),
            files=read_table(spark, data_dir, "store_files"),
            commits=read_table(spark, data_dir, "store_commits"),
        )

    @cached_property
    def log_is_small(self) -> bool:
        """Whether the whole file log has at most ``MAX_BROADCAST_ROWS`` rows.

        Every file list and every per-table result is no larger than the
        log, so this one count (metadata only) bounds them all and decides
        every broadcast of a job over these tables.
        """
        return self.files.count() <= MAX_BROADCAST_ROWS

    def small(self, df: DataFrame) -> DataFrame:
        """``df`` (a subset of the log, or one row per table) marked for
        broadcast when the log is proven small."""
        return F.broadcast(df) if self.log_is_small else df

    @classmethod
    def from_ingest_table(cls, spark: SparkSession, table_dir: str, table_path: str | None = None) -> "EventTables":
        """Describe a table written by the ingest stream (``version=<batch>``
        folders) as rows, files and commits, so that history, as-of reads,
        metrics and compaction work on it too.

        Files and commits come from a listing of the data files, whose content
        is not read for it, so versions without rows are there too. Each
        version folder is one streaming commit, dated by its newest file.
        """
        name = table_path or table_dir
        data = read_ingested(spark, table_dir)
        meta = F.col("_metadata")
        rows = data.select(
            *[c for c in data.columns if c != "version"], meta["file_path"].alias("file_path")
        )
        listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_dir)
        listing = listing.where(F.col("version") <= last_version(spark, table_dir))
        files = (
            listing.select(
                meta["file_path"].alias("path"),
                F.col("version").cast("bigint").alias("added_version"),
                meta["file_size"].alias("size_bytes"),
                meta["file_modification_time"].alias("modification_time"),
            )
            .select(
                "path",
                F.lit(name).alias("table_path"),
                "added_version",
                F.lit(None).cast("bigint").alias("removed_version"),
                "size_bytes",
                "modification_time",
            )
        )
        commits = files.groupBy("table_path", F.col("added_version").alias("version")).agg(
            F.max("modification_time").alias("commit_ts")
        ).select(
            "table_path",
            "version",
            "commit_ts",
            F.lit("STREAMING UPDATE").alias("operation"),
            F.to_json(F.struct(F.lit("Append").alias("outputMode"), F.col("version").cast("string").alias("epochId"))).alias(
                "operation_parameters"
            ),
        )
        return cls(rows=rows, files=files, commits=commits)

    # -- file sets -------------------------------------------------------

    def live_files(self) -> DataFrame:
        f = self.files
        return f.where(f.added_version.isNotNull() & f.removed_version.isNull())

    def files_as_of(self, version: int) -> DataFrame:
        """Files live at ``version``, for tables that have that version."""
        f = self.files
        live = f.where(
            (f.added_version <= F.lit(version))
            & (f.removed_version.isNull() | (f.removed_version > F.lit(version)))
        )
        having = self.tables_with_version(version)
        return live.join(having, "table_path", "left_semi")

    def tables_with_version(self, version: int) -> DataFrame:
        return (
            self.commits.groupBy("table_path")
            .agg(F.max("version").alias("max_version"))
            .where(F.col("max_version") >= F.lit(version))
            .select("table_path")
        )

    def table_paths(self) -> DataFrame:
        """Every table named by the file listing."""
        return self.files.select("table_path").distinct()

    # -- row reads -------------------------------------------------------

    def rows_in(self, files: DataFrame, *file_cols: str) -> DataFrame:
        """Rows of the given files, with table_path (and any other file
        columns asked for) in front of the data columns."""
        picked = self.small(files.select(F.col("path").alias("file_path"), "table_path", *file_cols))
        return self.rows.join(picked, "file_path", "inner").select(
            "table_path", *file_cols, *_data_columns(self.rows)
        )

    def snapshot(self) -> DataFrame:
        """Current rows of every table (repeats kept)."""
        return self.rows_in(self.live_files())

    def as_of(self, version: int) -> DataFrame:
        return self.rows_in(self.files_as_of(version))

    def table_as_of(self, table_path: str, version: int) -> DataFrame:
        """One table's rows as of ``version``; fails when it has no such version."""
        top = (
            self.commits.where(F.col("table_path") == F.lit(table_path)).agg(F.max("version")).collect()[0][0]
        )
        if top is None or version < 0 or version > top:
            raise ValueError(f"table {table_path} has no version {version} (latest: {top})")
        return self.as_of(version).where(F.col("table_path") == F.lit(table_path))

    def raw_scan(self) -> DataFrame:
        """Rows of every data file found under a table, live or not, as a
        directory listing reads them."""
        return self.rows_in(self.files.select("path", "table_path").distinct())


def read_data_files(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """Every top-level ``*.parquet`` data file under ``table_dir``, ignoring
    any log, unioned by column name (a column missing from a file reads
    NULL). No data files gives an empty frame, not an error; pass
    ``schema`` to give that frame its columns."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    has_files = fs.exists(hpath) and any(
        st.isFile() and st.getPath().getName().endswith(".parquet") for st in fs.listStatus(hpath)
    )
    if not has_files:
        return spark.createDataFrame([], schema if schema is not None else "event_id string")
    return (
        spark.read.option("mergeSchema", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "false")
        .parquet(table_dir)
    )


def _data_columns(rows: DataFrame) -> list[Column]:
    """The data columns in stored order (a missing one reads NULL), then
    any columns added to the table later."""
    present = set(rows.columns)
    known = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in DATA_COLUMNS]
    added = [F.col(c) for c in rows.columns if c not in DATA_COLUMNS and c != "file_path"]
    return known + added
