"""Joining with a small side only when it is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One row per data file or per table version is metadata; two million such
# rows of a few hundred bytes stay well under a gigabyte.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is a job over the (small, metadata) side only. Above the
    bound the frame is returned unmarked and Spark plans a shuffle join
    (or converts it at run time when adaptive execution finds it small).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def partitions_for(spark: SparkSession, size_bytes: int, bytes_per_partition: int = 64 * 1024 * 1024) -> int:
    """Enough partitions that each holds about ``bytes_per_partition`` of data
    files, and never fewer than the session's shuffle partitions."""
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(base, -(-size_bytes // bytes_per_partition))
