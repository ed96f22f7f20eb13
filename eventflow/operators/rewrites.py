"""Correcting events tables: removing repeats, erasing users, rolling back.

Each correction is one new version of the tables that it changes. Files that
it replaces stay until a vacuum, so earlier versions can still be read and
every correction can be undone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators.maintenance import commit_rewrite, next_versions, rows_per_file, with_commits
from eventflow.operators.sizing import broadcast_if_small
from eventflow.sources.store import EventTables

# Rows that agree in these are the same event; an equal event_id is not enough.
EVENT = ("event_id", "user_id", "event_type", "product_id", "amount", "event_ts")


def deduplicate(tables: EventTables, output_dir: str) -> EventTables:
    """Rewrite the files that repeat events, so that each table holds every
    event once. Of its deliveries the first stays: the least kafka_ts, then
    ingested_at, then session_id (none last).

    Only files that lose a row are rewritten. Their other rows are copied
    without a shuffle, so they keep their order in time."""
    spark = tables.rows.sparkSession
    rows = tables.rows_in(tables.live_files(), "path")
    key = ["table_path", *EVENT]
    others = [c for c in rows.columns if c not in (*key, "path", "kafka_ts", "ingested_at", "session_id")]
    delivery = F.struct("kafka_ts", "ingested_at", F.col("session_id").isNull().alias("no_session"), "session_id", *others)
    in_file = rows.groupBy(*key, "path").agg(F.count(F.lit(1)).alias("copies"), F.min(delivery).alias("first"))
    events = in_file.groupBy(*key).agg(F.min(F.struct("first", "path")).alias("kept"), F.collect_list(F.struct("path", "copies")).alias("held"))
    repeated = events.where((F.size("held") > 1) | (F.col("held")[0]["copies"] > 1))
    repeated.write.parquet(f"{output_dir}/log/repeated_events")
    repeated = spark.read.parquet(f"{output_dir}/log/repeated_events")
    if repeated.isEmpty():
        return tables
    held = repeated.select("table_path", F.col("kept.path").alias("kept_in"), F.inline("held"))
    replaced = held.where(F.col("copies") > (F.col("path") == F.col("kept_in")).cast("int")).select("table_path", "path").distinct()
    first = repeated.select(*key, F.col("kept.path").alias("path"), "kept.first.*").join(replaced, ["table_path", "path"], "left_semi")
    copied = tables.rows_in(replaced)
    again = broadcast_if_small(repeated.select(*(F.col(c).alias(f"again_{c}") for c in key)))
    same = [F.col(c).eqNullSafe(F.col(f"again_{c}")) for c in key]
    kept = copied.join(again, same, "left_anti").unionByName(first.select(*copied.columns))
    kept.write.partitionBy("table_path").parquet(f"{output_dir}/data")
    return commit_rewrite(tables, replaced, kept.schema, output_dir, "DEDUPLICATE", {"event": EVENT})


def erase_users(tables: EventTables, user_ids: list[int], output_dir: str) -> tuple[EventTables, DataFrame]:
    """Take the events of ``user_ids`` out of every table, rewriting only the
    files that hold any. Returns the tables and, per table, new_version (NULL
    when it held no such event), erased_rows, files_rewritten and rows_left."""
    spark = tables.rows.sparkSession
    theirs = F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False))
    found = tables.rows.where(theirs).groupBy(F.col("file_path").alias("path")).agg(F.count(F.lit(1)).alias("erased"))
    tables.live_files().join(found, "path").select("table_path", "path", "erased").write.parquet(f"{output_dir}/log/files_with_users")
    replaced = spark.read.parquet(f"{output_dir}/log/files_with_users")
    after = tables
    if not replaced.isEmpty():
        kept = tables.rows_in(replaced).where(~theirs)
        kept.write.partitionBy("table_path").parquet(f"{output_dir}/data")
        after = commit_rewrite(tables, replaced, kept.schema, output_dir, "DELETE", {"users": len(user_ids)})
    erased = replaced.groupBy("table_path").agg(F.sum("erased").alias("erased_rows"), F.count(F.lit(1)).alias("files_rewritten"))
    left = after.snapshot().groupBy("table_path").agg(F.count(F.lit(1)).alias("rows_left"))
    summary = tables.table_paths().join(erased.join(next_versions(tables), "table_path", "left"), "table_path", "left").join(left, "table_path", "left")
    return after, summary.select("table_path", "new_version", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("erased_rows", "files_rewritten", "rows_left")))


def restore(tables: EventTables, version: int, output_dir: str) -> tuple[EventTables, DataFrame]:
    """Make exactly the files live that were live at ``version``, in every
    table that has it. Only the log changes: a file that returns gets a second
    entry, live from the new version on. Returns the tables and, per table,
    new_version, files_restored, files_removed and rows."""
    spark = tables.rows.sparkSession
    changed = tables.commits.where(F.col("version") == version).select("table_path").distinct()
    versions = next_versions(tables).join(changed, "table_path", "left_semi")
    added, removed = F.col("added_version"), F.col("removed_version")
    then = F.coalesce((added <= version) & (removed.isNull() | (removed > version)), F.lit(False))
    # A file can have several entries, from earlier restores.
    states = tables.files.groupBy("table_path", "path").agg(F.max(then).alias("then"), F.max(added.isNotNull() & removed.isNull()).alias("now"))
    states.join(versions, "table_path").write.parquet(f"{output_dir}/log/file_states")
    files = spark.read.parquet(f"{output_dir}/log/file_states")
    moved = tables.files.join(files, ["table_path", "path"], "left")
    closed = moved.withColumn("removed_version", F.when(F.col("now") & ~F.col("then") & added.isNotNull() & removed.isNull(), F.col("new_version")).otherwise(removed))
    back = moved.where(F.col("then") & ~F.col("now")).withColumns({"added_version": F.col("new_version"), "removed_version": F.lit(None).cast("bigint")})
    columns = tables.files.columns
    after = EventTables(
        rows=tables.rows,
        files=closed.select(columns).unionByName(back.select(columns).dropDuplicates(["table_path", "path"])),
        commits=with_commits(tables, changed, output_dir, "RESTORE", {"version": version}),
    )
    counts = files.where("then").join(rows_per_file(tables).withColumnRenamed("file_path", "path"), "path").groupBy("table_path").agg(F.sum("rows").alias("rows"))
    moves = files.groupBy("table_path").agg(F.count_if(F.col("then") & ~F.col("now")).alias("files_restored"), F.count_if(F.col("now") & ~F.col("then")).alias("files_removed"))
    summary = versions.join(moves, "table_path", "left").join(counts, "table_path", "left")
    return after, summary.select("table_path", "new_version", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("files_restored", "files_removed", "rows")))
