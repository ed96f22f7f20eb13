"""Corrections of events tables: what stays readable, and what a second run does."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventflow.operators import rewrites
from eventflow.sources.store import EventTables
from frames import norm_rows


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return EventTables.load(spark, sf001)


def rows(df):
    return norm_rows(df.collect())


def live_paths(tables):
    return {r["path"] for r in tables.live_files().collect()}


def test_deduplicating_again_changes_nothing(tables, scratch):
    once = rewrites.deduplicate(tables, f"{scratch}/once")
    assert rows(once.as_of(1)) == rows(tables.as_of(1))
    assert once.snapshot().count() < tables.snapshot().count()
    assert rewrites.deduplicate(once, f"{scratch}/twice") is once


def test_deduplicating_rewrites_only_files_that_lose_a_row(spark, tables, scratch):
    """Made-up tables: of three files one repeats a row, and one holds a later
    delivery of an event that another file keeps."""
    row = tables.snapshot().limit(1).drop("table_path").first().asDict()
    at = lambda path, event, seconds=0: row | {"file_path": path, "event_id": event, "kafka_ts": row["kafka_ts"] + dt.timedelta(seconds=seconds)}
    events = [at("clean", "a"), at("first", "b"), at("twice", "c"), at("twice", "c"), at("later", "b", 5), at("later", "d")]
    files = [(p, "t", 0, None, 1, row["kafka_ts"]) for p in ("clean", "first", "twice", "later")]
    small = EventTables(
        spark.createDataFrame(events, tables.rows.schema), spark.createDataFrame(files, tables.files.schema),
        spark.createDataFrame([("t", 0, row["kafka_ts"], "WRITE", "{}")], tables.commits.schema),
    )
    after = rewrites.deduplicate(small, f"{scratch}/few")
    assert {"clean", "first"} < live_paths(after) and not {"twice", "later"} & live_paths(after)
    assert sorted(r["event_id"] for r in after.snapshot().collect()) == ["a", "b", "c", "d"]


def test_erased_users_are_gone_and_others_stay(tables, scratch):
    after, _ = rewrites.erase_users(tables, [7, 8], f"{scratch}/erased")
    others = tables.snapshot().where(~F.col("user_id").isin(7, 8))
    assert rows(after.snapshot()) == rows(others)
    again, summary = rewrites.erase_users(after, [7, 8], f"{scratch}/again")
    assert again is after
    assert {(r["new_version"], r["erased_rows"], r["files_rewritten"]) for r in summary.collect()} == {(None, 0, 0)}


def test_erasing_every_user_leaves_an_empty_table(tables, scratch):
    everyone = [r["user_id"] for r in tables.rows.select("user_id").distinct().collect()]
    after, summary = rewrites.erase_users(tables, everyone, f"{scratch}/all")
    assert after.snapshot().isEmpty()
    assert {r["rows_left"] for r in summary.collect()} == {0}
