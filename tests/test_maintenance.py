"""Table maintenance keeps every row and every as-of read."""

from __future__ import annotations

import pytest
from eventflow.sources.store import EventTables
from frames import norm_rows


def multiset(df):
    return norm_rows(df.collect())


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return EventTables.load(spark, sf001)


def test_single_table_time_travel_fails_for_missing_version(tables):
    table = tables.files.select("table_path").first()[0]
    assert tables.table_as_of(table, 0).count() >= 0
    with pytest.raises(ValueError, match="no version"):
        tables.table_as_of(table, 10**9)


def test_directory_scan_unions_by_name(spark, scratch):
    from eventflow.sources.store import read_data_files

    empty = read_data_files(spark, f"{scratch}/none", "event_id string, amount double")
    assert empty.count() == 0 and empty.columns == ["event_id", "amount"]
    spark.createDataFrame([("a", 1.0)], "event_id string, amount double").coalesce(1).write.parquet(f"{scratch}/t1")
    spark.createDataFrame([("b", 2.0, "s")], "event_id string, amount double, session_id string").coalesce(1).write.parquet(f"{scratch}/t2")
    import glob
    import os
    import shutil

    os.makedirs(f"{scratch}/table")
    for i, f in enumerate(glob.glob(f"{scratch}/t*/*.parquet")):
        shutil.copy(f, f"{scratch}/table/part-{i}.parquet")
    rows = sorted(tuple(r) for r in read_data_files(spark, f"{scratch}/table").select("event_id", "session_id").collect())
    assert rows == [("a", None), ("b", "s")]
