"""Jobs without an outside statement of their result, checked by brute force."""

from __future__ import annotations

import math
from collections import defaultdict

from eventflow.plans import table_jobs


def _rows(spark, folder):
    files = {r["path"]: r for r in spark.read.parquet(f"{folder}/store_files.parquet").collect()}
    commits = {(r["table_path"], r["version"]): r["operation"] for r in spark.read.parquet(f"{folder}/store_commits.parquet").collect()}
    return files, commits, spark.read.parquet(f"{folder}/event_store.parquet").collect()


def test_ingest_delay(spark, sf001):
    files, commits, rows = _rows(spark, sf001)
    delays = defaultdict(list)
    for r in rows:
        f = files.get(r["file_path"])
        if f is None or f["added_version"] is None or commits.get((f["table_path"], f["added_version"])) in (None, "OPTIMIZE"):
            continue
        delays[(f["table_path"], f["added_version"])].append((r["ingested_at"] - r["kafka_ts"]).total_seconds())
    got = {(r["table_path"], r["version"]): r for r in table_jobs.ingest_delay(spark, sf001).collect()}
    assert set(got) == set(delays)
    for key, ds in delays.items():
        g = got[key]
        assert g["rows"] == len(ds)
        assert math.isclose(g["min_delay_s"], min(ds)) and math.isclose(g["max_delay_s"], max(ds))
        ranked = sorted(ds)
        assert min(ds) <= g["median_delay_s"] <= max(ds)
        assert g["median_delay_s"] in ranked and g["p95_delay_s"] >= g["median_delay_s"]


def test_late_event_share(spark, sf001):
    files, _, rows = _rows(spark, sf001)
    expected = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        f = files.get(r["file_path"])
        if f is None or f["added_version"] is None or f["removed_version"] is not None:
            continue
        key = (f["table_path"], r["kafka_ts"].date())
        expected[key][0] += 1
        if r["event_ts"] is None:
            expected[key][2] += 1
        elif (r["kafka_ts"] - r["event_ts"]).total_seconds() > 3600:
            expected[key][1] += 1
    got = {(r["table_path"], r["day"]): [r["events"], r["late_events"], r["no_event_time"]] for r in table_jobs.late_event_share(spark, sf001).collect()}
    assert got == dict(expected)


def test_user_sessions_brute_force(spark, sf001):
    from eventflow.plans import table_jobs

    files, _, rows = _rows(spark, sf001)
    per_user = defaultdict(list)
    for r in rows:
        f = files.get(r["file_path"])
        if f is None or f["added_version"] is None or f["removed_version"] is not None or r["event_ts"] is None:
            continue
        per_user[(f["table_path"], r["user_id"])].append(r)
    expected = {}
    for key, evs in per_user.items():
        evs.sort(key=lambda r: r["event_ts"])
        n, start, last, count = 0, None, None, 0
        for r in evs:
            if last is None or (r["event_ts"] - last).total_seconds() > 1800:
                if last is not None:
                    expected[key + (n,)] = (start, last, count)
                n, start, count = n + 1, r["event_ts"], 0
            last, count = r["event_ts"], count + 1
        expected[key + (n,)] = (start, last, count)
    got = {(r["table_path"], r["user_id"], r["session"]): (r["session_start"], r["session_end"], r["events"])
           for r in table_jobs.user_sessions(spark, sf001).collect()}
    assert got == expected


def test_user_sessions_gap_edges(spark):
    import datetime as dt

    from eventflow.operators import metrics as M

    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    times = [t0, t0 + dt.timedelta(minutes=30), t0 + dt.timedelta(minutes=60, seconds=1), t0 + dt.timedelta(minutes=89)]
    df = spark.createDataFrame([("t", 7, "view", 1.0, ts) for ts in times], "table_path string, user_id int, event_type string, amount double, event_ts timestamp")
    got = sorted((r["session"], r["events"]) for r in M.gap_sessions(df, "table_path").collect())
    assert got == [(1, 2), (2, 2)]  # exactly 30 minutes stays in the session; 30 min 1 s starts a new one
