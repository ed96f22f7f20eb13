"""Metric edge cases on small tables built by the tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from eventflow.operators import metrics as M

SCHEMA = (
    "table_path string, event_id string, user_id int, event_type string, product_id string, "
    "amount double, event_ts timestamp, ingested_at timestamp"
)
T0 = dt.datetime(2026, 2, 2, 10, 30, 0)


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def ev(eid, etype="purchase", amount=1.0, ts=T0, user=1, table="t"):
    return (table, eid, user, etype, "prod-1", amount, ts, ts + dt.timedelta(seconds=10) if ts else T0)


def test_empty_input(spark):
    empty = rows(spark, [])
    groups = spark.createDataFrame([("t",)], "table_path string")
    k = M.kpis(empty, "table_path", groups).collect()[0]
    assert (k["total_events"], k["unique_users"], k["purchase_revenue"], k["last_ingested"]) == (0, 0, 0.0, None)
    assert M.amount_histogram(empty, "table_path").count() == 0
    assert M.by_type(empty, "table_path").count() == 0


def test_nan_and_no_purchases(spark):
    data = [ev("a", amount=1.0), ev("b", amount=float("nan")), ev("c", amount=2.0), ev("d", "view", 100.0)]
    k = M.kpis(rows(spark, data), "table_path").collect()[0]
    assert k["total_events"] == 4 and k["purchase_revenue"] == 3.0
    hist = M.amount_histogram(rows(spark, data), "table_path").collect()
    assert sum(r["purchases"] for r in hist) == 2
    no_purchases = M.kpis(rows(spark, [ev("d", "view", 5.0)]), "table_path").collect()[0]
    assert no_purchases["purchase_revenue"] == 0.0


def test_histogram_edges_and_equal_amounts(spark):
    data = [ev(str(i), amount=float(i)) for i in range(31)]
    hist = {r["bin"]: r for r in M.amount_histogram(rows(spark, data), "table_path").collect()}
    assert set(hist) == set(range(30))
    assert hist[29]["purchases"] == 2  # the maximum falls in the last bin
    assert hist[0]["bin_start"] == 0.0 and math.isclose(hist[29]["bin_end"], 30.0)
    same = M.amount_histogram(rows(spark, [ev("a", amount=5.0), ev("b", amount=5.0)]), "table_path").collect()
    assert [(r["bin"], r["purchases"], r["bin_start"], r["bin_end"]) for r in same] == [(0, 2, 5.0, 5.0)]


def test_timeline_minutes_and_nulls(spark):
    a = dt.datetime(2026, 2, 2, 10, 30, 59, 999999)
    b = dt.datetime(2026, 2, 2, 10, 31, 0)
    data = [ev("a", ts=a), ev("b", ts=b), ev("c", ts=None)]
    got = sorted((r["minute"], r["events"]) for r in M.per_minute(rows(spark, data), "table_path").collect())
    assert got == [(dt.datetime(2026, 2, 2, 10, 30), 1), (dt.datetime(2026, 2, 2, 10, 31), 1)]


def test_latest_events_order_and_ties(spark):
    data = [ev(f"evt-{i}", ts=T0 + dt.timedelta(seconds=i // 2)) for i in range(120)] + [ev("evt-x", ts=None)]
    top = M.top_n(rows(spark, data), "table_path", M.newest_first_order(), 50).orderBy("rank").collect()
    assert len(top) == 50 and top[0]["event_id"] == "evt-119" and top[1]["event_id"] == "evt-118"
    ranked = M.rank_all(rows(spark, data), "table_path", M.newest_first_order(), partitions=4).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 122))
    assert ranked[-1]["event_id"] == "evt-x"  # NULL event time last
    assert [r["event_id"] for r in ranked[:50]] == [r["event_id"] for r in top]


def test_rank_all_many_groups_matches_window(spark):
    data = [ev(f"e{i}", ts=T0 + dt.timedelta(seconds=(i * 7) % 13), table=f"t{i % 3}", user=i) for i in range(200)]
    df = rows(spark, data)
    from pyspark.sql import Window

    w = F.row_number().over(Window.partitionBy("table_path").orderBy(*M.newest_first_order()))
    expected = {(r["table_path"], r["event_id"]): r["r"] for r in df.select("table_path", "event_id", w.alias("r")).collect()}
    got = {(r["table_path"], r["event_id"]): r["rank"] for r in M.rank_all(df, "table_path", M.newest_first_order(), 5).collect()}
    assert got == expected


def test_repeated_ids_counted(spark):
    data = [ev("same"), ev("same")]
    assert M.kpis(rows(spark, data), "table_path").collect()[0]["total_events"] == 2


def test_approx_users_exact_when_small(spark):
    data = [ev(str(i), user=i % 57) for i in range(500)]
    assert M.approx_users(rows(spark, data), "table_path").collect()[0]["approx_users"] == 57


def test_kpi_text(spark):
    data = [ev(str(i), amount=1234.5, user=i) for i in range(12345)]
    k = M.kpi_text(M.kpis(rows(spark, data), "table_path"), "table_path").collect()[0]
    assert k["total_text"] == "12,345" and k["users_text"] == "12,345"
    assert k["revenue_text"] == "$15,239,902.50" and k["last_text"] == "10:30:10"


def test_dashboard_refresh_loop(spark, sf001):
    from eventflow.operators import dashboard
    from eventflow.sources.store import EventTables

    seen = []
    dashboard.run(lambda: EventTables.load(spark, sf001), lambda df: seen.append(df.groupBy("panel").count().collect()),
                  every_seconds=0.0, refreshes=2)
    assert len(seen) == 2
    panels = {r["panel"] for r in seen[0]}
    assert panels == {"kpi", "type_share", "timeline", "histogram", "latest"}
    counts = {r["panel"]: r["count"] for r in seen[0]}
    assert counts["kpi"] == 4 and counts["latest"] == 50


def test_dashboard_panels_equal_single_metrics(spark, sf001):
    """The panels read from one summary, and a second scan for the events."""
    from eventflow.operators import dashboard
    from eventflow.plans import table_jobs
    from eventflow.sources.store import EventTables

    panels = dashboard.refresh(EventTables.load(spark, sf001))
    assert panels._jdf.queryExecution().executedPlan().toString().count("event_store.parquet") == 1
    got = {}
    for r in panels.collect():
        got.setdefault(r["panel"], []).append((r["table_path"], r["label"], r["value"], r["detail"]))
    k = table_jobs.kpi_summary(spark, sf001).collect()[0]
    figures = {r[1]: r[2] for r in got["kpi"]}
    assert (figures["total_events"], figures["unique_users"]) == (k["total_events"], k["unique_users"])
    assert math.isclose(figures["purchase_revenue"], k["purchase_revenue"])
    assert {(r[0], r[1], int(r[3])) for r in got["type_share"]} == {tuple(r)[:3] for r in table_jobs.events_by_type(spark, sf001).collect()}
    minutes = table_jobs.events_per_minute(spark, sf001).select("table_path", F.col("minute").cast("string"), F.col("events").cast("double"), "event_type")
    assert sorted(got["timeline"]) == sorted(map(tuple, minutes.collect()))
    bins = table_jobs.purchase_amount_histogram(spark, sf001).collect()
    assert {(r[0], r[1], r[2]) for r in got["histogram"]} == {(r["table_path"], str(r["bin"]), r["purchases"]) for r in bins}


def test_top_n_of_any_size(spark):
    data = spark.range(5000).select(F.lit("t").alias("g"), F.col("id"))
    top = M.top_n(data, "g", [F.col("id").desc()], 1500).collect()
    assert {r["id"]: r["rank"] for r in top} == {4999 - k: k + 1 for k in range(1500)}


def test_ranks_match_a_window(spark):
    """Ties, events without a time and a group that holds most rows."""
    from pyspark.sql import Window

    data = [ev(f"evt-{i * 7919 % 1000}", ts=T0 + dt.timedelta(seconds=i % 40) if i % 5 else None, table="t" if i % 9 else "u", user=i) for i in range(900)]
    df = rows(spark, data)
    w = F.row_number().over(Window.partitionBy("table_path").orderBy(*M.newest_first_order()))
    expected = sorted(map(tuple, df.select("table_path", "user_id", w).collect()))
    for slices in (1, 7, 100):
        got = M.ranks(df, "table_path", M.newest_first_order(), M.newest_first_key(), slices)
        assert sorted(map(tuple, got.select("table_path", "user_id", "rank").collect())) == expected
    assert M.ranks(rows(spark, []), "table_path", M.newest_first_order(), M.newest_first_key(), 5).count() == 0


def test_distinct_users_of_any_id(spark):
    ids = [0, -1, 1, 63, 64, -64, -65, 2**31 - 1, -(2**31), 7, 7, None]
    k = M.kpis(rows(spark, [ev(str(i), user=u) for i, u in enumerate(ids)]), "table_path").collect()[0]
    assert (k["total_events"], k["unique_users"]) == (12, 10)
    assert M.kpis(rows(spark, [ev("a", user=None)]), "table_path").collect()[0]["unique_users"] == 0
