"""Attribution, shared buyers and propensity on small made-up events."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventflow.operators import baskets
from eventflow.operators.attribution import TOUCHES, traced_purchases
from eventflow.operators.propensity import scored_users
from eventflow.plans import table_jobs

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
COLUMNS = "t string, event_id string, user_id int, product_id string, event_type string, amount double, event_ts timestamp"


def test_traced_purchases(spark):
    chance = random.Random(8)
    events = [
        (chance.choice("ab"), str(i), chance.randint(1, 3), chance.choice(["p", "q", None]), chance.choice([*TOUCHES, "purchase", "Purchase"]), 1.0,
         T0 + dt.timedelta(minutes=15 * chance.randint(0, 50)) if chance.random() < 0.9 else None)
        for i in range(700)
    ]
    expected = {}
    for table, event, user, product, kind, _, at in events:
        if kind == "purchase":
            touches = [(e[6], TOUCHES.index(e[4])) for e in events if at and product and e[0] == table and e[2:4] == (user, product) and e[4] in TOUCHES and e[6] and e[6] <= at]
            expected[event] = (len(touches), min(touches)[0], max(touches)[0], TOUCHES[max(touches)[1]]) if touches else (0, None, None, None)
    got = traced_purchases(spark.createDataFrame(events, COLUMNS), "t").collect()
    assert len(got) == len(expected)
    assert {r["event_id"]: tuple(r)[6:] for r in got} == expected


def test_bought_together_deals_large_baskets_in_parts(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PART", 3)
    chance = random.Random(9)
    bought = {(user, f"p{chance.randint(0, 14)}") for user in range(30) for _ in range(chance.randint(1, 5))} | {(99, f"p{i}") for i in range(15)}
    rows = [("a", "e", user, product, "purchase", 1.0, T0) for user, product in bought for _ in range(1 + user % 2)]
    rows += [("a", "e", 1, None, "purchase", 1.0, T0), ("a", "e", 2, "p1", "view", 1.0, T0), ("b", "e", 1, "p1", "purchase", 1.0, T0)]
    users = defaultdict(set)
    for user, product in bought:
        users[product].add(user)
    expected = set()
    for product, own in users.items():
        others = sorted((-len(own & theirs), len(theirs), other) for other, theirs in users.items() if other != product and own & theirs)
        expected |= {("a", product, rank, other, len(own), -shared) for rank, (shared, _, other) in enumerate(others[:4], 1)}
    assert {tuple(r) for r in baskets.bought_together(spark.createDataFrame(rows, COLUMNS), "t", 4).collect()} == expected


def test_propensity_tells_buyers_from_others_without_later_events(spark, sf001):
    events = table_jobs.table_snapshot(spark, sf001)
    found = scored_users(events, "table_path").collect()
    assert all(0 <= r["score"] <= 1 for r in found)
    for table in {r["table_path"] for r in found}:
        buyers, others = ([r["score"] for r in found if r["table_path"] == table and r["bought"] == bought] for bought in (True, False))
        if min(len(buyers), len(others)) >= 50:
            above = sum((b > o) + (b == o) / 2 for b in buyers for o in others)
            assert above >= 0.65 * len(buyers) * len(others)
    # Only the newest event, which sets the cutoff, stays as it is.
    end = F.max("kafka_ts").over(Window.partitionBy("table_path"))
    later = (F.col("kafka_ts") > F.col("end") - F.expr("INTERVAL 7 DAYS")) & (F.col("kafka_ts") < F.col("end"))
    changed = events.withColumn("end", end).where(~later).drop("end")
    scores = lambda rows: {(r["table_path"], r["user_id"]): r["score"] for r in rows}
    assert scores(scored_users(changed, "table_path").collect()) == scores(found)


def test_propensity_of_tables_without_history(spark):
    rows = [("a", 1, "view", T0), ("a", 2, "purchase", T0 - dt.timedelta(days=7)), ("b", 3, "purchase", T0)]
    events = spark.createDataFrame(rows, "t string, user_id int, event_type string, kafka_ts timestamp")
    assert [(r["t"], r["user_id"], r["score"], r["bought"]) for r in scored_users(events, "t").collect()] == [("a", 2, 0.5, False)]
    assert scored_users(events.limit(0), "t").collect() == []
