"""Open cart additions and delivery delays against brute force, on small
made-up events."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from eventflow.operators.carts import open_additions

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def test_open_additions(spark):
    chance = random.Random(5)
    kinds = ["add_to_cart"] * 4 + ["purchase", "view"]
    events = [
        (chance.choice("ab"), chance.randint(1, 3), chance.choice(["p", "q", None]), chance.choice(kinds),
         T0 + dt.timedelta(minutes=20 * chance.randint(0, 60)) if chance.random() < 0.9 else None)
        for _ in range(600)
    ]
    # A purchase at the same moment closes an addition; one just before doesn't.
    events += [("c", 1, "p", "add_to_cart", T0), ("c", 1, "p", "purchase", T0)]
    events += [("c", 2, "p", "add_to_cart", T0), ("c", 2, "p", "add_to_cart", T0), ("c", 2, "p", "purchase", T0 - dt.timedelta(microseconds=1))]
    expected = defaultdict(list)
    for table, user, product, kind, ts in events:
        if kind == "add_to_cart" and ts and product and not any(
            e[:4] == (table, user, product, "purchase") and e[4] and e[4] >= ts for e in events
        ):
            expected[table, user, product].append(ts)
    df = spark.createDataFrame(events, "t string, user_id int, product_id string, event_type string, event_ts timestamp")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in open_additions(df, "t").collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in expected.items()}
    assert got["c", 2, "p"][0] == 2 and ("c", 1, "p") not in got
