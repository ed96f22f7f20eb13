"""How likely a user is to buy soon."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days ahead that a score speaks of, and days of behaviour that it rests on.
AHEAD, BEHIND = 7, 14
#: Classes of users: by events, by purchases (both on a scale of doublings) and by days since the last event.
CLASSES = (16, 8, 4)
#: Users' worth of trust in the wider class that a narrower one starts from.
TRUST = 10


def behaviour(age: Column) -> Column:
    """A user's class from the ages of their events in days; those below 0 are
    still to come. NULL for a user without earlier events."""
    recent = age.between(0, BEHIND)
    doublings = lambda n, most: F.least(F.floor(F.log2(n + 1)), F.lit(most - 1))
    events = doublings(F.count_if(recent), CLASSES[0])
    purchases = doublings(F.count_if(recent & (F.col("event_type") == "purchase")), CLASSES[1])
    last = F.min(F.when(age >= 0, age))
    place = (events * CLASSES[1] + purchases) * CLASSES[2] + doublings(last, CLASSES[2])
    return F.when(last.isNotNull(), place.cast("int"))


def rates(found: dict[int, tuple[int, int]]) -> list[float]:
    """The share of buyers in every class, from (users, buyers) of those found.

    Few users prove little, so a class starts from the share of all users with
    as many events, and that from users with fewer events.
    """

    def share(places: range, start: float) -> float:
        users, buyers = (sum(found.get(i, (0, 0))[k] for i in places) for k in (0, 1))
        return (buyers + TRUST * start) / (users + TRUST)

    shares, alike = [], share(range(CLASSES[0] * CLASSES[1] * CLASSES[2]), 0.5)
    for events, purchases in product(range(CLASSES[0]), range(CLASSES[1])):
        first = (events * CLASSES[1] + purchases) * CLASSES[2]
        if purchases == 0:
            alike = share(range(first, first + CLASSES[1] * CLASSES[2]), alike)
        with_purchases = share(range(first, first + CLASSES[2]), alike)
        shares += [share(range(i, i + 1), with_purchases) for i in range(first, first + CLASSES[2])]
    return shares


def scored_users(events: DataFrame, group: str, few_groups: bool = False) -> DataFrame:
    """Per group and user: score, the estimated probability of a purchase in
    the last AHEAD days of the group's broker time, and bought, whether there
    was one. Users first seen in those days are left out.

    The score rests on earlier events alone. Users are put into classes by
    what they did; a class scores the share of its users who bought in the
    week before, when that was still to come. Counts decide, so equal events
    give equal scores wherever they lie.
    """
    ends = events.groupBy(group).agg((F.max("kafka_ts") - F.expr(f"INTERVAL {AHEAD} DAYS")).alias("cutoff"))
    age = (F.unix_micros("cutoff") - F.unix_micros("kafka_ts")) / F.lit(86_400e6)
    aged = events.select(group, "user_id", "event_type", "kafka_ts").join(F.broadcast(ends) if few_groups else ends, group).withColumn("age", age)
    purchase = F.col("event_type") == "purchase"
    users = aged.groupBy(group, "user_id").agg(
        behaviour(F.col("age")).alias("now"),
        (F.count_if(purchase & (F.col("age") < 0)) > 0).alias("bought"),
        behaviour(F.col("age") - AHEAD).alias("then"),
        F.count_if(purchase & (F.col("age") >= 0) & (F.col("age") < AHEAD)).alias("bought_then"),
    )
    seen = users.where("then IS NOT NULL").groupBy("then").agg(F.count("*").alias("users"), F.count_if(F.col("bought_then") > 0).alias("buyers"))
    score = F.lit(rates({r["then"]: (r["users"], r["buyers"]) for r in seen.collect()}))
    return users.where("now IS NOT NULL").select(group, "user_id", F.get(score, F.col("now")).alias("score"), "bought")
