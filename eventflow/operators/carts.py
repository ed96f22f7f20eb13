"""What users put in their carts and did not buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_additions(events: DataFrame, group: str) -> DataFrame:
    """Cart additions without a purchase of the same product by the same user
    at the same moment or later: per group, user_id and product_id, how many,
    and the first and last. Events without a time or product are left out.

    Additions are first settled within each hour, where only the hour's own
    purchases matter. Hours are then settled against each other as one row
    each, so a user who fills carts all day never fills one task.
    """
    item = [group, "user_id", "product_id"]
    bought, added = F.col("event_type") == "purchase", F.col("event_type") == "add_to_cart"
    moves = events.where((bought | added) & F.col("event_ts").isNotNull() & F.col("product_id").isNotNull())
    moves = moves.select(*item, "event_type", "event_ts", F.date_trunc("hour", "event_ts").alias("hour"))
    closed = F.max(F.when(bought, F.col("event_ts"))).over(Window.partitionBy(*item, "hour"))
    still_open = F.when(added & (F.col("closed").isNull() | (F.col("event_ts") > F.col("closed"))), F.col("event_ts"))
    hours = moves.withColumn("closed", closed).groupBy(*item, "hour").agg(
        F.count(still_open).alias("additions"),
        F.min(still_open).alias("first_added"),
        F.max(still_open).alias("last_added"),
        F.max("closed").alias("closed"),
    )
    last_closed = F.max(F.when(F.col("closed").isNotNull(), F.col("hour"))).over(Window.partitionBy(*item))
    later = hours.withColumn("closed", last_closed).where("additions > 0 AND (closed IS NULL OR hour >= closed)")
    return later.groupBy(*item).agg(
        F.sum("additions").alias("additions"), F.min("first_added").alias("first_added"), F.max("last_added").alias("last_added")
    )
