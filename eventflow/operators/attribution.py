"""What led to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Touches, the weakest first: of several at one moment, the strongest counts as the last.
TOUCHES = ("view", "click", "add_to_cart")


def traced_purchases(events: DataFrame, group: str) -> DataFrame:
    """Every purchase with the views, clicks and cart additions of the same
    product by the same user at its moment or before: touches, first_touch_ts,
    last_touch_ts and last_touch_type. A purchase without a time or product
    has none.

    A purchase looks through the touches of its own hour and gets those of all
    earlier hours as one row, so neither a user who never stops clicking nor
    a long history fills one task, and purchases are never paired with touches.
    """
    item = [group, "user_id", "product_id"]
    bought = F.col("event_type") == "purchase"
    touched = F.col("event_type").isin(*TOUCHES) & F.col("event_ts").isNotNull() & F.col("product_id").isNotNull()
    strength = F.array_position(F.lit(list(TOUCHES)), F.col("event_type"))
    touch = F.when(touched, F.struct("event_ts", strength.alias("strength")))
    moves = events.where(bought | touched).select(*item, "event_id", "event_type", "amount", "event_ts", F.date_trunc("hour", "event_ts").alias("hour"), touch.alias("touch"))
    figures = {"touches": F.count("touch"), "first": F.min("touch"), "last": F.max("touch")}

    so_far = Window.partitionBy(*item, "hour").orderBy("event_ts")
    purchases = moves.withColumns({name: figure.over(so_far) for name, figure in figures.items()}).where(bought)

    hours = moves.where("hour IS NOT NULL AND product_id IS NOT NULL").groupBy(*item, "hour").agg(*[figure.alias(name) for name, figure in figures.items()])
    before = Window.partitionBy(*item).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select(
        *item, "hour",
        F.sum("touches").over(before).alias("earlier_touches"), F.min("first").over(before).alias("earlier_first"), F.max("last").over(before).alias("earlier_last"),
    )
    last = F.greatest("last", "earlier_last")
    return purchases.join(earlier, [*item, "hour"], "left").select(
        group, "event_id", "user_id", "product_id", "amount", "event_ts",
        (F.col("touches") + F.coalesce("earlier_touches", F.lit(0))).alias("touches"),
        F.least("first", "earlier_first")["event_ts"].alias("first_touch_ts"),
        last["event_ts"].alias("last_touch_ts"),
        F.try_element_at(F.lit(list(TOUCHES)), last["strength"].cast("int")).alias("last_touch_type"),
    )
