"""Products that the same users bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of one user in a part of their basket.
PART = 1000


def bought_together(events: DataFrame, group: str, n: int = 10) -> DataFrame:
    """Per group and product, the n other products that most of its buyers
    bought too: rank, other_product_id, buyers (of product_id) and
    shared_buyers. Of equals, the product with fewer buyers comes first, as it
    says more, then the smaller id. Purchases without a product are left out.

    Each two products of a user are counted once and summed before any
    shuffle. A user who bought very many has the work dealt in parts.
    """
    bought = events.where("event_type = 'purchase' AND product_id IS NOT NULL").select(group, "user_id", "product_id").distinct()
    buyers = bought.groupBy(group, "product_id").agg(F.count("*").alias("buyers"))
    parts = F.ceil(F.count("*").over(Window.partitionBy(group, "user_id")) / PART)
    baskets = bought.withColumn("parts", parts)
    own = baskets.select(group, "user_id", F.pmod(F.xxhash64("product_id"), "parts").alias("part"), F.col("product_id").alias("low"))
    others = baskets.select(group, "user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("high"))
    shared = own.join(others, [group, "user_id", "part"]).where("low < high").groupBy(group, "low", "high").agg(F.count("*").alias("shared_buyers"))
    pair = lambda one, other: F.struct(F.col(one).alias("product_id"), F.col(other).alias("other_product_id"))
    both_ways = F.inline(F.array(pair("low", "high"), pair("high", "low")))
    pairs = shared.select(group, "shared_buyers", both_ways)
    others_buyers = buyers.select(group, F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    best = Window.partitionBy(group, "product_id").orderBy(F.desc("shared_buyers"), "other_buyers", "other_product_id")
    top = pairs.join(others_buyers, [group, "other_product_id"]).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return top.join(buyers, [group, "product_id"]).select(group, "product_id", "rank", "other_product_id", "buyers", "shared_buyers")
