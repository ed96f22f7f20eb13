"""Dashboard metrics over event rows, per group (a table or a topic).

Every metric is an aggregation that Spark splits into map-side partial
and final stages, so a hot user or type is pre-aggregated before any
shuffle. Top-n lists use a ranking window with a limit, which Spark plans
with a map-side group limit (only n rows per group and task are
shuffled). The full ranking of every row avoids one-task-per-group
windows; see ``rank_all``.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions import formatting as fmt
from eventflow.operators.sizing import broadcast_if_small
from eventflow.session import checkpoint_root

HISTOGRAM_BINS = 30
LATEST_N = 50


def revenue_expr(event_type: Column, amount: Column, skip_infinite: bool = False) -> Column:
    """Sum of purchase amounts (event_type exactly 'purchase'); NaN skipped,
    infinities too when ``skip_infinite``; 0.0 when none."""
    counted = ~F.isnan(amount)
    if skip_infinite:
        counted = counted & (F.abs(amount) != F.lit(float("inf")))
    return F.coalesce(F.sum(F.when((event_type == "purchase") & counted, amount)), F.lit(0.0))


def user_word() -> Column:
    """Which 64 neighbouring user ids an event's user belongs to."""
    return F.shiftright("user_id", 6).alias("user_word")


def user_bits() -> Column:
    """Aggregate: a number with one bit for each user of a word. Its bits
    count distinct users exactly, and up to 64 users travel as one row."""
    return F.bit_or(F.expr("shiftleft(1L, user_id & 63)"))


def kpi_parts() -> list[Column]:
    """Aggregates per group and user word that `kpi_totals` adds up."""
    return [
        F.count(F.lit(1)).alias("total_events"),
        user_bits().alias("users"),
        revenue_expr(F.col("event_type"), F.col("amount")).alias("purchase_revenue"),
        F.max("ingested_at").alias("last_ingested"),
    ]


def kpis(events: DataFrame, group: str, all_groups: DataFrame | None = None) -> DataFrame:
    """Total events, unique users, purchase revenue and last ingest time.

    With ``all_groups`` (one column, ``group``), every listed group gets a
    row, empty ones with zeros and a NULL time.
    """
    return kpi_totals(events.groupBy(group, user_word()).agg(*kpi_parts()), group, all_groups)


def kpi_totals(parts: DataFrame, group: str, all_groups: DataFrame | None = None) -> DataFrame:
    agg = parts.groupBy(group).agg(
        F.sum("total_events").alias("total_events"),
        F.coalesce(F.sum(F.bit_count("users")), F.lit(0)).alias("unique_users"),
        F.sum("purchase_revenue").alias("purchase_revenue"),
        F.max("last_ingested").alias("last_ingested"),
    )
    if all_groups is None:
        return agg
    return all_groups.join(agg, group, "left").select(
        group,
        F.coalesce("total_events", F.lit(0)).cast("bigint").alias("total_events"),
        F.coalesce("unique_users", F.lit(0)).cast("bigint").alias("unique_users"),
        F.coalesce("purchase_revenue", F.lit(0.0)).alias("purchase_revenue"),
        "last_ingested",
    )


def approx_users(events: DataFrame, group: str) -> DataFrame:
    """Approximate distinct users per group with a theta sketch of 2 ** 14
    entries: exact below that size, within about 1% above it."""
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", 14))
    return events.groupBy(group).agg(sketch.cast("bigint").alias("approx_users"))


def _small_side(per_group: DataFrame, few_groups: bool | None) -> DataFrame:
    """A one-row-per-group frame for a join with the rows: broadcast when
    the caller knows the groups are few, counted first when it cannot
    tell, left to the planner when it knows they are many."""
    if few_groups is None:
        return broadcast_if_small(per_group)
    return F.broadcast(per_group) if few_groups else per_group


def by_type(events: DataFrame, group: str) -> DataFrame:
    """Events per type with each type's share of the group's events."""
    return type_shares(events.groupBy(group, "event_type").agg(F.count(F.lit(1)).alias("events")), group)


def type_shares(counts: DataFrame, group: str) -> DataFrame:
    """Each type's share, from one row per group and type."""
    total = F.sum("events").over(Window.partitionBy(group))
    return counts.select(group, "event_type", "events", (F.col("events") / total).alias("share"))


def per_minute(events: DataFrame, group: str) -> DataFrame:
    """Events per minute of event time and type; NULL times left out."""
    return (
        events.where(F.col("event_ts").isNotNull())
        .groupBy(group, F.date_trunc("minute", "event_ts").alias("minute"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def amount_histogram(
    events: DataFrame, group: str, bins: int = HISTOGRAM_BINS, few_groups: bool | None = None
) -> DataFrame:
    """Purchase amounts in ``bins`` equal-width bins between the least and
    greatest finite amount of each group; empty bins are left out.
    ``few_groups`` says the number of groups is proven small."""
    prices = events.select(group, purchase_price().alias("amount"), F.lit(1).alias("purchases"))
    return price_histogram(prices.where("amount IS NOT NULL"), group, bins, few_groups)


def purchase_price() -> Column:
    """The amount of a purchase, if it is a finite number."""
    amount = F.col("amount")
    finite = ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    return F.when((F.col("event_type") == "purchase") & finite, amount)


def price_histogram(purchases: DataFrame, group: str, bins: int, few_groups: bool | None) -> DataFrame:
    """The histogram of purchases, each row an amount and how often it occurs."""
    amount = F.col("amount")
    # One row per group, broadcast when proven small, so a hot group is
    # never gathered into one task by a shuffle join.
    bounds = _small_side(
        purchases.groupBy(group).agg(F.min("amount").alias("lo"), F.max("amount").alias("hi")), few_groups
    )
    lo, hi = F.col("lo"), F.col("hi")
    raw_bin = F.floor((amount - lo) * F.lit(bins) / (hi - lo)).cast("int")
    bin_ = F.when(hi == lo, F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1)))
    counted = (
        purchases.join(bounds, group)
        .groupBy(group, bin_.alias("bin"), "lo", "hi")
        .agg(F.sum("purchases").alias("purchases"))
    )
    width = (hi - lo)
    return counted.select(
        group,
        "bin",
        (lo + F.col("bin") * width / F.lit(bins)).alias("bin_start"),
        (lo + (F.col("bin") + 1) * width / F.lit(bins)).alias("bin_end"),
        "purchases",
    )


def newest_first_order(extra: list[Column] | None = None) -> list[Column]:
    """Event time descending (NULL last), then event_id descending, then
    the other display columns descending (NULL last; NaN above numbers)."""
    cols = [
        F.col("event_ts").desc_nulls_last(),
        F.col("event_id").desc_nulls_last(),
        F.col("user_id").desc_nulls_last(),
        F.col("event_type").desc_nulls_last(),
        F.col("product_id").desc_nulls_last(),
        F.col("amount").desc_nulls_last(),
        F.col("ingested_at").desc_nulls_last(),
    ]
    return cols + (extra or [])


def top_n(df: DataFrame, group: str, order: list[Column], n: int) -> DataFrame:
    """The first n rows of each group in ``order``, with a 1-based rank.

    Planned with a map-side group limit: each task keeps only its n best
    rows per group before the shuffle. Spark inserts that limit for n up
    to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by
    default); for a larger n all rows are ranked by ``rank_all``, which
    gives the same ranks without bringing a group into one task.
    """
    if n > int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        return rank_all(df, group, order).where(F.col("rank") <= n)
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.select("*", rank.alias("rank")).where(F.col("rank") <= n)


def rank_all(df: DataFrame, group: str, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Rank every row of each group in ``order`` (1-based), distributed.

    A window per group would put a whole group in one task. Instead rows
    are range-partitioned on (group, order) into partitions of about
    256 MB, sorted within partitions and numbered locally; each (group, partition) then gets the number of
    rows of its group held by earlier partitions, from a small
    per-partition count table. The partitioned rows are checkpointed so
    the count and the numbering see the same partitioning.
    """
    checkpoint_root(df.sparkSession)
    order_all = [F.col(group).asc()] + order
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *order_all).sortWithinPartitions(*order_all)
    numbered = ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    per_part = numbered.groupBy(group, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    # One row per (group, partition): bounded by groups + partitions.
    before = F.coalesce(
        F.sum("_n").over(Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = per_part.select(group, "_pid", "_first", before.alias("_before"))
    ranked = numbered.join(broadcast_if_small(offsets), [group, "_pid"])
    rank = (F.col("_mid") - F.col("_first") + F.col("_before") + 1).cast("int")
    return ranked.select(*df.columns, rank.alias("rank"))


def newest_first_key() -> Column:
    """A number that never falls in `newest_first_order`: it goes by event
    time, and for events without one by the beginning of the event_id."""
    beginning = F.conv(F.rpad(F.substring(F.hex("event_id"), 1, 12), 12, "0"), 16, 10).cast("double")
    untimed = F.lit(1e16) - F.coalesce(beginning, F.lit(0.0)) + F.lit(2.0**48)
    return F.coalesce(-F.unix_micros("event_ts").cast("double"), untimed)


def ranks(df: DataFrame, group: str, order: list[Column], key: Column, slices: int) -> DataFrame:
    """Rank every row of each group in ``order``, from 1, in column rank.

    ``key`` is a number that never falls in that order. Its approximate
    quantiles cut the rows into about ``slices`` slices, always at the same
    places; rows are numbered within their slice and the sizes of earlier
    slices are added. No group meets in one task, and nothing is stored.
    """
    shares = [i / slices for i in range(1, slices)] or [0.5]
    ends = df.agg(F.percentile_approx(key, shares, max(10_000, 10 * slices))).first()[0] or []
    cut = Bucketizer(splits=[-float("inf"), *(sorted(set(ends)) or [0.0]), float("inf")], inputCol="_key", outputCol="_slice")
    sliced = cut.transform(df.withColumn("_key", key)).drop("_key")
    sizes = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(group, "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order))
    numbered = sliced.withColumn("rank", place).join(broadcast_if_small(before), [group, "_slice"])
    return numbered.select(*df.columns, (F.col("rank") + F.col("_before")).alias("rank"))


def kpi_text(kpi: DataFrame, group: str) -> DataFrame:
    """KPIs formatted for display: 12,345 / $1,234.50 / HH:MM:SS."""
    return kpi.select(
        group,
        fmt.grouped_integer(F.col("total_events")).alias("total_text"),
        fmt.grouped_integer(F.col("unique_users")).alias("users_text"),
        fmt.dollars(F.col("purchase_revenue")).alias("revenue_text"),
        fmt.time_of_day(F.col("last_ingested")).alias("last_text"),
    )


def gap_sessions(events: DataFrame, group: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per (group, user): maximal runs of events, in event time,
    with no gap longer than ``gap_seconds``. Events without an event time
    are left out.

    Two events in the same ``gap_seconds``-wide time bucket are always in
    the same session, so rows are first reduced to one row per (group,
    user, bucket) with map-side partial aggregation: a hot user never
    reaches one task whole. A window per user then chains buckets, and it
    holds at most (time span / gap) rows per user, however many events
    the user sends.
    """
    micros = F.unix_micros(F.col("event_ts"))
    bucket = F.floor(micros / F.lit(gap_seconds * 1_000_000)).cast("bigint")
    amount = F.col("amount")
    per_bucket = (
        events.where(F.col("event_ts").isNotNull())
        .groupBy(group, "user_id", bucket.alias("_bucket"))
        .agg(
            F.min(micros).alias("_first"),
            F.max(micros).alias("_last"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases"),
            F.sum(F.when((F.col("event_type") == "purchase") & ~F.isnan(amount), amount)).alias("revenue"),
        )
    )
    by_user = Window.partitionBy(group, "user_id").orderBy("_bucket")
    gap = F.col("_first") - F.lag("_last").over(by_user)
    breaks = per_bucket.select("*", F.coalesce((gap > F.lit(gap_seconds * 1_000_000)).cast("int"), F.lit(1)).alias("_new"))
    numbered = breaks.select("*", F.sum("_new").over(by_user.rowsBetween(Window.unboundedPreceding, 0)).alias("session"))
    sessions = numbered.groupBy(group, "user_id", "session").agg(
        F.min("_first").alias("_start"),
        F.max("_last").alias("_end"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    return sessions.select(
        group,
        "user_id",
        F.col("session").cast("int").alias("session"),
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        ((F.col("_end") - F.col("_start")) / F.lit(1e6)).alias("duration_seconds"),
        "events",
        "purchases",
        "revenue",
    )


def by_product(events: DataFrame, group: str) -> DataFrame:
    """Activity, users, buyers and revenue of each product.

    Events are first reduced to one row per product and user, so the distinct
    counts need no row expansion and a hot product is counted in parts.
    """
    of_type = lambda kind: F.count(F.when(F.col("event_type") == kind, 1))
    per_user = events.groupBy(group, "product_id", "user_id").agg(
        of_type("click").alias("clicks"),
        of_type("view").alias("views"),
        of_type("add_to_cart").alias("cart_adds"),
        of_type("purchase").alias("purchases"),
        revenue_expr(F.col("event_type"), F.col("amount")).alias("revenue"),
    )
    return per_user.groupBy(group, "product_id").agg(
        *(F.sum(c).alias(c) for c in ("clicks", "views", "cart_adds", "purchases")),
        F.count("user_id").alias("users"),
        F.count(F.when(F.col("purchases") > 0, F.col("user_id"))).alias("buyers"),
        F.sum("revenue").alias("revenue"),
    )


def weekly_retention(events: DataFrame, group: str) -> DataFrame:
    """Users by the week of their first event, and how many are active in each
    later week. Weeks start on Monday, 00:00 UTC, and go by event time; events
    without a time or user are left out. A user's weeks are one small list."""
    week = F.to_date(F.date_trunc("week", "event_ts"))
    known = events.where(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull())
    users = known.groupBy(group, "user_id").agg(F.collect_set(week).alias("weeks"))
    active = users.select(group, F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy(group, "cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("active_users"))
    # All of a cohort are active in its first week. One row per pair of weeks.
    cohort = F.max("active_users").over(Window.partitionBy(group, "cohort_week"))
    return counts.withColumn("cohort_users", cohort).select(
        group, "cohort_week", "weeks_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )
