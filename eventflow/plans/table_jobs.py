"""Jobs over the versioned events tables: reads and dashboard metrics.

A table's snapshot is the rows of its live files (added by a commit, not
removed by a compaction). Metrics are computed per table_path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import carts
from eventflow.operators import metrics as M
from eventflow.operators.attribution import traced_purchases
from eventflow.operators.baskets import bought_together
from eventflow.operators.dashboard import refresh
from eventflow.operators.propensity import scored_users
from eventflow.operators.sizing import partitions_for
from eventflow.session import use_utc
from eventflow.sources.store import DATA_COLUMNS, DISPLAY_COLUMNS, REWRITES, EventTables

GROUP = "table_path"


def _tables(spark: SparkSession, data_dir: str) -> EventTables:
    use_utc(spark)
    return EventTables.load(spark, data_dir)


def table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rows of every events table, with table_path."""
    return _tables(spark, data_dir).snapshot()


def time_travel_read(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Every table's rows as of ``version`` (tables without it give none)."""
    return _tables(spark, data_dir).as_of(version)


def raw_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every data file under each table, live or not, as a
    plain directory listing would read them."""
    return _tables(spark, data_dir).raw_scan()


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase events of each snapshot (NaN amounts included)."""
    snap = _tables(spark, data_dir).snapshot()
    return snap.where(F.col("event_type") == "purchase")


def incremental_rows_since_version(
    spark: SparkSession, data_dir: str, from_version: int = 0, to_version: int | None = None
) -> DataFrame:
    """Rows appended after ``from_version`` up to ``to_version`` (default:
    each table's latest), skipping files that a compaction only rewrote."""
    t = _tables(spark, data_dir)
    appends = t.commits.where(~F.col("operation").isin(*REWRITES)).select(
        "table_path", F.col("version").alias("added_version")
    )
    files = t.files.where(F.col("added_version") > F.lit(from_version)).join(appends, ["table_path", "added_version"], "left_semi")
    if to_version is not None:
        files = files.where(F.col("added_version") <= F.lit(to_version))
    else:
        latest = t.commits.groupBy("table_path").agg(F.max("version").alias("_latest"))
        files = files.join(latest, "table_path").where(F.col("added_version") <= F.col("_latest")).drop("_latest")
    rows = t.rows_in(files, "added_version")
    return rows.select("table_path", *DATA_COLUMNS, F.col("added_version").alias("version"))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids held by two or more snapshot rows; variants = 1 means the
    rows are exact repeats, more means different events share the id."""
    snap = _tables(spark, data_dir).snapshot()
    content = F.struct("user_id", "event_type", "product_id", "amount", "kafka_ts", "event_ts", "session_id")
    grouped = snap.groupBy("table_path", "event_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(content).alias("variants")
    )
    return grouped.where(F.col("rows") >= 2)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total events, unique users, purchase revenue and last ingest time
    per table (empty tables included)."""
    t = _tables(spark, data_dir)
    return M.kpis(t.snapshot(), GROUP, t.table_paths())


def total_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot row count per table."""
    t = _tables(spark, data_dir)
    counts = t.snapshot().groupBy(GROUP).agg(F.count(F.lit(1)).alias("total_events"))
    return t.table_paths().join(counts, GROUP, "left").select(
        GROUP, F.coalesce("total_events", F.lit(0)).cast("bigint").alias("total_events")
    )


def unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per table."""
    t = _tables(spark, data_dir)
    counts = t.snapshot().groupBy(GROUP).agg(F.count_distinct("user_id").alias("unique_users"))
    return t.table_paths().join(counts, GROUP, "left").select(
        GROUP, F.coalesce("unique_users", F.lit(0)).cast("bigint").alias("unique_users")
    )


def purchase_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of purchase amounts per table (NaN skipped, 0.0 when none)."""
    t = _tables(spark, data_dir)
    sums = t.snapshot().groupBy(GROUP).agg(M.revenue_expr(F.col("event_type"), F.col("amount")).alias("purchase_revenue"))
    return t.table_paths().join(sums, GROUP, "left").select(
        GROUP, F.coalesce("purchase_revenue", F.lit(0.0)).alias("purchase_revenue")
    )


def last_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest ingest (processing) time per table, NULL when empty."""
    t = _tables(spark, data_dir)
    latest = t.snapshot().groupBy(GROUP).agg(F.max("ingested_at").alias("last_ingested"))
    return t.table_paths().join(latest, GROUP, "left").select(GROUP, "last_ingested")


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type and share of the table, largest first."""
    out = M.by_type(_tables(spark, data_dir).snapshot(), GROUP)
    return out.orderBy(F.col("events").desc(), "event_type", GROUP)


def events_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per minute of event time and type."""
    return M.per_minute(_tables(spark, data_dir).snapshot(), GROUP)


def purchase_amount_histogram(spark: SparkSession, data_dir: str, bins: int = M.HISTOGRAM_BINS) -> DataFrame:
    """Purchase amounts in equal-width bins between each table's least and
    greatest amount."""
    t = _tables(spark, data_dir)
    return M.amount_histogram(t.snapshot(), GROUP, bins, few_groups=t.log_is_small)


def latest_events(spark: SparkSession, data_dir: str, n: int = M.LATEST_N) -> DataFrame:
    """The n most recent events per table by event time, display columns."""
    snap = _tables(spark, data_dir).snapshot().select(GROUP, *DISPLAY_COLUMNS)
    top = M.top_n(snap, GROUP, M.newest_first_order(), n)
    return top.select(GROUP, F.col("rank").cast("int").alias("rank"), *DISPLAY_COLUMNS)


def events_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot event ranked newest first per table, display columns."""
    tables = _tables(spark, data_dir)
    live = tables.files.where("added_version IS NOT NULL AND removed_version IS NULL").agg(F.sum("size_bytes")).first()[0]
    snap = tables.snapshot().select(GROUP, *DISPLAY_COLUMNS)
    ranked = M.ranks(snap, GROUP, M.newest_first_order(), M.newest_first_key(), partitions_for(spark, live or 0))
    return ranked.select(GROUP, F.col("rank").cast("int").alias("rank"), *DISPLAY_COLUMNS)


def kpi_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per non-empty table, formatted for display."""
    t = _tables(spark, data_dir)
    return M.kpi_text(M.kpis(t.snapshot(), GROUP), GROUP)


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per non-empty table (within 1%; exact
    for small tables)."""
    t = _tables(spark, data_dir)
    return M.approx_users(t.snapshot(), GROUP)


def as_of_kpis(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """The dashboard KPIs of each table as it was at ``version``."""
    t = _tables(spark, data_dir)
    return M.kpis(t.as_of(version), GROUP, t.tables_with_version(version))


def live_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh of the live dashboard: KPIs, type shares, per-minute
    timeline, purchase histogram and latest events of every table, as one
    long table (panel, table_path, label, value, detail)."""
    return refresh(_tables(spark, data_dir))


def ingest_delay(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per table and appended version: how long events waited between the
    broker and the table (ingested_at - kafka_ts, in seconds): rows,
    least, median, 95th percentile and greatest delay.

    Only files added by appends count (a compaction rewrites old rows and
    would repeat their delays). Percentiles are approximate (relative rank
    error 1/accuracy), so no group is collected whole.
    """
    t = _tables(spark, data_dir)
    appends = t.commits.where(~F.col("operation").isin(*REWRITES)).select(
        "table_path", F.col("version").alias("added_version")
    )
    files = t.files.join(appends, ["table_path", "added_version"], "left_semi")
    rows = t.rows_in(files, "added_version")
    delay = (F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("kafka_ts"))) / F.lit(1e6)
    pct = F.percentile_approx(delay, [0.5, 0.95], accuracy)
    out = rows.groupBy("table_path", F.col("added_version").alias("version")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(delay).alias("min_delay_s"),
        pct.alias("_p"),
        F.max(delay).alias("max_delay_s"),
    )
    return out.select(
        "table_path", "version", "rows", "min_delay_s",
        F.col("_p")[0].alias("median_delay_s"), F.col("_p")[1].alias("p95_delay_s"), "max_delay_s",
    )


def late_event_share(spark: SparkSession, data_dir: str, lag_seconds: int = 3600) -> DataFrame:
    """Per table and UTC day of broker time: snapshot events, events whose
    event time trails broker time by more than ``lag_seconds``, their
    share, and the greatest lateness in hours. Events without an event
    time are counted apart (no_event_time), as they cannot be placed."""
    snap = _tables(spark, data_dir).snapshot()
    lateness = F.unix_micros(F.col("kafka_ts")) - F.unix_micros(F.col("event_ts"))
    late = lateness > F.lit(lag_seconds * 1_000_000)
    out = snap.groupBy("table_path", F.to_date("kafka_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(late, 1)).alias("late_events"),
        F.count(F.when(F.col("event_ts").isNull(), 1)).alias("no_event_time"),
        (F.max(lateness) / F.lit(3.6e9)).alias("max_lateness_h"),
    )
    return out.select(
        "table_path", "day", "events", "late_events", (F.col("late_events") / F.col("events")).alias("late_share"),
        "no_event_time", "max_lateness_h",
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and session (the session_id column added to the table
    later; rows without one are left out): events, distinct users, first
    and last event time, purchases and purchase revenue."""
    snap = _tables(spark, data_dir).snapshot().where(F.col("session_id").isNotNull())
    return snap.groupBy(GROUP, "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases"),
        M.revenue_expr(F.col("event_type"), F.col("amount")).alias("revenue"),
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: distinct users who viewed, clicked, added to cart and
    purchased, and how many purchasers also added to cart. Users are
    reduced to one row per (table, user) with a flag per type first, so
    the distinct counts need no row expansion and a hot user is one row."""
    snap = _tables(spark, data_dir).snapshot()
    per_user = snap.groupBy(GROUP, "user_id").agg(
        *[F.max(F.col("event_type") == t).alias(t) for t in ("view", "click", "add_to_cart", "purchase")]
    )
    return per_user.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("view"), 1)).alias("viewers"),
        F.count(F.when(F.col("click"), 1)).alias("clickers"),
        F.count(F.when(F.col("add_to_cart"), 1)).alias("cart_adders"),
        F.count(F.when(F.col("purchase"), 1)).alias("purchasers"),
        F.count(F.when(F.col("purchase") & F.col("add_to_cart"), 1)).alias("purchasers_with_cart"),
    )


def user_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Per table and user, sessions cut by a gap of more than 30 minutes
    (by default) in event time: session number, start, end, duration,
    events, purchases and purchase revenue."""
    return M.gap_sessions(_tables(spark, data_dir).snapshot(), GROUP, gap_seconds)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and product: clicks, views, cart additions, purchases,
    distinct users and buyers, and purchase revenue. Events without a product
    are one row, so revenue adds up to the table's."""
    return M.by_product(_tables(spark, data_dir).snapshot(), GROUP)


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and week in which users were first seen: how many of them
    have events in that and each later week, and their share."""
    return M.weekly_retention(_tables(spark, data_dir).snapshot(), GROUP)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, user and product: cart additions that no later purchase of
    the product closed, with the first and last of them, for reminders."""
    return carts.open_additions(_tables(spark, data_dir).snapshot(), GROUP)


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the views, clicks and cart additions of the product
    that led to it: how many, the first, the last and its type."""
    return traced_purchases(_tables(spark, data_dir).snapshot(), GROUP)


def products_bought_together(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per table and product, the n others that most of its buyers also
    bought, for recommendations."""
    return bought_together(_tables(spark, data_dir).snapshot(), GROUP, n)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and user: how likely a purchase in the table's last week
    seemed before it, and whether there was one."""
    t = _tables(spark, data_dir)
    return scored_users(t.snapshot(), GROUP, few_groups=t.log_is_small)
