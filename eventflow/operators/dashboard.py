"""One refresh of the live dashboard over the events tables.

Two scans feed all panels. The first reduces the snapshot by several keys at
once, to a summary that figures, shares, timeline and histogram are read from;
the second finds the latest events. ``run`` repeats the refresh on a fixed
interval.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators import metrics as M
from eventflow.session import checkpoint_root
from eventflow.sources.store import DISPLAY_COLUMNS, EventTables

PANEL_COLUMNS = ("panel", "table_path", "label", "value", "detail")


def _figure(label: str, value, detail=None):
    text = detail if detail is not None else F.lit(None).cast("string")
    return F.struct(F.lit(label).alias("label"), value.alias("value"), text.alias("detail"))


def summarise(snapshot: DataFrame, group: str) -> DataFrame:
    """Events counted by minute and type, by 64 neighbouring users and by
    purchase price in one pass; ``part`` says which of these a row belongs to."""
    minute, price = F.date_trunc("minute", "event_ts").alias("minute"), M.purchase_price().alias("price")
    keyed = snapshot.select(group, "event_type", "user_id", "amount", "ingested_at", minute, M.user_word(), price)
    kinds = keyed.withColumn("kind", F.col("event_type"))
    sets = {"timeline": ["minute", "kind"], "users": ["user_word"], "prices": ["price"]}
    keys = [key for part in sets.values() for key in part]
    part = F.when(F.grouping("minute") == 0, "timeline").when(F.grouping("user_word") == 0, "users").otherwise("prices")
    return kinds.groupingSets([[group, *part] for part in sets.values()], group, *keys).agg(part.alias("part"), *M.kpi_parts())


def refresh(tables: EventTables) -> DataFrame:
    """All panels of one refresh in one long table:

    panel    kpi | type_share | timeline | histogram | latest
    label    the figure, type, minute, bin or rank
    value    the number shown
    detail   extra text (type of a timeline bar, bin edges, the event row)

    The summary is worked out at once and kept in the session's checkpoint
    folder, which Spark clears when spark.cleaner.referenceTracking.cleanCheckpoints
    is on.
    """
    snap = tables.snapshot()
    g = "table_path"
    checkpoint_root(snap.sparkSession)
    summary = summarise(snap, g).checkpoint()
    part = lambda name: summary.where(F.col("part") == name)
    kpi = M.kpi_totals(part("users"), g, tables.table_paths())
    kpi_rows = kpi.select(
        g,
        F.inline(
            F.array(
                _figure("total_events", F.col("total_events").cast("double")),
                _figure("unique_users", F.col("unique_users").cast("double")),
                _figure("purchase_revenue", F.col("purchase_revenue")),
                _figure("last_ingested", F.lit(None).cast("double"), F.col("last_ingested").cast("string")),
            )
        ),
    ).select(F.lit("kpi").alias("panel"), g, "label", "value", "detail")
    minutes = part("timeline").select(g, "minute", F.col("kind").alias("event_type"), F.col("total_events").alias("events"))
    shares = M.type_shares(minutes.groupBy(g, "event_type").agg(F.sum("events").alias("events")), g).select(
        F.lit("type_share").alias("panel"), g, F.col("event_type").alias("label"), F.col("share").alias("value"),
        F.col("events").cast("string").alias("detail"),
    )
    timeline = minutes.where(F.col("minute").isNotNull()).select(
        F.lit("timeline").alias("panel"), g, F.col("minute").cast("string").alias("label"),
        F.col("events").cast("double").alias("value"), F.col("event_type").alias("detail"),
    )
    prices = part("prices").where(F.col("price").isNotNull()).select(g, F.col("price").alias("amount"), F.col("total_events").alias("purchases"))
    hist = M.price_histogram(prices, g, M.HISTOGRAM_BINS, tables.log_is_small).select(
        F.lit("histogram").alias("panel"), g, F.col("bin").cast("string").alias("label"),
        F.col("purchases").cast("double").alias("value"),
        F.concat_ws(" to ", F.col("bin_start").cast("string"), F.col("bin_end").cast("string")).alias("detail"),
    )
    latest = M.top_n(snap.select(g, *DISPLAY_COLUMNS), g, M.newest_first_order(), M.LATEST_N).select(
        F.lit("latest").alias("panel"), g, F.col("rank").cast("string").alias("label"),
        F.col("amount").alias("value"), F.to_json(F.struct(*DISPLAY_COLUMNS)).alias("detail"),
    )
    return kpi_rows.unionByName(shares).unionByName(timeline).unionByName(hist).unionByName(latest)


def run(
    load: Callable[[], EventTables],
    on_refresh: Callable[[DataFrame], None],
    every_seconds: float = 5.0,
    refreshes: int | None = None,
) -> None:
    """Recompute the panels every ``every_seconds`` and hand each result to
    ``on_refresh`` (for example, a writer to the dashboard's store)."""
    done = 0
    while refreshes is None or done < refreshes:
        started = time.monotonic()
        on_refresh(refresh(load()))
        done += 1
        time.sleep(max(0.0, every_seconds - (time.monotonic() - started)))
