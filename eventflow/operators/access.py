"""Everything stored about given users, for access requests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.keys import key_as_uint32
from eventflow.functions.payload import (
    LENIENT_OPTIONS, MALFORMED, is_integral, is_string, payload_text, string_or_number_text, variant_kind, with_parse,
)
from eventflow.operators.recovery import whole_number

EVENT_COLUMNS = {
    "event_id": "string", "event_type": "string", "product_id": "string", "amount": "double",
    "event_ts": "timestamp", "ingested_at": "timestamp", "session_id": "string",
}


def with_named_user(df: DataFrame, text: Column) -> DataFrame:
    """Add ``_named``: the user_id that a JSON object names, as text: a string
    as it is, a whole number without its fraction.

    Each step reads the last one's result, so a text is parsed only once."""
    parse = F.from_json(text, f"struct<user_id: variant, {MALFORMED}: string>", LENIENT_OPTIONS | {"columnNameOfCorruptRecord": MALFORMED})
    parsed = with_parse(df, "_parse", parse)
    user, kind, own = F.col("_user"), F.col("_kind"), F.col("_own")
    users = parsed.select(*df.columns, F.when(F.col("_parse")[MALFORMED].isNull(), F.col("_parse")["user_id"]).alias("_user"))
    read = with_parse(with_parse(users, "_kind", variant_kind(user)), "_own", string_or_number_text(user, kind))
    named = F.when(is_string(user, kind) | is_integral(user, kind), own).otherwise(whole_number(own).cast("string"))
    return read.select(*df.columns, named.alias("_named"))


def stored_about(
    user_ids: Iterable[int], messages: dict[str, DataFrame], drafts: dict[str, DataFrame], rows: dict[str, DataFrame]
) -> DataFrame:
    """One row per stored item and listed user it concerns; each argument maps
    a store's name to its content.

    A message concerns the user of its key, in either form, and the one its
    payload names; a draft the one its body names. Repeated drafts, and table
    rows that differ only in their data file, count once. Each store is read
    and each text parsed once, and only items about the users are grouped.
    """
    ids = sorted(set(user_ids))

    def about(items: DataFrame, names: list[Column]) -> DataFrame:
        each = items.select("*", F.explode(F.array_distinct(F.array(*names))).alias("_about")).drop("_named")
        return each.where(F.col("_about").isin([str(i) for i in ids]))

    def texts(store: str, found: DataFrame, at: str, raw: Column) -> DataFrame:
        nulls = [F.lit(None).cast(t).alias(c) for c, t in EVENT_COLUMNS.items()]
        return found.select(F.col("_about").cast("bigint").alias("user_id"), F.lit(store).alias("store"), F.col(at).alias("recorded_at"), raw.alias("raw"), *nulls)

    found = []
    for store, items in messages.items():
        text = payload_text(F.col("value"))
        named = with_named_user(items.select("key", "value", "timestamp"), text)
        own = about(named, [key_as_uint32(F.col("key")).cast("string"), F.col("key").cast("string"), F.col("_named")])
        found.append(texts(store, own, "timestamp", text))
    for store, items in drafts.items():
        own = about(with_named_user(items, F.col("body")), [F.col("_named")]).distinct()
        found.append(texts(store, own, "created_at", F.col("body")))
    for store, items in rows.items():
        own = items.where(F.col("user_id").isin(ids)).drop("file_path").distinct()
        columns = [F.col(c) if c in own.columns else F.lit(None).cast(t).alias(c) for c, t in EVENT_COLUMNS.items()]
        found.append(own.select(F.col("user_id").cast("bigint"), F.lit(store).alias("store"), F.col("kafka_ts").alias("recorded_at"), F.lit(None).cast("string").alias("raw"), *columns))
    export = found[0]
    for more in found[1:]:
        export = export.unionByName(more)
    return export
