"""The ingest transform: topic envelopes to clean events.

A record is kept when its payload is one JSON object whose event_id is a
string or number, user_id an integer within signed 32 bits, event_type
one of the four types and amount a number >= 0 (or NaN). Everything else
is rejected with the first reason that applies. The transform works on
batch and streaming DataFrames alike and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.payload import (
    EVENT_KEYS,
    event_fields,
    field_kinds,
    lenient_object,
    lenient_parse,
    payload_text,
    reject_reason,
    with_parse,
)

CLEAN_COLUMNS = (
    "event_id",
    "user_id",
    "event_type",
    "product_id",
    "amount",
    "kafka_ts",
    "event_ts",
    "ingested_at",
)

_TYPED_COLUMNS = ("event_id", "user_id", "event_type", "product_id", "amount", "timestamp", "event_ts")
_REASON_COLUMNS = ("event_id", "user_id", "event_type", "amount")


def decode_envelope(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Payload text and broker time; the key and other envelope fields go
    (except the columns named in ``keep``)."""
    return records.select(
        "topic",
        "partition",
        "offset",
        payload_text(F.col("value")).alias("json_str"),
        F.col("timestamp").alias("kafka_ts"),
        *keep,
    )


def parse_records(
    records: DataFrame, keep: tuple[str, ...] = (), typed: tuple[str, ...] = _TYPED_COLUMNS
) -> DataFrame:
    """Every record with its parsed event fields and reject reason.

    Output: topic, partition, offset, kafka_ts, json_str, is_object,
    event_id, user_id, event_type, product_id, amount, timestamp (text),
    event_ts, reason (NULL when kept), then the columns named in ``keep``.
    Nothing is dropped. ``typed`` narrows the typed fields produced (the
    reason needs only event_id, user_id, event_type and amount).

    The payload is parsed once (``with_parse``), and the typed fields are
    produced once by a second generator, so neither a filter on the
    reason nor the reason itself evaluates them again.
    """
    decoded = decode_envelope(records, keep)
    once = with_parse(decoded, "_parse", lenient_parse(F.col("json_str")))
    once = once.select("*", lenient_object(F.col("_parse")).alias("_fields"), F.col("json_str").isNull().alias("_null_value"))
    once = once.select("*", *field_kinds(F.col("_fields")))
    kinds = {k: F.col(f"_kind_{k}") for k in EVENT_KEYS}
    event = event_fields(F.col("_fields"), kinds)
    with_types = once.select(
        "topic", "partition", "offset", "kafka_ts", "json_str", "_fields", "_null_value", *keep,
        F.inline(F.array(F.struct(*[event[c].alias(c) for c in typed]))),
    )
    columns = {c: F.col(c) for c in typed}
    reason = reject_reason(F.col("_null_value"), F.col("_fields"), columns)
    return with_types.select(
        "topic",
        "partition",
        "offset",
        "kafka_ts",
        "json_str",
        F.col("_fields").isNotNull().alias("is_object"),
        *typed,
        reason.alias("reason"),
        *keep,
    )


def clean_events(records: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """The kept records as stored events.

    ``ingested_at`` defaults to ``current_timestamp()``, which a streaming
    query evaluates once per micro-batch.
    """
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    parsed = parse_records(records)
    return parsed.where(F.col("reason").isNull()).select(
        "event_id",
        "user_id",
        "event_type",
        "product_id",
        "amount",
        "kafka_ts",
        "event_ts",
        stamp.cast("timestamp").alias("ingested_at"),
    )


def rejected_events(records: DataFrame) -> DataFrame:
    """The dropped records with their text and first reason.

    Kept plus rejected is every record: the reason is never NULL for a
    rejected record and always NULL for a kept one.
    """
    parsed = parse_records(records)
    return parsed.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "json_str", "reason"
    )


def ingest_verdict(records: DataFrame) -> DataFrame:
    """Whether the ingest keeps each record (never NULL)."""
    parsed = parse_records(records, typed=_REASON_COLUMNS)
    return parsed.select("topic", "partition", "offset", F.col("reason").isNull().alias("kept"))
