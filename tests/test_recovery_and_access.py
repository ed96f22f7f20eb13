"""Recovering dropped events and exporting a user's data, against models in
plain Python. All payloads below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import re

from eventflow.operators.access import stored_about
from json_models import event_time, ingest_reason, is_number, lenient_load

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
RECORD = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def number(value):
    if isinstance(value, str) and NUMBER.fullmatch(value):
        return json.loads(value)
    return value if is_number(value) else None


def mended(raw):
    """(user_id, event_type, amount, event_ts) of a record that only recovery keeps, else None."""
    _, event, _ = lenient_load(raw)
    if event is None or ingest_reason(raw) is None:
        return None
    user, amount, kind = number(event.get("user_id")), number(event.get("amount")), event.get("event_type")
    if isinstance(kind, str):
        kind = kind.strip(" \t\n\x0b\f\r")
        event["event_type"] = kind.lower() if kind.isascii() else kind
    if isinstance(user, float) and user.is_integer():
        user = int(user)
    event |= {"user_id": user, "amount": amount}
    if ingest_reason(json.dumps(event).encode()) is not None:
        return None
    return user, event["event_type"], float(amount), event_time(event.get("timestamp"))


def record(offset, value, key=None):
    return (key, value if value is None or isinstance(value, bytes) else json.dumps(value).encode(), "t", 0, offset, T0, 0)


def test_all_that_is_stored_about_users(spark):
    messages = [
        record(0, {"user_id": 7}, b"\x00\x00\x00\x07"), record(1, None, b"7"), record(2, {"user_id": "7"}, b"9"), record(3, {"user_id": 7.0}),
        record(4, {"user_id": "07"}), record(5, {"user_id": 8}, b"\x00\x00\x00\x07"), record(6, b"{'user_id': 7, 'x': NaN}"), record(7, b"[7]"),
        record(8, b"7"), record(9, {"USER_ID": 7}, b"77"), record(10, {"user": 1}, b"1234"), record(11, b"\xff", b"7"),
    ]
    drafts = [(1, "web", T0, '{"user_id": 7}')] * 2 + [(2, "web", T0, '{"user_id": 8}'), (3, "web", T0, None)]
    stored = [("e", 7, "click", "p", 1.0, T0, T0, T0, None, path) for path in ("a", "b")] + [("e", 1, "click", "p", 1.0, T0, T0, T0, None, "a")]
    columns = "event_id string, user_id int, event_type string, product_id string, amount double, kafka_ts timestamp, event_ts timestamp, ingested_at timestamp, session_id string, file_path string"
    stores = (
        {"topic": spark.createDataFrame(messages, RECORD)},
        {"drafts": spark.createDataFrame(drafts, "draft_id long, source string, created_at timestamp, body string")},
        {"table": spark.createDataFrame(stored, columns)},
    )
    found = stored_about([7, 8, 1234], *stores).collect()
    of = lambda store, user: [r["raw"] for r in found if (r["store"], r["user_id"]) == (store, user)]
    texts = {r[4]: r[1] and r[1].decode("utf-8", "replace") for r in messages}
    assert sorted(map(str, of("topic", 7))) == sorted(str(texts[i]) for i in (0, 1, 2, 3, 5, 6, 11))
    assert of("topic", 8) == [texts[5]] and of("topic", 1234) == [texts[10]]
    assert len(of("drafts", 7)) == len(of("drafts", 8)) == len(of("table", 7)) == 1
    assert len(found) == 12 and stored_about([], *stores).collect() == []


def test_export_parses_each_text_once(spark):
    bodies = ['{"user_id": %s}' % u for u in ("7", "7.0", "70e-1", '"7"', "7.5", '"7.0"', "true", "null", "-7", "1e-30", "7" * 25)] + ['{"user_id": 7', "[]", None]
    stores = (
        {"topic": spark.createDataFrame([record(i, b and b.encode()) for i, b in enumerate(bodies)], RECORD)},
        {"drafts": spark.createDataFrame([(i, "web", T0, b) for i, b in enumerate(bodies)], "draft_id long, source string, created_at timestamp, body string")},
        {},
    )
    export = stored_about([7, -7, 0], *stores)
    assert export._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 2
    found = sorted((r["store"], r["user_id"], r["raw"]) for r in export.collect())
    assert found == sorted((store, user, bodies[i]) for store in ("topic", "drafts") for user, i in ((7, 0), (7, 1), (7, 2), (7, 3), (-7, 8)))
