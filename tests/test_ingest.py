"""The ingest transform: verdicts and reasons on a payload matrix, and a
brute-force comparison with a plain-Python model over whole topic tables."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

import json_models as JM
from eventflow.operators import ingest
from eventflow.sources.topic import ENVELOPE_SCHEMA

BASE = {
    "event_id": "evt-7",
    "user_id": 918,
    "event_type": "view",
    "product_id": "prod-1204",
    "amount": 3.5,
    "timestamp": "2026-03-05T08:15:42+00:00",
}


def body(**changes) -> bytes:
    event = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            event.pop(k)
        else:
            event[k] = v
    return json.dumps(event).encode()


# (value, expected reason or None when kept). Made-up payloads for the test.
MATRIX = [
    (body(), None),
    *((body(event_type=kind), None) for kind in ("click", "view", "add_to_cart", "purchase")),
    (body(event_type="signup"), "event_type"),
    (body(event_type=...), "event_type"),
    (body(amount=-0.01), "amount"),
    (body(event_id=...), "event_id"),
    (body(user_id=...), "user_id"),
    (body(coupon="SPRING", campaign=4), None),
    (body(event_id="7"), None),
    (body(amount=0), None),
    (body(event_type="PURCHASE"), "event_type"),
    (body(event_id=5), None),
    (body(event_id="evt-1\n"), None),
    (body(user_id=0), None),
    (body(user_id="42"), "user_id"),
    (body().replace(b'"user_id": 918', b'"user_id": 918.0'), "user_id"),
    (body(user_id=3000000000), "user_id"),
    (body(user_id=None), "user_id"),
    (body(user_id=True), "user_id"),
    (body(product_id=...), None),
    (body(product_id="x"), None),
    (body(amount=...), "amount"),
    (body(amount="3.5"), "amount"),
    (body().replace(b"3.5", b"NaN"), None),
    (body(timestamp=...), None),
    (body(timestamp="soon"), None),
    (body(timestamp="2024-01-15T10:30:00.123456+05:30"), None),
    (body()[:-1], "not_object"),
    (b"[" + body() + b"]", "not_object"),
    (body().replace(b'"', b"'"), None),
    (None, "null_value"),
    (b"", "not_object"),
    (body().replace(b"3.5", b"-Infinity"), "amount"),
    (body().replace(b"3.5", b"Infinity"), None),
    (body(amount=True), "amount"),
    (body(event_id=True), "event_id"),
    (body(event_id=None), "event_id"),
    (body(user_id=-7), None),
    (b'{"event_id": "e\xff\xfe", "user_id": 1, "event_type": "view", "amount": 1}', None),
    (b"42", "not_object"),
    (b"null", "not_object"),
    (body() + b" junk", None),
    (body() + b"] junk", None),
    (b"junk " + body(), "not_object"),
    (body().replace(b'"event_type"', b'"Event_Type"'), "event_type"),
]


@pytest.fixture(scope="module")
def matrix_records(spark):
    rows = [
        (None, v, "t", 0, i, dt.datetime(2026, 3, 2, 0, 0, i % 60), 0)
        for i, (v, _) in enumerate(MATRIX)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_reasons_matrix(matrix_records):
    got = {r["offset"]: r["reason"] for r in ingest.parse_records(matrix_records).collect()}
    for i, (v, expected) in enumerate(MATRIX):
        assert got[i] == expected, (v, got[i], expected)


def test_clean_plus_rejected_is_everything(spark, matrix_records):
    clean = ingest.clean_events(matrix_records, F.lit("2026-03-02 00:00:10").cast("timestamp"))
    rejected = ingest.rejected_events(matrix_records)
    assert clean.count() + rejected.count() == matrix_records.count()
    assert clean.columns == list(ingest.CLEAN_COLUMNS)


def test_parsed_fields(matrix_records):
    rows = {r["offset"]: r for r in ingest.parse_records(matrix_records).collect()}
    zero = [value for value, _ in MATRIX].index(body(amount=0))
    assert rows[zero + 2]["event_id"] == "5"
    assert rows[zero + 6]["user_id"] is None
    assert rows[zero + 10]["product_id"] is None
    assert math.isnan(rows[zero + 14]["amount"])
    assert rows[zero + 16]["event_ts"] is None and rows[zero + 16]["timestamp"] == "soon"
    assert rows[zero + 17]["event_ts"] == dt.datetime(2024, 1, 15, 5, 0, 0, 123456)
    assert rows[zero + 20]["event_id"] == "evt-7"  # single quotes are accepted
    assert rows[zero + 29]["event_id"] == "e��"
    assert rows[zero + 7]["user_id"] is None and rows[zero + 7]["event_id"] == "evt-7"


def _records(spark, folder):
    return spark.read.parquet(f"{folder}/topic_records.parquet")


def test_reasons_match_python_model_on_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        records = _records(spark, folder)
        got = {(r["partition"], r["offset"]): r["reason"] for r in ingest.parse_records(records).select("partition", "offset", "reason").collect()}
        checked = 0
        for r in records.select("partition", "offset", "value").collect():
            _, _, parsable = JM.lenient_load(r["value"])
            if not parsable:
                continue
            assert got[(r["partition"], r["offset"])] == JM.ingest_reason(r["value"]), bytes(r["value"] or b"")[:200]
            checked += 1
        assert checked > 0.95 * records.count()


def test_event_times_match_python_model(spark, sf001):
    records = _records(spark, sf001)
    got = {(r["partition"], r["offset"]): r for r in ingest.parse_records(records).collect()}
    for r in records.select("partition", "offset", "value").collect():
        _, obj, _ = JM.lenient_load(r["value"])
        if obj is None:
            continue
        row = got[(r["partition"], r["offset"])]
        assert row["event_ts"] == JM.event_time(obj.get("timestamp")), obj.get("timestamp")


def test_parse_happens_once(spark, sf001):
    plan = ingest.clean_events(_records(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_number_text_keeps_its_fraction(spark):
    # Made-up payloads for the test.
    values = [b'{"event_id": 42.0}', b'{"event_id": 5.50}', b'{"event_id": 7}', b'{"event_id": 1e2}']
    rows = [(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    got = {r["offset"]: r["event_id"] for r in ingest.parse_records(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).collect()}
    assert got == {0: "42.0", 1: "5.5", 2: "7", 3: "100.0"}
