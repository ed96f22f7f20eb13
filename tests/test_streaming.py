"""Streaming ingest and live metrics: stream equals batch over several
micro-batches, a restart adds no rows, late events keep their minute."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from eventflow.operators import ingest, metrics as M
from eventflow.sources.topic import ENVELOPE_SCHEMA, stream_topic_files
from eventflow.streaming.ingest import batch_counts, read_ingested, start_ingest

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def payload(i, ts, etype="click", amount=1.0, user=1):
    # Made-up events for the test.
    return json.dumps(
        {"event_id": f"evt-{i}", "user_id": user, "event_type": etype, "product_id": "prod-1", "amount": amount,
         "timestamp": ts.isoformat() + "+00:00"}
    ).encode()


def write_file(spark, folder, name, rows):
    """One envelope file dropped into the topic folder, as a producer would."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pa.schema(
        [("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
         ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())]
    )
    cols = list(zip(*rows))
    arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, schema)]
    pq.write_table(pa.Table.from_arrays(arrays, schema=schema), f"{folder}/{name}.parquet")


def batch_rows(start, n, late=False):
    out = []
    for i in range(start, start + n):
        ts = T0 + dt.timedelta(minutes=i % 7) - (dt.timedelta(days=1) if late else dt.timedelta(0))
        etype = ("click", "view", "purchase", "add_to_cart")[i % 4]
        out.append((None, payload(i, ts, etype, float(i % 50), i % 9), "user-events", i % 3, i, (T0 + dt.timedelta(seconds=i)).replace(tzinfo=dt.timezone.utc), 0))
    out.append((None, b"not json", "user-events", 0, start + n + 1000, T0.replace(tzinfo=dt.timezone.utc), 0))
    return out


@pytest.fixture()
def topic(spark, scratch):
    folder = f"{scratch}/topic"
    os.makedirs(folder)
    for k in range(3):
        write_file(spark, folder, f"part{k}", batch_rows(k * 20, 20))
    return folder


def _source(spark, folder):
    return stream_topic_files(spark, folder, file_glob="*.parquet", max_files_per_trigger=1)


def _no_stamp(df):
    return sorted(tuple(r) for r in df.drop("ingested_at", "version").collect())


def test_stream_equals_batch_and_restart_adds_nothing(spark, scratch, topic):
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    q = start_ingest(spark, _source(spark, topic), table, ckpt, quarantine_dir=f"{scratch}/q", available_now=True)
    q.awaitTermination()
    streamed = read_ingested(spark, table)
    expected = ingest.clean_events(spark.read.schema(ENVELOPE_SCHEMA).parquet(topic), F.lit(None))
    assert _no_stamp(streamed) == _no_stamp(expected)
    assert streamed.select("version").distinct().count() == 3
    # one ingest time per batch
    assert streamed.groupBy("version").agg(F.count_distinct("ingested_at").alias("n")).where("n > 1").count() == 0
    counts = batch_counts(spark, table).collect()
    assert sum(r["kept"] for r in counts) == 60 and sum(r["rejected"] for r in counts) == 3
    assert spark.read.parquet(f"{scratch}/q").count() == 3

    # restart on the same checkpoint with nothing new: no new rows
    q = start_ingest(spark, _source(spark, topic), table, ckpt, available_now=True)
    q.awaitTermination()
    assert read_ingested(spark, table).count() == 60

    # a late event lands in its own minute, in a new version
    write_file(spark, topic, "part3", batch_rows(100, 1, late=True))
    q = start_ingest(spark, _source(spark, topic), table, ckpt, available_now=True)
    q.awaitTermination()
    after = read_ingested(spark, table)
    assert after.count() == 61 and after.select("version").distinct().count() == 4
    minutes = M.per_minute(after.withColumn("g", F.lit("t")), "g").collect()
    late_minute = (T0 - dt.timedelta(days=1)).replace(minute=100 % 7)
    assert any(r["minute"] == late_minute and r["events"] == 1 for r in minutes)

    # time travel by version folder
    assert read_ingested(spark, table, version=0).count() == 20


def test_new_checkpoint_on_full_table_is_refused(spark, scratch, topic):
    table = f"{scratch}/table"
    start_ingest(spark, _source(spark, topic), table, f"{scratch}/c1", available_now=True).awaitTermination()
    with pytest.raises(RuntimeError, match="refusing"):
        start_ingest(spark, _source(spark, topic), table, f"{scratch}/c2", available_now=True)


def test_new_columns_read_null_in_old_rows(spark, scratch, topic):
    table = f"{scratch}/table"
    start_ingest(spark, _source(spark, topic), table, f"{scratch}/c", available_now=True).awaitTermination()
    extra = read_ingested(spark, table, version=0).drop("version").limit(1).withColumn("session_id", F.lit("s-1"))
    extra.write.parquet(f"{table}/version=3")
    merged = read_ingested(spark, table)
    assert merged.where(F.col("session_id").isNotNull()).count() == 1
    assert merged.where(F.col("session_id").isNull()).count() == 60


def test_stream_publisher_checks_each_batch(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from eventflow.streaming.publish import start_publisher

    outbox = f"{scratch}/outbox"
    os.makedirs(outbox)
    schema = pa.schema([("draft_id", pa.int64()), ("source", pa.string()), ("created_at", pa.timestamp("us", tz="UTC")), ("body", pa.string())])

    def drop(name, rows):
        cols = list(zip(*rows))
        pq.write_table(pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, schema)], schema=schema), f"{outbox}/{name}.parquet")

    good = payload(1, T0).decode()
    drop("a", [(1, "web", T0.replace(tzinfo=dt.timezone.utc), good), (2, "web", T0.replace(tzinfo=dt.timezone.utc), good)])
    stream = spark.readStream.schema("draft_id bigint, source string, created_at timestamp, body string").option("maxFilesPerTrigger", 1).parquet(outbox)
    start_publisher(stream, f"{scratch}/pc", topic_dir=f"{scratch}/topic", available_now=True).awaitTermination()
    published = spark.read.parquet(f"{scratch}/topic")
    assert published.count() == 2 and {bytes(r["key"]).hex() for r in published.collect()} == {"00000001"}

    drop("b", [(3, "web", T0.replace(tzinfo=dt.timezone.utc), "{not json")])
    q = start_publisher(stream, f"{scratch}/pc", topic_dir=f"{scratch}/topic", available_now=True)
    with pytest.raises(Exception, match="Schema violation"):
        q.awaitTermination()
    assert spark.read.parquet(f"{scratch}/topic").count() == 2
