"""Publishing an outbox that keeps growing, as a stream.

Each micro-batch of drafts is checked in full before anything of it is
written: one failing draft stops the query with 'Schema violation: ...'
and nothing of that batch is published. Passing batches are written to
Kafka, or as Parquet envelope files to ``<topic_dir>/batch=<id>``
(overwritten on replay, so a batch is never published twice).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.publish import envelopes
from eventflow.operators.validate import gate
from eventflow.sources.topic import DEFAULT_TOPIC


def _publish_batch(topic: str, topic_dir: str | None, bootstrap_servers: str | None) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        gate(batch, max_user_id=2**32 - 1)
        out = envelopes(batch, topic).select("topic", "key", "value")
        if bootstrap_servers:
            out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
        else:
            out.write.mode("overwrite").parquet(f"{topic_dir}/batch={batch_id}")

    return run


def start_publisher(
    drafts: DataFrame,
    checkpoint_dir: str,
    topic: str = DEFAULT_TOPIC,
    topic_dir: str | None = None,
    bootstrap_servers: str | None = None,
    trigger: str = "10 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Publish a streaming DataFrame of drafts (draft_id, created_at,
    body) as keyed messages; see the module notes."""
    if not (topic_dir or bootstrap_servers):
        raise ValueError("start_publisher needs topic_dir or bootstrap_servers")
    writer = drafts.writeStream.foreachBatch(_publish_batch(topic, topic_dir, bootstrap_servers)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
