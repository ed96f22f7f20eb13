"""Run the ingest stream from the command line.

    spark-submit eventflow/__main__.py --topic-dir DIR | --bootstrap-servers HOSTS
        [--topic NAME] --table DIR --checkpoint DIR [--quarantine DIR] [--trigger "10 seconds"]

or ``python -m eventflow ...`` with pyspark installed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from eventflow.session import use_utc
from eventflow.sources.topic import DEFAULT_TOPIC, stream_topic_files, stream_topic_kafka
from eventflow.streaming.ingest import DEFAULT_TRIGGER, run_ingest


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventflow", description="Stream topic messages into the events table.")
    src = parser.add_mutually_exclusive_group(required=True)
    src.add_argument("--topic-dir", help="folder of Parquet envelope files")
    src.add_argument("--bootstrap-servers", help="Kafka brokers")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument("--table", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--quarantine")
    parser.add_argument("--trigger", default=DEFAULT_TRIGGER)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("eventflow-ingest").getOrCreate()
    use_utc(spark)
    if args.topic_dir:
        source = stream_topic_files(spark, args.topic_dir, min_partitions=spark.sparkContext.defaultParallelism)
    else:
        source = stream_topic_kafka(spark, args.bootstrap_servers, args.topic)
    run_ingest(spark, source, args.table, args.checkpoint, args.quarantine, args.trigger)


if __name__ == "__main__":
    main()
