"""Deployable streaming applications, wired to Kafka, with a small command line.

    spark-submit --packages <spark-sql-kafka> -m alarmscope.streaming.apps count  --servers HOST:PORT --root DIR
    spark-submit ... -m alarmscope.streaming.apps serve  --servers HOST:PORT --root DIR
    spark-submit ... -m alarmscope.streaming.apps ingest --servers HOST:PORT --root DIR --landing DIR

``--root`` is a folder shared by all executors; each application keeps its
checkpoint (its fixed identity across restarts) and its side tables under it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from alarmscope.operators.counts import COUNT_TOPICS
from alarmscope.sources.landing_stream import watch_landing
from alarmscope.streaming import counting, ingest, serving
from alarmscope.streaming.topics import kafka_publisher, kafka_records, kafka_stream


def run_counting(spark: SparkSession, servers: str, root: str) -> StreamingQuery:
    """The counting application: three running counts published to their topics, and a table of rejected records.

    A live subscription never repeats a position, so only the places that records were sent from are remembered.
    """
    records = kafka_records(spark, servers)
    return counting.start_counts(records, kafka_publisher(servers), f"{root}/{counting.JOB_NAME}",
                                 deduplicate=False, rejects=f"{root}/rejects")


def run_serving(spark: SparkSession, servers: str, root: str) -> StreamingQuery:
    """The serve application: the count topics folded into three key-sorted series tables."""
    updates = kafka_stream(spark, servers, COUNT_TOPICS)
    return serving.start_series_refresh(updates, f"{root}/series", f"{root}/series-checkpoint")


def run_ingest(spark: SparkSession, servers: str, root: str, landing_dir: str) -> StreamingQuery:
    """The ingest application: each new landing file's payloads published to the record topic."""
    return ingest.start_landing_ingest(
        watch_landing(spark, landing_dir, f"{root}/landing-ledger"), ingest.qualified(spark, landing_dir), ingest.kafka_payloads(servers),
        f"{root}/quarantine", f"{root}/ingest-checkpoint",
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="alarmscope.streaming.apps")
    parser.add_argument("app", choices=["count", "serve", "ingest"])
    parser.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    parser.add_argument("--root", required=True, help="shared folder for checkpoints and side tables")
    parser.add_argument("--landing", help="landing folder watched by the ingest application")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"alarmscope-{args.app}").getOrCreate()
    if args.app == "count":
        query = run_counting(spark, args.servers, args.root)
    elif args.app == "serve":
        query = run_serving(spark, args.servers, args.root)
    else:
        if not args.landing:
            parser.error("ingest needs --landing")
        query = run_ingest(spark, args.servers, args.root, args.landing)
    query.awaitTermination()


if __name__ == "__main__":
    main()
