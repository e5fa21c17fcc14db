"""Topic sources and publishers for the streaming jobs.

Live topics are read and written with Spark's Kafka connector when it is on
the classpath. Jobs take any streaming DataFrame with Kafka's record columns,
so captured topics (Parquet tables) drive the same code in batch replays and
tests. Publishers are ``foreachBatch`` functions: they write each micro-batch's
changed totals as (topic, UTF-8 key, 8-byte big-endian value) records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.functions.codecs import decode_key, decode_long, encode_key, encode_long
from alarmscope.session import hadoop_path

RECORD_TOPIC = "metadata"
# How records are sent: each exactly once and acknowledged by all replicas, in compressed batches.
PRODUCER_SETTINGS = {
    "kafka.enable.idempotence": "true",
    "kafka.acks": "all",
    "kafka.retries": "2147483647",
    "kafka.max.in.flight.requests.per.connection": "5",
    "kafka.compression.type": "snappy",
    "kafka.linger.ms": "20",
    "kafka.batch.size": "32768",
}

Publisher = Callable[[DataFrame, int], None]


# Records that one batch takes at most, so that the first one doesn't read a whole topic.
BATCH_RECORDS = 5_000_000


def kafka_stream(spark: SparkSession, servers: str, topics: list[str], batch_records: int = BATCH_RECORDS) -> DataFrame:
    """Subscribe to ``topics`` from the earliest offset: Kafka's record columns with headers, value as bytes."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", batch_records)
        .option("includeHeaders", "true")
        .load()
        .select("topic", "partition", "offset", "key", "value", "timestamp", "headers")
    )


def kafka_records(spark: SparkSession, servers: str, topic: str = RECORD_TOPIC, batch_records: int = BATCH_RECORDS) -> DataFrame:
    """The raw record topic as (topic, partition, offset, key, value STRING, timestamp, headers)."""
    return kafka_stream(spark, servers, [topic], batch_records).withColumn("value", F.col("value").cast("string"))


# Headers that say which element of which landing file a record came from.
PATH_HEADER, POSITION_HEADER = "path", "position"


def origin_headers(path: Column, position: Column) -> Column:
    """Record headers that name the landing file and the place of the payload in it."""
    texts = ((PATH_HEADER, path), (POSITION_HEADER, position.cast("string")))
    return F.array(*[F.struct(F.lit(name).alias("key"), F.encode(text, "UTF-8").alias("value")) for name, text in texts])


def header_text(headers: Column, name: str) -> Column:
    """The text of a header; null if there is none of that name."""
    # A cast, unlike decoding, lets other producers' headers hold any bytes.
    return F.get(F.filter(headers, lambda h: h["key"] == name), F.lit(0))["value"].cast("string")


def encode_totals(totals: DataFrame) -> DataFrame:
    """(topic, key, cnt) rows as Kafka records: UTF-8 key, 8-byte big-endian value."""
    return totals.select(
        "topic", encode_key(F.col("key")).alias("key"), encode_long(F.col("cnt")).alias("value")
    )


def decode_totals(records: DataFrame) -> DataFrame:
    """Inverse of ``encode_totals``."""
    return records.select(
        "topic", decode_key(F.col("key")).alias("key"), decode_long(F.col("value")).alias("cnt"),
        *[c for c in records.columns if c not in ("topic", "key", "value")],
    )


def kafka_publisher(servers: str) -> Publisher:
    """Publish each batch's totals to their topics on a Kafka cluster."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        (encode_totals(batch).write.format("kafka").options(**PRODUCER_SETTINGS)
         .option("kafka.bootstrap.servers", servers).save())

    return publish


def folder_publisher(path: str) -> Publisher:
    """Publish each batch's totals to ``path/batch_id=N`` as encoded topic records.

    Overwriting the batch's own folder makes a replayed batch harmless, and
    ``batch_id`` orders the updates when the topic is read back.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        encode_totals(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return publish


# Layout of the records ``folder_publisher`` writes, with the batch folder as a column.
PUBLISHED_SCHEMA = "topic STRING, key BINARY, value BINARY, batch_id BIGINT"


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches that have a folder in ``path``, in order; none if ``path`` doesn't exist."""
    fs, folder = hadoop_path(spark, path)
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id="))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Decoded (topic, key, cnt, batch_id) records written by ``folder_publisher``; empty if none."""
    if not batch_ids(spark, path):
        return decode_totals(spark.createDataFrame([], PUBLISHED_SCHEMA))
    return decode_totals(spark.read.schema(PUBLISHED_SCHEMA).parquet(path))


def final_totals(published: DataFrame) -> DataFrame:
    """Current total per (topic, key) of a published changelog: its latest batch wins."""
    return published.groupBy("topic", "key").agg(F.max_by("cnt", "batch_id").alias("cnt"))
