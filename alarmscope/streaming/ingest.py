"""Streaming ingest: watch the landing folder and publish each new file's payloads.

Each path is read once: the stream of landing files keeps a ledger of what it
took, so a restart neither reloads nor skips a file. Every
micro-batch validates its files, quarantines invalid ones whole with a
reason, and publishes the payloads of valid ones in array order with their
file lineage. Outputs are written per batch id, so a replayed batch
overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alarmscope.operators import envelopes
from alarmscope.streaming.topics import PRODUCER_SETTINGS, RECORD_TOPIC, origin_headers

PayloadPublisher = Callable[[DataFrame, int], None]


def folder_payloads(path: str) -> PayloadPublisher:
    """Publish payload records to ``path/batch_id=N`` (topic, key, value, path, position)."""

    def publish(records: DataFrame, batch_id: int) -> None:
        records.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return publish


def kafka_rows(records: DataFrame) -> DataFrame:
    """Payload records as Kafka's writer takes them: (topic, key, value, headers)."""
    return records.select("topic", "key", "value", origin_headers(F.col("path"), F.col("position")).alias("headers"))


def kafka_payloads(servers: str) -> PayloadPublisher:
    """Publish payload records to the record topic on a Kafka cluster, null keys, array order.

    A batch that is repeated after a failure sends its records again. Their headers name the file and
    place they came from, by which the counting job drops repeats.
    """

    def publish(records: DataFrame, batch_id: int) -> None:
        (kafka_rows(records).write.format("kafka").options(**PRODUCER_SETTINGS)
         .option("kafka.bootstrap.servers", servers).save())

    return publish


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """(path, position, payload) of all records written by ``folder_payloads``."""
    records = spark.read.schema("topic STRING, key BINARY, value STRING, path STRING, position INT").parquet(path)
    return records.select("path", "position", F.col("value").alias("payload"))


def ingest_batch(files: DataFrame, landing_dir: str, publish: PayloadPublisher, quarantine_path: str,
                 batch_id: int) -> None:
    """Publish the payloads of one batch of landing files and set its invalid files aside; each file is parsed once."""
    loaded = files.where(envelopes.directly_in(F.col("path"), landing_dir))
    found = envelopes.judged(loaded, ["path"]).drop("content").persist()
    try:
        publish(envelopes.payload_rows(found, ["path"]).select(
            F.lit(RECORD_TOPIC).alias("topic"), F.lit(None).cast("binary").alias("key"),
            F.col("payload").alias("value"), "path", "position"), batch_id)
        found.where("not valid").select("path", "reason").write.mode("overwrite").parquet(
            f"{quarantine_path}/batch_id={batch_id}")
    finally:
        found.unpersist()


def backfill_landing(spark, landing_dir: str, publish: PayloadPublisher, quarantine_path: str,
                     run_id: int = 0) -> None:
    """Load every file already directly in ``landing_dir`` once, as one batch.

    Files in subfolders are listed (recursive listing keeps a ``name=value``
    subfolder from switching on partition discovery and hiding the top-level
    files) and then left out. Invalid files are quarantined whole with a
    reason; valid files publish their payloads in array order.
    """
    from alarmscope.sources.landing import read_landing

    ingest_batch(read_landing(spark, landing_dir), qualified(spark, landing_dir), publish, quarantine_path, run_id)


def qualified(spark, directory: str) -> str:
    """``directory`` as the fully qualified URI Spark reports in ``_metadata.file_path``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(directory)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(path).toString()).rstrip("/")


def start_landing_ingest(files: DataFrame, landing_dir: str, publish: PayloadPublisher,
                         quarantine_path: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Start the ingest over a stream of landing files (path, modified_at, length, content)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, landing_dir, publish, quarantine_path, batch_id)

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
