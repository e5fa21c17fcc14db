"""Streaming serve job: count-topic updates in, three key-sorted series tables out.

Every non-empty micro-batch (empty ones are skipped, so no series exists
before the first update) writes under the job's folder:

1. ``updates/batch_id=N``: its decoded updates, the audit table. Each update is there once, also when the
   topic delivers it again later;
2. ``totals``: the last update of each key by topic order, so updates that
   come twice or out of order give the same totals. A batch rewrites only the buckets its keys fall into;
3. ``series/batch_id=N``: the served series (types, nodes, padded hours);
4. ``finished/batch_id=N``: a marker, written last.

Nothing is ever overwritten but the folders of a batch that failed half way.
Readers take the newest finished batch, so they never meet a missing or half-written
table, and a restart goes on from it. Once a batch is finished, the
series of the one before the last are removed, if this run wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alarmscope.operators import series
from alarmscope.operators.counts import COUNT_TOPICS
from alarmscope.session import hadoop_path
from alarmscope.streaming.keyed_table import KeyedTable
from alarmscope.streaming.positions import take_new, taken_positions
from alarmscope.streaming.topics import Publisher, batch_ids

# Types of the columns that tell which of two updates is the later.
UPDATE_TYPES = {"offset": "BIGINT", "timestamp": "TIMESTAMP", "partition": "INT"}
AUDIT_SCHEMA = "topic STRING, partition INT, offset BIGINT, key STRING, cnt BIGINT, timestamp TIMESTAMP, valid BOOLEAN"


def finished_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batches whose tables are complete, in order."""
    return batch_ids(spark, f"{root}/finished")


def latest_table(path: str) -> KeyedTable:
    """A totals table that keeps the last update of each key, whatever the order and number of batches."""
    order = ", ".join(f"{c} {UPDATE_TYPES[c]}" for c in series.UPDATE_ORDER)
    return KeyedTable(path, f"topic STRING, key STRING, last STRUCT<{order}, cnt BIGINT>", ["topic", "key"], {"last": F.max})


def merge_updates(table: KeyedTable, decoded: DataFrame, batch_id: int) -> DataFrame:
    """Merge the valid ones of decoded updates into a ``latest_table``; the new rows of their keys."""
    last = F.struct(*series.UPDATE_ORDER, "cnt").alias("last")
    return table.update(decoded.where("valid").select("topic", "key", last), batch_id)


def audit_batch(root: str) -> Publisher:
    """foreachBatch body that appends each consumed update once to ``root/updates``."""
    taken = taken_positions(f"{root}/positions", "topic STRING, partition INT")

    def run(batch: DataFrame, batch_id: int) -> None:
        decoded = series.decoded_updates(batch).persist()
        try:
            take_new(decoded, taken, batch_id).write.mode("overwrite").parquet(f"{root}/updates/batch_id={batch_id}")
        finally:
            decoded.unpersist()

    return run


def refresh_batch(root: str, topics: list[str] = COUNT_TOPICS) -> Publisher:
    """foreachBatch body of the serve job, writing under ``root``."""
    written: list[int] = []
    totals, audit = latest_table(f"{root}/totals"), audit_batch(root)

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        audit(batch, batch_id)
        merge_updates(totals, spark.read.schema(AUDIT_SCHEMA).parquet(f"{root}/updates/batch_id={batch_id}"), batch_id)
        current = totals.read(spark).select("topic", "key", "last.cnt")
        series.series_from_totals(current, topics).write.mode("overwrite").parquet(f"{root}/series/batch_id={batch_id}")
        fs, marker = hadoop_path(spark, f"{root}/finished/batch_id={batch_id}")
        fs.mkdirs(marker)
        written.append(batch_id)
        # The last two stay: a reader may just have begun on the one before.
        while len(written) > 2:
            fs.delete(hadoop_path(spark, f"{root}/series/batch_id={written.pop(0)}")[1], True)

    return run


def start_audit(updates: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append every update of a stream of count-topic records to the audit table in ``root``, once each."""
    writer = updates.writeStream.option("checkpointLocation", checkpoint).foreachBatch(audit_batch(root))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_series_refresh(updates: DataFrame, root: str, checkpoint: str,
                         topics: list[str] = COUNT_TOPICS, available_now: bool = False) -> StreamingQuery:
    """Start the serve job over a stream of count-topic records."""
    writer = updates.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh_batch(root, topics))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_series(spark: SparkSession, root: str) -> DataFrame:
    """The served series of the newest finished batch as (series, position, key, cnt)."""
    found = finished_batches(spark, root)
    if not found:
        return spark.createDataFrame([], "series STRING, position INT, key STRING, cnt BIGINT")
    return spark.read.parquet(f"{root}/series/batch_id={found[-1]}").select("series", "position", "key", "cnt")


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every consumed update once: (topic, partition, offset, key, cnt, valid, timestamp)."""
    if not batch_ids(spark, f"{root}/updates"):
        return spark.createDataFrame([], AUDIT_SCHEMA)
    columns = ["topic", "partition", "offset", "key", "cnt", "valid", "timestamp"]
    return spark.read.schema(AUDIT_SCHEMA).parquet(f"{root}/updates").select(*columns)
