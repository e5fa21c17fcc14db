"""Landing directory: envelope files as (path, modified_at, length, content), read and written.

The reader lists recursively and keeps file lineage from ``_metadata``; the
caller then keeps only files directly in the landing folder. Listing
recursively matters: a ``name=value`` subfolder would otherwise switch on
partition discovery and silently hide the top-level files.

Spark's file sources pass over names that start with ``_`` or ``.``; such files are
loaded separately. ``landing_stream`` reads a folder as a stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.functions.times import hour24_label, instant_to_utc
from alarmscope.session import hadoop_path, materialize, open_path

# Where a task writes a file until it is complete; removed at the end.
ATTEMPTS = "_attempts"


def _as_files(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("length"),
        F.col("value").alias("content"),
    )


def _passed_over(spark: SparkSession, directory: str) -> DataFrame | None:
    """The files directly in ``directory`` that Spark's readers pass over; None if there are none."""
    store, pattern = hadoop_path(spark, f"{directory.rstrip('/')}/[_.]*")
    found = [(s.getPath().toString(), s.getModificationTime(), s.getLen()) for s in store.globStatus(pattern) or [] if s.isFile()]
    if not found:
        return None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, uri in enumerate(batch.column(0).to_pylist()):
                store, path = open_path(uri)
                with store.open_input_file(path) as source:
                    text = source.read().decode(errors="replace")
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([text])], ["path", "modified", "length", "content"])

    files = spark.createDataFrame(found, "path STRING, modified BIGINT, length BIGINT")
    texts = files.mapInArrow(read, "path STRING, modified BIGINT, length BIGINT, content STRING")
    return texts.select("path", F.timestamp_millis("modified").alias("modified_at"), "length", "content")


def read_landing(spark: SparkSession, directory: str) -> DataFrame:
    """Every file now under ``directory``, one row per file with its whole text."""
    df = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .load(directory)
    )
    others = _passed_over(spark, directory)
    return _as_files(df) if others is None else _as_files(df).unionByName(others)


def write_landing(records: DataFrame, directory: str) -> DataFrame:
    """Write raw records as envelope files, one per UTC hour of arrival, directly in ``directory``; (path, hour) of each.

    ``records`` has (partition, offset, value, timestamp). A file holds the values of its
    hour by timestamp, partition and offset. Copies of a position count once; records
    without a value or a timestamp have no place in a file. ``directory`` must not exist yet. A
    task streams its hours one after another, so an hour needs no memory, and
    a file appears under its name only when it is complete.
    """
    spark = records.sparkSession
    store, root = hadoop_path(spark, directory)
    if store.exists(root):
        raise ValueError(f"{directory} exists already")
    attempts = hadoop_path(spark, f"{directory}/{ATTEMPTS}")[1]
    store.mkdirs(attempts)
    target = store.makeQualified(root).toString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, folder = open_path(target)
        attempt = TaskContext.get().taskAttemptId()
        current = last = out = None
        done: list[tuple[str, str]] = []

        def finish() -> None:
            out.write(b"]")
            out.close()
            name = f"{folder}/records-{current[:13].replace(' ', 'T')}.json"
            store.move(f"{folder}/{ATTEMPTS}/{attempt}", name)
            done.append((name, current))

        for batch in batches:
            for hour, partition, offset, element in zip(*(column.to_pylist() for column in batch.columns)):
                if hour != current:
                    if out:
                        finish()
                    out = store.open_output_stream(f"{folder}/{ATTEMPTS}/{attempt}", buffer_size=1 << 20)
                    out.write(b"[")
                    current = hour
                elif (partition, offset) == last:
                    continue
                else:
                    out.write(b",\n")
                last = partition, offset
                out.write(element.encode())
        if out:
            finish()
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["path", "hour"])

    elements = records.where(F.col("value").isNotNull() & F.col("timestamp").isNotNull()).select(
        hour24_label(instant_to_utc(F.col("timestamp"))).alias("hour"), "partition", "offset",
        F.to_json(F.struct(F.col("value").alias("metadata"))).alias("element"), "timestamp")
    ordered = elements.repartition("hour").sortWithinPartitions("timestamp", "partition", "offset").drop("timestamp")
    files = materialize(ordered.mapInArrow(write, "path STRING, hour STRING"))
    store.delete(attempts, True)
    return files
