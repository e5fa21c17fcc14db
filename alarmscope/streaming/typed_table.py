"""Streaming job that keeps the typed alarm table current, and the rewrite of its small files.

Each new record is parsed once and appended to a Parquet table partitioned by UTC
day. The stream remembers which positions it has taken, at one bit each, so records that arrive out
of order are kept and re-delivered ones are dropped, whatever the batch split.

A table is a folder with two parts:

- ``rows/day=D/part=bN``: the rows of day D that batch N appended. A batch that is
  repeated after a failure replaces its own folders.
- ``rows/day=D/part=cN``: all rows of day D up to batch N, rewritten into few files.
- ``finished/batch_id=N``: a marker for each batch whose rows are complete.

For each day, readers take the newest rewrite and the finished batches after it. A
rewrite is moved into place whole, so a reader finds either it or what it replaces,
and appends go on meanwhile. The replaced folders are left for whoever owns the table to
remove (``replaced_folders``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alarmscope.functions.times import utc_day
from alarmscope.operators.records import POSITION, TYPED_COLUMNS, typed_alarms
from alarmscope.session import hadoop_path, small_side
from alarmscope.sources.tables import spread
from alarmscope.streaming.positions import take_new, taken_positions
from alarmscope.streaming.topics import batch_ids

# Day partition value of rows without a valid event time.
NO_DAY = "none"
STORED = ("partition INT, offset BIGINT, parsed BOOLEAN, node STRING, alarm STRING, event_time STRING, "
          "utc_time TIMESTAMP_NTZ, hour24 STRING, hour12 STRING, day STRING, part STRING")
# Bytes of a file that is large enough.
FILE_BYTES = 256 << 20


def start_typed_table(records: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start the job that parses each new raw record once into ``table``."""
    day = F.coalesce(utc_day(F.col("utc_time")).cast("string"), F.lit(NO_DAY))
    taken = taken_positions(f"{checkpoint}/tables/positions")

    def append(batch: DataFrame, batch_id: int) -> None:
        typed = typed_alarms(spread(batch, POSITION), keep=POSITION).select(*POSITION, *TYPED_COLUMNS, day.alias("day")).persist()
        try:
            (take_new(typed, taken, batch_id).withColumn("part", F.lit(f"b{batch_id}")).write.partitionBy("day", "part").mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").parquet(f"{table}/rows"))
        finally:
            typed.unpersist()
        store, marker = hadoop_path(batch.sparkSession, f"{table}/finished/batch_id={batch_id}")
        store.mkdirs(marker)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _folders(spark: SparkSession, table: str) -> tuple[dict[str, list[str]], list[str]]:
    """The folders to read for each day, and those that a rewrite has replaced."""
    newest = max(batch_ids(spark, f"{table}/finished"), default=-1)
    store, pattern = hadoop_path(spark, f"{table}/rows/day=*/part=*")
    days: dict[str, dict[str, str]] = {}
    for status in store.globStatus(pattern) or []:
        path = status.getPath().toString()
        day, part = (piece.split("=", 1)[1] for piece in path.rsplit("/", 2)[1:])
        days.setdefault(day, {})[part] = path
    live, replaced = {}, []
    for day, parts in days.items():
        rewritten = max((int(p[1:]) for p in parts if p[0] == "c"), default=-1)
        live[day] = []
        for part, path in sorted(parts.items()):
            number = int(part[1:])
            if number > rewritten if part[0] == "b" else number == rewritten:
                if number <= newest:
                    live[day].append(path)
            else:
                replaced.append(path)
    return live, replaced


def _read(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).option("basePath", f"{table}/rows").parquet(*folders)


def read_typed_days(spark: SparkSession, table: str) -> DataFrame:
    """The typed table with ``day``, the UTC date under which a row is stored; null without a valid event time."""
    live, _ = _folders(spark, table)
    day = F.when(F.col("day") != NO_DAY, F.col("day")).cast("date")
    rows = _read(spark, table, [path for paths in live.values() for path in paths])
    return rows.select(*POSITION, *TYPED_COLUMNS, day.alias("day"))


def read_typed_table(spark: SparkSession, table: str) -> DataFrame:
    """The typed table as (partition, offset, parsed, node, alarm, event_time, utc_time, hour24, hour12)."""
    return read_typed_days(spark, table).drop("day")


def replaced_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders of the table that no reader needs since a rewrite."""
    return _folders(spark, table)[1]


def files_per_day(spark: SparkSession, table: str) -> dict[str, tuple[int, int]]:
    """(files, bytes) that readers of each day open."""
    found = {}
    for day, folders in _folders(spark, table)[0].items():
        sizes = [s.getLen() for f in folders for store, path in [hadoop_path(spark, f)] for s in store.listStatus(path)]
        found[day] = len(sizes), sum(sizes)
    return found


def _digest(rows: DataFrame) -> DataFrame:
    """Per day, the number of rows and a sum of their hashes that doesn't depend on order."""
    hashed = F.xxhash64(*POSITION, *TYPED_COLUMNS).cast("decimal(38,0)")
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.sum(hashed).alias("hashes"))


def compact_typed_table(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> list[str]:
    """Rewrite the days held in several small files into fewer, larger ones; the days rewritten.

    Days whose files are large enough, or can't become fewer, are left alone. The new files are
    written beside the table, compared with the rows they replace, and only then moved into
    place, a day at a time. A run that stops midway loses and doubles nothing, and the
    next one does the days that are left. One rewrite runs at a time.
    """
    live, _ = _folders(spark, table)
    wanted = {day: max(1, -(-size // file_bytes)) for day, (files, size) in files_per_day(spark, table).items()
              if files > max(1, -(-size // file_bytes)) and size < files * file_bytes / 2}
    # A day without batches since its last rewrite has nothing to gain.
    wanted = {day: files for day, files in wanted.items() if any("/part=b" in folder for folder in live[day])}
    if not wanted:
        return []
    newest = batch_ids(spark, f"{table}/finished")[-1]
    held = _read(spark, table, [folder for day in wanted for folder in live[day]])
    plan = small_side(spark.createDataFrame(list(wanted.items()), "_day STRING, _files BIGINT"))
    place = F.pmod(F.xxhash64(*POSITION), F.col("_files"))
    dealt = held.join(plan, F.col("day") == F.col("_day")).withColumn("_file", place).repartition("day", "_file")
    made = f"{table}/rewrite-{uuid.uuid4().hex[:12]}"
    (dealt.drop("_day", "_files", "_file").withColumn("part", F.lit(f"c{newest}")).sortWithinPartitions("day", *POSITION)
     .write.partitionBy("day", "part").parquet(made))
    new = spark.read.schema(STORED).parquet(made)
    if not _digest(held).exceptAll(_digest(new)).isEmpty():
        raise RuntimeError(f"the rewrite in {made} does not hold the rows of {table}; the table is unchanged")
    for day in wanted:
        store, source = hadoop_path(spark, f"{made}/day={day}/part=c{newest}")
        if not store.rename(source, hadoop_path(spark, f"{table}/rows/day={day}/part=c{newest}")[1]):
            raise RuntimeError(f"could not move the new files of day {day} into {table}")
    store.delete(hadoop_path(spark, made)[1], True)
    return sorted(wanted)
