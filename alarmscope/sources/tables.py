"""Readers for the captured tables, one Parquet dataset per name under a folder.

Schemas are fixed here rather than inferred so every job sees the same types
whatever the files carry, and so streaming readers can reuse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alarmscope.session import hadoop_path

# Raw record topic as captured: Kafka's record columns.
RECORD_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, key BINARY, value STRING, timestamp TIMESTAMP"
)
# Count topics as captured: key is UTF-8 text, value an 8-byte big-endian long.
UPDATE_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP"
)
LANDING_SCHEMA = "path STRING, modified_at TIMESTAMP, length BIGINT, content STRING"
COMMIT_SCHEMA = (
    "group_id STRING, topic STRING, partition INT, committed_offset BIGINT, committed_at TIMESTAMP"
)
STORE_SCHEMA = "topic STRING, key STRING, cnt BIGINT"

SCHEMAS = {
    "metadata_records": RECORD_SCHEMA,
    "count_updates": UPDATE_SCHEMA,
    "landing_files": LANDING_SCHEMA,
    "committed_offsets": COMMIT_SCHEMA,
    "count_store": STORE_SCHEMA,
}


# Columns identifying one row of each table; used to spread an under-parallel scan.
ROW_KEYS = {
    "metadata_records": ["partition", "offset"],
    "count_updates": ["topic", "partition", "offset"],
    "landing_files": ["path"],
}


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition a batch scan on ``keys`` when it has fewer tasks than the cluster has cores.

    A large table is read as many splits and is returned unchanged. A small
    one held in a single file is otherwise parsed by one task; spreading it by
    its row keys lets every core parse, and the resulting layout already
    satisfies a later de-duplication on those keys, so no shuffle is added.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) cannot see the split count.
        return df
    if splits >= cores:
        return df
    return df.repartition(cores, *keys)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_bytes(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Bytes of all files of table ``name``, by which jobs choose how many parts to work in."""
    store, path = hadoop_path(spark, table_path(tables_dir, name))
    return store.getContentSummary(path).getLength()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its fixed schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(tables_dir, name))
    return spread(df, ROW_KEYS[name]) if name in ROW_KEYS else df


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table written as part files) rather than one file."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.getFileStatus(hpath).isDirectory())
    except Exception:
        return True


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream, for jobs that consume a captured topic.

    A table written as a folder of part files is streamed from that folder, so
    part files added later arrive as new input. A table held in one file is
    streamed from ``tables_dir`` with only that file name admitted.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(tables_dir, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
