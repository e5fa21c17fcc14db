"""Session helpers: checkpoint and work folders, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a derived side table may have to be broadcast to every task. The
# tables broadcast here are narrow (keys plus one or two numbers), so this is tens of MB.
BROADCAST_ROW_LIMIT = 1_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the context's folder, else ``spark.checkpoint.dir``. Only a local-mode
    session with neither gets a fresh temporary folder; a cluster must name a
    shared folder, since a machine-local one is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="alarmscope-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run's tables and stream state."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def open_path(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path for a task to read or write ``uri``, named as Hadoop does (``file:/x``, ``hdfs://...``, ``/x``)."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


@contextmanager
def fewer_shuffle_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Within it, queries shuffle into at most ``most`` partitions. A stream started here keeps the number for its state."""
    name = "spark.sql.shuffle.partitions"
    configured = spark.conf.get(name)
    spark.conf.set(name, min(most, int(configured)))
    try:
        yield
    finally:
        spark.conf.set(name, configured)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint so later branches read one fixed result."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def numbered_rows(df: DataFrame, number: str) -> DataFrame:
    """``df`` with a unique ``number`` for each row, stored so that all later branches read the same numbers.

    The rows are stored as Parquet, which takes less room than a checkpoint when they hold long texts.
    """
    path = work_dir(df.sparkSession, "rows")
    df.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``limit`` rows.

    The caller passes a derived table whose size is bounded by keys rather than
    rows; this counts it to prove the bound before every task receives a copy.
    Above the limit the join falls back to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= limit else df
