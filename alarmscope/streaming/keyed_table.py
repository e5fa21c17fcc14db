"""A table with one row a key that a stream brings up to date, rewriting only what a batch touches.

Rows are dealt over buckets by a hash of their key. A batch rewrites the buckets its keys fall
into, each into a folder of its own, and leaves the others as they are:

- ``rows/bucket=B/batch_id=N``: all rows of bucket B after batch N;
- ``finished/batch_id=N``: a marker for each batch whose buckets are complete.

Readers take each bucket's newest version up to the newest finished batch. A batch builds on what
finished before it, so one that is repeated after a failure gives the same table, and one
that fails half way changes nothing that readers see. Versions are removed when no repetition can
need them, if this run wrote them; those of earlier runs are left for the table's owner.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.session import hadoop_path
from alarmscope.streaming.topics import batch_ids

BUCKETS = 16


class KeyedTable:
    """``merge`` names the value columns, each with the aggregate that makes one value of a key's old and new ones.

    ``schema`` is the DDL of keys and values. Rows with equal ``place`` columns, by default the whole key, share a
    bucket, which is written as ``files`` files. ``buckets`` and ``place`` stay the same for the life of the table.
    """

    def __init__(self, path: str, schema: str, keys: list[str], merge: dict[str, Callable[[str], Column]],
                 place: list[str] | None = None, buckets: int = BUCKETS, files: int = 1) -> None:
        self.path, self.schema, self.keys, self.merge = path, schema, keys, merge
        self.place, self.buckets, self.files = place or keys, buckets, files
        self._stored = f"{schema}, updated BIGINT, bucket INT, batch_id BIGINT"
        # What this run wrote and may remove: bucket versions, those that each batch replaced, and markers.
        self._written: set[str] = set()
        self._marked: list[int] = []
        self._replaced: dict[int, list[str]] = {}

    def versions(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """The folder to read for each bucket, as of the newest finished batch, or the newest one below ``before``."""
        finished = [b for b in batch_ids(spark, f"{self.path}/finished") if before is None or b < before]
        if not finished:
            return {}
        store, pattern = hadoop_path(spark, f"{self.path}/rows/bucket=*/batch_id=*")
        found: dict[int, tuple[int, str]] = {}
        for status in store.globStatus(pattern) or []:
            folder = status.getPath().toString()
            bucket, batch = (int(piece.split("=")[1]) for piece in folder.rsplit("/", 2)[1:])
            if batch <= finished[-1]:
                found[bucket] = max(found.get(bucket, (batch, folder)), (batch, folder))
        return {bucket: folder for bucket, (_, folder) in found.items()}

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self._stored)
        return spark.read.schema(self._stored).option("basePath", f"{self.path}/rows").parquet(*folders)

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows as of the newest finished batch."""
        return self._read(spark, [*self.versions(spark).values()]).select(*self.keys, *self.merge)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(*self.place), F.lit(self.buckets)).cast("int"))

    def near(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The rows before batch ``batch_id`` of all buckets that the keys of ``rows`` fall into."""
        spark = rows.sparkSession
        held = self.versions(spark, batch_id)
        touched = self.touched(rows) if held else []
        return self._read(spark, [held[b] for b in touched if b in held]).select(*self.keys, *self.merge)

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` fall into."""
        return [r["bucket"] for r in self._placed(rows).select("bucket").distinct().collect()]

    def bucket_rows(self, spark: SparkSession, buckets: list[int]) -> DataFrame:
        """The rows of ``buckets`` as of the newest finished batch."""
        now = self.versions(spark)
        return self._read(spark, [now[b] for b in buckets if b in now]).select(*self.keys, *self.merge)

    def update(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Merge ``changes`` into the table as batch ``batch_id``; the new rows of their keys.

        ``changes`` has the key and value columns, any number of rows a key.
        """
        spark = changes.sparkSession
        values = [how(name).alias(name) for name, how in self.merge.items()]
        new = changes.groupBy(*self.keys).agg(*values).withColumn("updated", F.lit(batch_id)).persist()
        try:
            buckets = self.touched(new)
            held = self.versions(spark, batch_id)
            both = self._read(spark, [held[b] for b in buckets if b in held]).select(*new.columns).unionByName(new)
            # The file of a key is a column of the grouping, so that rows stay where they are dealt.
            dealt = self._placed(both).withColumn("file", F.pmod(F.xxhash64(*self.keys), F.lit(self.files)))
            dealt = dealt.repartition(max(1, len(buckets) * self.files), "bucket", "file")
            merged = dealt.groupBy("bucket", "file", *self.keys).agg(*values, F.max("updated").alias("updated"))
            self.replace(merged.drop("file"), buckets, batch_id)
        finally:
            new.unpersist()
        now = self.versions(spark)
        changed = self._read(spark, [now[b] for b in buckets]).where(F.col("updated") == batch_id)
        return changed.select(*self.keys, *self.merge)

    def replace(self, rows: DataFrame, buckets: list[int], batch_id: int) -> None:
        """Put ``rows`` in the place of all rows of ``buckets``, as batch ``batch_id``."""
        spark = rows.sparkSession
        held = self.versions(spark, batch_id)
        if buckets:
            placed = rows if "bucket" in rows.columns else self._placed(rows.withColumn("updated", F.lit(batch_id)))
            (placed.withColumn("batch_id", F.lit(batch_id)).write.partitionBy("bucket", "batch_id").mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").parquet(f"{self.path}/rows"))
        store, marker = hadoop_path(spark, f"{self.path}/finished/batch_id={batch_id}")
        store.mkdirs(marker)
        # Only this batch can be repeated, and needs the one before it. Earlier markers, and what earlier batches replaced, can go.
        self._marked = sorted({*self._marked, batch_id})
        while len(self._marked) > 2:
            store.delete(hadoop_path(spark, f"{self.path}/finished/batch_id={self._marked.pop(0)}")[1], True)
        for earlier in [b for b in self._replaced if b < batch_id]:
            for folder in self._replaced.pop(earlier):
                store.delete(hadoop_path(spark, folder)[1], True)
        now = self.versions(spark)
        self._replaced[batch_id] = [held[b] for b in buckets if b in held and held[b] in self._written]
        self._written.update(now[b] for b in buckets if b in now)
