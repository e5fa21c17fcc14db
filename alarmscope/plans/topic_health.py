"""Plans about the topics themselves: consumer lag, offset gaps, restarts and reconciliation."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.operators import counts, series
from alarmscope.plans.common import typed_rows
from alarmscope.operators.running import with_previous
from alarmscope.session import small_side
from alarmscope.sources.tables import read_table

# Consumer group and topic of the counting job's committed positions.
COUNTER_GROUP = "alarm-counter"
RECORD_TOPIC = "metadata"


def resume_points(spark: SparkSession, tables_dir: str, group: str = COUNTER_GROUP,
                  topic: str = RECORD_TOPIC) -> DataFrame:
    """Greatest committed offset per partition of ``topic`` for ``group``: one row per partition."""
    commits = read_table(spark, tables_dir, "committed_offsets")
    return commits.where((F.col("group_id") == group) & (F.col("topic") == topic)).groupBy("partition").agg(
        F.max("committed_offset").alias("committed_offset")
    )


def _positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metadata_records").select("partition", "offset").distinct()


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: committed position, end of the log, and records not yet read."""
    pos = _positions(spark, tables_dir)
    commits = small_side(resume_points(spark, tables_dir))
    joined = pos.join(commits, "partition", "left")
    unread = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return joined.groupBy("partition").agg(
        F.max("committed_offset").alias("committed_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.when(unread, 1)).alias("pending"),
    )


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of offsets missing strictly inside each partition's range of offsets."""
    pos = _positions(spark, tables_dir)
    prev = with_previous(pos, ["partition"], ["offset"], "offset", "prev_offset")
    gaps = prev.where(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select(
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def count_reconciliation(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """Keys whose published total differs from a fresh recount of the raw records."""
    published = series.latest_values(series.decoded_updates(read_table(spark, tables_dir, "count_updates")))
    recount = counts.all_counts(typed_rows(spark, tables_dir, ["node", "alarm", "hour12"], typed_table=typed_table))
    both = published.withColumnRenamed("cnt", "published").join(
        recount.withColumnRenamed("cnt", "recounted"), ["topic", "key"], "full"
    )
    return both.where(~F.col("published").eqNullSafe(F.col("recounted"))).select(
        "topic", "key", "published", "recounted"
    )


# Reference SQL (DuckDB, tables registered as views under their names).
_RESUME_SQL = """
WITH resume AS (
  SELECT "partition", max(committed_offset) AS committed_offset FROM committed_offsets
  WHERE group_id = 'alarm-counter' AND topic = 'metadata' GROUP BY "partition"
)
"""
CONSUMER_LAG_SQL = _RESUME_SQL + """
, pos AS (SELECT DISTINCT "partition", "offset" FROM metadata_records)
SELECT pos."partition", max(resume.committed_offset) AS committed_offset, max("offset") + 1 AS end_offset,
  count(*) FILTER (WHERE resume.committed_offset IS NULL OR "offset" >= resume.committed_offset) AS pending
FROM pos LEFT JOIN resume USING ("partition") GROUP BY pos."partition"
"""
OFFSET_GAPS_SQL = """
WITH pos AS (SELECT DISTINCT "partition", "offset" FROM metadata_records),
prev AS (SELECT *, lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS p FROM pos)
SELECT "partition", p + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - p - 1 AS missing
FROM prev WHERE "offset" - p > 1"""
_TYPED_SQL = (Path(__file__).parent / "typed_alarms.sql").read_text()
_UPDATES_SQL = (Path(__file__).parent / "decoded_updates.sql").read_text()
_ENTRIES = """
  SELECT 'alarms-count' AS topic, alarm AS "key" FROM fresh WHERE alarm IS NOT NULL
  UNION ALL SELECT 'nodes-alarms-count', node FROM fresh WHERE node IS NOT NULL AND alarm IS NOT NULL
  UNION ALL SELECT 'hour-ERA015-count', hour12 FROM fresh WHERE alarm = 'ERA015' AND hour12 IS NOT NULL
"""
COUNT_JOB_RESTART_SQL = _TYPED_SQL + """
, resume AS (
  SELECT "partition", max(committed_offset) AS committed_offset FROM committed_offsets
  WHERE group_id = 'alarm-counter' AND topic = 'metadata' GROUP BY "partition"
), fresh AS (
  SELECT t.* FROM typed_alarms t LEFT JOIN resume USING ("partition")
  WHERE resume.committed_offset IS NULL OR t."offset" >= resume.committed_offset
), new_totals AS (
  SELECT topic, "key", count(*) AS cnt FROM (""" + _ENTRIES + """) GROUP BY ALL
), store AS (SELECT DISTINCT topic, "key", cnt FROM count_store)
SELECT topic, "key", coalesce(store.cnt, 0) + coalesce(new_totals.cnt, 0) AS cnt
FROM store FULL OUTER JOIN new_totals USING (topic, "key")"""
COUNT_RECONCILIATION_SQL = _TYPED_SQL + _UPDATES_SQL.replace("WITH raw_updates AS", ", raw_updates AS") + """
, fresh AS (SELECT * FROM typed_alarms),
recount AS (SELECT topic, "key", count(*) AS cnt FROM (""" + _ENTRIES + """) GROUP BY ALL)
SELECT topic, "key", latest_updates.cnt AS published, recount.cnt AS recounted
FROM latest_updates FULL OUTER JOIN recount USING (topic, "key")
WHERE latest_updates.cnt IS DISTINCT FROM recount.cnt"""
