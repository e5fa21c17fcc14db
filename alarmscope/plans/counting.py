"""Batch plans of the counting job over the captured raw record topic.

Each plan takes a session and the folder holding the tables and returns a
DataFrame. Records are one per (partition, offset); payloads are parsed with
the fixed schema before deduplication, so only narrow columns are shuffled.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.operators import counts
from alarmscope.plans.common import typed_rows
from alarmscope.operators.running import running_count

RECORDS = "metadata_records"
# DuckDB statement of the typed records; the queries' reference SQL builds on it.
TYPED_ALARMS_SQL = (Path(__file__).parent / "typed_alarms.sql").read_text()
# Each record's entries in the three counts, in reference SQL.
COUNT_ENTRIES_SQL = TYPED_ALARMS_SQL + """, entries AS (
  SELECT 'alarms-count' AS topic, alarm AS "key", arrival, "partition", "offset"
  FROM typed_alarms WHERE alarm IS NOT NULL
  UNION ALL
  SELECT 'nodes-alarms-count', node, arrival, "partition", "offset"
  FROM typed_alarms WHERE node IS NOT NULL AND alarm IS NOT NULL
  UNION ALL
  SELECT 'hour-ERA015-count', hour12, arrival, "partition", "offset"
  FROM typed_alarms WHERE alarm = 'ERA015' AND hour12 IS NOT NULL
)
"""
ALARM_COUNTS_SQL = TYPED_ALARMS_SQL + """
SELECT alarm AS "key", count(*) AS cnt FROM typed_alarms WHERE alarm IS NOT NULL GROUP BY alarm"""
NODE_ALARM_COUNTS_SQL = TYPED_ALARMS_SQL + """
SELECT node AS "key", count(*) AS cnt FROM typed_alarms
WHERE node IS NOT NULL AND alarm IS NOT NULL GROUP BY node"""
HOURLY_ALARM_COUNTS_12H_SQL = TYPED_ALARMS_SQL + """
SELECT hour12 AS "key", count(*) AS cnt FROM typed_alarms
WHERE alarm = 'ERA015' AND hour12 IS NOT NULL GROUP BY hour12"""
HOURLY_ALARM_COUNTS_SQL = TYPED_ALARMS_SQL + """
SELECT hour24 AS "key", count(*) AS cnt FROM typed_alarms
WHERE alarm = 'ERA015' AND hour24 IS NOT NULL GROUP BY hour24"""
ALL_COUNTS_SQL = COUNT_ENTRIES_SQL + """
SELECT topic, "key", count(*) AS cnt FROM entries GROUP BY topic, "key"
"""
COUNT_CHANGELOG_SQL = COUNT_ENTRIES_SQL + """
SELECT topic, "partition", "offset", "key",
  row_number() OVER (PARTITION BY topic, "key" ORDER BY arrival, "partition", "offset") AS cnt
FROM entries"""
RECOUNT_ARRIVAL_WINDOW_SQL = COUNT_ENTRIES_SQL + """
SELECT topic, "key", count(*) AS cnt FROM entries
WHERE arrival >= TIMESTAMP '2025-02-01 00:00:00' AND arrival < TIMESTAMP '2025-02-08 00:00:00'
GROUP BY topic, "key"
"""
# Arrival window the recount audits by default: the first week of February 2025, UTC.
RECOUNT_START = "2025-02-01 00:00:00"
RECOUNT_END = "2025-02-08 00:00:00"


def alarm_counts(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """All-time number of records per alarm type."""
    typed = typed_rows(spark, tables_dir, ["alarm"], typed_table=typed_table)
    return counts.alarm_counts(typed)


def node_alarm_counts(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """All-time number of records per node, among records naming a node and an alarm."""
    typed = typed_rows(spark, tables_dir, ["node", "alarm"], typed_table=typed_table)
    return counts.node_alarm_counts(typed)


def hourly_alarm_counts_12h(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """ERA015 records per hour label on the 12-hour clock the published topic uses."""
    typed = typed_rows(spark, tables_dir, ["alarm", "hour12"], typed_table=typed_table)
    return counts.hourly_alarm_counts(typed, clock="12h")


def hourly_alarm_counts(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """ERA015 records per real UTC hour, late records included."""
    typed = typed_rows(spark, tables_dir, ["alarm", "hour24"], typed_table=typed_table)
    return counts.hourly_alarm_counts(typed, clock="24h")


def all_counts(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """The three counts from one scan: (topic, key, cnt)."""
    typed = typed_rows(spark, tables_dir, ["node", "alarm", "hour12"], typed_table=typed_table)
    return counts.all_counts(typed)


def count_changelog(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """The running total each record publishes in each count it enters.

    Records are taken in arrival order (timestamp, partition, offset); a
    record's total in a count is the number of records with its key up to and
    including itself.
    """
    typed = typed_rows(spark, tables_dir, ["timestamp", "node", "alarm", "hour12"], typed_table=typed_table)
    entries = counts.count_keys(typed).select("topic", "key", "timestamp", "partition", "offset")
    logged = running_count(entries, ["topic", "key"], ["timestamp", "partition", "offset"])
    return logged.select("topic", "partition", "offset", "key", "cnt")


def recount_arrival_window(spark: SparkSession, tables_dir: str,
                           start: str = RECOUNT_START, end: str = RECOUNT_END, typed_table: str | None = None) -> DataFrame:
    """The three counts over only the records that arrived in [start, end) UTC.

    The arrival filter is a plain range on ``timestamp`` so it reaches the
    Parquet scan as a pushed filter.
    """
    start_ts = F.lit(f"{start}Z").cast("timestamp")
    end_ts = F.lit(f"{end}Z").cast("timestamp")
    typed = typed_rows(spark, tables_dir, ["timestamp", "node", "alarm", "hour12"], typed_table=typed_table)
    typed = typed.where((F.col("timestamp") >= start_ts) & (F.col("timestamp") < end_ts))
    return counts.all_counts(typed)
