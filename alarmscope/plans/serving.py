"""Batch plans of the serving side over the captured count topics."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.operators import series
from alarmscope.operators.counts import ALARMS_COUNT_TOPIC, HOUR_COUNT_TOPIC, NODES_ALARMS_COUNT_TOPIC
from alarmscope.session import work_dir
from alarmscope.sources.tables import read_table
from alarmscope.streaming.serving import latest_table, merge_updates

UPDATES = "count_updates"


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.decoded_updates(read_table(spark, tables_dir, UPDATES))


def latest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current total per topic and key: the last valid update wins, even when smaller."""
    return series.latest_values(decoded(spark, tables_dir))


def padded_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly ERA015 series with a zero hour either side of every hour with a count."""
    latest = series.latest_values(decoded(spark, tables_dir).where(F.col("topic") == HOUR_COUNT_TOPIC))
    return series.padded_hours(latest.select("key", "cnt"))


def sorted_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and node histograms as served: ordered by key, seeded with an empty key."""
    topics = [ALARMS_COUNT_TOPIC, NODES_ALARMS_COUNT_TOPIC]
    return series.served_series(decoded(spark, tables_dir), topics)


def served_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three served series (types, nodes, padded hours), each key-sorted."""
    return series.served_series(decoded(spark, tables_dir))


def series_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each served series as one row of aligned key and count arrays."""
    return series.export(served_series(spark, tables_dir))


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates whose total fell below the key's previous total."""
    return series.counter_resets(decoded(spark, tables_dir))


def merged_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current totals with the position of each key's last valid update."""
    return series.latest_values(decoded(spark, tables_dir), extra=("partition", "offset"))


def merge_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the updates into a new totals table: each key's total, and the position of the update it came from."""
    table = latest_table(work_dir(spark, "latest-totals"))
    merge_updates(table, decoded(spark, tables_dir), 0)
    return table.read(spark).select("topic", "key", "last.cnt", "last.partition", "last.offset")


# Reference SQL (DuckDB, tables registered as views under their names).
_UPDATES_SQL = (Path(__file__).parent / "decoded_updates.sql").read_text()
LATEST_COUNTS_SQL = _UPDATES_SQL + """
SELECT topic, "key", cnt FROM latest_updates"""
MERGE_COUNT_UPDATES_SQL = _UPDATES_SQL + """
SELECT topic, "key", cnt, "partition", "offset" FROM latest_updates"""
UPDATE_AUDIT_SQL = _UPDATES_SQL + """
SELECT topic, "partition", "offset", "key", cnt, ("key" IS NOT NULL AND cnt IS NOT NULL) AS valid,
  arrival AS "timestamp"
FROM decoded_updates"""
COUNTER_RESETS_SQL = _UPDATES_SQL + """
, prev AS (
  SELECT *, lag(cnt) OVER (PARTITION BY topic, "key" ORDER BY "offset", arrival, "partition") AS previous_cnt
  FROM valid_updates
)
SELECT topic, "key", "partition", "offset", previous_cnt, cnt FROM prev WHERE cnt < previous_cnt"""
_HOURS_SQL = _UPDATES_SQL + """
, hour_keys AS (
  SELECT "key", cnt,
    TRY_CAST(substr("key", 1, 4) AS INT) AS y, TRY_CAST(substr("key", 6, 2) AS INT) AS mo,
    TRY_CAST(substr("key", 9, 2) AS INT) AS d, TRY_CAST(substr("key", 12, 2) AS INT) AS hh,
    TRY_CAST(substr("key", 15, 2) AS INT) AS mi, TRY_CAST(substr("key", 18, 2) AS INT) AS ss
  FROM latest_updates
  WHERE topic = 'hour-ERA015-count' AND regexp_full_match("key", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
), hours AS (
  SELECT "key", cnt,
    CASE WHEN mo BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31 AND hh < 24 AND mi < 60 AND ss < 60
      THEN make_timestamp(y, mo, least(d, day(last_day(make_date(y, mo, 1)))), hh, mi, ss) END AS t
  FROM hour_keys
), valid_hours AS (
  SELECT * FROM hours WHERE t IS NOT NULL
), padded AS (
  SELECT "key", cnt, true AS real FROM valid_hours
  UNION ALL SELECT strftime(t - INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S'), 0, false FROM valid_hours
  UNION ALL SELECT strftime(t + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S'), 0, false FROM valid_hours
)
"""
PADDED_TIMELINE_SQL = _HOURS_SQL + """
SELECT "key", coalesce(max(CASE WHEN real THEN cnt END), 0) AS cnt FROM padded GROUP BY "key"
"""
SORTED_HISTOGRAM_SQL = _UPDATES_SQL + """
, served AS (
  SELECT topic AS series, "key", cnt FROM latest_updates WHERE topic IN ('alarms-count', 'nodes-alarms-count')
  UNION ALL
  SELECT s.series, '', 0 FROM (VALUES ('alarms-count'), ('nodes-alarms-count')) s(series)
  WHERE NOT EXISTS (SELECT 1 FROM latest_updates l WHERE l.topic = s.series AND l."key" = '')
)
SELECT series, CAST(row_number() OVER (PARTITION BY series ORDER BY "key") AS INT) AS position, "key", cnt
FROM served"""
