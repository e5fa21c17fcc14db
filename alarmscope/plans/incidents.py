"""Rollups of alarm records by the site they affect, the incident they belong to, and the outages of a node."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.functions.payload import GROUP_FIELD, SITE_FIELD, incident_id
from alarmscope.operators.outages import alarm_events, node_downtime
from alarmscope.operators.records import distinct_typed
from alarmscope.sources.tables import read_table


def affected_site_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(key, cnt, nodes) per affected site: its records that name a node and an alarm type, and how many nodes raised them."""
    records = read_table(spark, tables_dir, "metadata_records")
    rows = distinct_typed(records, ["node", "alarm", SITE_FIELD], (SITE_FIELD,))
    counted = rows.where(F.col("node").isNotNull() & F.col("alarm").isNotNull() & F.col(SITE_FIELD).isNotNull())
    # Counted per site and node first, so a site with very many records is pre-aggregated.
    per_node = counted.groupBy(F.col(SITE_FIELD).alias("key"), "node").agg(F.count("*").alias("n"))
    return per_node.groupBy("key").agg(F.sum("n").alias("cnt"), F.count("*").alias("nodes"))


def incident_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per incident: its span, the node and alarm that came first, and how many nodes, sites and types it reached.

    Of records with the same event time, the first to arrive comes first.
    """
    records = read_table(spark, tables_dir, "metadata_records")
    rows = distinct_typed(records, ["timestamp", "node", "alarm", "utc_time", SITE_FIELD, GROUP_FIELD], (SITE_FIELD, GROUP_FIELD))
    rows = rows.withColumn("incident", incident_id(F.col(GROUP_FIELD))).dropna(subset=["incident", "node", "alarm", "utc_time"])
    first = F.struct("utc_time", "timestamp", "partition", "offset", "node", "alarm")
    # Distinct counts copy each row they read once more, so they read one row for each node, site and type of an incident.
    parts = rows.groupBy("incident", "node", SITE_FIELD, "alarm").agg(
        F.min(first).alias("first"), F.max("utc_time").alias("end_utc"), F.count("*").alias("alarms"))
    return parts.groupBy("incident").agg(
        F.min("first").alias("first"), F.max("end_utc").alias("end_utc"), F.sum("alarms").alias("alarms"),
        F.countDistinct("node").alias("nodes"), F.countDistinct(SITE_FIELD).alias("sites"), F.countDistinct("alarm").alias("types"),
    ).select("incident", F.col("first.utc_time").alias("start_utc"), "end_utc", F.col("first.node").alias("first_node"),
             F.col("first.alarm").alias("first_alarm"), "alarms", "nodes", "sites", "types")


def node_downtime_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node: closed and open outages, the seconds under at least one closed outage, and the longest such stretch."""
    return node_downtime(alarm_events(read_table(spark, tables_dir, "metadata_records")))


# Reference SQL (DuckDB, tables registered as views under their names).
OUTAGES_SQL = "".join((Path(__file__).parent / f"{name}.sql").read_text() for name in ("typed_alarms", "closed_raises"))
ALARM_OUTAGES_SQL = OUTAGES_SQL + "SELECT managed_object, alarm, raised_utc, cleared_utc FROM outages"
NODE_DOWNTIME_SQL = OUTAGES_SQL + """
, spans AS (
  SELECT unnest(nodes) AS node, raised_utc, cleared_utc FROM outages
), covered AS (
  SELECT *, max(cleared_utc) OVER (PARTITION BY node ORDER BY raised_utc, cleared_utc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM spans WHERE cleared_utc IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR raised_utc > before) OVER (PARTITION BY node ORDER BY raised_utc, cleared_utc ROWS UNBOUNDED PRECEDING) AS stretch
  FROM covered
), stretches AS (
  SELECT node, epoch_us(max(cleared_utc)) - epoch_us(min(raised_utc)) AS us FROM numbered GROUP BY node, stretch
), times AS (
  SELECT node, sum(us) AS down, max(us) AS longest FROM stretches GROUP BY node
)
SELECT node, count(cleared_utc) AS closed, count(*) - count(cleared_utc) AS open,
  CAST(coalesce(any_value(down), 0) AS DOUBLE) / 1e6 AS down_seconds, CAST(coalesce(any_value(longest), 0) AS DOUBLE) / 1e6 AS longest_seconds
FROM spans LEFT JOIN times USING (node) GROUP BY node"""
