"""The three running counts of the counting job, as batch aggregates over typed alarms.

Each count has its own filter, so a record without a node still counts by type
and a bad event time affects only the hourly count. Every count is a plain
``groupBy().count()``: Spark aggregates partially before the shuffle, so a hot
key (one node raising a large share of all alarms) costs one partial row per
task rather than one shuffled row per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Count topic names and the alarm type the hourly count follows.
ALARMS_COUNT_TOPIC = "alarms-count"
NODES_ALARMS_COUNT_TOPIC = "nodes-alarms-count"
HOUR_COUNT_TOPIC = "hour-ERA015-count"
COUNT_TOPICS = [ALARMS_COUNT_TOPIC, NODES_ALARMS_COUNT_TOPIC, HOUR_COUNT_TOPIC]
TARGET_ALARM = "ERA015"


def _count(df: DataFrame, key: Column) -> DataFrame:
    return df.select(key.alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("cnt"))


def alarm_key(alarm: Column | None = None) -> Column:
    """Key of the count by type: the alarm text when present."""
    return F.col("alarm") if alarm is None else alarm


def node_key(node: Column | None = None, alarm: Column | None = None) -> Column:
    """Key of the count by node: the node, only when both node and alarm are present."""
    node = F.col("node") if node is None else node
    alarm = F.col("alarm") if alarm is None else alarm
    return F.when(alarm.isNotNull(), node)


def hour_key(alarm: Column | None = None, label: Column | None = None,
             target: str = TARGET_ALARM) -> Column:
    """Key of the hourly count: the hour label of records whose alarm is exactly ``target``."""
    alarm = F.col("alarm") if alarm is None else alarm
    label = F.col("hour12") if label is None else label
    return F.when(alarm == F.lit(target), label)


def alarm_counts(typed: DataFrame) -> DataFrame:
    """All-time record count per alarm text; null alarms are left out."""
    return _count(typed.where(F.col("alarm").isNotNull()), F.col("alarm"))


def node_alarm_counts(typed: DataFrame) -> DataFrame:
    """All-time record count per node among records naming both a node and an alarm."""
    return _count(
        typed.where(F.col("node").isNotNull() & F.col("alarm").isNotNull()), F.col("node")
    )


def hourly_alarm_counts(typed: DataFrame, clock: str = "24h", target: str = TARGET_ALARM) -> DataFrame:
    """Count of ``target`` alarms per UTC hour label on the 24-hour or 12-hour clock.

    The 12-hour clock merges 08:xx and 20:xx of a day into one label, as the
    published hourly topic does; the 24-hour clock gives one row per real hour.
    No hour is ever closed: a record of any age counts in its own hour.
    """
    label = {"24h": "hour24", "12h": "hour12"}[clock]
    rows = typed.where((F.col("alarm") == F.lit(target)) & F.col(label).isNotNull())
    return _count(rows, F.col(label))


def count_keys(typed: DataFrame, target: str = TARGET_ALARM, clock: str = "12h",
               more: Sequence[Column] = ()) -> DataFrame:
    """Each record's (topic, key) entries in the three counts, with its other columns.

    One record yields up to three rows, one per count it enters, so all counts
    come from a single scan and a single shuffle. ``more`` adds further
    (topic, key) structs of a record.
    """
    label = F.col({"24h": "hour24", "12h": "hour12"}[clock])
    others = [c for c in typed.columns]
    entries = F.array(
        F.struct(F.lit(ALARMS_COUNT_TOPIC).alias("topic"), alarm_key().alias("key")),
        F.struct(F.lit(NODES_ALARMS_COUNT_TOPIC).alias("topic"), node_key().alias("key")),
        F.struct(F.lit(HOUR_COUNT_TOPIC).alias("topic"), hour_key(label=label, target=target).alias("key")),
        *more,
    )
    return (
        typed.select(*others, F.inline(entries))
        .where(F.col("key").isNotNull())
    )


def all_counts(typed: DataFrame, target: str = TARGET_ALARM) -> DataFrame:
    """The three counts in one aggregate: (topic, key, cnt)."""
    return (
        count_keys(typed.select("node", "alarm", "hour12"), target)
        .groupBy("topic", "key")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
