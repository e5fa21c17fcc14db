"""Outages: the time from the first alarm of a managed object to the clear that ends it.

An alarm is a raise or a clear. A raise is closed by the earliest clear of the same object and
alarm type at or after it; raises closed by one clear, or by none yet, form one outage. Each day
of an object finds its clears by itself, and only the first clear of each day is passed
on to the days before, so an object with very many alarms is spread by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alarmscope.operators.records import typed_alarms

OBJECT_FIELD = "alarmMO"
NOTIFICATION_FIELD = "alarmNotificationType"
# The notification type of a clear; all others raise.
CLEARED = "Cleared"
KEY = ["managed_object", "alarm"]


def alarm_events(records: DataFrame) -> DataFrame:
    """(managed_object, alarm, utc_time, raised, cleared, node) of the raw records that have all of these but perhaps the node."""
    typed = typed_alarms(records, keep=[], extra_fields=(OBJECT_FIELD, NOTIFICATION_FIELD))
    known = typed.dropna(subset=["alarm", "utc_time", OBJECT_FIELD, NOTIFICATION_FIELD])
    clear = F.col(NOTIFICATION_FIELD) == CLEARED
    return known.select(F.col(OBJECT_FIELD).alias("managed_object"), "alarm", "utc_time", (~clear).alias("raised"), clear.alias("cleared"), "node")


def closed_raises(events: DataFrame) -> DataFrame:
    """The raises among ``events`` with ``cleared_utc``, the time of the clear that closes each; null if none does yet."""
    timed = events.withColumn("day", F.col("utc_time").cast("date"))
    clear = F.when(F.col("cleared"), F.col("utc_time"))
    # A range takes in all events of one time, in whatever order they come.
    onward = Window.partitionBy(*KEY, "day").orderBy(F.desc("utc_time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy(*KEY).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = timed.groupBy(*KEY, "day").agg(F.min(clear).alias("first")).withColumn("later", F.min("first").over(later))
    closed = timed.withColumn("same_day", F.min(clear).over(onward)).where("raised").join(days, [*KEY, "day"])
    return closed.select(*events.columns, F.coalesce("same_day", "later").alias("cleared_utc"))


def outages(events: DataFrame) -> DataFrame:
    """(managed_object, alarm, raised_utc, cleared_utc) from events; repeated events change nothing."""
    grouped = closed_raises(events).groupBy(*KEY, "cleared_utc").agg(F.min("utc_time").alias("raised_utc"))
    return grouped.select(*KEY, "raised_utc", "cleared_utc")


def _highest_before(rows: DataFrame, value: str, out: str) -> DataFrame:
    """``rows`` with the largest ``value`` of the node's rows that began earlier; each day hands on only its largest."""
    spans = ["raised_utc", "cleared_utc"]
    same_day = Window.partitionBy("node", "day").orderBy(*spans).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("node").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("node", "day").agg(F.max(value).alias("top")).withColumn("before", F.max("top").over(earlier))
    held = rows.withColumn("near", F.max(value).over(same_day)).join(days, ["node", "day"])
    return held.withColumn(out, F.greatest("near", "before")).drop("near", "top", "before")


def node_downtime(events: DataFrame) -> DataFrame:
    """(node, closed, open, down_seconds, longest_seconds) from events that have a ``node``.

    An outage belongs to every node among its raises. Time under several outages counts once, and stretches that touch are one.
    """
    raises = closed_raises(events)
    found = raises.groupBy(*KEY, "cleared_utc").agg(F.min("utc_time").alias("raised_utc"))
    members = raises.where(F.col("node").isNotNull()).select("node", *KEY, "cleared_utc").distinct()
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"f.{c}")) for c in (*KEY, "cleared_utc")]
    spans = members.alias("m").join(found.alias("f"), same).select("m.node", "f.raised_utc", "f.cleared_utc")
    numbers = spans.groupBy("node").agg(F.count("cleared_utc").alias("closed"), F.count_if(F.col("cleared_utc").isNull()).alias("open"))

    micros = lambda start, end: F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))
    ended = spans.where(F.col("cleared_utc").isNotNull()).withColumn("day", F.col("raised_utc").cast("date"))
    ended = _highest_before(ended, "cleared_utc", "covered").withColumn("from", F.greatest("raised_utc", "covered"))
    down = ended.groupBy("node").agg(F.sum(F.greatest(micros("from", "cleared_utc"), F.lit(0))).alias("down"), F.max("cleared_utc").alias("end"))
    # A stretch begins where nothing before reaches, and the one before it ended at what was covered by then.
    begun = _highest_before(ended.where("covered is null or raised_utc > covered").drop("from"), "raised_utc", "previous")
    stretches = begun.groupBy("node").agg(F.max(micros("previous", "covered")).alias("longest"), F.max("raised_utc").alias("last"))
    times = down.join(stretches, "node").select("node", "down", F.greatest("longest", micros("last", "end")).alias("longest"))
    seconds = lambda c: (F.coalesce(c, F.lit(0)) / 1_000_000).cast("double").alias(f"{c}_seconds")
    return numbers.join(times, "node", "left").select("node", "closed", "open", seconds("down"), seconds("longest"))
