"""Analytical plans over typed alarms: breakdowns, timelines, episodes, graphs and sketches.

All of them start from one typed row per distinct (partition, offset) and
keep heavy work in partial aggregates, so one node raising a large share of
all alarms costs one partial row per task.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmscope.functions.times import instant_to_utc, utc_day
from alarmscope.operators import counts
from alarmscope.operators.forecast import seasonal_forecast
from alarmscope.operators.graph import connected_components
from alarmscope.operators.profiles import cluster_nodes
from alarmscope.plans.common import typed_rows
from alarmscope.session import materialize

# Alarm episodes: a quiet gap longer than this ends an episode.
EPISODE_GAP_MINUTES = 30
# Sliding windows: length and slide, in minutes.
WINDOW_MINUTES = 60
SLIDE_MINUTES = 15
# Top nodes per day: how many ranks to keep.
TOP_K = 10
# Silent nodes: hours without alarms before the latest alarm time.
SILENCE_HOURS = 24
# Hourly anomalies: trailing hours compared against, and the z-score that flags.
ANOMALY_WINDOW_HOURS = 24
ANOMALY_Z = 3.0
# Distinct-node estimates: relative standard deviation of the sketch.
DISTINCT_RSD = 0.01
# Heavy hitters: the share of all counted alarms that makes a node heavy.
HEAVY_SHARE = 0.01
# Lateness quantiles and the rank accuracy of the sketch (1 / accuracy).
LATENESS_QUANTILES = [0.5, 0.9, 0.99, 0.999]
QUANTILE_ACCURACY = 10_000

_US_PER_MINUTE = 60_000_000


def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _typed(spark: SparkSession, tables_dir: str, columns: list[str],
           extra_fields: tuple[str, ...] = (), typed_table: str | None = None) -> DataFrame:
    return typed_rows(spark, tables_dir, columns, extra_fields, typed_table=typed_table)


def _timed(spark: SparkSession, tables_dir: str, columns: list[str], typed_table: str | None = None) -> DataFrame:
    """Records with node, alarm and a valid event time."""
    t = _typed(spark, tables_dir, columns, typed_table=typed_table)
    return t.where(F.col("node").isNotNull() & F.col("alarm").isNotNull() & F.col("utc_time").isNotNull())


def hourly_counts_by_type(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """Records per alarm type and real UTC hour, late records in their own hour."""
    t = _typed(spark, tables_dir, ["alarm", "hour24"], typed_table=typed_table)
    t = t.where(F.col("alarm").isNotNull() & F.col("hour24").isNotNull())
    return t.groupBy("alarm", F.col("hour24").alias("hour")).agg(F.count(F.lit(1)).alias("cnt"))


def node_type_counts(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """Records per (node, alarm type): the matrix behind both histograms."""
    t = _typed(spark, tables_dir, ["node", "alarm"], typed_table=typed_table)
    t = t.where(F.col("node").isNotNull() & F.col("alarm").isNotNull())
    return t.groupBy("node", "alarm").agg(F.count(F.lit(1)).alias("cnt"))


def daily_node_counts(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """Records per node and UTC day of the alarm."""
    t = _timed(spark, tables_dir, ["node", "alarm", "utc_time"], typed_table=typed_table)
    return t.groupBy("node", utc_day(F.col("utc_time")).alias("day")).agg(F.count(F.lit(1)).alias("cnt"))


def top_nodes_per_day(spark: SparkSession, tables_dir: str, k: int = TOP_K, typed_table: str | None = None) -> DataFrame:
    """The k busiest nodes of each UTC day; nodes tied at the last rank are all kept.

    The rank window holds one row per node active that day, so its size is
    bounded by the node count, not by the number of alarms.
    """
    daily = daily_node_counts(spark, tables_dir, typed_table=typed_table)
    w = Window.partitionBy("day").orderBy(F.col("cnt").desc())
    ranked = daily.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "node", "cnt")


def _hourly_era015(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    t = _typed(spark, tables_dir, ["alarm", "hour24"], typed_table=typed_table)
    return counts.hourly_alarm_counts(t, clock="24h")


def dense_timeline(hourly: DataFrame) -> DataFrame:
    """Every UTC hour from the first to the last counted hour, zeros in the gaps.

    The hour range comes from one aggregate row; its length is bounded by the
    time span, not by the data. The hourly counts (one row per hour) are
    checkpointed so the range and the fill read them without recounting.
    """
    hours = materialize(hourly.select(F.to_timestamp_ntz("key").alias("t"), "cnt"))
    span = hours.agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    every = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("t"))
    filled = every.join(hours, "t", "left")
    return filled.select(
        F.substring(F.col("t").cast("string"), 1, 19).alias("key"),
        F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt"),
    )


def dense_hourly_timeline(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """ERA015 counts for every UTC hour between the first and last counted hour."""
    return dense_timeline(_hourly_era015(spark, tables_dir, typed_table=typed_table))


def hourly_count_anomalies(spark: SparkSession, tables_dir: str,
                           window: int = ANOMALY_WINDOW_HOURS, threshold: float = ANOMALY_Z, typed_table: str | None = None) -> DataFrame:
    """Hours whose ERA015 count is ``threshold`` or more population standard
    deviations above the mean of the ``window`` preceding hours.

    Each hour is joined to its trailing hours by an equi-join on the shifted
    hour, so the work spreads by hour instead of running one global window.
    """
    dense = materialize(dense_hourly_timeline(spark, tables_dir, typed_table=typed_table).select(F.to_timestamp_ntz("key").alias("t"), "cnt"))
    ahead = dense.select(
        F.col("cnt").alias("past_cnt"),
        F.explode(F.sequence(F.lit(1), F.lit(window))).alias("lag"),
        F.col("t").alias("past_t"),
    ).select("past_cnt", F.timestamp_add("HOUR", F.col("lag"), F.col("past_t")).alias("t"))
    stats = ahead.groupBy("t").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("past_cnt").alias("mean"),
        F.stddev_pop("past_cnt").alias("std"),
    ).where(F.col("n") == window)
    scored = dense.join(stats, "t").withColumn(
        "z", F.when(F.col("std") > 0, (F.col("cnt") - F.col("mean")) / F.col("std"))
    )
    return scored.where(F.col("z") >= threshold).select(
        F.substring(F.col("t").cast("string"), 1, 19).alias("key"), "cnt", "mean", "std", "z"
    )


def alarm_type_activity(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """Per alarm type: records, timed records, first and last UTC time, distinct nodes."""
    t = _typed(spark, tables_dir, ["node", "alarm", "utc_time"], typed_table=typed_table).where(F.col("alarm").isNotNull())
    return t.groupBy("alarm").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("utc_time").alias("timed"),
        F.min("utc_time").alias("first_utc"),
        F.max("utc_time").alias("last_utc"),
        F.countDistinct("node").alias("nodes"),
    )


def sliding_window_counts(spark: SparkSession, tables_dir: str,
                          length: int = WINDOW_MINUTES, slide: int = SLIDE_MINUTES, typed_table: str | None = None) -> DataFrame:
    """Records per alarm type in event-time windows of ``length`` minutes every ``slide`` minutes.

    Windows that slide begin and end on multiples of ``slide``, so records are counted for each slide first, and only
    those counts are copied into the windows. ``length`` is a multiple of ``slide``.
    """
    t = _typed(spark, tables_dir, ["alarm", "utc_time"], typed_table=typed_table)
    t = t.where(F.col("alarm").isNotNull() & F.col("utc_time").isNotNull())
    slides = t.groupBy("alarm", F.window("utc_time", f"{slide} minutes").start.alias("slide")).agg(F.count(F.lit(1)).alias("n"))
    w = F.window("slide", f"{length} minutes", f"{slide} minutes")
    return slides.groupBy("alarm", w.alias("w")).agg(F.sum("n").alias("cnt")).select(
        "alarm", F.col("w.start").alias("window_start"), "cnt"
    )


def silent_nodes(spark: SparkSession, tables_dir: str, hours: int = SILENCE_HOURS, typed_table: str | None = None) -> DataFrame:
    """Nodes whose latest alarm is ``hours`` or more before the latest alarm time in the data.

    One aggregate gives each node's latest alarm (records lacking a node or an
    alarm fall in a null group that still carries the overall latest time);
    it is checkpointed, being one row per node, and the latest time of all is
    read from it as a single value.
    """
    t = _typed(spark, tables_dir, ["node", "alarm", "utc_time"], typed_table=typed_table).where(F.col("utc_time").isNotNull())
    counted = F.col("node").isNotNull() & F.col("alarm").isNotNull()
    per_node = materialize(t.groupBy(F.when(counted, F.col("node")).alias("node")).agg(
        F.max("utc_time").alias("last_alarm")
    ))
    now = per_node.agg(F.max("last_alarm")).first()[0]
    last = per_node.where(F.col("node").isNotNull())
    if now is None:
        return last.select("node", "last_alarm", F.lit(0).cast("bigint").alias("silent_hours")).limit(0)
    quiet_us = F.timestamp_diff("MICROSECOND", F.col("last_alarm"), F.lit(now))
    return last.select(
        "node", "last_alarm", F.floor(quiet_us / F.lit(3_600_000_000)).cast("bigint").alias("silent_hours")
    ).where(F.col("silent_hours") >= hours)


def alarm_episodes(spark: SparkSession, tables_dir: str, gap_minutes: int = EPISODE_GAP_MINUTES, typed_table: str | None = None) -> DataFrame:
    """Each node's alarms grouped into episodes split by quiet gaps longer than ``gap_minutes``.

    Time is cut into buckets one gap wide. Two alarms in one bucket are never
    more than a gap apart, so an episode can only start at the first alarm of
    a bucket, and it does when the previous non-empty bucket of the node ended
    more than a gap earlier. Everything runs on per-(node, bucket) aggregates,
    whose count is bounded by nodes times the time span, never by alarm rate;
    each bucket carries its set of alarm types (bounded by the type count), so
    the records are parsed and shuffled once.
    """
    gap_us = gap_minutes * _US_PER_MINUTE
    t = _timed(spark, tables_dir, ["node", "alarm", "utc_time"], typed_table=typed_table).select(
        "node", "alarm", "utc_time", F.timestamp_diff("MICROSECOND", _epoch(), F.col("utc_time")).alias("_us")
    ).withColumn("_bucket", F.floor(F.col("_us") / F.lit(gap_us)))
    buckets = t.groupBy("node", "_bucket").agg(
        F.min("_us").alias("_lo"), F.max("_us").alias("_hi"), F.count(F.lit(1)).alias("_n"),
        F.min("utc_time").alias("_start"), F.max("utc_time").alias("_end"),
        F.collect_set("alarm").alias("_types"),
    )
    w = Window.partitionBy("node").orderBy("_bucket")
    starts = buckets.withColumn("_prev_hi", F.lag("_hi").over(w)).withColumn(
        "_starts", (F.col("_prev_hi").isNull() | (F.col("_lo") - F.col("_prev_hi") > gap_us)).cast("int")
    ).withColumn("_episode", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # One row per (bucket, type); bucket totals ride on the first type only.
    flat = starts.select("node", "_episode", "_start", "_end", "_n", F.posexplode("_types").alias("_pos", "alarm"))
    return flat.groupBy("node", "_episode").agg(
        F.min("_start").alias("start_utc"), F.max("_end").alias("end_utc"),
        F.sum(F.when(F.col("_pos") == 0, F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("alarms"),
        F.countDistinct("alarm").alias("types"),
    ).select("node", "start_utc", "end_utc", "alarms", "types")


def type_co_occurrence(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """Pairs of alarm types seen on one node within one UTC hour, with node-hours shared.

    Node-hours are first reduced to their sorted set of types and counted per
    distinct set; pairs are expanded once per distinct set, weighted by how
    many node-hours hold it, so no per-node-hour pairing is ever shuffled.
    """
    t = _timed(spark, tables_dir, ["node", "alarm", "hour24", "utc_time"], typed_table=typed_table)
    sets = t.groupBy("node", "hour24").agg(F.array_sort(F.collect_set("alarm")).alias("types"))
    weighted = sets.where(F.size("types") >= 2).groupBy("types").agg(F.count(F.lit(1)).alias("w"))
    pairs = weighted.select(
        "w",
        F.inline(F.flatten(F.transform(
            "types",
            lambda a, i: F.transform(
                F.slice("types", i + 2, F.size("types")), lambda b: F.struct(a.alias("alarm_a"), b.alias("alarm_b"))
            ),
        ))),
    )
    return pairs.groupBy("alarm_a", "alarm_b").agg(F.sum("w").cast("bigint").alias("node_hours"))


def approx_distinct_nodes_per_type(spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_RSD, typed_table: str | None = None) -> DataFrame:
    """HyperLogLog++ estimate of distinct nodes per alarm type (mergeable, partial-aggregated)."""
    t = _typed(spark, tables_dir, ["node", "alarm"], typed_table=typed_table).where(F.col("node").isNotNull() & F.col("alarm").isNotNull())
    return t.groupBy("alarm").agg(F.approx_count_distinct("node", rsd).cast("double").alias("est_nodes"))


def heavy_hitter_nodes(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE, typed_table: str | None = None) -> DataFrame:
    """Nodes raising at least ``share`` of all counted alarms, with their counts.

    Counts are exact: per-node partial aggregates spill rather than grow
    without bound, so memory per task stays bounded. The per-node counts are
    checkpointed (one row per node) and the total is one scalar brought to
    the driver.
    """
    per_node = materialize(counts.node_alarm_counts(_typed(spark, tables_dir, ["node", "alarm"], typed_table=typed_table)))
    total = per_node.agg(F.sum("cnt")).first()[0] or 0
    return per_node.where(F.col("cnt") >= F.lit(share * total)).select(
        F.col("key").alias("node"), F.col("cnt").cast("double").alias("est_cnt")
    )


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str,
                              quantiles: list[float] = LATENESS_QUANTILES,
                              accuracy: int = QUANTILE_ACCURACY, typed_table: str | None = None) -> DataFrame:
    """Quantiles of arrival lateness (arrival minus event time, seconds) from a mergeable sketch."""
    t = _typed(spark, tables_dir, ["timestamp", "utc_time"], typed_table=typed_table).where(F.col("utc_time").isNotNull())
    late = F.timestamp_diff("MICROSECOND", F.col("utc_time"), instant_to_utc(F.col("timestamp"))) / F.lit(1e6)
    qs = t.select(late.alias("s")).agg(
        F.percentile_approx("s", quantiles, accuracy).alias("v")
    )
    return qs.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"),
                                           F.col("v").alias("lateness_seconds"))))


def incident_node_groups(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """Nodes linked transitively through shared incidents: component id and size per node."""
    t = _typed(spark, tables_dir, ["parsed", "node", "incident"], typed_table=typed_table)
    edges = t.where(
        F.col("parsed") & F.col("node").isNotNull() & ~F.col("node").rlike(r"^\s*$") & F.col("incident").isNotNull()
    ).select("node", "incident").distinct()
    labels = connected_components(edges, "node", "incident")
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "group_id").select("node", "group_id", "size")



def hourly_type_series(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """(alarm, t, cnt): records per alarm type and UTC hour start, valid event times only."""
    t = _typed(spark, tables_dir, ["alarm", "hour24"], typed_table=typed_table).where(F.col("alarm").isNotNull() & F.col("hour24").isNotNull())
    return t.groupBy("alarm", F.to_timestamp_ntz("hour24").alias("t")).agg(F.count(F.lit(1)).alias("cnt"))


def alarm_count_forecast(spark: SparkSession, tables_dir: str, last_day=None, typed_table: str | None = None) -> DataFrame:
    """Forecast each alarm type's hourly counts for the day after ``last_day``.

    By default ``last_day`` is the UTC day of the latest valid event time.
    The hourly series is checkpointed (one row per type and hour) so the
    latest day and the profile read it once.
    """
    hourly = materialize(hourly_type_series(spark, tables_dir, typed_table=typed_table))
    if last_day is None:
        latest = hourly.agg(F.max("t")).first()[0]
        if latest is None:
            return hourly.select("alarm", F.lit("").alias("hour"), F.lit(0.0).alias("forecast")).limit(0)
        last_day = latest.date()
    return seasonal_forecast(hourly, last_day)


def node_alarm_profile_clusters(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """Nodes clustered by the mix of alarm types they raise: node, cluster, records, dominant type."""
    return cluster_nodes(node_type_counts(spark, tables_dir, typed_table=typed_table))


# Reference SQL (DuckDB, tables registered as views under their names).
_TYPED_SQL = (Path(__file__).parent / "typed_alarms.sql").read_text()
_TIMED = "node IS NOT NULL AND alarm IS NOT NULL AND utc_time IS NOT NULL"
HOURLY_COUNTS_BY_TYPE_SQL = _TYPED_SQL + """
SELECT alarm, hour24 AS hour, count(*) AS cnt FROM typed_alarms
WHERE alarm IS NOT NULL AND hour24 IS NOT NULL GROUP BY ALL"""
NODE_TYPE_COUNTS_SQL = _TYPED_SQL + """
SELECT node, alarm, count(*) AS cnt FROM typed_alarms WHERE node IS NOT NULL AND alarm IS NOT NULL GROUP BY ALL"""
DAILY_NODE_COUNTS_SQL = _TYPED_SQL + f"""
SELECT node, CAST(utc_time AS DATE) AS day, count(*) AS cnt FROM typed_alarms WHERE {_TIMED} GROUP BY ALL"""
TOP_NODES_PER_DAY_SQL = _TYPED_SQL + f"""
, daily AS (SELECT node, CAST(utc_time AS DATE) AS day, count(*) AS cnt FROM typed_alarms WHERE {_TIMED} GROUP BY ALL),
ranked AS (SELECT day, CAST(rank() OVER (PARTITION BY day ORDER BY cnt DESC) AS INT) AS rank, node, cnt FROM daily)
SELECT * FROM ranked WHERE rank <= 10"""
_HOURLY_SQL = _TYPED_SQL + """
, hourly AS (
  SELECT date_trunc('hour', utc_time) AS h, count(*) AS cnt FROM typed_alarms
  WHERE alarm = 'ERA015' AND utc_time IS NOT NULL GROUP BY 1
), dense AS (
  SELECT g.h, coalesce(hourly.cnt, 0) AS cnt
  FROM (SELECT unnest(range(min(h), max(h) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h FROM hourly) g
  LEFT JOIN hourly USING (h)
)
"""
DENSE_HOURLY_TIMELINE_SQL = _HOURLY_SQL + """
SELECT strftime(h, '%Y-%m-%d %H:00:00') AS "key", cnt FROM dense"""
HOURLY_COUNT_ANOMALIES_SQL = _HOURLY_SQL + """
, stats AS (
  SELECT h, cnt,
    count(*) OVER w AS n, avg(cnt) OVER w AS mean, stddev_pop(cnt) OVER w AS std
  FROM dense WINDOW w AS (ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
), scored AS (
  SELECT *, CASE WHEN std > 0 THEN (cnt - mean) / std END AS z FROM stats WHERE n = 24
)
SELECT strftime(h, '%Y-%m-%d %H:00:00') AS "key", cnt, mean, std, z FROM scored WHERE z >= 3"""
ALARM_TYPE_ACTIVITY_SQL = _TYPED_SQL + """
SELECT alarm, count(*) AS records, count(utc_time) AS timed, min(utc_time) AS first_utc, max(utc_time) AS last_utc,
  count(DISTINCT node) AS nodes
FROM typed_alarms WHERE alarm IS NOT NULL GROUP BY alarm"""
SLIDING_WINDOW_COUNTS_SQL = _TYPED_SQL + """
, windows AS (
  SELECT alarm, time_bucket(INTERVAL 15 MINUTE, utc_time) - k * INTERVAL 15 MINUTE AS window_start
  FROM typed_alarms, range(4) AS r(k) WHERE alarm IS NOT NULL AND utc_time IS NOT NULL
)
SELECT alarm, window_start, count(*) AS cnt FROM windows GROUP BY ALL"""
SILENT_NODES_SQL = _TYPED_SQL + f"""
, now_ AS (SELECT max(utc_time) AS now FROM typed_alarms),
last_ AS (SELECT node, max(utc_time) AS last_alarm FROM typed_alarms WHERE {_TIMED} GROUP BY node)
SELECT node, last_alarm, CAST(floor((epoch_us(now) - epoch_us(last_alarm)) / 3600000000.0) AS BIGINT) AS silent_hours
FROM last_, now_ WHERE epoch_us(now) - epoch_us(last_alarm) >= 86400000000"""
ALARM_EPISODES_SQL = _TYPED_SQL + f"""
, ordered AS (
  SELECT node, alarm, utc_time,
    lag(utc_time) OVER (PARTITION BY node ORDER BY utc_time) AS prev
  FROM typed_alarms WHERE {_TIMED}
), flagged AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR utc_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY node ORDER BY utc_time, prev NULLS FIRST ROWS UNBOUNDED PRECEDING) AS episode
  FROM ordered
)
SELECT node, min(utc_time) AS start_utc, max(utc_time) AS end_utc, count(*) AS alarms, count(DISTINCT alarm) AS types
FROM flagged GROUP BY node, episode"""
TYPE_CO_OCCURRENCE_SQL = _TYPED_SQL + f"""
, sets AS (SELECT DISTINCT node, hour24, alarm FROM typed_alarms WHERE {_TIMED})
SELECT a.alarm AS alarm_a, b.alarm AS alarm_b, count(*) AS node_hours
FROM sets a JOIN sets b ON a.node = b.node AND a.hour24 = b.hour24 AND a.alarm < b.alarm
GROUP BY ALL"""
