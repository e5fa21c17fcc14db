"""Serving side: fold count-topic changelogs into key-sorted series.

Updates are absolute totals, so the current value of a key is simply its last
valid update. ``max_by`` over a struct order key is a partial aggregate, so a
busy key costs one partial row per task. Series positions use the hot-key-safe
running count; only ``export`` gathers a whole series into one row, which is
the chart shape and is bounded by the number of keys, not records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmscope.functions.codecs import decode_key, decode_long
from alarmscope.functions.times import hour_key, parse_hour_key
from alarmscope.operators.counts import COUNT_TOPICS, HOUR_COUNT_TOPIC
from alarmscope.operators.running import running_count
from alarmscope.session import materialize

# Default ordering of updates when choosing a key's last value.
UPDATE_ORDER = ["offset", "timestamp", "partition"]


def decoded_updates(updates: DataFrame) -> DataFrame:
    """One row per distinct (topic, partition, offset) with decoded key and count.

    ``valid`` is true when the key is present and the value is exactly 8 bytes.
    """
    out = updates.select(
        "topic", "partition", "offset",
        decode_key(F.col("key")).alias("key"),
        decode_long(F.col("value")).alias("cnt"),
        "timestamp",
    ).withColumn("valid", F.col("key").isNotNull() & F.col("cnt").isNotNull())
    return out.distinct()


def latest_values(decoded: DataFrame, order: list[str] = UPDATE_ORDER,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Last valid update per (topic, key): its cnt wins even when smaller."""
    valid = decoded.where("valid")
    last = F.max_by(
        F.struct("cnt", *extra), F.struct(*[F.col(c) for c in order])
    ).alias("_last")
    return (
        valid.groupBy("topic", "key").agg(last)
        .select("topic", "key", "_last.cnt", *[f"_last.{c}" for c in extra])
    )


def padded_hours(latest_hours: DataFrame) -> DataFrame:
    """Hour series with a zero point one hour either side of every hour with a value.

    Input rows are (key, cnt) with keys 'yyyy-MM-dd HH:mm:ss'; malformed keys
    are dropped. A neighbour that is itself a key keeps its real value, and
    zeros never spread further than one hour.
    """
    t = parse_hour_key(F.col("key"))
    timed = latest_hours.select("key", "cnt", t.alias("_t")).where(F.col("_t").isNotNull())
    shifted = timed.select(
        "cnt",
        F.inline(F.array(
            F.struct(F.col("key").alias("k"), F.lit(True).alias("real")),
            F.struct(hour_key(F.timestamp_add("HOUR", F.lit(-1), F.col("_t"))).alias("k"), F.lit(False).alias("real")),
            F.struct(hour_key(F.timestamp_add("HOUR", F.lit(1), F.col("_t"))).alias("k"), F.lit(False).alias("real")),
        )),
    )
    return shifted.groupBy(F.col("k").alias("key")).agg(
        F.coalesce(F.max(F.when(F.col("real"), F.col("cnt"))), F.lit(0)).cast("bigint").alias("cnt")
    )


def with_empty_key(series: DataFrame, names: list[str]) -> DataFrame:
    """Add ('', 0) to each named series unless '' already has a value there."""
    spark = series.sparkSession
    seeds = spark.createDataFrame([(n, "", 0) for n in names], "series STRING, key STRING, cnt BIGINT")
    present = series.where(F.col("key") == "").select("series", "key")
    missing = seeds.join(present, ["series", "key"], "left_anti")
    return series.unionByName(missing.select("series", "key", "cnt"))


def positioned(series: DataFrame) -> DataFrame:
    """Add ``position``: 1-based rank of key within its series in code-point order."""
    ranked = running_count(series, ["series"], ["key"], out="position")
    return ranked.select("series", F.col("position").cast("int").alias("position"), "key", "cnt")


def served_series(decoded: DataFrame, topics: list[str] = COUNT_TOPICS) -> DataFrame:
    """The served series: latest totals, the hour topic padded, '' seeded, then positioned."""
    return series_from_totals(materialize(latest_values(decoded)), topics)


def series_from_totals(totals: DataFrame, topics: list[str] = COUNT_TOPICS) -> DataFrame:
    """Served series from current (topic, key, cnt) totals."""
    latest = totals.where(F.col("topic").isin(topics))
    plain = latest.where(F.col("topic") != HOUR_COUNT_TOPIC).select(
        F.col("topic").alias("series"), "key", "cnt"
    )
    parts = plain
    if HOUR_COUNT_TOPIC in topics:
        hours = padded_hours(latest.where(F.col("topic") == HOUR_COUNT_TOPIC).select("key", "cnt"))
        parts = parts.unionByName(hours.select(F.lit(HOUR_COUNT_TOPIC).alias("series"), "key", "cnt"))
    return positioned(with_empty_key(parts, topics))


def export(positioned_series: DataFrame) -> DataFrame:
    """One row per series with aligned ``keys`` and ``counts`` arrays in position order."""
    grouped = positioned_series.groupBy("series").agg(
        F.sort_array(F.collect_list(F.struct("position", "key", "cnt"))).alias("_rows")
    )
    return grouped.select(
        "series",
        F.transform("_rows", lambda r: r["key"]).alias("keys"),
        F.transform("_rows", lambda r: r["cnt"]).alias("counts"),
    )


def counter_resets(decoded: DataFrame, order: list[str] = UPDATE_ORDER) -> DataFrame:
    """Valid updates whose total is strictly below the key's previous valid total.

    Each key's valid updates are numbered in order with the hot-key-safe
    running count, then every update is joined to its predecessor on
    (topic, key, number). The join key spreads a busy key over all tasks,
    where a ``lag`` window would send all its updates to one.
    """
    valid = decoded.where("valid").select("topic", "key", "partition", "offset", "timestamp", "cnt")
    numbered = running_count(valid, ["topic", "key"], order, out="_seq")
    prev = numbered.select(
        F.col("topic").alias("_p_topic"), F.col("key").alias("_p_key"),
        (F.col("_seq") + 1).alias("_p_seq"), F.col("cnt").alias("previous_cnt"),
    )
    joined = numbered.join(
        prev,
        (F.col("topic") == F.col("_p_topic")) & (F.col("key") == F.col("_p_key"))
        & (F.col("_seq") == F.col("_p_seq")),
    )
    return joined.where(F.col("cnt") < F.col("previous_cnt")).select(
        "topic", "key", "partition", "offset", "previous_cnt", "cnt"
    )
