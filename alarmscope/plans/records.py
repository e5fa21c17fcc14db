"""Batch plans that inspect raw records: typed table, quality, copies, lateness, rejects."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.functions.payload import GROUP_FIELD, incident_id
from alarmscope.functions.times import hour24_label, instant_to_utc, parse_hour_key, utc_day
from alarmscope.operators import counts, envelopes, series
from alarmscope.operators.records import distinct_records, typed_alarms
from alarmscope.plans.common import typed_rows
from alarmscope.plans.landing import DEFAULT_LANDING_DIR
from alarmscope.session import materialize, small_side, work_dir
from alarmscope.sources.tables import read_table, table_bytes

RECORDS = "metadata_records"
TYPED_OUTPUT = ["partition", "offset", "parsed", "node", "alarm", "event_time", "utc_time", "hour24", "hour12"]
# Records reaching the topic this many seconds or more after their event are late.
LATE_THRESHOLD_SECONDS = 3600


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RECORDS)


def typed_records(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """One typed alarm row per distinct (partition, offset)."""
    return typed_rows(spark, tables_dir, TYPED_OUTPUT, typed_table=typed_table)


def write_typed_table(typed: DataFrame, path: str) -> None:
    """Write typed alarms partitioned by the UTC day of utc_time; null times get their own partition.

    The write fails if ``path`` exists: an existing table is never replaced.
    """
    typed.write.mode("errorifexists").partitionBy("utc_day").parquet(path)


# Tasks among which the records of one day are dealt, at least.
DAY_BUCKETS = 16
# Bytes of the record table whose typed rows one task sorts and writes.
TASK_BYTES = 32 << 20


def day_ordered_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per position, hash-partitioned by day and a bucket of the position.

    Each day then lies in few tasks, so writing by day opens few files, and a busy
    day is split by position. Copies of a position share both, so the
    de-duplication needs no further shuffle. Tasks and buckets grow in number with the
    table, not in size; up to one task a core, adaptive execution chooses their number.
    """
    tasks = -(-table_bytes(spark, tables_dir, RECORDS) // TASK_BYTES)
    number = [tasks] if tasks > spark.sparkContext.defaultParallelism else []
    bucket = F.pmod(F.xxhash64("partition", "offset"), F.lit(max(DAY_BUCKETS, tasks // 8))).cast("int")
    typed = typed_alarms(_records(spark, tables_dir), keep=["partition", "offset", "timestamp"],
                         extra_fields=(GROUP_FIELD,)).select(
        *TYPED_OUTPUT, "timestamp", incident_id(F.col(GROUP_FIELD)).alias("incident"),
        utc_day(F.col("utc_time")).alias("utc_day"),
    )
    return typed.withColumn("_bucket", bucket).repartition(*number, "utc_day", "_bucket").distinct().drop("_bucket")


def parse_alarms(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Parse every raw record once into the day-partitioned typed alarm table and read it back.

    The stored table also keeps each record's arrival ``timestamp`` and its
    incident id, so record plans can read it instead of parsing again (see
    ``plans.common``).
    """
    path = output or work_dir(spark, "typed-alarms")
    write_typed_table(day_ordered_typed(spark, tables_dir), path)
    return spark.read.parquet(path).select(*TYPED_OUTPUT)


def payload_quality_report(spark: SparkSession, tables_dir: str, typed_table: str | None = None) -> DataFrame:
    """Records counted by parse outcome, node and alarm presence, and event-time state."""
    typed = typed_rows(spark, tables_dir, ["parsed", "node", "alarm", "event_time", "utc_time"], typed_table=typed_table)
    state = (
        F.when(F.col("utc_time").isNotNull(), "valid")
        .when(F.col("event_time").isNotNull(), "invalid")
        .otherwise("missing")
    )
    return typed.groupBy(
        "parsed",
        F.col("node").isNotNull().alias("has_node"),
        F.col("alarm").isNotNull().alias("has_alarm"),
        state.alias("time_state"),
    ).agg(F.count(F.lit(1)).alias("records"))


def late_records(spark: SparkSession, tables_dir: str,
                 threshold_seconds: int = LATE_THRESHOLD_SECONDS, typed_table: str | None = None) -> DataFrame:
    """Records that reached the topic ``threshold_seconds`` or more after their event."""
    typed = typed_rows(spark, tables_dir, ["timestamp", "node", "alarm", "hour24", "utc_time"], typed_table=typed_table)
    late_us = F.timestamp_diff("MICROSECOND", F.col("utc_time"), instant_to_utc(F.col("timestamp")))
    out = typed.where(F.col("utc_time").isNotNull()).withColumn(
        "lateness_seconds", F.floor(late_us / F.lit(1_000_000)).cast("bigint")
    )
    return out.where(F.col("lateness_seconds") >= threshold_seconds).select(
        "partition", "offset", "node", "alarm", "hour24", "lateness_seconds"
    )


def _digested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records with a 256-bit digest and length of the payload instead of its text."""
    raw = _records(spark, tables_dir).where(F.col("value").isNotNull())
    return distinct_records(raw.select(
        "partition", "offset", "timestamp",
        F.sha2("value", 256).alias("digest"), F.length("value").alias("len"),
    ))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload texts held by two or more records, with copy counts and the earliest holder.

    Copies are found by digest so the shuffle carries 32 bytes per record; the
    text of each repeated payload is then fetched from its earliest record.
    """
    recs = _digested(spark, tables_dir)
    groups = recs.groupBy("digest", "len").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("partition", "offset"), F.struct("timestamp", "partition", "offset")).alias("_first"),
    ).where(F.col("copies") >= 2).select(
        "copies", F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset")
    )
    texts = _records(spark, tables_dir).select("partition", "offset", "value")
    picked = small_side(materialize(groups))
    joined = texts.join(
        picked,
        (F.col("partition") == F.col("first_partition")) & (F.col("offset") == F.col("first_offset")),
    )
    return joined.select("value", "copies", "first_partition", "first_offset").distinct()


def distinct_payload_alarm_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm counts in which identical payload texts count once, wherever they were sent."""
    raw = _records(spark, tables_dir).where(F.col("value").isNotNull())
    typed = typed_alarms(raw.select("value", F.sha2("value", 256).alias("digest"), F.length("value").alias("len")),
                         keep=["digest", "len"])
    distinct_payloads = typed.select("digest", "len", "alarm").distinct()
    return counts.alarm_counts(distinct_payloads)


def arrival_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival hour: distinct records, capture repeats, and empty or null payloads."""
    raw = _records(spark, tables_dir).select(
        "partition", "offset",
        hour24_label(instant_to_utc(F.col("timestamp"))).alias("hour"),
        (F.col("value").isNull() | (F.col("value") == "")).alias("empty"),
    )
    per_record = raw.groupBy("partition", "offset", "hour", "empty").agg(F.count(F.lit(1)).alias("_rows"))
    return per_record.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("_rows") - 1).cast("bigint").alias("repeats"),
        F.count(F.when(F.col("empty"), 1)).alias("empty"),
    )


def rejected_records(spark: SparkSession, tables_dir: str,
                     landing_dir: str = DEFAULT_LANDING_DIR) -> DataFrame:
    """Every input set aside by the jobs, as (stage, source, raw).

    Stages: ``file`` (invalid landing file), ``payload`` (unparsable record),
    ``event_time`` (unreadable event time), ``update`` (count update without a
    key or 8-byte value) and ``hour_key`` (hour update with a malformed key).
    """
    files = read_table(spark, tables_dir, "landing_files")
    bad_files = envelopes.rejected_files(files, landing_dir).select(
        F.lit("file").alias("stage"), F.col("path").alias("source"), F.col("content").alias("raw")
    )
    recs = _records(spark, tables_dir)
    # One row per rejected record (a record is unparsable or has a bad time, never both),
    # keeping raw text only on those rows so the de-duplicating shuffle stays narrow.
    typed = typed_alarms(recs, keep=["partition", "offset", "value"])
    stage = F.when(~F.col("parsed"), F.lit("payload")).when(
        F.col("event_time").isNotNull() & F.col("utc_time").isNull(), F.lit("event_time")
    )
    raw = F.when(~F.col("parsed"), F.col("value")).otherwise(F.col("event_time"))
    source = F.concat(F.lit("metadata/"), F.col("partition").cast("string"), F.lit("/"), F.col("offset").cast("string"))
    bad_records = distinct_records(
        typed.select("partition", "offset", stage.alias("stage"), raw.alias("raw")).where(F.col("stage").isNotNull())
    ).select("stage", source.alias("source"), "raw")
    dec = series.decoded_updates(read_table(spark, tables_dir, "count_updates"))
    usource = F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    bad_updates = dec.where(~F.col("valid")).select(
        F.lit("update").alias("stage"), usource.alias("source"), F.col("key").alias("raw")
    )
    bad_hours = dec.where(
        F.col("valid") & (F.col("topic") == counts.HOUR_COUNT_TOPIC) & parse_hour_key(F.col("key")).isNull()
    ).select(F.lit("hour_key").alias("stage"), usource.alias("source"), F.col("key").alias("raw"))
    return bad_files.unionByName(bad_records).unionByName(bad_updates).unionByName(bad_hours)


# Reference SQL (DuckDB, tables registered as views under their names).
_TYPED_SQL = (Path(__file__).parent / "typed_alarms.sql").read_text()
PARSE_ALARMS_SQL = _TYPED_SQL + """
SELECT "partition", "offset", parsed, node, alarm, event_time, utc_time, hour24, hour12 FROM typed_alarms"""
TYPED_DAYS_SQL = _TYPED_SQL + """
SELECT "partition", "offset", parsed, node, alarm, event_time, utc_time, hour24, hour12, CAST(utc_time AS DATE) AS day
FROM typed_alarms"""
PAYLOAD_QUALITY_REPORT_SQL = _TYPED_SQL + """
SELECT parsed, node IS NOT NULL AS has_node, alarm IS NOT NULL AS has_alarm,
  CASE WHEN utc_time IS NOT NULL THEN 'valid' WHEN event_time IS NOT NULL THEN 'invalid' ELSE 'missing' END AS time_state,
  count(*) AS records
FROM typed_alarms GROUP BY ALL"""
LATE_RECORDS_SQL = _TYPED_SQL + """
, late AS (
  SELECT *, CAST(floor((epoch_us(arrival) - epoch_us(utc_time)) / 1000000.0) AS BIGINT) AS lateness_seconds
  FROM typed_alarms WHERE utc_time IS NOT NULL
)
SELECT "partition", "offset", node, alarm, hour24, lateness_seconds FROM late WHERE lateness_seconds >= 3600"""
ARRIVAL_VOLUME_SQL = """
WITH per_record AS (
  SELECT "partition", "offset", strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:00:00') AS hour,
    (value IS NULL OR value = '') AS empty, count(*) AS n
  FROM metadata_records GROUP BY ALL
)
SELECT hour, count(*) AS records, sum(n - 1) AS repeats, count(*) FILTER (WHERE empty) AS empty
FROM per_record GROUP BY hour"""
DISTINCT_PAYLOAD_ALARM_COUNTS_SQL = _TYPED_SQL + """
SELECT t.alarm AS "key", count(DISTINCT r.value) AS cnt
FROM typed_alarms t JOIN recs r USING ("partition", "offset")
WHERE t.alarm IS NOT NULL AND r.value IS NOT NULL GROUP BY t.alarm"""
DUPLICATE_PAYLOADS_SQL = """
WITH recs AS (
  SELECT DISTINCT "partition", "offset", value, timezone('UTC', "timestamp") AS arrival
  FROM metadata_records WHERE value IS NOT NULL
)
SELECT value, count(*) AS copies,
  arg_min("partition", (arrival, "partition", "offset")) AS first_partition,
  arg_min("offset", (arrival, "partition", "offset")) AS first_offset
FROM recs GROUP BY value HAVING count(*) >= 2"""
REJECTED_RECORDS_SQL = _TYPED_SQL + """
, files AS (
  SELECT path, content,
    coalesce(json_valid(content), false) AS ok_json
  FROM landing_files
  WHERE starts_with(path, '/data/alarms/incoming/') AND length(path) > 22 AND NOT contains(substr(path, 23), '/')
), judged AS (
  SELECT path, content,
    CASE WHEN ok_json AND json_type(content) = 'ARRAY' THEN coalesce(list_bool_and(list_transform(
      json_extract(content, '$[*]'), lambda e: json_type(e) = 'OBJECT' AND json_keys(e) = ['metadata']
        AND json_type(e, '$.metadata') = 'VARCHAR')), true) ELSE false END AS valid
  FROM files
), updates AS (
  SELECT DISTINCT topic, "partition", "offset", "key", value FROM count_updates
)
SELECT 'file' AS stage, path AS source, content AS raw FROM judged WHERE NOT valid
UNION ALL
SELECT 'payload', 'metadata/' || "partition" || '/' || "offset", r.value
FROM typed_alarms t JOIN recs r USING ("partition", "offset") WHERE NOT t.parsed
UNION ALL
SELECT 'event_time', 'metadata/' || "partition" || '/' || "offset", event_time
FROM typed_alarms WHERE parsed AND event_time IS NOT NULL AND utc_time IS NULL
UNION ALL
SELECT 'update', topic || '/' || "partition" || '/' || "offset", CASE WHEN "key" IS NOT NULL THEN decode("key") END
FROM updates WHERE "key" IS NULL OR value IS NULL OR octet_length(value) <> 8
UNION ALL
SELECT 'hour_key', topic || '/' || "partition" || '/' || "offset", decode("key")
FROM updates
WHERE topic = 'hour-ERA015-count' AND "key" IS NOT NULL AND octet_length(value) = 8
  AND NOT (regexp_full_match(decode("key"), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
    AND TRY_CAST(substr(decode("key"), 6, 2) AS INT) BETWEEN 1 AND 12
    AND TRY_CAST(substr(decode("key"), 9, 2) AS INT) BETWEEN 1 AND 31
    AND TRY_CAST(substr(decode("key"), 12, 2) AS INT) < 24
    AND TRY_CAST(substr(decode("key"), 15, 2) AS INT) < 60
    AND TRY_CAST(substr(decode("key"), 18, 2) AS INT) < 60)
"""
