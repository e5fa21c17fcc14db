"""Batch plans of the ingest side over the captured landing files."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.functions.times import instant_to_utc, utc_day
from alarmscope.operators import counts, envelopes, series
from alarmscope.operators.records import typed_alarms
from alarmscope.session import work_dir
from alarmscope.sources.landing import read_landing, write_landing
from alarmscope.sources.tables import read_table
from alarmscope.streaming import ingest

LANDING = "landing_files"
# The folder the ingest service watches; files in its subfolders are not loaded.
DEFAULT_LANDING_DIR = "/data/alarms/incoming"


def files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDING)


def envelope_validate(spark: SparkSession, tables_dir: str,
                      landing_dir: str = DEFAULT_LANDING_DIR) -> DataFrame:
    """Per file: whether the ingest loads it, whether it is valid, its size and first fault."""
    return envelopes.validate(files(spark, tables_dir), landing_dir)


def envelope_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads of every valid envelope in any folder, with path and array position."""
    return envelopes.unwrap(files(spark, tables_dir))


def ingest_landing_backfill(spark: SparkSession, tables_dir: str,
                            landing_dir: str = DEFAULT_LANDING_DIR) -> DataFrame:
    """Payloads the ingest publishes: valid files directly in the landing folder only.

    Runs the ingest over the captured files as one batch: payloads go to the record
    topic with their lineage, invalid files to quarantine with a reason.
    """
    return _ingested(spark, tables_dir, landing_dir, work_dir(spark, "landing-backfill"))


def _ingested(spark: SparkSession, tables_dir: str, landing_dir: str, root: str) -> DataFrame:
    """Load the landing files into ``root``; the published payloads."""
    ingest.ingest_batch(files(spark, tables_dir), landing_dir, ingest.folder_payloads(f"{root}/records"),
                        f"{root}/quarantine", 0)
    return ingest.read_payloads(spark, f"{root}/records")


def landing_daily_summary(spark: SparkSession, tables_dir: str,
                          landing_dir: str = DEFAULT_LANDING_DIR) -> DataFrame:
    """Per UTC arrival day: loaded files, invalid ones, and payloads emitted."""
    f = files(spark, tables_dir).where(envelopes.directly_in(F.col("path"), landing_dir))
    found = envelopes.judged(f, ["modified_at"])
    return found.groupBy(utc_day(instant_to_utc(F.col("modified_at"))).alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid_files"),
        F.coalesce(F.sum("elements"), F.lit(0)).cast("bigint").alias("records"),
    )


def duplicate_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose exact content repeats an earlier file's, with the earliest such file.

    Files are grouped by a 256-bit digest of their content rather than by the
    content itself, so the shuffle carries 32 bytes per file; within a digest
    the earliest file (by arrival time, then path) is the original.
    """
    f = files(spark, tables_dir).select(
        "path", "modified_at", F.sha2("content", 256).alias("_digest"), F.length("content").alias("_len")
    )
    first = f.groupBy("_digest", "_len").agg(
        F.min_by("path", F.struct("modified_at", "path")).alias("original_path"),
    )
    joined = f.join(first, ["_digest", "_len"])
    return joined.where(F.col("path") != F.col("original_path")).select("path", "original_path")


def landing_to_series(spark: SparkSession, tables_dir: str, landing_dir: str = DEFAULT_LANDING_DIR,
                      output: str | None = None) -> DataFrame:
    """End to end: landing files to records, the three counts, and the three served series.

    Every step is stored under ``output`` and read again by the next: ``records``
    with their file and position, ``quarantine``, ``counts`` with a folder for each
    topic, and ``series`` with one for each series.

    Hour labels stay on the 12-hour clock the counting job publishes; the hour
    series pads each label one hour either side as the serving side reads it.
    """
    root = output or work_dir(spark, "landing-run")
    records = _ingested(spark, tables_dir, landing_dir, root).withColumnRenamed("payload", "value")
    typed = typed_alarms(records, keep=["path", "position"]).select("node", "alarm", "hour12")
    counts.all_counts(typed).write.partitionBy("topic").parquet(f"{root}/counts")
    totals = spark.read.schema("key STRING, cnt BIGINT, topic STRING").parquet(f"{root}/counts")
    series.series_from_totals(totals).write.partitionBy("series").parquet(f"{root}/series")
    served = spark.read.schema("position INT, key STRING, cnt BIGINT, series STRING").parquet(f"{root}/series")
    return served.select("series", "position", "key", "cnt")


def rejected_files(spark: SparkSession, tables_dir: str,
                   landing_dir: str = DEFAULT_LANDING_DIR) -> DataFrame:
    """Loaded landing files that fail validation, with the reason."""
    return envelopes.rejected_files(files(spark, tables_dir), landing_dir)


def topic_replay_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the captured record topic back as landing files, one per arrival hour, and read them: (hour, position, payload).

    A new or lost environment can load the files in ``output`` and count the records again. The
    query fails if a file read back is not a valid envelope.
    """
    folder = output or f"{work_dir(spark, 'topic-replay')}/incoming"
    write_landing(read_table(spark, tables_dir, "metadata_records"), folder)
    found = envelopes.judged(read_landing(spark, folder), ["path"])
    fault = F.raise_error(F.concat_ws(": ", "path", "reason"))
    hour = F.concat(F.translate(F.regexp_extract("path", r"([0-9]{4,}-[0-9]{2}-[0-9]{2}T[0-9]{2})\.json$", 1), "T", " "), F.lit(":00:00"))
    return found.select(hour.alias("hour"), F.posexplode(F.when(F.col("valid"), F.col("payloads")).otherwise(fault)).alias("position", "payload"))


# Reference SQL (DuckDB, tables registered as views under their names).
ENVELOPE_SQL = """
WITH files AS (
  SELECT path, modified_at, content,
    starts_with(path, '/data/alarms/incoming/') AND length(path) > 22 AND NOT contains(substr(path, 23), '/') AS loaded,
    coalesce(json_valid(content), false) AS ok_json
  FROM landing_files
), arrays AS (
  SELECT *, CASE WHEN ok_json AND json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]') END AS items
  FROM files
), judged AS (
  SELECT *, items IS NOT NULL AND coalesce(list_bool_and(list_transform(items, lambda e:
      json_type(e) = 'OBJECT' AND json_keys(e) = ['metadata'] AND json_type(e, '$.metadata') = 'VARCHAR')), true) AS valid
  FROM arrays
), payloads AS (
  SELECT path, loaded, CAST(p.i - 1 AS INT) AS position, json_extract_string(items[p.i], '$.metadata') AS payload
  FROM judged, range(1, coalesce(len(items), 0) + 1) AS p(i) WHERE valid
)
"""
ENVELOPE_SCAN_SQL = ENVELOPE_SQL + "SELECT path, position, payload FROM payloads"
INGEST_LANDING_BACKFILL_SQL = ENVELOPE_SQL + "SELECT path, position, payload FROM payloads WHERE loaded"
LANDING_DAILY_SUMMARY_SQL = ENVELOPE_SQL + """
SELECT CAST(timezone('UTC', modified_at) AS DATE) AS day, count(*) AS files,
  count(*) FILTER (WHERE NOT valid) AS invalid_files, coalesce(sum(CASE WHEN valid THEN len(items) END), 0) AS records
FROM judged WHERE loaded GROUP BY day"""
DUPLICATE_LANDING_FILES_SQL = """
WITH ranked AS (
  SELECT path, first_value(path) OVER (PARTITION BY content ORDER BY modified_at, path) AS original_path
  FROM landing_files
)
SELECT path, original_path FROM ranked WHERE path <> original_path"""
# The typed-record statement, reading the ingested payloads instead of the record topic.
_TYPED_SQL = (Path(__file__).parent / "typed_alarms.sql").read_text()
_TOPIC_RECORDS = (
    'WITH recs AS (\n  SELECT DISTINCT "partition", "offset", value, timezone(\'UTC\', "timestamp") AS arrival'
    " FROM metadata_records\n)"
)
_LANDING_RECORDS = (
    ', recs AS (\n  SELECT path AS "partition", position AS "offset", payload AS value,'
    " CAST(NULL AS TIMESTAMP) AS arrival FROM payloads WHERE loaded\n)"
)
LANDING_TO_SERIES_SQL = ENVELOPE_SQL + _TYPED_SQL.replace(_TOPIC_RECORDS, _LANDING_RECORDS) + """
, entries AS (
  SELECT 'alarms-count' AS series, alarm AS "key" FROM typed_alarms WHERE alarm IS NOT NULL
  UNION ALL SELECT 'nodes-alarms-count', node FROM typed_alarms WHERE node IS NOT NULL AND alarm IS NOT NULL
  UNION ALL SELECT 'hour-ERA015-count', hour12 FROM typed_alarms WHERE alarm = 'ERA015' AND hour12 IS NOT NULL
), totals AS (
  SELECT series, "key", count(*) AS cnt FROM entries GROUP BY ALL
), hours AS (
  SELECT "key", cnt, CAST("key" AS TIMESTAMP) AS t FROM totals WHERE series = 'hour-ERA015-count'
), padded AS (
  SELECT "key", cnt, true AS real FROM hours
  UNION ALL SELECT strftime(t - INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S'), 0, false FROM hours
  UNION ALL SELECT strftime(t + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S'), 0, false FROM hours
), served AS (
  SELECT series, "key", cnt FROM totals WHERE series <> 'hour-ERA015-count'
  UNION ALL
  SELECT 'hour-ERA015-count', "key", coalesce(max(CASE WHEN real THEN cnt END), 0) FROM padded GROUP BY "key"
), seeded AS (
  SELECT * FROM served
  UNION ALL
  SELECT s.series, '', 0 FROM (VALUES ('alarms-count'), ('nodes-alarms-count'), ('hour-ERA015-count')) s(series)
  WHERE NOT EXISTS (SELECT 1 FROM served x WHERE x.series = s.series AND x."key" = '')
)
SELECT series, CAST(row_number() OVER (PARTITION BY series ORDER BY "key") AS INT) AS position, "key", cnt
FROM seeded"""

TOPIC_REPLAY_EXPORT_SQL = """
WITH recs AS (
  SELECT DISTINCT "partition", "offset", value, timezone('UTC', "timestamp") AS arrival
  FROM metadata_records WHERE value IS NOT NULL
), timed AS (SELECT *, strftime(arrival, '%Y-%m-%d %H:00:00') AS hour FROM recs)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY arrival, "partition", "offset") - 1 AS INT) AS position,
  value AS payload
FROM timed"""
