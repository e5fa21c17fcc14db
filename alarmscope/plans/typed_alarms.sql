-- Typed alarm records of the raw record topic, one per distinct (partition, offset),
-- stated in DuckDB SQL without Spark: strict JSON objects, three fields read by exact
-- name, offset date-times normalised to UTC, hour labels on both clocks.
WITH recs AS (
  SELECT DISTINCT "partition", "offset", value, timezone('UTC', "timestamp") AS arrival FROM metadata_records
), v AS (
  SELECT *, value IS NOT NULL AND trim(value) <> '' AND coalesce(json_valid(value), false) AS ok_json FROM recs
), j AS (
  SELECT *,
    CASE WHEN ok_json THEN json_type(value) = 'OBJECT'
      AND coalesce(json_type(value, '$.affectedNode') NOT IN ('OBJECT', 'ARRAY'), true)
      AND coalesce(json_type(value, '$.vnocAlarmID') NOT IN ('OBJECT', 'ARRAY'), true)
      AND coalesce(json_type(value, '$.alarmEventTime') NOT IN ('OBJECT', 'ARRAY'), true)
    ELSE false END AS parsed
  FROM v
), f AS (
  SELECT "partition", "offset", arrival, parsed,
    CASE WHEN parsed THEN json_extract_string(value, '$.affectedNode') END AS node,
    CASE WHEN parsed THEN json_extract_string(value, '$.vnocAlarmID') END AS alarm,
    CASE WHEN parsed THEN json_extract_string(value, '$.alarmEventTime') END AS event_time
  FROM j
), t AS (
  SELECT *, upper(event_time) AS u,
    regexp_full_match(upper(event_time), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})') AS shaped
  FROM f
), parts AS (
  SELECT *,
    CASE WHEN shaped THEN TRY_CAST(substr(u, 12, 2) AS INT) END AS hh,
    CASE WHEN shaped THEN CAST(substr(u, 15, 2) AS INT) END AS mi,
    CASE WHEN shaped AND substr(u, 17, 1) = ':' THEN CAST(substr(u, 18, 2) AS INT) WHEN shaped THEN 0 END AS ss,
    CASE WHEN shaped THEN CAST(rpad(coalesce(regexp_extract(u, '\.(\d+)', 1), ''), 6, '0')[1:6] AS INT) END AS us,
    CASE WHEN shaped AND right(u, 1) = 'Z' THEN 0
         WHEN shaped THEN (CASE WHEN substr(u, -6, 1) = '-' THEN -1 ELSE 1 END)
                          * (CAST(substr(u, -5, 2) AS INT) * 60 + CAST(substr(u, -2, 2) AS INT)) END AS off_min,
    CASE WHEN shaped THEN try_strptime(substr(u, 1, 10), '%Y-%m-%d') END AS d
  FROM t
), typed AS (
  SELECT "partition", "offset", arrival, parsed, node, alarm, event_time,
    CASE WHEN d IS NOT NULL AND hh < 24 AND mi < 60 AND ss < 60 AND abs(off_min) <= 1080
              AND (right(u, 1) = 'Z' OR CAST(substr(u, -2, 2) AS INT) < 60)
         THEN CAST(d AS TIMESTAMP) + to_hours(hh) + to_minutes(mi) + to_seconds(ss) + to_microseconds(us)
              - to_minutes(off_min) END AS utc_time
  FROM parts
), typed_alarms AS (
  SELECT *, strftime(utc_time, '%Y-%m-%d %H:00:00') AS hour24, strftime(utc_time, '%Y-%m-%d %I:00:00') AS hour12
  FROM typed
)
