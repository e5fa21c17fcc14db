-- Follows typed_alarms.sql. Each raise of a managed object and alarm type, with its node and the time of
-- the earliest clear at or after it (null if there is none).
, payloads AS (
  SELECT t.node, t.alarm, t.utc_time, CASE WHEN t.parsed THEN r.value ELSE '{}' END AS value
  FROM typed_alarms t JOIN recs r USING ("partition", "offset") WHERE t.alarm IS NOT NULL AND t.utc_time IS NOT NULL
), events AS (
  SELECT DISTINCT CASE WHEN json_type(value, '$.alarmMO') = 'VARCHAR' THEN json_extract_string(value, '$.alarmMO') END AS managed_object,
    alarm, utc_time, node,
    CASE WHEN json_type(value, '$.alarmNotificationType') = 'VARCHAR'
      THEN json_extract_string(value, '$.alarmNotificationType') = 'Cleared' END AS clear
  FROM payloads
), closed AS (
  SELECT e.managed_object, e.alarm, e.utc_time, e.node, min(c.utc_time) AS cleared_utc
  FROM events e LEFT JOIN events c ON c.clear AND c.managed_object = e.managed_object AND c.alarm = e.alarm AND c.utc_time >= e.utc_time
  WHERE NOT e.clear AND e.managed_object IS NOT NULL GROUP BY ALL
), outages AS (
  SELECT managed_object, alarm, min(utc_time) AS raised_utc, cleared_utc, list(DISTINCT node) FILTER (WHERE node IS NOT NULL) AS nodes
  FROM closed GROUP BY managed_object, alarm, cleared_utc
)
