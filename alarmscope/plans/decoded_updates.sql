-- Count-topic updates, one per distinct (topic, partition, offset), stated in DuckDB SQL:
-- keys read as UTF-8 text, values as 8-byte big-endian signed integers.
WITH raw_updates AS (
  SELECT DISTINCT topic, "partition", "offset", "key", value, timezone('UTC', "timestamp") AS arrival
  FROM count_updates
), unsigned AS (
  SELECT *, CASE WHEN octet_length(value) = 8 THEN CAST(('0x' || hex(value)) AS UBIGINT) END AS u
  FROM raw_updates
), decoded_updates AS (
  SELECT topic, "partition", "offset", arrival,
    CASE WHEN "key" IS NOT NULL THEN decode("key") END AS "key",
    CAST(CASE WHEN u >= 9223372036854775808 THEN CAST(u AS HUGEINT) - 18446744073709551616 ELSE u END AS BIGINT) AS cnt
  FROM unsigned
), valid_updates AS (
  SELECT * FROM decoded_updates WHERE "key" IS NOT NULL AND cnt IS NOT NULL
), latest_updates AS (
  SELECT topic, "key", arg_max(cnt, ("offset", arrival, "partition")) AS cnt,
    arg_max("partition", ("offset", arrival, "partition")) AS "partition",
    arg_max("offset", ("offset", arrival, "partition")) AS "offset"
  FROM valid_updates GROUP BY topic, "key"
)
