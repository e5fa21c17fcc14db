"""Whether the payloads of the landing files reached the record topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.operators import envelopes
from alarmscope.operators.running import running_count
from alarmscope.plans.landing import DEFAULT_LANDING_DIR, ENVELOPE_SQL, files
from alarmscope.session import materialize, work_dir
from alarmscope.sources.landing import write_landing
from alarmscope.sources.tables import read_table


def ingest_delivery_audit(spark: SparkSession, tables_dir: str, landing_dir: str = DEFAULT_LANDING_DIR,
                          output: str | None = None) -> DataFrame:
    """(path, payloads, missing) for each valid landing file; the missing payloads are written to ``output``.

    Records and payloads are matched by their exact text. Where the topic holds fewer records of a text than the
    files have payloads, the earliest files count as delivered. ``output``, which must not exist yet, receives
    envelope files that can land again. Texts meet as digests, and a text that very many payloads share is numbered by many tasks.
    """
    loaded = files(spark, tables_dir).where(envelopes.directly_in(F.col("path"), landing_dir))
    found = envelopes.judged(loaded, ["path", "modified_at"]).where("valid")
    sent = envelopes.payload_rows(found, ["path", "modified_at"]).withColumn("digest", F.sha2("payload", 256))
    order = ["modified_at", "path", "position"]
    ranked = running_count(sent.select("digest", *order), ["digest"], order, "number")
    records = read_table(spark, tables_dir, "metadata_records").where(F.col("value").isNotNull())
    received = records.select("partition", "offset", F.sha2("value", 256).alias("digest")).distinct().groupBy("digest").agg(
        F.count(F.lit(1)).alias("received"))
    late = ranked.join(received, "digest", "left").where(F.col("number") > F.coalesce("received", F.lit(0)))
    missing = materialize(late.select("path", "position"))

    # The position in a file of its own makes each payload's place, so that none passes for a copy of another.
    texts = sent.join(missing, ["path", "position"]).select(
        F.xxhash64("path").alias("partition"), F.col("position").alias("offset"), F.col("payload").alias("value"), F.col("modified_at").alias("timestamp"))
    write_landing(texts, output or f"{work_dir(spark, 'missing-payloads')}/incoming")
    counts = missing.groupBy("path").agg(F.count(F.lit(1)).alias("missing"))
    return found.join(counts, "path", "left").select(
        "path", F.col("elements").cast("long").alias("payloads"), F.coalesce("missing", F.lit(0)).alias("missing"))


# Reference SQL (DuckDB, tables registered as views under their names).
INGEST_DELIVERY_AUDIT_SQL = ENVELOPE_SQL + """
, received AS (
  SELECT value, count(*) AS n FROM (SELECT DISTINCT "partition", "offset", value FROM metadata_records WHERE value IS NOT NULL) GROUP BY value
), ranked AS (
  SELECT path, payload, row_number() OVER (PARTITION BY payload ORDER BY modified_at, path, position) AS number
  FROM payloads JOIN landing_files USING (path) WHERE loaded
), missing AS (
  SELECT path, count(*) AS n FROM ranked LEFT JOIN received ON value = payload WHERE number > coalesce(n, 0) GROUP BY path
)
SELECT path, len(items) AS payloads, coalesce(missing.n, 0) AS missing FROM judged LEFT JOIN missing USING (path) WHERE loaded AND valid"""
