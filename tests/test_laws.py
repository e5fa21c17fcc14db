"""Relations that must hold between queries, checked on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from alarmscope.operators.counts import ALARMS_COUNT_TOPIC
from alarmscope.plans import analytics, counting, records
from tests.compare import diff


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/odd"


def test_node_type_matrix_sums_to_both_histograms(spark, tables):
    matrix = analytics.node_type_counts(spark, tables)
    by_node = matrix.groupBy(F.col("node").alias("key")).agg(F.sum("cnt").cast("bigint").alias("cnt"))
    assert diff(by_node.toPandas(), counting.node_alarm_counts(spark, tables).toPandas()) == ""
    by_type = matrix.groupBy(F.col("alarm").alias("key")).agg(F.sum("cnt").cast("bigint").alias("cnt"))
    typed = records.typed_records(spark, tables).where(F.col("node").isNotNull() & F.col("alarm").isNotNull())
    with_node = typed.groupBy(F.col("alarm").alias("key")).agg(F.count(F.lit(1)).alias("cnt"))
    assert diff(by_type.toPandas(), with_node.toPandas()) == ""


def test_hourly_by_type_contains_the_era015_series(spark, tables):
    era = analytics.hourly_counts_by_type(spark, tables).where(F.col("alarm") == "ERA015").select(
        F.col("hour").alias("key"), "cnt"
    )
    assert diff(era.toPandas(), counting.hourly_alarm_counts(spark, tables).toPandas()) == ""


def test_real_hours_fold_into_the_12_hour_labels(spark, tables):
    real = counting.hourly_alarm_counts(spark, tables)
    hh = (F.substring("key", 12, 2).cast("int") + 11) % 12 + 1
    folded = real.groupBy(
        F.concat(F.substring("key", 1, 11), F.lpad(hh.cast("string"), 2, "0"), F.lit(":00:00")).alias("key")
    ).agg(F.sum("cnt").cast("bigint").alias("cnt"))
    assert diff(folded.toPandas(), counting.hourly_alarm_counts_12h(spark, tables).toPandas()) == ""


def test_resend_free_counts_never_exceed_the_totals(spark, tables):
    once = {r.key: r.cnt for r in records.distinct_payload_alarm_counts(spark, tables).collect()}
    total = {r.key: r.cnt for r in counting.alarm_counts(spark, tables).collect()}
    assert once.keys() == total.keys()
    assert all(once[k] <= total[k] for k in total)


def test_changelog_runs_one_to_the_total_per_key(spark, tables):
    log = counting.count_changelog(spark, tables)
    per_key = log.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("n"), F.max("cnt").alias("top"), F.countDistinct("cnt").alias("distinct"),
        F.min("cnt").alias("low"),
    )
    assert per_key.where((F.col("n") != F.col("top")) | (F.col("n") != F.col("distinct")) | (F.col("low") != 1)).count() == 0
    tops = per_key.where(F.col("topic") == ALARMS_COUNT_TOPIC).select("key", F.col("top").alias("cnt"))
    assert diff(tops.toPandas(), counting.alarm_counts(spark, tables).toPandas()) == ""


def test_quality_report_covers_every_position(spark, tables):
    total = records.payload_quality_report(spark, tables).agg(F.sum("records")).first()[0]
    raw = spark.read.parquet(f"{tables}/metadata_records.parquet").select("partition", "offset").distinct().count()
    assert total == raw
