"""Physical plans of the counting queries: one JSON parse, no Python, few shuffles."""

from __future__ import annotations

import pytest

from alarmscope.plans import counting, serving

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan", [counting.alarm_counts, counting.node_alarm_counts,
                                  counting.hourly_alarm_counts, counting.hourly_alarm_counts_12h,
                                  counting.all_counts])
def test_count_plans_parse_once_and_stay_in_the_jvm(spark, data_root, plan):
    text = _plan(plan(spark, f"{data_root}/sf0.01"))
    assert text.count("from_json(") == 1
    assert not any(node in text for node in PYTHON_NODES)
    # At most: spreading a single-split scan, de-duplicating positions, and shuffling partial counts.
    exchanges = [line for line in text.splitlines() if "Exchange" in line]
    assert len(exchanges) <= 3


def test_latest_counts_is_one_partial_aggregate_shuffle(spark, data_root):
    text = _plan(serving.latest_counts(spark, f"{data_root}/sf0.01"))
    assert "max_by" in text and "partial_max_by" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_a_busy_day_is_dealt_among_more_tasks_the_larger_the_table(spark, tmp_path, monkeypatch):
    from alarmscope.plans import records

    monkeypatch.setattr(records, "TASK_BYTES", 20, raising=False)
    payload = '{"affectedNode":"N1","vnocAlarmID":"ERA015","alarmEventTime":"2025-01-01T10:05:00Z"}'
    rows = spark.range(400).selectExpr(
        "'metadata' as topic", "0 as partition", "id as offset", "binary(null) as key", f"'{payload}' as value",
        "timestamp_seconds(id) as timestamp")
    rows.union(rows).coalesce(1).write.parquet(f"{tmp_path}/metadata_records.parquet")
    typed = records.day_ordered_typed(spark, str(tmp_path))
    tasks = [r.task for r in typed.selectExpr("spark_partition_id() as task").collect()]
    assert len(tasks) == 400 and len({*tasks}) > records.DAY_BUCKETS
