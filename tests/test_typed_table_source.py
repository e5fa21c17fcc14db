"""Record plans give the same results when they read a stored typed table instead of parsing."""

from __future__ import annotations

import tempfile

import pytest

from alarmscope.plans import analytics, counting, records, topic_health
from tests.compare import diff

PLANS = [
    counting.alarm_counts, counting.hourly_alarm_counts_12h, counting.count_changelog,
    counting.recount_arrival_window, records.late_records, records.payload_quality_report,
    analytics.alarm_episodes, analytics.silent_nodes, analytics.incident_node_groups,
    topic_health.count_reconciliation,
]


@pytest.fixture(scope="module")
def typed_table(spark, data_root):
    path = tempfile.mkdtemp(prefix="typed-table-") + "/alarms"
    records.parse_alarms(spark, f"{data_root}/odd", output=path)
    return path


@pytest.mark.parametrize("plan", PLANS, ids=lambda p: p.__name__)
def test_plans_read_the_stored_typed_table(spark, data_root, typed_table, plan):
    tables = f"{data_root}/odd"
    parsed = plan(spark, tables).toPandas()
    stored = plan(spark, tables, typed_table=typed_table).toPandas()
    assert diff(stored, parsed) == ""


def test_parse_alarms_refuses_to_replace_a_table(spark, data_root, typed_table):
    with pytest.raises(Exception):
        records.parse_alarms(spark, f"{data_root}/odd", output=typed_table)


def test_no_json_parse_when_reading_the_stored_table(spark, data_root, typed_table):
    df = counting.hourly_alarm_counts(spark, f"{data_root}/odd", typed_table=typed_table)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "from_json" not in text and "metadata_records" not in text
