"""Three sample alarms in order: the update sequence each count publishes, on both clocks.

The records are made up for this test and sent one after another with no key.
"""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from alarmscope.operators import counts
from alarmscope.operators.records import typed_alarms
from alarmscope.operators.running import running_count



def _payload(node, alarm, time):
    return json.dumps({"affectedNode": node, "vnocAlarmID": alarm, "alarmEventTime": time, "alarmNotificationType": "Minor"})


# Alarms, nodes and times made up for this test.
RECORDS = [
    _payload("TEST-NODE-7", "ERA015", "2023-06-04T19:05:00-03:00"),
    _payload("TEST-NODE-3", "ERA002", "2023-06-04T22:20:00Z"),
    _payload("TEST-NODE-3", "ERA015", "2023-06-05T00:55:00+02:00"),
]
EXPECTED = {
    counts.ALARMS_COUNT_TOPIC: [("ERA015", 1), ("ERA002", 1), ("ERA015", 2)],
    counts.NODES_ALARMS_COUNT_TOPIC: [("TEST-NODE-7", 1), ("TEST-NODE-3", 1), ("TEST-NODE-3", 2)],
}
HOUR_12H = "2023-06-04 10:00:00"
HOUR_24H = "2023-06-04 22:00:00"


def test_batch_changelog_gives_the_update_sequence(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(RECORDS)], "seq INT, value STRING")
    typed = typed_alarms(df, keep=["seq"])
    for clock, hour in (("12h", HOUR_12H), ("24h", HOUR_24H)):
        entries = counts.count_keys(typed.select("seq", "node", "alarm", "hour12", "hour24"), clock=clock)
        logged = running_count(entries.select("seq", "topic", "key"), ["topic", "key"], ["seq"])
        seq = {}
        for r in logged.orderBy("seq").collect():
            seq.setdefault(r.topic, []).append((r.key, r.cnt))
        assert seq[counts.ALARMS_COUNT_TOPIC] == EXPECTED[counts.ALARMS_COUNT_TOPIC]
        assert seq[counts.NODES_ALARMS_COUNT_TOPIC] == EXPECTED[counts.NODES_ALARMS_COUNT_TOPIC]
        assert seq[counts.HOUR_COUNT_TOPIC] == [(hour, 1), (hour, 2)]
