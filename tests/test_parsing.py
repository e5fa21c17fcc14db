"""Payload and event-time rules, case by case, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from alarmscope.functions.times import hour12_label, hour24_label, parse_event_time, parse_hour_key, hour_key
from alarmscope.operators import counts
from alarmscope.operators.records import typed_alarms

TS = '"2021-06-03T22:20:05+02:00"'
# (payload, counts by type, by node, by hour)
PAYLOADS = [
    ('{"affectedNode":"N","vnocAlarmID":"ERA015","alarmEventTime":' + TS + ',"x":{"y":1}}', True, True, True),
    ('{"vnocAlarmID":"ERA015","alarmEventTime":' + TS + '}', True, False, True),
    ('{"affectedNode":"N","alarmEventTime":' + TS + '}', False, False, False),
    ('{"affectedNode":"N","vnocAlarmID":null,"alarmEventTime":' + TS + '}', False, False, False),
    ('{"affectedNode":"N","vnocAlarmID":"ERA015","alarmEventTime":"junk"}', True, True, False),
    ('{"affectedNode":"N","vnocAlarmID":"era015","alarmEventTime":' + TS + '}', True, True, False),
    ('{"affectedNode":"","vnocAlarmID":""}', True, True, False),
    ('{"affectedNode":"N","vnocAlarmID":15}', True, True, False),
    ('{"affectedNode":{"a":1},"vnocAlarmID":"ERA015","alarmEventTime":' + TS + '}', False, False, False),
    ('{"vnocalarmid":"ERA015"}', False, False, False),
    ("{'vnocAlarmID':'ERA015'}", False, False, False),
    ('[{"vnocAlarmID":"ERA015"}]', False, False, False),
    ('{"vnocAlarmID":"ERA015",', False, False, False),
    ('{"vnocAlarmID":"ERA015"} trailing', False, False, False),
    ('{"vnocAlarmID":"ERA015"}{"vnocAlarmID":"ERA015"}', False, False, False),
    ('{"vnocAlarmID":"ERA015"} }', False, False, False),
    ('{"vnocAlarmID":"ERA015","x":NaN}', False, False, False),
    # Texts that would go on with whatever the parser puts around them.
    ('{"vnocAlarmID":"ERA015"},"x":1', False, False, False),
    ('{"vnocAlarmID":"ERA015"},"body":{"vnocAlarmID":"B"}', False, False, False),
    ('{"vnocAlarmID":"ERA015"},{"vnocAlarmID":"B"}', False, False, False),
    ('{"vnocAlarmID":"ERA015"},{"end":22}]', False, False, False),
    ('{"vnocAlarmID":"ERA015"}]', False, False, False),
    ('{"vnocAlarmID":"ERA015"},', False, False, False),
    ('15', False, False, False),
    ('"ERA015"', False, False, False),
    ('null', False, False, False),
    (' ', False, False, False),
    (' {"vnocAlarmID":"ERA015"} \n', True, False, False),
    ("", False, False, False),
    (None, False, False, False),
]


def test_payload_cases_enter_the_right_counts(spark):
    rows = [(i, v) for i, (v, *_rest) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "seq INT, value STRING")
    typed = typed_alarms(df, keep=["seq"])
    entries = counts.count_keys(typed).select("seq", "topic").collect()
    seen = {(r.seq, r.topic) for r in entries}
    for i, (_, by_type, by_node, by_hour) in enumerate(PAYLOADS):
        assert ((i, counts.ALARMS_COUNT_TOPIC) in seen) == by_type, PAYLOADS[i][0]
        assert ((i, counts.NODES_ALARMS_COUNT_TOPIC) in seen) == by_node, PAYLOADS[i][0]
        assert ((i, counts.HOUR_COUNT_TOPIC) in seen) == by_hour, PAYLOADS[i][0]


def test_numbers_keep_their_json_text_and_strings_stay_untrimmed(spark):
    df = spark.createDataFrame([('{"vnocAlarmID":15,"affectedNode":" RB1 "}',)], "value STRING")
    row = typed_alarms(df, keep=[]).first()
    assert row.alarm == "15" and row.node == " RB1 " and row.parsed
    texts = ["1.50", "1e3", "-0.10", "12345678901234567890"]
    df = spark.createDataFrame([('{"x":1.5,"vnocAlarmID": %s}' % t,) for t in texts], "value STRING")
    assert [r.alarm for r in typed_alarms(df, keep=[]).collect()] == texts
    # Nested objects, arrays and strings hold numbers that look alike.
    written = {
        '{"vnocAlarmID":1.50,"o":{"vnocAlarmID":2.5}}': "1.50",
        '{"o":{"vnocAlarmID":1.5},"vnocAlarmID" : 1.50,"p":[{"vnocAlarmID":1.500}]}': "1.50",
        '{"s":"\\\\\\"vnocAlarmID\\\\\\":7.0","vnocAlarmID":7.00}': "7.00",
        '{"vnocAlarmID":-0}': "-0", '{"vnocAlarmID":0}': "0", '{"vnocAlarmID":true}': "true",
        '{"vnocAlarmID":2E+3,"t":"' + "long \\\\n text " * 5000 + '"}': "2E+3",
    }
    df = spark.createDataFrame([(v,) for v in written], "value STRING")
    assert [r.alarm for r in typed_alarms(df, keep=[]).collect()] == [*written.values()]


# (event time text, 24-hour label, 12-hour label)
TIMES = [
    ("2011-12-03T10:15:30+01:00", "2011-12-03 09:00:00", "2011-12-03 09:00:00"),
    ("2011-12-03T10:15:30+04:00", "2011-12-03 06:00:00", "2011-12-03 06:00:00"),
    ("2021-06-03T22:20:05+02:00", "2021-06-03 20:00:00", "2021-06-03 08:00:00"),
    ("2020-01-21T00:10:00Z", "2020-01-21 00:00:00", "2020-01-21 12:00:00"),
    ("2020-01-21T12:10:00Z", "2020-01-21 12:00:00", "2020-01-21 12:00:00"),
    ("2020-01-01T00:30:00+02:00", "2019-12-31 22:00:00", "2019-12-31 10:00:00"),
    ("2020-01-21T10:15+05:30", "2020-01-21 04:00:00", "2020-01-21 04:00:00"),
    ("2020-01-21T10:15:30.123456789Z", "2020-01-21 10:00:00", "2020-01-21 10:00:00"),
    ("2020-01-21t10:15:30z", "2020-01-21 10:00:00", "2020-01-21 10:00:00"),
    ("2020-03-08T02:30:00Z", "2020-03-08 02:00:00", "2020-03-08 02:00:00"),
    ("2020-01-21T13:05:00-03:30", "2020-01-21 16:00:00", "2020-01-21 04:00:00"),
    ("9999-12-31T23:30:00-02:00", "+10000-01-01 01:00:00", "+10000-01-01 01:00:00"),
    ("9999-12-31T13:30:00-02:00", "9999-12-31 15:00:00", "9999-12-31 03:00:00"),
    ("0000-01-01T00:30:00+02:00", "-0001-12-31 22:00:00", "-0001-12-31 10:00:00"),
    ("2020-01-21T10:15:30", None, None),
    ("2020-01-21 10:15:30Z", None, None),
    ("2020-01-21T10:15:30+0200", None, None),
    ("2020-02-30T10:15:30Z", None, None),
    ("2020-01-21T24:00:00Z", None, None),
    ("2020-01-21T10:15:60Z", None, None),
    ("1737470848", None, None),
    ("junk", None, None),
    ("", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_event_time_labels_ignore_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in TIMES], "event_time STRING")
        utc = parse_event_time(F.col("event_time"))
        got = df.select("event_time", hour24_label(utc).alias("h24"), hour12_label(utc).alias("h12")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = {t: (a, b) for t, a, b in TIMES}
    for r in got:
        assert (r.h24, r.h12) == want[r.event_time], r.event_time


def test_fraction_is_truncated_to_microseconds(spark):
    df = spark.createDataFrame([("2020-01-21T10:15:30.1234567Z",), ("2020-01-21T10:15:30.5+01:00",)], "t STRING")
    got = [r[0] for r in df.select(parse_event_time(F.col("t")).cast("string")).collect()]
    assert got == ["2020-01-21 10:15:30.123456", "2020-01-21 09:15:30.5"]


def test_hour_keys_clamp_the_day_and_reject_bad_shapes(spark):
    keys = ["2025-02-30 10:00:00", "2020-01-01 00:00:00", "junk", "2025-01-01T10:00:00",
            "2025-01-01 10:00", "", "2025-13-01 10:00:00", "2025-01-01 10:00:00 ", "2025-01-01 10:00:00\n"]
    df = spark.createDataFrame([(k,) for k in keys], "k STRING")
    t = parse_hour_key(F.col("k"))
    got = {r.k: (r.t, r.prev, r.next) for r in df.select(
        "k", hour_key(t).alias("t"),
        hour_key(F.timestamp_add("HOUR", F.lit(-1), t)).alias("prev"),
        hour_key(F.timestamp_add("HOUR", F.lit(1), t)).alias("next"),
    ).collect()}
    assert got["2025-02-30 10:00:00"] == ("2025-02-28 10:00:00", "2025-02-28 09:00:00", "2025-02-28 11:00:00")
    assert got["2020-01-01 00:00:00"] == ("2020-01-01 00:00:00", "2019-12-31 23:00:00", "2020-01-01 01:00:00")
    for bad in keys[2:]:
        assert got[bad] == (None, None, None), bad
