"""Serving: last update wins, hour padding, seeded and key-sorted series, export arrays."""

from __future__ import annotations

import struct

from pyspark.sql import functions as F

from alarmscope.functions.codecs import decode_long, encode_long
from alarmscope.operators import series
from alarmscope.operators.counts import ALARMS_COUNT_TOPIC, HOUR_COUNT_TOPIC

SCHEMA = "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP"


def _updates(spark, topic, pairs):
    rows = []
    for i, (k, v) in enumerate(pairs):
        key = None if k is None else k.encode()
        value = v if isinstance(v, (bytes, type(None))) else struct.pack(">q", v)
        rows.append((topic, 0, i, key, value, None))
    return series.decoded_updates(spark.createDataFrame(rows, SCHEMA))


def test_last_update_wins_even_when_smaller_and_bad_updates_are_ignored(spark):
    dec = _updates(spark, ALARMS_COUNT_TOPIC, [("b", 5), ("b", 1), ("a", 2), ("B", 1), (None, 9), ("a", b"\x00\x01")])
    got = sorted((r.key, r.cnt) for r in series.latest_values(dec).collect())
    assert got == [("B", 1), ("a", 2), ("b", 1)]


def test_sorted_series_is_seeded_and_ordered_by_code_point(spark):
    dec = _updates(spark, ALARMS_COUNT_TOPIC, [("b", 5), ("b", 1), ("a", 2), ("B", 1)])
    got = [(r.position, r.key, r.cnt) for r in series.served_series(dec, [ALARMS_COUNT_TOPIC]).orderBy("position").collect()]
    assert got == [(1, "", 0), (2, "B", 1), (3, "a", 2), (4, "b", 1)]


def test_a_real_empty_key_replaces_the_seed(spark):
    dec = _updates(spark, ALARMS_COUNT_TOPIC, [("", 7), ("a", 1)])
    got = [(r.key, r.cnt) for r in series.served_series(dec, [ALARMS_COUNT_TOPIC]).orderBy("position").collect()]
    assert got == [("", 7), ("a", 1)]


def test_hour_padding_is_sparse_and_real_values_win(spark):
    dec = _updates(spark, HOUR_COUNT_TOPIC, [("2020-01-01 04:00:00", 1), ("2020-01-01 03:00:00", 2),
                                              ("2020-01-01 09:00:00", 4), ("junk", 3), ("2020-01-01 00:00:00", 1)])
    latest = series.latest_values(dec).select("key", "cnt")
    got = sorted((r.key, r.cnt) for r in series.padded_hours(latest).collect())
    assert got == [
        ("2019-12-31 23:00:00", 0), ("2020-01-01 00:00:00", 1), ("2020-01-01 01:00:00", 0),
        ("2020-01-01 02:00:00", 0), ("2020-01-01 03:00:00", 2), ("2020-01-01 04:00:00", 1),
        ("2020-01-01 05:00:00", 0), ("2020-01-01 08:00:00", 0), ("2020-01-01 09:00:00", 4),
        ("2020-01-01 10:00:00", 0),
    ]


def test_export_aligns_keys_and_counts(spark):
    dec = _updates(spark, ALARMS_COUNT_TOPIC, [("b", 5), ("a", 2)])
    row = series.export(series.served_series(dec, [ALARMS_COUNT_TOPIC])).first()
    assert row.keys == ["", "a", "b"] and row.counts == [0, 2, 5]


def test_long_codec_round_trips(spark):
    values = [0, 1, 256, -1, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(v,) for v in values], "v BIGINT")
    back = df.select(encode_long(F.col("v")).alias("b")).select(decode_long(F.col("b")).alias("v"))
    assert [r.v for r in back.collect()] == values
    raw = df.select(encode_long(F.col("v")).alias("b")).collect()
    assert [bytes(r.b) for r in raw] == [struct.pack(">q", v) for v in values]


def test_merge_is_idempotent_under_replays_and_order(spark, tmp_path):
    from alarmscope.streaming.serving import latest_table, merge_updates

    dec = _updates(spark, ALARMS_COUNT_TOPIC, [("a", 1), ("a", 2), ("b", 1), ("a", 1), ("b", 3)])
    first, second = dec.where("offset < 3"), dec.where("offset >= 3")
    for name, batches in {"forward": (first, second), "backward": (second, first, second)}.items():
        table = latest_table(str(tmp_path / name))
        for batch_id, batch in enumerate(batches):
            merge_updates(table, batch, batch_id)
        found = table.read(spark).select("key", "last.cnt", "last.offset").collect()
        assert sorted(r[:] for r in found) == [("a", 1, 3), ("b", 3, 4)]
