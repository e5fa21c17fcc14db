"""Outages and downtime against plain Python versions, for any order and split of the records."""

from __future__ import annotations

import datetime as dt
import json
import random

from alarmscope.operators.outages import alarm_events, node_downtime
from alarmscope.sources.tables import RECORD_SCHEMA
from alarmscope.streaming.outages import read_outages, start_outages

START = dt.datetime(2025, 1, 30, 20)


def invented_events(seed: int, count: int = 500) -> list[tuple]:
    """(object, alarm, time, kind, node). Most alarms belong to one object; times meet often, and span several days."""
    pick = random.Random(seed)
    return [(pick.choice(["rack", "rack", "rack", "fan", ""]), pick.choice(["A", "B"]), START + dt.timedelta(minutes=30 * pick.randrange(400)),
             pick.choice(["Critical", "Minor", "Cleared"]), pick.choice(["N1", "N1", "N2", "N3", None])) for _ in range(count)]


def record(n: int, event: tuple, partition: int = 0) -> tuple:
    thing, alarm, time, kind, node = event
    payload = {"alarmMO": thing, "vnocAlarmID": alarm, "alarmNotificationType": kind, "affectedNode": node, "alarmEventTime": f"{time.isoformat()}Z"}
    return "metadata", partition, n, None, json.dumps(payload), START


def plain_outages(events) -> dict[tuple, tuple]:
    """(first raise, nodes) of each (object, alarm, clear)."""
    found: dict[tuple, tuple] = {}
    for thing, alarm, time, kind, node in events:
        if kind != "Cleared":
            clears = [t for o, a, t, k, _ in events if (o, a, k) == (thing, alarm, "Cleared") and t >= time]
            key = thing, alarm, min(clears, default=None)
            first, nodes = found.get(key, (time, set()))
            found[key] = min(first, time), nodes | ({node} - {None})
    return found


def test_outages_equal_plain_python_for_shuffled_batches_restarts_and_copies(spark, tmp_path):
    events = invented_events(4)
    rows = [record(n, event) for n, event in enumerate(events)]
    # Without a text for the object and the kind, a record says nothing about outages.
    rows += [record(n, event, 1) for n, event in enumerate([(5, "A", START, "Minor", "N1"), (None, "A", START, "Minor", "N1"), ("rack", "A", START, None, "N1")])]
    random.Random(1).shuffle(rows)
    for part in (rows[:150], rows[150:300], rows[:80], rows[300:]):
        spark.createDataFrame(part, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "records"))
        stream = spark.readStream.schema(RECORD_SCHEMA).parquet(str(tmp_path / "records"))
        start_outages(stream, str(tmp_path / "tables"), str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    found = sorted((tuple(r) for r in read_outages(spark, str(tmp_path / "tables")).collect()), key=str)
    assert found == sorted(((o, a, first, end) for (o, a, end), (first, _) in plain_outages(events).items()), key=str)


def test_downtime_counts_overlapping_outages_once(spark):
    for seed in (1, 2):
        events = invented_events(seed, 120)
        outages = [(first, end, nodes) for (_, _, end), (first, nodes) in plain_outages(events).items()]
        want = {}
        for node in {n for _, _, nodes in outages for n in nodes}:
            spans = sorted((a, b) for a, b, nodes in outages if node in nodes and b)
            stretches: list[list] = []
            for a, b in spans:
                if stretches and a <= stretches[-1][1]:
                    stretches[-1][1] = max(stretches[-1][1], b)
                else:
                    stretches.append([a, b])
            seconds = [(b - a).total_seconds() for a, b in stretches]
            want[node] = len(spans), sum(node in nodes and b is None for _, b, nodes in outages), sum(seconds), max(seconds, default=0.0)
        rows = [record(n, event) for n, event in enumerate(events)]
        found = node_downtime(alarm_events(spark.createDataFrame(rows + rows[:30], RECORD_SCHEMA))).collect()
        assert {r.node: tuple(r)[1:] for r in found} == want
