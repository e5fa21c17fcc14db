"""Forecast and clustering: brute-force agreement, held-out accuracy, separable profiles."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from alarmscope.operators.forecast import DECAY, seasonal_forecast
from alarmscope.operators.profiles import cluster_nodes
from alarmscope.plans import analytics


def _brute_force(hourly: pd.DataFrame, last_day: dt.date) -> dict:
    hourly = hourly.assign(day=hourly.t.dt.date, hod=hourly.t.dt.hour)
    recent = hourly[hourly.day <= last_day]
    total = sum(DECAY**a for a in range((last_day - recent.day.min()).days + 1))
    out = {}
    for alarm in recent.alarm.unique():
        for hod in range(24):
            rows = recent[(recent.alarm == alarm) & (recent.hod == hod)]
            w = sum(r.cnt * DECAY ** (last_day - r.day).days for r in rows.itertuples())
            out[(alarm, hod)] = w / total
    return out


def test_forecast_matches_brute_force_and_beats_naive_on_held_out_day(spark, data_root):
    """The forecast is an expected count, so it is scored by squared error (which a
    mean minimises) on the last complete day, against no alarms and against repeating the day before."""
    tables = f"{data_root}/sf0.01"
    hourly = analytics.hourly_type_series(spark, tables)
    pdf = hourly.toPandas()
    held_out = pdf.t.max().date() - dt.timedelta(days=1)
    train_end = held_out - dt.timedelta(days=1)
    got = {(r.alarm, int(r.hour[11:13])): r.forecast
           for r in seasonal_forecast(hourly, train_end).collect()}
    want = _brute_force(pdf, train_end)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    day = pdf[pdf.t.dt.date == held_out]
    actual = {(r.alarm, r.t.hour): r.cnt for r in day.itertuples()}
    keys = set(got) | set(actual)
    mse = sum((got.get(k, 0.0) - actual.get(k, 0)) ** 2 for k in keys) / len(keys)
    mse_zero = sum(actual.get(k, 0) ** 2 for k in keys) / len(keys)
    before = {(r.alarm, r.t.hour): r.cnt for r in pdf[pdf.t.dt.date == train_end].itertuples()}
    mse_repeat = sum((before.get(k, 0) - actual.get(k, 0)) ** 2 for k in keys | set(before)) / len(keys | set(before))
    assert mse < mse_zero and mse < mse_repeat


def test_clusters_separate_distinct_profiles(spark):
    rows = []
    for i in range(12):
        rows += [(f"A{i:02d}", "ERA001", 40 + i), (f"A{i:02d}", "ERA002", 2)]
        rows += [(f"B{i:02d}", "ERA003", 35 + i), (f"B{i:02d}", "ERA004", 30)]
    counts = spark.createDataFrame(rows, "node STRING, alarm STRING, cnt BIGINT")
    out = cluster_nodes(counts, k=2).collect()
    assert len(out) == 24 and len({r.node for r in out}) == 24
    a = {r.cluster for r in out if r.node.startswith("A")}
    b = {r.cluster for r in out if r.node.startswith("B")}
    assert len(a) == 1 and len(b) == 1 and a != b
    assert {r.dominant_alarm for r in out if r.node.startswith("A")} == {"ERA001"}
