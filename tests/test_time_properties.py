"""Event-time parsing against Python's own date-time rules on generated texts, and
zone-independence of whole queries."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from alarmscope.functions.times import hour12_label, hour24_label, parse_event_time
from alarmscope.plans import analytics, counting, landing, records
from tests.compare import diff, duckdb_result

_VALID = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})")


def _python_utc(text: str):
    """UTC instant of ``text`` under the event-time rules, computed with the standard library."""
    t = text.upper()
    if not _VALID.fullmatch(t):
        return None
    body, zone = (t[:-1], "+00:00") if t.endswith("Z") else (t[:-6], t[-6:])
    date, clock = body.split("T")
    parts = clock.split(":")
    hh, mi = int(parts[0]), int(parts[1])
    sec, frac = (parts[2].split(".") + [""])[:2] if len(parts) == 3 else ("0", "")
    oh, om = int(zone[1:3]), int(zone[4:6])
    if hh > 23 or mi > 59 or int(sec) > 59 or om > 59 or oh * 60 + om > 18 * 60:
        return None
    try:
        y, m, d = (int(x) for x in date.split("-"))
        local = dt.datetime(y, m, d, hh, mi, int(sec), int((frac + "000000")[:6]))
    except ValueError:
        return None
    sign = -1 if zone[0] == "-" else 1
    return local - sign * dt.timedelta(hours=oh, minutes=om)


def _texts(n=2000, seed=5):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        y, mo, d = rnd.choice([1999, 2020, 2024, 2025]), rnd.randint(1, 13), rnd.randint(1, 31)
        hh, mi, ss = rnd.randint(0, 24), rnd.randint(0, 60), rnd.randint(0, 60)
        clock = f"{hh:02d}:{mi:02d}"
        if rnd.random() < 0.8:
            clock += f":{ss:02d}"
            if rnd.random() < 0.4:
                clock += "." + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 10)))
        zone = rnd.choice(["Z", "z", "+00:00", "-03:30", "+05:30", "+02:00", "+14:00", "-12:00", "+18:00",
                           "+19:00", "+01:60", "+0200", "", "+02"])
        sep = rnd.choice(["T", "T", "T", "t", " "])
        out.append(f"{y:04d}-{mo:02d}-{d:02d}{sep}{clock}{zone}")
    return out


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_generated_event_times_match_python(spark, zone):
    texts = _texts()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t STRING")
        utc = parse_event_time(F.col("t"))
        got = {r.t: (r.u, r.h24, r.h12) for r in df.select(
            "t", utc.cast("string").alias("u"), hour24_label(utc).alias("h24"), hour12_label(utc).alias("h12")
        ).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    valid = 0
    for t in texts:
        want = _python_utc(t)
        u, h24, h12 = got[t]
        if want is None:
            assert u is None, t
            continue
        valid += 1
        assert dt.datetime.fromisoformat(u) == want, t
        assert h24 == want.strftime("%Y-%m-%d %H:00:00"), t
        assert h12 == want.strftime("%Y-%m-%d %I:00:00"), t
    assert valid > 300


ZONE_SENSITIVE = {
    "hourly_alarm_counts": (counting.hourly_alarm_counts, counting.HOURLY_ALARM_COUNTS_SQL),
    "hourly_alarm_counts_12h": (counting.hourly_alarm_counts_12h, counting.HOURLY_ALARM_COUNTS_12H_SQL),
    "daily_node_counts": (analytics.daily_node_counts, analytics.DAILY_NODE_COUNTS_SQL),
    "arrival_volume": (records.arrival_volume, records.ARRIVAL_VOLUME_SQL),
    "late_records": (records.late_records, records.LATE_RECORDS_SQL),
    "landing_daily_summary": (landing.landing_daily_summary, landing.LANDING_DAILY_SUMMARY_SQL),
    "recount_arrival_window": (counting.recount_arrival_window, counting.RECOUNT_ARRIVAL_WINDOW_SQL),
}


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/New_York"])
@pytest.mark.parametrize("name", sorted(ZONE_SENSITIVE))
def test_results_do_not_depend_on_the_session_zone(spark, data_root, zone, name):
    plan, sql = ZONE_SENSITIVE[name]
    tables = f"{data_root}/sf0.01"
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = plan(spark, tables).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert diff(got, duckdb_result(tables, sql)) == ""
