"""Payloads that did not reach the topic are found, and land again."""

from __future__ import annotations

import datetime as dt
import json

from alarmscope.operators import envelopes
from alarmscope.plans.delivery import ingest_delivery_audit
from alarmscope.sources.landing import read_landing
from alarmscope.sources.tables import LANDING_SCHEMA, RECORD_SCHEMA

LANDING = "/data/alarms/incoming"
DAY = dt.datetime(2025, 1, 6)


def test_missing_payloads_are_written_as_files_that_land_again(spark, tmp_path):
    files = {"late.json": ["a", "b", "a"], "early.json": ["a", "é \"x\"\n"], "empty.json": [], "archive/old.json": ["a"]}
    rows = []
    for name, payloads in files.items():
        content = json.dumps([{"metadata": p} for p in payloads])
        rows.append((f"{LANDING}/{name}", DAY + dt.timedelta(hours=name == "late.json"), len(content), content))
    rows.append((f"{LANDING}/bad.json", DAY, 1, "["))
    spark.createDataFrame(rows, LANDING_SCHEMA).write.parquet(str(tmp_path / "landing_files.parquet"))
    # One position is delivered twice, and one record comes from no file.
    records = [("metadata", 0, offset, None, value, DAY) for offset, value in [(0, "a"), (0, "a"), (1, "a"), (2, "B"), (3, None)]]
    spark.createDataFrame(records, RECORD_SCHEMA).write.parquet(str(tmp_path / "metadata_records.parquet"))
    found = ingest_delivery_audit(spark, str(tmp_path), output=str(tmp_path / "again"))
    # The earlier file and the first "a" of the later one account for both records.
    assert {r.path.removeprefix(LANDING + "/"): (r.payloads, r.missing) for r in found.collect()} == {
        "late.json": (3, 2), "early.json": (2, 1), "empty.json": (0, 0)}
    again = envelopes.unwrap(read_landing(spark, str(tmp_path / "again"))).collect()
    assert sorted(r.payload for r in again) == ["a", "b", "é \"x\"\n"]
