"""The table that a stream brings up to date, and the positions it remembers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from alarmscope.streaming.positions import take_new, taken_positions

ROWS = "partition INT, offset BIGINT, note STRING"


def _rows(df):
    return sorted((r.topic, r.key or "", r.cnt) for r in df.collect())


def test_a_million_positions_take_little_room_and_late_copies_count_once(spark):
    root = tempfile.mkdtemp()
    table = taken_positions(root)
    gapless = spark.range(1_000_000).select(F.lit(3).alias("partition"), F.col("id").alias("offset"), F.lit("x").alias("note"))
    assert take_new(gapless, table, 0).count() == 1_000_000
    stored = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(root) for f in files)
    assert table.read(spark).count() == 31 and stored < 200_000
    late = [(3, o, "copy") for o in (0, 32_767, 32_768, 999_999)] + [(3, 1_000_000, "new"), (3, 1_000_000, "new"), (4, 0, "new"), (3, 1 << 40, "new")]
    for _ in range(2):
        fresh = take_new(spark.createDataFrame(late, ROWS), table, 1)
        assert sorted(r[:] for r in fresh.collect()) == [(3, 1_000_000, "new"), (3, 1 << 40, "new"), (4, 0, "new")]
    assert take_new(spark.createDataFrame(late, ROWS), table, 2).count() == 0
