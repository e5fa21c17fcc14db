"""Shards along a Hilbert curve: the curve itself, even sizes, and how few shards a filter touches."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from alarmscope.llm.hilbert_shards import hilbert_index, hilbert_shards, write_shards

ROWS = "id long, kind string, weight double, shard string"


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_one_step_at_a_time(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
    place = hilbert_index(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_each_spans_little_of_every_column(spark):
    random = np.random.default_rng(5)
    # A third of the rows share one kind; all kinds begin alike.
    rows = [(int(i), f"https://site-{0 if i % 3 == 0 else int(random.integers(1, 50)):02d}", float(w), "x")
            for i, w in enumerate(random.normal(size=6000))]
    sharded = hilbert_shards(spark.createDataFrame(rows, ROWS), ["kind", "weight"], 16, ties=["id"])
    found = sharded.groupBy("shard").agg(
        F.count("id").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last"),
        F.min("kind").alias("a"), F.max("kind").alias("b"), F.min("weight").alias("c"), F.max("weight").alias("d")).collect()
    assert len(found) == 16 and all(r.n == r.slots == r.last + 1 == 375 for r in found)
    assert sum(r.a <= "https://site-30" <= r.b for r in found) <= 8
    assert sum(r.c <= 0.5 <= r.d for r in found) <= 8
    assert sorted(r.id for r in sharded.collect()) == [r[0] for r in rows]


def test_odd_values_repeated_rows_and_few_rows_have_their_place(spark):
    rows = [(1, None, None, None), (2, "", float("nan"), None), (2, "", float("nan"), None), (None, "é" * 5000, float("inf"), "y")]
    placed = hilbert_shards(spark.createDataFrame(rows, ROWS), ["kind", "weight"], 3, ties=["id"]).collect()
    assert sorted((r.shard, r.slot) for r in placed) == [(0, 0), (0, 1), (1, 0), (2, 0)]
    assert hilbert_shards(spark.createDataFrame([], ROWS), ["kind", "weight"], 3, ties=["id"]).count() == 0


def test_written_shards_hold_their_rows_in_order(spark):
    path = f"{tempfile.mkdtemp()}/shards"
    rows = [(i, f"k{i % 7}", float(i % 11), None) for i in range(500)]
    write_shards(hilbert_shards(spark.createDataFrame(rows, ROWS), ["kind", "weight"], 4, ties=["id"]), path)
    stored = spark.read.parquet(path)
    assert stored.count() == 500 and stored.select("shard").distinct().count() == 4
    assert [r.slot for r in spark.read.parquet(f"{path}/shard=2").collect()] == list(range(125))
