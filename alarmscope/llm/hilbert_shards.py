"""Shards whose rows are near each other in several metadata columns at once.

A table sorted by one column lets readers skip files by that column only. Here each
chosen column becomes a coordinate on a grid of equally filled cells, and rows are sorted by the
place of their cell on a Hilbert curve, which visits neighbouring cells one after
another. Cutting that order into runs gives shards that each span a small range
of every column, so file statistics prune by any of them.

The sort is a range partitioning, so a value that a third of all rows share spreads over
many tasks. Only the borders of the cells, at most 2^BITS - 1 a column, pass through
the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alarmscope.session import numbered_rows

# Cells a column is cut into, as a power of two.
BITS = 5
# Bytes of a string that give its coordinate, after the beginning that all strings of the column share.
STRING_BYTES = 6
# Bits below the task's number in Spark's row numbers.
TASK_BITS = 33


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells``, whose columns are coordinates below 2**bits.

    From the coarsest bit to the finest, a cell's corner of its cube gives the next digit; the
    cube's entry corner and main axis turn that corner into the order in which the curve visits it.
    """
    rows, dims = cells.shape
    corners = np.arange(1 << dims)
    gray = corners ^ (corners >> 1)
    visited = np.argsort(gray)
    # Where the curve enters the k-th corner it visits, and along which axis it crosses it.
    steps = np.maximum(corners - 1, 0)
    entries = gray[steps // 2 * 2]
    odd = np.where(corners % 2 == 0, steps, corners)
    ones = np.array([(~int(n) & (int(n) + 1)).bit_length() - 1 for n in odd])
    axes = np.where(corners == 0, 0, ones) % dims
    mask = (1 << dims) - 1
    entry, axis, place = (np.zeros(rows, np.int64) for _ in range(3))
    for bit in reversed(range(bits)):
        corner = sum((cells[:, d].astype(np.int64) >> bit & 1) << d for d in range(dims)) ^ entry
        turn = (axis + 1) % dims
        corner = (corner >> turn | corner << (dims - turn)) & mask
        digit = visited[corner]
        place = place << dims | digit
        onward = entries[digit]
        entry ^= (onward << turn | onward >> (dims - turn)) & mask
        axis = (axis + axes[digit] + 1) % dims
    return place


def _coordinate(df: DataFrame, name: str, shared: int) -> Column:
    """A column as a number in the same order; strings by the bytes after the ``shared`` first ones."""
    column = F.col(name)
    if isinstance(df.schema[name].dataType, T.StringType):
        piece = F.substring(column.cast("binary"), shared + 1, STRING_BYTES)
        return F.conv(F.rpad(F.hex(piece), 2 * STRING_BYTES, "0"), 16, 10).cast("double")
    return column.cast("double")


def hilbert_shards(rows: DataFrame, columns: list[str], shards: int, ties: list[str]) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (its place there, from 0); shard sizes differ by one row at most.

    ``columns`` are two or more numbers or strings to prune by; ``ties`` orders rows of one cell. A null
    lies before all values. Repeated rows take a slot each. With fewer rows than ``shards``, some shards
    stay empty; an empty table gives an empty result. Columns of ``rows`` named ``shard`` or ``slot`` give way.
    """
    rows = rows.drop("shard", "slot")
    texts = [c for c in columns if isinstance(rows.schema[c].dataType, T.StringType)]
    ends = rows.agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{f.__name__}_{i}") for i, c in enumerate(texts) for f in (F.min, F.max)]).first()
    shared = {c: len(os.path.commonprefix([(ends[f"{f}_{i}"] or "").encode() for f in ("min", "max")])) for i, c in enumerate(texts)}
    points = [_coordinate(rows, c, shared.get(c, 0)) for c in columns]
    parts = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    found = rows.agg(*[F.percentile_approx(p, parts, 10_000).alias(str(i)) for i, p in enumerate(points)]).first()
    # A frequent value has several borders, which leaves the cells between them empty and others far from it.
    borders = [np.array(b or []) for b in found]

    def places(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in batches:
            values = [column.to_numpy(float, na_value=-np.inf) for column in batch]
            cells = np.stack([np.searchsorted(b, v, "left") for b, v in zip(borders, values)], axis=1)
            yield pd.Series(hilbert_index(cells, BITS))

    # Null and not-a-number differ: one lies before all values, the other after them.
    known = [F.when(p.isNotNull(), F.nanvl(p, F.lit(float("inf")))) for p in points]
    place = F.pandas_udf(places, "long")(*known)
    # Structs keep the columns of the input apart from those added here.
    held = rows.select(F.struct(place.alias("place"), *ties).alias("order"), F.struct(*rows.columns).alias("row"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = numbered_rows(held.repartitionByRange(parts, "order").sortWithinPartitions("order").select("row"), "number")
    # A row's number has its task in the upper bits and its place there in the lower ones.
    stored = stored.select("row", F.shiftright("number", TASK_BITS).alias("task"), F.col("number").bitwiseAND((1 << TASK_BITS) - 1).alias("place"))
    before = F.sum("count").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = stored.groupBy("task").count().select("task", F.coalesce(before, F.lit(0)).alias("before"))
    count = max(1, ends["n"])
    numbered = stored.join(F.broadcast(tasks), "task").select("row", (F.col("before") + F.col("place")).alias("number"))
    placed = numbered.withColumn("shard", F.expr(f"int(number * {shards} div {count})"))
    first = F.expr(f"(shard * {count}L + {shards - 1}) div {shards}")
    return placed.select("row.*", "shard", (F.col("number") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``hilbert_shards`` as Parquet, a folder for each shard, rows in the order of their slots."""
    dealt = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    dealt.write.partitionBy("shard").parquet(path)
