"""Which topic positions a stream has taken, at one bit each.

Captured topics hold some positions twice, at any distance and in any order. A stream that must
count each once remembers, for every 32,768 offsets of a partition, a bitmap of those it has
taken. Offsets have gaps, and records may come in any order; neither makes the bitmaps grow, and
where a partition is complete they compress to next to nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmscope.session import small_side
from alarmscope.streaming.keyed_table import KeyedTable

# One of Spark's bitmaps holds 2 to the power of this many bits.
SLICE_BITS = 15
# Bitmaps, of 4 KB each, that every task may receive.
BROADCAST_BITMAPS = 5_000


def taken_positions(path: str, log: str = "partition INT") -> KeyedTable:
    """The table of the positions taken so far; ``log`` is the DDL of the columns that tell one run of positions from another."""
    keys = [column.split()[0] for column in log.split(",")]
    return KeyedTable(path, f"{log}, slice BIGINT, taken BINARY", [*keys, "slice"], {"taken": F.bitmap_or_agg})


def take_new(batch: DataFrame, table: KeyedTable, batch_id: int, number: str = "offset") -> DataFrame:
    """The rows of ``batch`` at positions that no earlier batch took, one for each, which now count as taken.

    ``number`` is the column that counts positions from 0. Repeating a batch gives the same rows again.
    """
    bit = F.col(number).bitwiseAND((1 << SLICE_BITS) - 1).cast("int")
    placed = batch.dropDuplicates([*table.keys[:-1], number]).withColumn("slice", F.shiftright(number, SLICE_BITS).cast("long"))
    slices = placed.groupBy(*table.keys).agg(F.bitmap_construct_agg(bit).alias("taken")).persist()
    try:
        earlier = small_side(table.near(slices, batch_id), BROADCAST_BITMAPS)
        table.update(slices, batch_id)
    finally:
        slices.unpersist()
    byte = F.conv(F.hex(F.substring("taken", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    known = F.getbit(byte, bit.bitwiseAND(7)) == 1
    return placed.join(earlier, table.keys, "left").where(F.col("taken").isNull() | ~known).select(*batch.columns)
