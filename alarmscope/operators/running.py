"""Running counts and predecessors per key in a given order, tolerant of hot keys.

``running_count`` numbers rows 1, 2, 3, ... per key; ``with_previous`` gives
each row the value of the row before it in its key (a ``lag``).

A window ``count(*) over (partition by key order by ...)`` sends every row of a
key to one task, and the busiest alarm type can hold a third of all records.
Instead the rows are range-partitioned on (key, order), which splits a hot key
across many tasks, and handled in three steps (shown for the count):

1. each task numbers its rows per key in order (a sorted, Arrow-batched pass);
2. a small table gives, per (chunk, key), how many rows earlier chunks hold;
   it has at most one row per key per task, so it is bounded by keys, not rows;
3. the local numbers are shifted by that base with a join that broadcasts the
   base table only when its row count proves it small.

The numbered rows are checkpointed between steps 1 and 3 so both steps see
the same chunking, even if adaptive execution re-plans partitions or an
executor is lost and its tasks rerun.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alarmscope.session import materialize, small_side

_CHUNK = "_chunk"
_LOCAL = "_local"


def _number_chunks(keys: list[str]):
    """mapInPandas body: number rows per key within one sorted partition."""

    def run(batches):
        from pyspark import TaskContext

        chunk = TaskContext.get().partitionId()
        last_key = None
        last_cnt = 0
        for pdf in batches:
            if pdf.empty:
                continue
            k = pdf[keys].astype(object)
            prev = k.shift()
            starts = (k.ne(prev) & ~(k.isna() & prev.isna())).any(axis=1).to_numpy()
            first = tuple(None if pd.isna(v) else v for v in k.iloc[0])
            starts[0] = first != last_key
            idx = np.arange(len(pdf))
            group_start = np.maximum.accumulate(np.where(starts, idx, 0))
            local = idx - group_start + 1
            if not starts[0]:
                local[group_start == 0] += last_cnt
            last_key = tuple(None if pd.isna(v) else v for v in k.iloc[-1])
            last_cnt = int(local[-1])
            out = pdf.copy()
            out[_CHUNK] = np.int32(chunk)
            out[_LOCAL] = local.astype("int64")
            yield out

    return run


def running_count(df: DataFrame, keys: list[str], order: list[str], out: str = "cnt",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row among rows with equal ``keys``
    in ``order``. Rows tied on the whole order take consecutive numbers."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField(_CHUNK, T.IntegerType(), False), T.StructField(_LOCAL, T.LongType(), False)]
    )
    sort_cols = keys + order
    numbered = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInPandas(_number_chunks(keys), schema)
    )
    numbered = materialize(numbered)
    per_chunk = numbered.groupBy(_CHUNK, *keys).agg(F.max(_LOCAL).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    base = per_chunk.select(
        _CHUNK, *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base")
    )
    base = small_side(base.toDF("_b_chunk", *[f"_b_key{i}" for i in range(len(keys))], "_b_base"))
    cond = [F.col(_CHUNK) == F.col("_b_chunk")] + [
        F.col(k).eqNullSafe(F.col(f"_b_key{i}")) for i, k in enumerate(keys)
    ]
    joined = numbered.join(base, cond, "inner")
    return joined.select(*df.columns, (F.col(_LOCAL) + F.col("_b_base")).alias(out))


_FIRST = "_first"
_LAST = "_last"


def _mark_previous(keys: list[str], value: str, out: str):
    """mapInPandas body: previous ``value`` within each key run of one sorted partition.

    The first row of a key in a partition gets null and ``_first`` = true; the
    caller fills it from the last row of the key in an earlier partition.
    """

    def run(batches):
        from pyspark import TaskContext

        chunk = TaskContext.get().partitionId()
        last_key = None
        last_value = None
        pending = None
        for pdf in batches:
            if pdf.empty:
                continue
            k = pdf[keys].astype(object)
            prev_k = k.shift()
            starts = (k.ne(prev_k) & ~(k.isna() & prev_k.isna())).any(axis=1).to_numpy()
            first = tuple(None if pd.isna(v) else v for v in k.iloc[0])
            starts[0] = first != last_key
            # As objects: a shifted column of longs would become floats and round large values.
            prev = pdf[value].astype(object).shift()
            if not starts[0]:
                prev.iloc[0] = last_value
            prev[starts] = None
            ends = np.append(starts[1:], True)
            out_pdf = pdf.copy()
            out_pdf[out] = prev.to_numpy()
            out_pdf[_CHUNK] = np.int32(chunk)
            out_pdf[_FIRST] = starts
            out_pdf[_LAST] = ends
            if pending is not None:
                # The last row of the previous batch ends its run only if this batch starts a new key.
                pending.iloc[-1, pending.columns.get_loc(_LAST)] = bool(starts[0])
                yield pending
            last_key = tuple(None if pd.isna(v) else v for v in k.iloc[-1])
            last_value = pdf[value].iloc[-1]
            pending = out_pdf
        if pending is not None:
            yield pending

    return run


def with_previous(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row with equal ``keys`` in ``order``
    (null for a key's first row), like ``lag`` but without sending a key to one task."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vtype = df.schema[value].dataType
    schema = T.StructType(
        list(df.schema.fields)
        + [
            T.StructField(out, vtype, True),
            T.StructField(_CHUNK, T.IntegerType(), False),
            T.StructField(_FIRST, T.BooleanType(), False),
            T.StructField(_LAST, T.BooleanType(), False),
        ]
    )
    sort_cols = keys + order
    marked = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInPandas(_mark_previous(keys, value, out), schema)
    )
    marked = materialize(marked)
    tails = marked.where(F.col(_LAST)).select(_CHUNK, *keys, F.col(value).alias("_tail"))
    earlier = Window.partitionBy(*keys).orderBy(_CHUNK)
    base = tails.select(_CHUNK, *keys, F.lag("_tail").over(earlier).alias("_carry"))
    base = small_side(base.toDF("_b_chunk", *[f"_b_key{i}" for i in range(len(keys))], "_b_carry"))
    heads = marked.where(F.col(_FIRST))
    cond = [F.col(_CHUNK) == F.col("_b_chunk")] + [
        F.col(k).eqNullSafe(F.col(f"_b_key{i}")) for i, k in enumerate(keys)
    ]
    fixed_heads = heads.join(base, cond, "left").select(*df.columns, F.col("_b_carry").alias(out))
    rest = marked.where(~F.col(_FIRST)).select(*df.columns, out)
    return rest.unionByName(fixed_heads)
