"""Whitening of embeddings: their leading components, uncorrelated and of unit variance.

Vectors are first put on a grid, so that copies which differ by less than a grid step are equal,
and each different grid vector counts once in the mean and the covariance. The covariance matrix is
never built. Its largest eigenvectors come from products with a few vectors at a time, each
of them one pass over the grid vectors, which are centred before they are multiplied. What a
pass brings to the driver is one block of (dimensions x vectors) numbers a core.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmscope.llm.jacobi_davidson import largest_eigenpairs
from alarmscope.session import work_dir

# Numbers in a stored block of grid vectors.
BLOCK_VALUES = 1 << 20
# Components with less than this share of the largest variance are rounding errors.
NO_VARIANCE = 1e-12
# Sums of integers stay exact in 64 bits below this.
EXACT = 1 << 62


def grid_vector(vector: Column, grid: int) -> Column:
    """Each entry as a whole number of steps of 1/grid, rounded down; null if the vector or an entry is null or not finite."""
    known = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(known, F.transform(vector, lambda c: F.floor(c.cast("double") * grid)))


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of an Arrow list column, all of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _largest(numbers: np.ndarray) -> int:
    return max(abs(int(numbers.min())), abs(int(numbers.max())), 1)


def _dot(matrix: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The exact sum over each row of ``matrix`` times ``other`` (a row, or a matrix of the same shape), as Python's integers."""
    kind = np.int64 if matrix.shape[1] * _largest(matrix) * _largest(other) < EXACT else object
    return (matrix.astype(kind) * other.astype(kind)).sum(axis=1).astype(object)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task body: grid vectors as matrices in the narrowest type that holds them, each with its column sums."""
    for batch in batches:
        if not batch.num_rows:
            continue
        whole = _matrix(batch.column(0))
        step = max(1, BLOCK_VALUES // whole.shape[1])
        for start in range(0, len(whole), step):
            part = whole[start:start + step]
            kind = np.promote_types(np.min_scalar_type(part.min()), np.min_scalar_type(part.max()))
            kind = kind if kind.kind in "iu" else np.dtype(np.int64)
            sums = _dot(part.T, np.ones(len(part), np.int64))
            yield pa.RecordBatch.from_pydict({
                "kind": [kind.str], "count": [len(part)], "values": [np.ascontiguousarray(part, kind).tobytes()],
                "sums": pa.array([[Decimal(s) for s in sums]], pa.list_(pa.decimal128(38, 0)))})


class _Fit:
    """The stored grid vectors and sums over them, with the mean taken off first."""

    def __init__(self, blocks: DataFrame, mean: np.ndarray, count: int) -> None:
        # One task a core, so that a pass brings few results back however many files there are.
        self.blocks = blocks.select("kind", "values").coalesce(blocks.sparkSession.sparkContext.defaultParallelism)
        self.mean, self.count = mean, count

    def total(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``part`` over all blocks of centred vectors, in the same order each time."""
        mean = self.mean

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            sums = 0
            for batch in batches:
                for kind, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                    block = np.frombuffer(values.as_buffer(), kind).reshape(-1, len(mean))
                    sums = sums + part(block - mean)
            if isinstance(sums, np.ndarray):
                yield pa.RecordBatch.from_pydict({"task": [TaskContext.get().partitionId()], "sums": [sums.tobytes()], "rows": [len(sums)]})

        found = sorted(self.blocks.mapInArrow(run, "task long, sums binary, rows long").collect())
        return sum(np.frombuffer(r.sums).reshape(r.rows, -1) for r in found)

    def covariance_times(self, vectors: np.ndarray) -> np.ndarray:
        return self.total(lambda centred: centred.T @ (centred @ vectors)) / self.count


def whitened(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = 4, grid: int = 256) -> DataFrame:
    """Each vector's leading components: (key, component, n, deviation, whitened, explained, identity_error).

    ``component`` counts from 1 by falling variance; ``n`` is the number of different grid vectors; ``deviation`` is n squared
    times the squared distance from their mean, exact; ``explained`` is the component's share of all variance; ``identity_error``
    tells how far the covariance of the whitened grid vectors is from the identity.

    Vectors that are null, hold null or non-finite entries, or have another length than most, are left out. Repeated
    rows and keys each get their rows. Components without variance are left out too, so equal vectors, or a single
    one, give an empty result, as an empty table does. Other columns are ignored.
    """
    spark = vectors.sparkSession
    placed = vectors.select(F.col(key).alias("key"), grid_vector(F.col(vector), grid).alias("x")).where("size(x) > 0")
    lengths = placed.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    kind = vectors.schema[key].dataType.simpleString()
    result = f"{key} {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if lengths is None:
        return spark.createDataFrame([], result)
    size = lengths["size"]
    placed = placed.where(F.size("x") == size)
    folder = work_dir(spark, "grid-vectors")
    placed.select("x").distinct().mapInArrow(
        _blocks, "kind string, count long, values binary, sums array<decimal(38,0)>").write.parquet(folder)
    blocks = spark.read.parquet(folder)
    columns = [F.sum(F.get("sums", F.lit(i))) for i in range(size)]
    count, *sums = blocks.agg(F.sum("count"), *columns).first()
    sums = np.array([int(s) for s in sums], object)
    mean = np.array([int(s) / count for s in sums])
    fit = _Fit(blocks, mean, count)
    variance = float(fit.total(lambda centred: np.square(centred).sum(keepdims=True))[0, 0]) / count
    if variance == 0:
        return spark.createDataFrame([], result)
    values, axes = largest_eigenpairs(fit.covariance_times, size, components)
    held = values > NO_VARIANCE * values[0]
    values, axes = values[held], axes[:, held]
    scaled = axes / np.sqrt(values)

    # The whitened vectors have means of their own, by rounding; a column of ones sums them in the same pass.
    def moments(centred: np.ndarray) -> np.ndarray:
        points = np.column_stack([centred @ scaled, np.ones(len(centred))])
        return points.T @ points

    products = fit.total(moments) / count
    covariance = products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1])
    error = float(np.abs(covariance - np.eye(len(values))).max())
    squares = int(sum(s * s for s in sums))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            deviation = count * count * _dot(x, x) - 2 * count * _dot(x, sums) + squares
            rows = np.repeat(np.arange(len(x)), number)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), count)), pa.array([Decimal(int(d)) for d in deviation[rows]], pa.decimal128(38, 0)),
                pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(values / variance, len(x))), pa.array(np.full(len(rows), error)),
            ], [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return placed.mapInArrow(project, result)
