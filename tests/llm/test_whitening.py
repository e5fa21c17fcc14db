"""Eigenpairs and whitened vectors against numpy on small matrices and tables."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from alarmscope.llm.jacobi_davidson import largest_eigenpairs
from alarmscope.llm.whitening import whitened

VECTORS = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("size", [1, 3, 9, 120, 400])
def test_eigenpairs_equal_those_of_the_whole_matrix(size):
    rows = np.random.default_rng(size).normal(size=(size, 2 * size))
    matrix = rows @ rows.T
    values, vectors = largest_eigenpairs(lambda block: matrix @ block, size, 4)
    known, axes = np.linalg.eigh(matrix)
    assert np.allclose(values, known[::-1][:4], rtol=1e-13)
    assert np.allclose(np.abs(np.sum(vectors * axes[:, ::-1][:, :4], axis=0)), 1, atol=1e-13)


def test_equal_and_missing_eigenvalues_still_give_unit_eigenvectors():
    for matrix in (np.diag([5.0, 5, 5, 5, 5, 1, 0, 0, 0, 0, 0, 0]), np.ones((30, 30)), np.zeros((12, 12))):
        values, vectors = largest_eigenpairs(lambda block: matrix @ block, len(matrix), 4)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)


def test_whitened_vectors_equal_numpy_and_odd_rows_are_left_out(spark):
    random = np.random.default_rng(3)
    points = (random.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    points = np.concatenate([points, points[:40], np.repeat(points[:1], 200, axis=0)])
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    found = whitened(spark.createDataFrame(rows + [(-1, v, None) for v in odd], VECTORS), components=3).collect()
    grid = np.floor(points.astype(float) * 256).astype(np.int64)
    fit = np.unique(grid, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (grid - fit.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert len(found) == 3 * len(points) and {r.n for r in found} == {len(fit)}
    assert max(abs(abs(r.whitened) - abs(want[r.vec_id, r.component - 1])) for r in found) < 1e-10
    assert all(r.deviation == Decimal(int(((len(fit) * grid[r.vec_id] - fit.sum(axis=0)) ** 2).sum())) for r in found)
    assert max(abs(r.explained - values[::-1][r.component - 1] / values.sum()) for r in found) < 1e-12
    assert found[0].identity_error < 1e-12


def test_huge_entries_stay_exact_and_tables_without_variance_are_empty(spark):
    big = [(1, [1e9, 0.0], None), (2, [-1e9, 1.0], None), (3, [0.0, 2.0], None)]
    grid = [[256 * 10**9, 0], [-256 * 10**9, 256], [0, 512]]
    found = whitened(spark.createDataFrame(big, "vec_id long, embedding array<double>, component string"), components=1)
    want = {i + 1: sum((3 * x - sum(g[d] for g in grid)) ** 2 for d, x in enumerate(row)) for i, row in enumerate(grid)}
    assert {r.vec_id: int(r.deviation) for r in found.collect()} == want
    same = spark.createDataFrame([(i, [0.5, 0.25], None) for i in range(5)], VECTORS)
    assert whitened(same).count() == 0 and whitened(same.where(F.lit(False))).count() == 0
