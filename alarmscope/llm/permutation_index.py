"""Nearest neighbours by inner product through a permutation index.

The largest inner product is the smallest angle once every vector has one more
component that brings all of them to the same length, and a query has zero there.

Pivots are vectors sampled from the table, no two of them alike. Each vector is represented by its
``prefix`` nearest pivots in order. Every pivot has an inverted file with the place it
takes in each vector's order. A query reads the files of its own nearest
pivots and sums how far the places lie apart, the footrule distance; a pivot that
a vector doesn't post counts as standing at the end. The vectors that come first in this
ranking are compared with the query exactly.

Vectors are dealt into blocks, and so are queries. A task indexes one block of
vectors and runs one block of queries on it, so its memory is bounded, and its best
``k`` results per query are merged with those of the other blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors, and queries, in a block.
BLOCK_ROWS = 8192
# Vectors nearer than this part of the mean footrule distance are always compared, however many near copies there are.
CLOSE = 0.5
# Pivots nearer to each other than this cosine would tell nothing apart.
ALIKE = 0.9
FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null or zero, and all components present and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with a component that gives each the length ``longest``."""
    rest = np.maximum(longest ** 2 - np.einsum("ij,ij->i", vectors, vectors), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def unlike(vectors: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the vectors, in order, each with a cosine below ``ALIKE`` to those before it."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    chosen: list[int] = []
    for i, unit in enumerate(units):
        if len(chosen) < most and (not chosen or (units[chosen] @ unit).max() < ALIKE):
            chosen.append(i)
    return vectors[chosen]


def orders(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The ``prefix`` nearest pivots of each vector, nearest first; ties go to the first pivot."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :prefix]


class PivotFiles:
    """The inverted files of one block: for each pivot, its place in every vector's order."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, prefix: int):
        self.prefix = prefix
        nearest = orders(vectors, pivots, prefix)
        self.places = np.full((len(pivots), len(vectors)), prefix, np.int16)
        self.places[nearest, np.arange(len(vectors))[:, None]] = np.arange(prefix, dtype=np.int16)

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Distance of each vector of the block from a query with this order of pivots."""
        total = np.zeros(self.places.shape[1], np.int32)
        for place, pivot in enumerate(order):
            total += np.abs(self.places[pivot] - np.int16(place))
        return total


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray,
                 longest: float, prefix: int, reranked: float, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of the block for each query, itself excluded."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    files = PivotFiles(lifted(vectors, longest), pivots, prefix)
    flat = np.column_stack([queries, np.zeros(len(queries))])
    wanted = min(len(ids), max(int(np.ceil(reranked * len(ids))), 10 * k) + 1)
    asked, found, scores = [], [], []
    for query_id, query, own in zip(query_ids, queries, orders(flat, pivots, prefix)):
        # Equal distances rank by id, so of many equal vectors the first are compared.
        distances = files.footrule(own)
        rank = distances.astype(np.int64) * len(ids) + np.arange(len(ids))
        chosen = distances <= CLOSE * distances.mean()
        chosen[np.argpartition(rank, wanted - 1)[:wanted]] = True
        near = np.flatnonzero(chosen)
        near = near[ids[near] != query_id]
        exact = vectors[near] @ query
        best = np.argsort(-exact, kind="stable")[:k]
        asked.append(np.full(len(best), query_id))
        found.append(ids[near[best]])
        scores.append(exact[best])
    return pd.DataFrame({"query_id": np.concatenate(asked), "vec_id": np.concatenate(found), "score": np.concatenate(scores)})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = 256, prefix: int = 128,
            reranked: float = 0.2, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest inner product with each query, nearest first.

    Ties go to the smaller id, and a query's own id is never among its
    results. ``reranked`` is the part of the vectors compared exactly; on random vectors
    of 64 dimensions, a fifth finds more than nine in ten of the true neighbours. Up
    to ``pivots`` vectors are chosen from four times as many rows, sampled by a hash of their id, and sent to all tasks.
    Vectors that are null or zero, have null or non-finite components, or another
    length than most, take no part. Rows that repeat an id count as
    separate vectors. Too few vectors give fewer results; none give an empty table.
    """
    named = [F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector")]
    vectors, queries = (t.select(*named).where(F.col("vec_id").isNotNull() & usable(F.col("vector"))) for t in (vectors, queries))
    lengths = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (t.where(F.size("vector") == lengths["size"]) for t in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * pivots).collect()
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = float(np.sqrt(vectors.agg(F.max(square)).first()[0]))
    chosen = unlike(lifted(np.array([r["vector"] for r in sample]), longest), pivots)
    depth = min(prefix, max(1, len(chosen) // 2))
    blocks, query_blocks = (max(1, -(-t.count() // BLOCK_ROWS)) for t in (vectors, queries))
    # Every block of vectors meets every block of queries once.
    grid = lambda t, own, n, other, m: t.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
    left = grid(vectors, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
    right = grid(queries, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block")

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(held) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(held["vec_id"].to_numpy(), np.stack(held["vector"]), asked["vec_id"].to_numpy(),
                            np.stack(asked["vector"]), chosen, longest, depth, reranked, k)

    found = left.cogroup(right).applyInPandas(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
