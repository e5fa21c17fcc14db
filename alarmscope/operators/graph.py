"""Connected components as iterated DataFrame joins, in a logarithmic number of rounds.

Each round takes a large-star and a small-star step (Kiveris et al., 2014):
every vertex links its larger neighbours, then its smaller ones, to the
smallest vertex it sees. The edges shrink towards one star per component,
centred on the smallest vertex, also for long chains. A vertex with very many
neighbours costs one partial ``min`` row per task, and its edges are joined
with a minimum per vertex, which adaptive execution can split. These are merge
joins, so that no table of vertices passes through the driver. Edges are
checkpointed each round, so lineage stays short and a lost executor redoes
only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmscope.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex of its neighbourhood."""
    both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).unionAll(
        edges.select(F.col("low").alias("u"), F.col("high").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(smallest.hint("merge"), "u").where("v > u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("m"))
    others = edges.join(smallest.hint("merge"), "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return others.unionAll(smallest.select("high", F.col("m").alias("low"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Count and hash sum of the edge set, to see whether a round changed it."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
    return tuple(row)


def edge_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(vertex, component) for every vertex that has an edge to another one.

    ``component`` is the smallest vertex reachable. Edges with a null end, and
    from a vertex to itself, link nothing and are ignored.
    """
    ends = [F.col(left), F.col(right)]
    stars = materialize(
        edges.where(ends[0] != ends[1]).select(F.greatest(*ends).alias("high"), F.least(*ends).alias("low")).distinct())
    before, now = None, _signature(stars)
    while now != before and now[0]:
        stars = materialize(_small_star(_large_star(stars)))
        before, now = now, _signature(stars)
    centres = stars.select(F.col("low").alias("vertex"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("vertex"), F.col("low").alias("component")).unionAll(centres)


def connected_components(edges: DataFrame, vertex: str, link: str) -> DataFrame:
    """(vertex, group_id) for every vertex in ``edges``, where vertices sharing a ``link`` are connected.

    Each link ties its vertices to the smallest of them, so a link shared by
    many vertices gives one edge per vertex. ``group_id`` is the component's
    smallest vertex, in code-point order for texts.
    """
    e = materialize(edges.select(F.col(vertex).alias("v"), F.col(link).alias("l")).distinct())
    smallest = e.groupBy("l").agg(F.min("v").alias("m"))
    found = edge_components(e.join(smallest, "l"), "v", "m")
    return e.select("v").distinct().join(found, F.col("v") == F.col("vertex"), "left").select(
        F.col("v").alias(vertex), F.coalesce("component", "v").alias("group_id"))
