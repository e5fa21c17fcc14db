"""Cluster nodes by the mix of alarm types they raise (Spark ML k-means).

Each node becomes a vector of the shares of all alarm types among its records. Types
are hashed to a fixed number of places, so every type counts and the vector keeps its
length however many odd type texts the data holds; two types that share a place count as one.
K-means runs distributed (k-means|| initialisation, fixed seed) over one row per node.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmscope.session import materialize

PLACES = 256
CLUSTERS = 4
SEED = 7


def type_mix(node_type_counts: DataFrame, places: int = PLACES) -> DataFrame:
    """(node, records, dominant_alarm, features) per node; ``features`` are shares that sum to 1.

    ``dominant_alarm`` is the most frequent type, the first in code-point order of several.
    """
    place = F.pmod(F.xxhash64("alarm"), F.lit(places)).cast("int")
    per_place = node_type_counts.groupBy("node", place.alias("place")).agg(
        F.sum("cnt").alias("n"), F.min(F.struct((-F.col("cnt")).alias("less"), "alarm")).alias("top"))
    nodes = per_place.groupBy("node").agg(
        F.sum("n").alias("records"), F.min("top").getField("alarm").alias("dominant_alarm"),
        F.map_from_entries(F.collect_list(F.struct("place", F.col("n").cast("double")))).alias("counts"))
    shares = F.transform(F.sequence(F.lit(0), F.lit(places - 1)),
                         lambda i: F.coalesce(F.col("counts")[i], F.lit(0.0)) / F.col("records"))
    return nodes.select("node", "records", "dominant_alarm", array_to_vector(shares).alias("features"))


def cluster_nodes(node_type_counts: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """(node, cluster, records, dominant_alarm) for every node with counted alarms."""
    mixes = type_mix(materialize(node_type_counts))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(mixes)
    return model.transform(mixes).select("node", F.col("cluster").cast("int").alias("cluster"), "records", "dominant_alarm")
