"""Deterministic k-means clustering that does not depend on partitioning.

MLlib seeds its k-means per partition, so repartitioning the same rows can change the clusters.
Here the initial centroids are sampled by hash from all points, and every pass uses exact decimal sums.
Several initializations run together for the first passes, then only the one with the lowest error continues.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count_if,
    explode,
    get,
    lit,
    min_by,
    posexplode_outer,
    sequence,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tidemark.functions.columns import lookup, record
from tidemark.functions.vectors import to_matrix
from tidemark.session import checkpoint_to_shared_dir

CLUSTERS_SCHEMA = (
    "market_id BIGINT, cluster_no INT, cluster_size BIGINT, distance DOUBLE"
)

_EXACT_DECIMAL_TYPE = "decimal(24, 13)"


def cluster_markets(
    markets: DataFrame,
    k: int = 6,
    tolerance: float = 0.005,
    max_passes: int = 100,
    num_trials: int = 10,
    trial_passes: int = 3,
) -> DataFrame:
    """Group markets by their ``point`` into ``k`` clusters, capped at the number of distinct points.

    Clusters are numbered in order of their lowest ``market_id``. The algorithm converges when the fraction
    of markets closer to another cluster's mean than to their own is at most ``tolerance``. Raises
    ``RuntimeError`` if it does not converge within ``max_passes``.
    """
    # Round so that points that differ only by floating-point noise are treated as equal.
    points = checkpoint_to_shared_dir(
        markets.select(
            "market_id", transform("point", lambda x: F.round(x, 13)).alias("point")
        )
    )
    if not (k := min(k, points.select("point").distinct().count())):
        return markets.sparkSession.createDataFrame([], CLUSTERS_SCHEMA)

    centroid_sets = _sample_initial_centroids(points, num_trials * k).reshape(
        num_trials, k, -1
    )
    for _ in range(trial_passes):
        centroid_sets = np.array(
            [
                _update_centroids(clusters, k)
                for clusters in _summarize_clusters(points, centroid_sets)
            ]
        )
    trial_results = zip(centroid_sets, _summarize_clusters(points, centroid_sets))
    centroids, clusters = min(
        trial_results, key=lambda result: sum(cluster.error for cluster in result[1])
    )

    for _ in range(max_passes):
        new_centroids = _update_centroids(clusters, k)
        _, new_clusters = _summarize_clusters(
            points, np.array([centroids, new_centroids])
        )
        moved_fraction = sum(cluster.moved for cluster in new_clusters) / sum(
            cluster.size for cluster in new_clusters
        )
        if len(clusters) == k and moved_fraction <= tolerance:
            return _assign_cluster_labels(points, centroids, clusters)
        centroids, clusters = new_centroids, new_clusters
    raise RuntimeError(f"The clusters had not settled after {max_passes} passes.")


def _sample_initial_centroids(points: DataFrame, count: int) -> np.ndarray:
    """Sample ``count`` centroids uniformly from the distinct points, with replacement."""
    draws = points.select("point", explode(sequence(lit(1), lit(count))).alias("draw"))
    samples = draws.groupBy("draw").agg(min_by("point", xxhash64("draw", "point")))
    return np.array([point for _, point in sorted(samples.collect())])


def _add_nearest_centroids(points: DataFrame, centroid_sets: np.ndarray) -> DataFrame:
    """Add a ``nearest`` struct with the indices (``cells``) and squared ``distances`` of each set's nearest centroid."""

    @arrow_udf("cells ARRAY<BIGINT>, distances ARRAY<DOUBLE>")
    def find_nearest(batch: pa.Array) -> pa.Array:
        distances = ((to_matrix(batch)[:, None, None] - centroid_sets) ** 2).sum(axis=3)
        columns = [
            pa.array(list(values))
            for values in (distances.argmin(axis=2), distances.min(axis=2))
        ]
        return pa.StructArray.from_arrays(columns, ["cells", "distances"])

    return points.withColumn("nearest", find_nearest("point"))


def _summarize_clusters(
    points: DataFrame, centroid_sets: np.ndarray
) -> list[list[Row]]:
    """Compute statistics for the non-empty clusters of each centroid set in a single pass over the points.

    A point counts as ``moved`` if its cluster differs from its assignment under the first set.
    """
    distance = get("nearest.distances", "trial").alias("distance")
    sums = (
        F.sum(get("point", axis).cast(_EXACT_DECIMAL_TYPE))
        for axis in range(centroid_sets.shape[2])
    )
    clusters = (
        _add_nearest_centroids(points, centroid_sets)
        .select("*", posexplode_outer("nearest.cells").alias("trial", "cell"))
        .groupBy("trial", "cell")
        .agg(
            F.count("*").alias("size"),
            count_if(col("cell") != get("nearest.cells", 0)).alias("moved"),
            F.sum(distance.cast(_EXACT_DECIMAL_TYPE)).alias("error"),
            F.min("market_id").alias("first_market"),
            array(*(total.cast("double") / F.count("*") for total in sums)).alias(
                "mean"
            ),
            F.max(struct(distance, "point")).alias("farthest"),
        )
        .collect()
    )
    return [
        [cluster for cluster in clusters if cluster.trial == trial]
        for trial in range(len(centroid_sets))
    ]


def _update_centroids(clusters: list[Row], k: int) -> np.ndarray:
    """Return the cluster means. Empty clusters are reinitialized at the point farthest from its assigned centroid."""
    means = {cluster.cell: cluster.mean for cluster in clusters}
    farthest_point = max(cluster.farthest for cluster in clusters).point
    return np.array(
        [means.get(cluster_idx, farthest_point) for cluster_idx in range(k)]
    )


def _assign_cluster_labels(
    points: DataFrame, centroids: np.ndarray, clusters: list[Row]
) -> DataFrame:
    labels = {
        cluster.cell: record(
            cluster_no=lit(cluster_no), size=lit(cluster.size), mean=lit(cluster.mean)
        )
        for cluster_no, cluster in enumerate(
            sorted(clusters, key=lambda cluster: cluster.first_market), 1
        )
    }
    squared_diffs = zip_with("point", "own.mean", lambda x, y: (x - y) * (x - y))
    return (
        _add_nearest_centroids(points, centroids[None])
        .withColumn("own", lookup(get("nearest.cells", 0), labels))
        .select(
            "market_id",
            "own.cluster_no",
            col("own.size").cast("long").alias("cluster_size"),
            sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
                "distance"
            ),
        )
    )
