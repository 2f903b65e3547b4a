"""K-means clustering that is robust to poor initialisation."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.columns import ColumnOrName

_FINE_PER_CLUSTER = 5


def euclidean_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Euclidean distance between two arrays of doubles."""
    squared_diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def assign_clusters(points: DataFrame, features_col: str, n_clusters: int) -> DataFrame:
    """Assign each point a ``cluster`` id. No cluster is empty, given enough distinct points.

    Standard k-means often converges to a local optimum that splits one cluster and merges two
    others. To avoid this, fit several times as many clusters and merge them by Ward's criterion.
    `points` is scanned repeatedly and should be checkpointed.
    """
    if points.isEmpty():
        return points.withColumn("cluster", F.lit(0))
    vectors = points.select(array_to_vector(F.col(features_col)).alias("features"))
    # The default solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=n_clusters * _FINE_PER_CLUSTER, maxIter=10, seed=0, solver="row"
    ).fit(vectors)
    centroids = _merge_centres(
        model.clusterCenters(), model.summary.clusterSizes, n_clusters
    )
    while True:
        distances = F.transform(
            F.lit(centroids),
            lambda centroid: euclidean_distance(features_col, centroid),
        )
        nearest_distance = F.array_min("_gaps")
        assignments = points.withColumn("_gaps", distances).withColumn(
            "cluster", F.array_position("_gaps", nearest_distance)
        )
        non_empty_clusters, farthest_point, max_distance = assignments.agg(
            F.collect_set("cluster"),
            F.max_by(features_col, nearest_distance),
            F.max(nearest_distance),
        ).first()
        if len(non_empty_clusters) == n_clusters or max_distance == 0:
            return assignments.drop("_gaps")
        # Reseed an empty cluster with the point farthest from its nearest centroid.
        centroids = [
            *(centroids[cluster_id - 1] for cluster_id in sorted(non_empty_clusters)),
            farthest_point,
        ]


def _merge_centres(
    centroids: list[np.ndarray], sizes: list[int], n_clusters: int
) -> list[list[float]]:
    """Merge the pair of clusters that adds the least squared error until `n_clusters` remain."""
    sizes = np.array(sizes[: len(centroids)], dtype=float)
    centroids = np.array(centroids)[sizes > 0]
    sizes = sizes[sizes > 0]
    while len(centroids) > n_clusters:
        squared_distances = ((centroids[:, None] - centroids) ** 2).sum(axis=2)
        costs = squared_distances * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
        np.fill_diagonal(costs, np.inf)
        pair = list(np.unravel_index(costs.argmin(), costs.shape))
        merged_centroid = np.average(centroids[pair], axis=0, weights=sizes[pair])
        centroids = np.vstack([np.delete(centroids, pair, axis=0), merged_centroid])
        sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
    return centroids.tolist()
