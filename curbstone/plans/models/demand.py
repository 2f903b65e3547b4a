"""Cluster pickup locations by hourly demand profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.operators.clustering import assign_clusters, euclidean_distance
from curbstone.sources.run_store import RunStore

HOURS = range(24)


def build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Build a ``profile`` of hourly trip shares per pickup location with at least `min_trips`."""
    shares = F.array(
        *(F.count_if(F.col("hour") == hour) / F.count("*") for hour in HOURS)
    )
    return (
        trips.select(
            F.col("pulocationid").alias("location_id"),
            F.hour("pickup_ts").alias("hour"),
        )
        .dropna()
        .groupBy("location_id")
        .agg(F.count("*").alias("trips"), shares.alias("profile"))
        .where(F.col("trips") >= min_trips)
    )


def cluster(profiles: DataFrame, num_clusters: int, store: RunStore) -> DataFrame:
    """Cluster `profiles`, save the centroids and return assignments with centroid distances."""
    assignments = assign_clusters(runtime.checkpoint(profiles), "profile", num_clusters)
    centroids = assignments.groupBy("cluster").agg(
        F.min("location_id").alias("cluster_id"),
        F.count("*").alias("locations"),
        F.array(*(F.avg(F.col("profile")[hour]) for hour in HOURS)).alias("centre"),
    )
    broadcast_centroids = F.broadcast(store.replace("centres", centroids))
    distance = euclidean_distance("profile", "centre").alias("distance")
    return assignments.join(broadcast_centroids, "cluster").select(
        "location_id", "trips", "cluster_id", distance
    )
