"""Cluster locations and detect near-duplicate zones for steward review of merges and splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.text import normalize_name
from curbstone.operators.graphs import connected_components
from curbstone.operators.lookup import Lookup
from curbstone.operators.near_names import find_similar_name_pairs


def cluster_locations(crosswalk: DataFrame) -> DataFrame:
    """Cluster locations that have ever shared a golden zone, directly or transitively."""
    mappings = crosswalk.select("location_id", "golden_zone_id").dropna()
    # Represent each zone by its lowest location ID (the anchor) so the graph has one node type.
    anchors = Lookup.computed(
        mappings.groupBy("golden_zone_id").agg(F.min("location_id").alias("b"))
    )
    edges = anchors.join_to(mappings, ["golden_zone_id"]).select(
        F.col("location_id").alias("a"), "b"
    )
    components = connected_components(edges).withColumnRenamed("node", "location_id")

    zone_counts = anchors.rows.groupBy(F.col("b").alias("location_id")).count()
    members = runtime.checkpoint(
        mappings.select("location_id")
        .distinct()
        .join(components, "location_id", "left")
        .join(zone_counts, "location_id", "left")
        .withColumn("component", F.coalesce("component", "location_id"))
    )
    clusters = members.groupBy("component").agg(
        F.min("location_id").alias("cluster_id"),
        F.count("*").alias("locations"),
        F.sum("count").alias("golden_zones"),
    )
    return (
        Lookup.computed(clusters)
        .join_to(members, ["component"])
        .drop("component", "count")
    )


def find_near_duplicates(golden: DataFrame) -> DataFrame:
    """Return pairs of current golden zones in the same borough with names within edit distance 2.

    Matching runs on distinct names. Zone IDs are joined back only for the matched pairs.
    """
    records = Lookup.computed(
        golden.where("current_flag")
        .dropna()
        .select(
            F.col("borough").alias("scope"),
            normalize_name("canonical_zone_name").alias("name"),
            F.col("golden_zone_id").alias("id"),
        )
        .distinct()
    )
    name_counts = records.rows.groupBy("scope", "name").count()
    exact_matches = name_counts.where("count > 1").select(
        "scope", "name", "name", F.lit(0)
    )
    name_pairs = runtime.checkpoint(
        find_similar_name_pairs(name_counts.drop("count")).union(exact_matches)
    )

    left = records.join_to(name_pairs, ["scope", "name"], "inner")
    # Repartition by ID to avoid skew: a name shared by many zones produces many pairs.
    left = left.repartition(runtime.get_shuffle_partitions(golden.sparkSession), "id")
    right = records.select(
        "scope", F.col("name").alias("other_name"), F.col("id").alias("other")
    )
    id_a, id_b = F.col("id"), F.col("other")
    pair_condition = F.when(F.col("edits") == 0, id_a < id_b).otherwise(id_a != id_b)
    return (
        right.join_to(left, ["scope", "other_name"], "inner", pair_condition)
        .groupBy(
            F.least(id_a, id_b).alias("golden_a"),
            F.greatest(id_a, id_b).alias("golden_b"),
        )
        .agg(F.min("edits").alias("edits"))
    )
