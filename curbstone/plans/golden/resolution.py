"""Resolve source locations to their current golden zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.operators.lookup import Lookup
from curbstone.sources.tables import GOLDEN_ZONES, ZONE_CROSSWALK


def resolve_locations(crosswalk: DataFrame, golden: DataFrame) -> DataFrame:
    """Left join active mappings to current golden records; ``resolved`` is false if unmatched."""
    mappings = crosswalk.where(F.col("active_flag") & F.isnotnull("location_id"))
    return (
        Lookup.stored(golden.where("current_flag"))
        .join_to(mappings, ["golden_zone_id"])
        .select(
            "location_id",
            "golden_zone_id",
            "canonical_zone_name",
            "borough",
            F.isnotnull("current_flag").alias("resolved"),
        )
    )


def zone_names(crosswalk: DataFrame, golden: DataFrame) -> Lookup:
    """Build the trip enrichment lookup. Resolving locations first saves two joins on the trips."""
    name = F.col("canonical_zone_name").alias("zone")
    return Lookup.computed(
        resolve_locations(crosswalk, golden).select("location_id", name, "borough")
    )


def read_zone_names(spark: SparkSession, data_dir: str) -> Lookup:
    """Build the `zone_names` lookup from the tables in `data_dir`."""
    return zone_names(
        ZONE_CROSSWALK.read(spark, data_dir), GOLDEN_ZONES.read(spark, data_dir)
    )
