"""The trip workflow: publish the layers as views, then run data quality checks on staged trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.operators.rules import passes_all_rules
from curbstone.plans.golden.resolution import zone_names
from curbstone.plans.reports.counted_zones import CountedZones
from curbstone.plans.trips.layers import (
    CLEAN_TRIPS,
    CLEANING_RULES,
    ENRICHED_TRIPS,
    STAGED_TRIPS,
    STAGING_TESTS,
    clean,
    enrich,
    stage,
)
from curbstone.sources.catalog import publish_view
from curbstone.sources.tables import GOLDEN_ZONES, RAW_TRIPS, ZONE_CROSSWALK


def publish_layers(spark: SparkSession, data_dir: str) -> None:
    """Create or replace a view for each input and layer. Each layer reads from the previous one."""
    raw_df, crosswalk_df, golden_df = (
        publish_view(table.read(spark, data_dir), table.name)
        for table in (RAW_TRIPS, ZONE_CROSSWALK, GOLDEN_ZONES)
    )
    staged_df = publish_view(stage(raw_df), STAGED_TRIPS.name)
    clean_df = publish_view(clean(staged_df), CLEAN_TRIPS.name)
    publish_view(
        enrich(clean_df, zone_names(crosswalk_df, golden_df)), ENRICHED_TRIPS.name
    )


def step_report(spark: SparkSession) -> DataFrame:
    """Count the rows in each published layer, rows passing each check and rows failing each test."""
    conditions = {
        "staged": F.lit(True),
        **{f"check_{rule.name}": rule.holds() for rule in CLEANING_RULES},
        **{f"test_{rule.name}": rule.is_broken() for rule in STAGING_TESTS},
        "clean": passes_all_rules(CLEANING_RULES),
    }
    counts = (
        F.count_if(condition).alias(step) for step, condition in conditions.items()
    )
    # Sum each trip's join fan-out to get the enriched row count in the same scan, without enriching.
    enriched_count = F.zeroifnull(
        F.sum(F.when(conditions["clean"], F.col("copies")))
    ).alias("enriched")
    zones = CountedZones(
        spark.table(ZONE_CROSSWALK.name), spark.table(GOLDEN_ZONES.name)
    )
    staged_df = zones.join_both(
        spark.table(STAGED_TRIPS.name), [], spark.table(RAW_TRIPS.name)
    )
    return staged_df.agg(*counts, enriched_count).unpivot([], None, "step", "row_count")
