"""Queries that resolve, analyze and rebuild golden zones."""

from pyspark.sql import DataFrame, SparkSession

from curbstone.plans.golden import merges, resolution, survivorship
from curbstone.sources.run_store import RunStore
from curbstone.sources.tables import GOLDEN_ZONES, ZONE_CROSSWALK, ZONE_VERSIONS


def resolve_golden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup from source locations to their current golden zone."""
    crosswalk = ZONE_CROSSWALK.read(spark, data_dir)
    golden = GOLDEN_ZONES.read(spark, data_dir)
    return resolution.resolve_locations(crosswalk, golden)


def golden_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations that have ever shared a golden zone, directly or transitively."""
    return merges.cluster_locations(ZONE_CROSSWALK.read(spark, data_dir))


def golden_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates: golden zones in the same borough with near-duplicate names."""
    return merges.find_near_duplicates(GOLDEN_ZONES.read(spark, data_dir))


def build_golden_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild and write the golden tables from governed zones; return the resolved locations."""
    existing = survivorship.GoldenTables(
        ZONE_CROSSWALK.read(spark, data_dir), GOLDEN_ZONES.read(spark, data_dir)
    )
    rebuilt = survivorship.build(ZONE_VERSIONS.read(spark, data_dir), existing)
    with RunStore(spark, out_dir).run("build") as run:
        crosswalk = run.write(ZONE_CROSSWALK.name, rebuilt.crosswalk)
        golden = run.write(GOLDEN_ZONES.name, rebuilt.golden)
    return resolution.resolve_locations(crosswalk, golden)
