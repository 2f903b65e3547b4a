"""Traffic, revenue and route reports, and the effect of zone data on them."""

from pyspark.sql import DataFrame, SparkSession

from curbstone.operators.graphs import page_rank
from curbstone.operators.summaries import find_frequent_values
from curbstone.plans.reports import estimates, lookup_effects, traffic
from curbstone.plans.reports.counted_zones import CountedZones
from curbstone.plans.trips.layers import LOCATION_COLUMN_BY_ROLE, read_clean
from curbstone.sources.run_store import RunStore
from curbstone.sources.tables import (
    GOLDEN_ZONES,
    RAW_TRIPS,
    ZONE_CROSSWALK,
    ZONE_VERSIONS,
)


def zone_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily trip counts, revenue and typical trip length per pickup zone."""
    return traffic.aggregate_daily_by_zone(*_read_trips_and_zones(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, revenue and the median duration between each pair of boroughs."""
    return traffic.aggregate_borough_flows(*_read_trips_and_zones(spark, data_dir))


def borough_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly trips and revenue per zone, with borough subtotals and month totals."""
    return traffic.build_monthly_rollup(*_read_trips_and_zones(spark, data_dir))


def top_routes_per_borough(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Find the busiest zone-to-zone routes that start in each borough."""
    return traffic.get_top_routes(*_read_trips_and_zones(spark, data_dir), count)


def unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trip locations with no golden zone, with the cause, trip count and revenue."""
    crosswalk = ZONE_CROSSWALK.read(spark, data_dir)
    golden = GOLDEN_ZONES.read(spark, data_dir)
    return lookup_effects.find_unresolved_locations(
        RAW_TRIPS.read(spark, data_dir), crosswalk, golden
    )


def enrichment_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate mappings and golden records inflate trip counts and revenue."""
    return lookup_effects.measure_join_fanout(*_read_trips_and_zones(spark, data_dir))


def zone_restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips and revenue that change borough when restated with current zones."""
    history = ZONE_VERSIONS.read(spark, data_dir)
    return lookup_effects.measure_restatement_impact(
        RAW_TRIPS.read(spark, data_dir), history
    )


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate raw distance and total amount quantiles per vendor to check cleaning thresholds."""
    return estimates.estimate_vendor_quantiles(RAW_TRIPS.read(spark, data_dir))


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save daily sketches and estimate distinct pickup locations and routes per day and month."""
    sketches = estimates.build_daily_route_sketches(read_clean(spark, data_dir))
    return estimates.estimate_distinct_routes(
        RunStore(spark, out_dir).replace("daily_sketches", sketches)
    )


def frequent_routes(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the routes that account for at least `share` of the trips with non-null locations."""
    routes = _read_routes(spark, data_dir)
    frequent = find_frequent_values(routes, routes.columns, share)
    return frequent.withColumnRenamed("count", "estimated_trips")


def zone_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score locations by PageRank on the trip graph to prioritize central ones for review."""
    scores = page_rank(
        _read_routes(spark, data_dir).toDF("source", "target"), iterations, damping
    )
    return scores.withColumnRenamed("node", "location_id")


def _read_trips_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, CountedZones]:
    return RAW_TRIPS.read(spark, data_dir), CountedZones.read(spark, data_dir)


def _read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_clean(spark, data_dir).select(*LOCATION_COLUMN_BY_ROLE.values()).dropna()
    )
