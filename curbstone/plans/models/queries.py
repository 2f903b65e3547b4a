"""Queries that train, save and apply the models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbstone.plans.bulk.deliveries import get_latest_snapshot, get_snapshot_zone_names
from curbstone.plans.models import demand, trips, zone_matching
from curbstone.plans.trips.layers import read_clean
from curbstone.sources.run_store import RunStore
from curbstone.sources.tables import GOLDEN_ZONES, ZONE_CROSSWALK, ZONE_SNAPSHOTS

TRAINING_CUTOFF = datetime(2024, 3, 1)

_TRIP_KEY_COLUMNS = ("vendorid", "pickup_ts", "dropoff_ts", "pulocationid")
_METER_COLUMNS = ("ratecodeid", "trip_distance", "trip_minutes")


def trip_minutes_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a trip duration model and predict durations for trips on or after `cutoff`."""
    clean_trips = read_clean(spark, data_dir).select(
        *_TRIP_KEY_COLUMNS, "dolocationid", *_METER_COLUMNS
    )
    return trips.predict_minutes(clean_trips, cutoff, RunStore(spark, out_dir))


def fare_outlier_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a fare model and flag fare outliers among trips on or after `cutoff`."""
    clean_trips = read_clean(spark, data_dir).select(
        *_TRIP_KEY_COLUMNS, *_METER_COLUMNS, "fare_amount"
    )
    return trips.flag_fare_outliers(clean_trips, cutoff, RunStore(spark, out_dir))


def zone_demand_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_clusters: int = 4,
    min_trips: int = 20,
) -> DataFrame:
    """Cluster pickup locations by hourly demand profile."""
    profiles = demand.build_hourly_profiles(read_clean(spark, data_dir), min_trips)
    return demand.cluster(profiles, num_clusters, RunStore(spark, out_dir))


def zone_match_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on existing mappings and propose a golden zone per location in the latest snapshot."""
    source_zones = get_snapshot_zone_names(
        get_latest_snapshot(ZONE_SNAPSHOTS.read(spark, data_dir))
    )
    crosswalk = ZONE_CROSSWALK.read(spark, data_dir)
    golden = GOLDEN_ZONES.read(spark, data_dir)
    return zone_matching.propose_matches(
        source_zones, crosswalk, golden, RunStore(spark, out_dir)
    )
