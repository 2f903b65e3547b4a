"""Entry points that run each streaming job until all available input files are processed.

Files are read in place from `landing_dir` if given, otherwise from `data_dir`. Subsequent runs
with the same `out_dir` process only newly added files, regardless of their rows' event times.
"""

from pyspark.sql import DataFrame, SparkSession

from curbstone.plans.golden.resolution import read_zone_names
from curbstone.plans.reports.counted_zones import CountedZones
from curbstone.sources.run_store import RunStore
from curbstone.sources.tables import (
    RAW_TRIPS,
    VERSION_AUDIT,
    ZONE_REQUESTS,
    ZONE_SNAPSHOTS,
    ZONE_VERSIONS,
)
from curbstone.streaming.trips import (
    CuratedTrips,
    DailyPassRates,
    DistinctTrips,
    HourlyDemand,
)
from curbstone.streaming.zones import ApprovalPairs, SnapshotVersions, UpsertVersions


def stream_curate_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stage, clean and enrich trips as their files arrive."""
    job = CuratedTrips(RunStore(spark, out_dir), read_zone_names(spark, data_dir))
    return job.catch_up(RAW_TRIPS.stream(spark, landing_dir or data_dir))


def stream_pass_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the daily pass rates of the cleaning rules."""
    job = DailyPassRates(RunStore(spark, out_dir))
    return job.catch_up(RAW_TRIPS.stream(spark, landing_dir or data_dir))


def stream_trip_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Deduplicate clean trips within and across vendor deliveries."""
    job = DistinctTrips(RunStore(spark, out_dir))
    return job.catch_up(RAW_TRIPS.stream(spark, landing_dir or data_dir))


def stream_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Update hourly trips and revenue per pickup borough; quarantine late or future-dated rows."""
    job = HourlyDemand(RunStore(spark, out_dir), CountedZones.read(spark, data_dir))
    return job.catch_up(RAW_TRIPS.stream(spark, landing_dir or data_dir))


def stream_scd2_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Merge incoming snapshots into the zone lookup's SCD2 history and return the change feed."""
    job = SnapshotVersions(RunStore(spark, out_dir))
    return job.catch_up(ZONE_SNAPSHOTS.stream(spark, landing_dir or data_dir))


def stream_scd2_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Apply upserts to the SCD2 zone versions, handling duplicate and out-of-order requests."""
    job = UpsertVersions(RunStore(spark, out_dir), ZONE_VERSIONS.read(spark, data_dir))
    return job.catch_up(ZONE_REQUESTS.stream(spark, landing_dir or data_dir))


def stream_approval_matching(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Match each new zone version to its first approval within seven days, if any."""
    job = ApprovalPairs(RunStore(spark, out_dir))
    return job.catch_up(VERSION_AUDIT.stream(spark, landing_dir or data_dir))
