"""Point-in-time, change and approval queries on the governed zone table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbstone.functions.identifiers import next_version
from curbstone.functions.times import days_before
from curbstone.operators import history
from curbstone.operators.versioning import current_rows
from curbstone.plans.history import approvals, lookups
from curbstone.plans.zones import LOCATION, REPORT_TIME, ZONES
from curbstone.sources.catalog import publish_table
from curbstone.sources.run_store import RunStore
from curbstone.sources.tables import (
    HISTORY_LOOKUPS,
    RAW_TRIPS,
    ZONE_REQUESTS,
    ZONE_VERSIONS,
)

LOOKBACK_DAYS = 30
MONTH_STARTS = (
    *(datetime(2023, month, 1) for month in (11, 12)),
    *(datetime(2024, month, 1) for month in (1, 2, 3, 4)),
)


def scd2_history(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the versions in effect for each audit lookup's location and time window."""
    audit_lookups = HISTORY_LOOKUPS.read(spark, data_dir)
    return lookups.lookup_versions(
        audit_lookups, ZONE_VERSIONS.read(spark, data_dir), now
    )


def lookback_windows(
    spark: SparkSession, data_dir: str, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Convert each audit lookup to a lookback window of `days` days ending at its ``end_ts``."""
    return HISTORY_LOOKUPS.read(spark, data_dir).withColumn(
        "start_ts", days_before("end_ts", days)
    )


def scd2_history_lookback(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORT_TIME,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return every zone version that was in effect during the last `days` days."""
    versions = ZONE_VERSIONS.read(spark, data_dir).select(
        *lookups.LOOKUP_RESULT_COLUMNS
    )
    return history.get_recent_versions(versions, ZONES, now, days)


def list_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the versions of the locations with pending requests, for stewards to choose from."""
    columns = [ZONES.surrogate_key, LOCATION, "version", "zone_name", "is_current"]
    versions = ZONE_VERSIONS.read(spark, data_dir).select(*columns)
    return history.get_versions_for_keys(
        versions, ZONE_REQUESTS.read(spark, data_dir), ZONES
    )


def next_version_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and next version numbers for each location with pending requests."""
    requested = ZONE_REQUESTS.read(spark, data_dir).select(LOCATION).dropna().distinct()
    current = current_rows(ZONE_VERSIONS.read(spark, data_dir), ZONES)
    return requested.join(current, LOCATION, "left").select(
        LOCATION, "version", next_version("version").alias("next_version")
    )


def zones_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Reconstruct the full zone dimension as of each timestamp in `moments`."""
    return history.get_versions_as_of(
        ZONE_VERSIONS.read(spark, data_dir), ZONES, moments
    )


def version_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level change log with old and new values from the version history."""
    return history.get_attribute_changes(ZONE_VERSIONS.read(spark, data_dir), ZONES)


def rollback_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rollback to the original version it restores, following chained rollbacks."""
    return history.resolve_rollback_origins(ZONE_VERSIONS.read(spark, data_dir), ZONES)


def approved_zone_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "approved_zones",
) -> DataFrame:
    """Publish each location's latest approved version as the catalog table `name`."""
    approved = history.get_latest_approved_versions(
        ZONE_VERSIONS.read(spark, data_dir), ZONES
    )
    with RunStore(spark, out_dir).run("publish") as run:
        run.write("approved_zones", approved)
    return publish_table(spark, name, run.path("approved_zones"), approved.schema)


def approval_backlog(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """List unapproved current versions with the count and revenue of affected trips."""
    raw_trips = RAW_TRIPS.read(spark, data_dir)
    return approvals.backlog(ZONE_VERSIONS.read(spark, data_dir), raw_trips, now)


def approval_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report turnaround time, self-approvals and approvals of closed versions per approver."""
    return approvals.summarize_turnaround(ZONE_VERSIONS.read(spark, data_dir))
