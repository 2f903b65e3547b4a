"""Entry points for building SCD2 zone history from daily snapshots and maintaining the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.functions.times import time_literal
from curbstone.operators import snapshots
from curbstone.operators.periods import START
from curbstone.operators.repair import repair
from curbstone.operators.stewardship import version_id
from curbstone.operators.versioning import current_rows
from curbstone.plans.bulk import deliveries, upkeep
from curbstone.plans.bulk.table import BulkHistory
from curbstone.plans.zones import LOCATION, ZONES
from curbstone.sources.run_store import RunStore
from curbstone.sources.tables import ZONE_BULK_HISTORY, ZONE_SNAPSHOTS, ZONE_VERSIONS


def stage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw zone rows with the SCD2 table's column names and the job's audit columns."""
    return deliveries.stage_snapshots(ZONE_SNAPSHOTS.read(spark, data_dir))


def zone_snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw zone rows that fail validation, with the rejection reason."""
    staged_to_raw = {
        staged: raw for raw, staged in deliveries.STAGING_COLUMN_MAPPING.items()
    }
    rejected = deliveries.get_rejected_rows(
        stage_zones(spark, data_dir)
    ).withColumnsRenamed(staged_to_raw)
    return rejected.select(
        "snapshot_ts", "locationid", "borough", "zone", "service_zone", "error"
    )


def scan_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current zone versions from the bulk table."""
    return current_rows(ZONE_BULK_HISTORY.read(spark, data_dir), ZONES)


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a refresh: list the locations that the latest snapshot would add or change."""
    return snapshots.preview_changes(_compare_latest_snapshot(spark, data_dir), ZONES)


def changed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct existing locations whose attributes differ in the latest snapshot."""
    return detect_changes(spark, data_dir).where("is_changed").select(LOCATION)


def blank_service_zone_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List locations treated as unchanged whose service zone switches between null and ''."""
    stored_service_zone = F.col("stored_content.service_zone")
    return (
        _compare_latest_snapshot(spark, data_dir)
        .where(
            F.col("equals_stored")
            & ~stored_service_zone.eqNullSafe(F.col("service_zone"))
        )
        .select(
            LOCATION, stored_service_zone.alias("stored_service_zone"), "service_zone"
        )
    )


def pending_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that the latest snapshot would insert, all with the same run timestamp."""
    non_stale_rows = _compare_latest_snapshot(spark, data_dir).where("NOT is_stale")
    return snapshots.build_new_versions(non_stale_rows, ZONES).select(
        *ZONE_BULK_HISTORY.schema.names
    )


def close_changed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bulk table after closing the versions superseded by the latest snapshot."""
    new_versions = pending_versions(spark, data_dir)
    return snapshots.close_superseded_versions(
        ZONE_BULK_HISTORY.read(spark, data_dir), new_versions, ZONES
    )


def adopt_bulk_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy an existing bulk table into the job's output directory, unless one is already there."""
    table = BulkHistory(RunStore(spark, out_dir))
    table.adopt(ZONE_BULK_HISTORY.read(spark, data_dir))
    return table.read()


def scd2_bootstrap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the SCD2 zone table from the earliest snapshot, unless it already exists."""
    table = BulkHistory(RunStore(spark, out_dir))
    table.bootstrap(
        deliveries.get_earliest_snapshot(ZONE_SNAPSHOTS.read(spark, data_dir))
    )
    return table.read()


def scd2_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest snapshot into a stored copy of the bulk table."""
    table = BulkHistory(RunStore(spark, out_dir))
    table.adopt(ZONE_BULK_HISTORY.read(spark, data_dir))
    table.refresh(deliveries.get_latest_snapshot(ZONE_SNAPSHOTS.read(spark, data_dir)))
    return table.read()


def scd2_daily_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill history from all snapshots, stopping halfway and resuming from the stored state."""
    store = RunStore(spark, out_dir)
    backlog = ZONE_SNAPSHOTS.read(spark, data_dir)
    median_ts = time_literal(
        backlog.agg(F.percentile_approx("snapshot_ts", 0.5)).first()[0]
    )
    BulkHistory(store).refresh(backlog.where(F.col("snapshot_ts") <= median_ts))
    resumed_table = BulkHistory(store)
    resumed_table.refresh(backlog)
    return resumed_table.read()


def scd2_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed, unchanged, absent and rejected locations of each snapshot."""
    return snapshots.build_refresh_report(stage_zones(spark, data_dir), ZONES)


def repair_bulk_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair a bulk table left inconsistent by interrupted runs and duplicate loads."""
    return upkeep.write_repaired_history(
        ZONE_BULK_HISTORY.read(spark, data_dir), RunStore(spark, out_dir)
    )


def bulk_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each version in the repaired bulk table the surrogate key required for governance."""
    repaired, _ = repair(ZONE_BULK_HISTORY.read(spark, data_dir), ZONES)
    key_cols = [LOCATION, "version", START]
    surrogate_key = version_id(ZONES, *map(F.col, key_cols))
    return repaired.select(surrogate_key.alias(ZONES.surrogate_key), *key_cols)


def bulk_governed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations that differ between the bulk table and the governed table."""
    bulk = ZONE_BULK_HISTORY.read(spark, data_dir)
    governed = ZONE_VERSIONS.read(spark, data_dir)
    return upkeep.find_attribute_drift(bulk, governed)


def _compare_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_rows = snapshots.get_valid_rows(
        deliveries.get_latest_snapshot(stage_zones(spark, data_dir)), ZONES
    )
    return snapshots.compare_with_current(
        valid_rows, ZONE_BULK_HISTORY.read(spark, data_dir), ZONES
    )
