"""Ingestion and staging of daily snapshots of the raw zone lookup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.casts import cast_column
from curbstone.functions.times import time_literal
from curbstone.operators.snapshots import get_invalid_rows, get_valid_rows
from curbstone.plans.zones import LOCATION, ZONES
from curbstone.sources.catalog import publish_table
from curbstone.sources.csv_files import read_csv
from curbstone.sources.run_store import RunStore
from curbstone.sources.tables import ZONE_SNAPSHOTS, find_fields

# Source columns that have a different name in the SCD2 table.
STAGING_COLUMN_MAPPING = {"locationid": LOCATION, "zone": "zone_name"}
# Audit column values for rows written by the bulk job.
JOB_AUDIT_VALUES = {"updated_by": "scd2_delta_job", "change_reason": "daily refresh"}

_CSV_SCHEMA = "LocationID bigint, Borough string, Zone string, service_zone string"


def stage_snapshots(snapshots: DataFrame) -> DataFrame:
    """Rename and cast source columns to match the SCD2 table, and add the job's audit columns."""
    source_fields = find_fields(
        snapshots.schema, ZONE_SNAPSHOTS.schema.names, ZONE_SNAPSHOTS.name
    )
    typed_cols = {
        STAGING_COLUMN_MAPPING.get(field.name, field.name): cast_column(
            source_fields[field.name], field.dataType
        )
        for field in ZONE_SNAPSHOTS.schema
    }
    return snapshots.select(
        *(
            typed_cols[name].alias(name)
            for name in ("snapshot_ts", LOCATION, *ZONES.attributes)
        ),
        *(F.lit(value).alias(name) for name, value in JOB_AUDIT_VALUES.items()),
    )


def get_rejected_rows(staged: DataFrame) -> DataFrame:
    """Return the staged rows that fail validation, with their ``error``."""
    return get_invalid_rows(
        staged, ZONES, {"zone_name": "null_name", "borough": "null_borough"}
    )


def get_earliest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the earliest snapshot."""
    return _get_snapshot_at(snapshots, F.min("snapshot_ts"))


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    return _get_snapshot_at(snapshots, F.max("snapshot_ts"))


def get_snapshot_zone_names(snapshot: DataFrame) -> DataFrame:
    """Return the valid rows of one raw snapshot as (``location_id``, ``zone``, ``borough``)."""
    valid_rows = get_valid_rows(stage_snapshots(snapshot), ZONES)
    return valid_rows.select(LOCATION, "zone_name", "borough").toDF(
        "location_id", "zone", "borough"
    )


def ingest_csv_files(landing_dir: str, store: RunStore, table_name: str) -> DataFrame:
    """Stage the CSV files in `landing_dir` as the catalog table `table_name`, and return it.

    Each ``snapshot_ts=<time>`` partition directory holds a full snapshot of the lookup, so an
    invalid header or a malformed record fails the job and leaves the existing table in place.
    """
    staged = stage_snapshots(
        read_csv(store.spark, landing_dir, f"{_CSV_SCHEMA}, snapshot_ts timestamp_ntz")
    )
    with store.run("ingest") as run:
        run.write("staged_zones", staged)
    return publish_table(
        store.spark, table_name, run.path("staged_zones"), staged.schema
    )


def _get_snapshot_at(snapshots: DataFrame, timestamp_agg: Column) -> DataFrame:
    # Filtering on a literal enables partition pruning if the table is partitioned by snapshot.
    return snapshots.where(
        F.col("snapshot_ts") == time_literal(snapshots.agg(timestamp_agg).first()[0])
    )
