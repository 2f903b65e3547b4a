"""Staging, cleaning, enriching and releasing trips."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from curbstone.functions.times import minutes_between, truncate_to_month
from curbstone.operators.lookup import Lookup
from curbstone.plans.bulk.deliveries import (
    get_earliest_snapshot,
    get_latest_snapshot,
    get_snapshot_zone_names,
)
from curbstone.plans.trips import deployment, layers, workflow
from curbstone.plans.trips.incremental import IncrementalTrips
from curbstone.plans.trips.layers import (
    CLEAN_TRIPS,
    ENRICHED_TRIPS,
    RAW_TIMESTAMP_COLUMNS,
    STAGED_TRIPS,
)
from curbstone.plans.trips.release import ReleaseGate
from curbstone.plans.trips.restatement import restate
from curbstone.sources.catalog import publish_view
from curbstone.sources.run_store import RunStore
from curbstone.sources.tables import (
    RAW_TRIPS,
    RELEASE_APPROVALS,
    ZONE_SNAPSHOTS,
    ZONE_VERSIONS,
)

MONTHLY_CUTOFFS = (datetime(2024, 2, 1), datetime(2024, 3, 1))


def register_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw trip files as the view ``raw_trips``, using their declared schema."""
    return publish_view(RAW_TRIPS.read(spark, data_dir), RAW_TRIPS.name)


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all raw trips, with parsed timestamps, as the view ``staged_trips``."""
    return publish_view(layers.read_staged(spark, data_dir), STAGED_TRIPS.name)


def parsed_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's raw timestamp strings alongside the timestamps parsed in staging."""
    staged_df = layers.read_staged(
        spark, data_dir, keep=list(RAW_TIMESTAMP_COLUMNS.values())
    )
    return staged_df.select(
        "vendorid", *RAW_TIMESTAMP_COLUMNS.values(), *RAW_TIMESTAMP_COLUMNS
    )


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each staged trip's duration in minutes, including zero and negative durations."""
    minutes = minutes_between("pickup_ts", "dropoff_ts").alias("trip_minutes")
    return layers.read_staged(spark, data_dir).select(
        "vendorid", *RAW_TIMESTAMP_COLUMNS, minutes
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trips that pass all cleaning rules as the view ``clean_trips``."""
    return publish_view(layers.clean(stage_trips(spark, data_dir)), CLEAN_TRIPS.name)


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean trips with pickup and dropoff zone names from the current golden zones."""
    return layers.read_enriched(spark, data_dir)


def enrich_trips_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean trips with zone names from the latest snapshot instead of the golden tables."""
    zone_names_df = get_snapshot_zone_names(
        get_latest_snapshot(ZONE_SNAPSHOTS.read(spark, data_dir))
    )
    return layers.curate(
        RAW_TRIPS.read(spark, data_dir), Lookup.computed(zone_names_df)
    )


def enrich_trips_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean trips with the zone names in effect at pickup and dropoff time."""
    raw_df = RAW_TRIPS.read(spark, data_dir)
    zone_versions_df = ZONE_VERSIONS.read(spark, data_dir)
    return layers.enrich_as_of(
        layers.clean(layers.stage(raw_df)), zone_versions_df, raw_df
    )


def curate_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage, clean and enrich all trips, then overwrite the output, partitioned by pickup month."""
    trips_df = layers.read_enriched(spark, data_dir).withColumn(
        "pickup_month", truncate_to_month("pickup_ts")
    )
    stored_df = RunStore(spark, out_dir).publish(
        ENRICHED_TRIPS.name, trips_df, ["pickup_month"]
    )
    return stored_df.drop("pickup_month")


def publish_trip_layers(
    spark: SparkSession,
    data_dir: str,
    raw: str = "raw",
    staging: str = "staging",
    curated: str = "curated",
) -> DataFrame:
    """Deploy the three trip layers as persistent catalog views and return the enriched view.

    `raw` is the namespace for the input tables, `staging` for the staged view, and `curated` for
    the clean and enriched views.
    """
    input_tables = deployment.register_input_tables(spark, data_dir, raw)
    return spark.table(deployment.deploy_layers(spark, *input_tables, staging, curated))


def run_trip_workflow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the trip layers, run the checks and tests, and store a row count for each step."""
    workflow.publish_layers(spark, data_dir)
    return RunStore(spark, out_dir).publish("step_report", workflow.step_report(spark))


def curate_trips_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = MONTHLY_CUTOFFS,
) -> DataFrame:
    """Load clean trips in one run per period between `cutoffs`, and aggregate by pickup date.

    The last closed period is resubmitted at the end to simulate a scheduler retry.
    """
    raw_df = RAW_TRIPS.read(spark, data_dir)
    table = IncrementalTrips(RunStore(spark, out_dir))
    periods = list(pairwise([datetime.min, *cutoffs, datetime.max]))
    for start, end in periods + periods[-2:-1]:
        table.load(raw_df, start, end)
    return table.daily_summary()


def governed_release_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_age_hours: float = 24,
    min_pass_rate: float = 0.95,
) -> DataFrame:
    """Release the daily batches that pass the freshness and quality checks, and hold the rest."""
    gate = ReleaseGate(RunStore(spark, out_dir), max_age_hours, min_pass_rate)
    gate.submit(RAW_TRIPS.read(spark, data_dir))
    return gate.decisions()


def release_held_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_age_hours: float = 24,
    min_pass_rate: float = 0.95,
    admit_late_as: str | None = None,
) -> DataFrame:
    """Run the release gate, then release each held batch approved by a data steward exactly once.

    Trips that arrived after their batch was evaluated are released only if `admit_late_as`
    specifies a steward.
    """
    gate = ReleaseGate(RunStore(spark, out_dir), max_age_hours, min_pass_rate)
    gate.submit(RAW_TRIPS.read(spark, data_dir))
    gate.approve(RELEASE_APPROVALS.read(spark, data_dir))
    if admit_late_as:
        gate.admit_late_trips(admit_late_as)
    return gate.status()


def restate_curated_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update stored trips with zone names from the latest snapshot and return the changed trips.

    If the table does not exist yet, it is first initialized with the clean trips, enriched from
    the earliest snapshot.
    """
    store = RunStore(spark, out_dir)
    snapshots_df = ZONE_SNAPSHOTS.read(spark, data_dir)
    if not store.runs(ENRICHED_TRIPS.name):
        zone_lookup = Lookup.computed(
            get_snapshot_zone_names(get_earliest_snapshot(snapshots_df))
        )
        store.replace(
            ENRICHED_TRIPS.name,
            layers.curate(RAW_TRIPS.read(spark, data_dir), zone_lookup),
        )
    return restate(
        store, get_snapshot_zone_names(get_latest_snapshot(snapshots_df))
    ).select(
        "vendorid",
        *RAW_TIMESTAMP_COLUMNS,
        *layers.LOCATION_COLUMN_BY_ROLE.values(),
        "total_amount",
        *(
            f"{role}_{name}"
            for role in layers.LOCATION_COLUMN_BY_ROLE
            for name in ("zone", "borough")
        ),
        *(f"{role}_changed" for role in layers.LOCATION_COLUMN_BY_ROLE),
    )
