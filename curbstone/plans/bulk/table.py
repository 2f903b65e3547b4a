"""The SCD2 zone history table maintained by the bulk job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.columns import first_matching_label
from curbstone.functions.times import time_literal
from curbstone.operators.lookup import Lookup
from curbstone.operators.periods import START, period_columns
from curbstone.operators.snapshots import (
    close_superseded_versions,
    compare_with_current,
    build_new_versions,
    get_valid_rows,
)
from curbstone.plans.bulk import deliveries
from curbstone.plans.zones import LOCATION, ZONES
from curbstone.sources.run_store import Run, RunStore
from curbstone.sources.tables import ZONE_BULK_HISTORY

_CONTENT_SCHEMA = "zone_name string, borough string, service_zone string"
_NEW_VERSIONS_SCHEMA = f"{ZONE_BULK_HISTORY.ddl}, replaced struct<{_CONTENT_SCHEMA}>"
_QUARANTINE = (
    f"snapshot_ts timestamp_ntz, {LOCATION} bigint, {_CONTENT_SCHEMA}, error string"
)


class BulkHistory:
    """An SCD2 zone table in `store`, updated incrementally from snapshots.

    Closed versions are immutable, so each run only rewrites the current rows and appends the
    versions it closes. The cost of a run is independent of the length of the history.
    """

    def __init__(self, store: RunStore):
        self.store = store

    def exists(self) -> bool:
        """Return whether any run has written the table."""
        return bool(self.store.runs("history"))

    def adopt(self, history: DataFrame) -> bool:
        """Initialize the table from a copy of `history`. Return False if it already exists."""
        if self.exists():
            return False
        with self.store.run("adopt") as run:
            run.write("history", history, partition_by=["is_current"])
        return True

    def bootstrap(self, snapshot: DataFrame) -> bool:
        """Create the table from an initial `snapshot`. Return False if it already exists."""
        if self.exists():
            return False
        staged = deliveries.stage_snapshots(snapshot)
        snapshot_times, metrics = runtime.checkpoint_with_metrics(
            staged.select("snapshot_ts").distinct(), snapshots=F.count("*")
        )
        if metrics["snapshots"] != 1:
            return self.refresh(snapshot)
        # The initial load needs no change detection: every valid row becomes version 1.
        period = period_columns(F.col("snapshot_ts"), time_literal(None))
        versions = get_valid_rows(staged, ZONES).withColumns(
            {"version": F.lit(1), **period}
        )
        with self.store.run("bootstrap") as run:
            run.write("applied", snapshot_times)
            run.write("quarantine", deliveries.get_rejected_rows(staged))
            added = run.write("added", versions.select(*ZONE_BULK_HISTORY.schema.names))
            run.write("history", added, partition_by=["is_current"])
        return True

    def refresh(self, snapshots: DataFrame) -> bool:
        """Apply unprocessed `snapshots` in timestamp order. Return False if there are none.

        Creates the table if it does not exist. All pending snapshots are applied in a single run.
        """
        snapshot_times = snapshots.select("snapshot_ts").distinct()
        pending = Lookup.computed(snapshot_times.subtract(self.applied()))
        if pending.is_empty:
            return False
        with self.store.run("refresh") as run:
            self.merge(pending.join_to(snapshots, ["snapshot_ts"], "left_semi"), run)
        return True

    def merge(self, snapshots: DataFrame, run: Run) -> None:
        """Merge `snapshots` into the table as part of `run`.

        Invalid rows are quarantined, along with ``late_snapshot`` rows (no newer than the last
        applied snapshot) and ``stale`` rows (older than their location's current version).
        """
        staged = deliveries.stage_snapshots(snapshots)
        current = self.current()
        last_applied = self.applied().agg(F.max("snapshot_ts")).scalar()
        error = first_matching_label(
            {
                "late_snapshot": F.col("snapshot_ts") <= last_applied,
                "stale": F.col("is_stale"),
            }
        )
        compared = compare_with_current(get_valid_rows(staged, ZONES), current, ZONES)
        if run.write("applied", staged.select("snapshot_ts").distinct()).count() == 1:
            # Drop unchanged rows early: in a single-snapshot batch they cannot revert a change.
            compared = compared.where(error.isNotNull() | ~F.col("equals_stored"))
        compared = runtime.checkpoint(compared.withColumn("error", error))
        skipped = compared.where(F.isnotnull("error")).select(*staged.columns, "error")
        run.write(
            "quarantine", deliveries.get_rejected_rows(staged).unionByName(skipped)
        )

        versions = build_new_versions(compared.where(F.isnull("error")), ZONES)
        added = run.write("added", versions.select(*current.columns, "replaced"))
        merged = close_superseded_versions(current, added, ZONES).unionByName(
            added.drop("replaced")
        )
        run.write("history", merged, partition_by=["is_current"])

    def current(self) -> DataFrame:
        """Return the current versions."""
        return self.store.latest("history", ZONE_BULK_HISTORY.schema).where(
            "is_current"
        )

    def read(self) -> DataFrame:
        """Return the full history, including current and closed versions."""
        closed = self.store.appended("history", ZONE_BULK_HISTORY.schema).where(
            "NOT is_current"
        )
        return self.current().unionByName(closed)

    def change_feed(self) -> DataFrame:
        """Return one row per version created from a snapshot, with old and new attributes."""
        return self.store.appended("added", _NEW_VERSIONS_SCHEMA).select(
            LOCATION,
            "version",
            F.col(START).alias("changed_at"),
            *ZONES.attributes,
            *(
                F.col("replaced")[name].alias(f"old_{name}")
                for name in ZONES.attributes
            ),
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined snapshot rows with their ``error`` codes."""
        return self.store.appended("quarantine", _QUARANTINE)

    def applied(self) -> DataFrame:
        """Return the ``snapshot_ts`` of every processed snapshot."""
        return self.store.appended("applied", "snapshot_ts timestamp_ntz")
