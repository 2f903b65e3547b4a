"""Streaming jobs for zone snapshots, data steward upserts and the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.times import MICROS_PER_HOUR, epoch_micros, hours_between
from curbstone.operators.lookup import Lookup
from curbstone.operators.periods import END, START, period_columns
from curbstone.operators.running import following, with_running_aggregates
from curbstone.operators.snapshots import close_superseded_versions
from curbstone.operators.stewardship import (
    UPSERT,
    assign_upsert_versions,
    validate_requests,
)
from curbstone.plans.audit.entries import get_zone_events
from curbstone.plans.bulk.table import BulkHistory
from curbstone.plans.stewardship.table import location_bucket
from curbstone.plans.zones import LOCATION, ZONES
from curbstone.sources.run_store import Run, RunStore
from curbstone.sources.tables import ZONE_REQUESTS
from curbstone.streaming.job import StreamJob


class SnapshotVersions(StreamJob):
    """Merges incoming snapshots into the bulk history table and exposes its change feed.

    All files of a snapshot must arrive together, and snapshots must arrive in chronological order.
    Rows that arrive after their snapshot or a newer one has been applied are quarantined.
    """

    def store_batch(self, batch_df: DataFrame, run: Run) -> None:
        BulkHistory(self.store).merge(batch_df, run)

    def read(self) -> DataFrame:
        return BulkHistory(self.store).change_feed()


class UpsertVersions(StreamJob):
    """Applies possibly duplicate or out-of-order upserts to the governed SCD2 history in `base`.

    A late upsert can change the outcome of all later upserts for its location. Upserts are
    therefore retained, and each batch rolls every affected location back to its earliest new
    upsert and replays from there. Closed versions in `base` are immutable, so they are written
    once and excluded from replay. Upserts and live versions are partitioned by location bucket,
    and each batch touches only the affected partitions.
    """

    def __init__(self, store: RunStore, base: DataFrame):
        super().__init__(store)
        self.base = base
        self.columns = [
            LOCATION,
            "version",
            *ZONES.attributes,
            START,
            END,
            "is_current",
        ]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(F.col("action") == UPSERT)

    def store_batch(self, batch_df: DataFrame, run: Run) -> None:
        batch_df, metrics = runtime.checkpoint_with_metrics(
            batch_df.distinct().withColumn("bucket", location_bucket(LOCATION)),
            buckets=F.collect_set("bucket"),
        )
        in_batch_buckets = F.col("bucket").isin(metrics["buckets"])
        live_df = self._live()
        if self.store.runs():
            live_df = live_df.where(in_batch_buckets)
        else:
            run.write(
                "settled", self.base.where("NOT is_current").select(*self.columns)
            )
        existing_requests_df = self._requests().where(in_batch_buckets)
        is_valid = F.isnull("error")
        deduped_df = runtime.checkpoint(
            batch_df.join(existing_requests_df, "request_id", "left_anti")
        )
        validated_df = validate_requests(
            deduped_df, self.base.where("is_current"), ZONES
        )
        new_requests_df = run.write(
            "requests", validated_df.hint("rebalance", "bucket"), ["bucket"]
        )

        replay_start_times = Lookup.computed(
            new_requests_df.where(is_valid)
            .groupBy(LOCATION)
            .agg(F.min("requested_at").alias("since"))
        )
        upserts_df = replay_start_times.join_to(
            new_requests_df.unionByName(existing_requests_df).where(is_valid),
            [LOCATION],
            "left_semi",
            F.col("requested_at") >= F.col("since"),
        )
        live_df = self._apply(upserts_df, self._rewound(live_df, replay_start_times))
        run.write("live", live_df.hint("rebalance", "bucket"), ["bucket"])

    def read(self) -> DataFrame:
        base_df = self.base.select(*self.columns)
        if not self.store.runs():
            return base_df
        return self.store.latest("settled", base_df.schema).union(
            self._live().select(*self.columns)
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected upserts with their ``error``."""
        return self._requests().where(F.isnotnull("error")).drop("bucket")

    def _requests(self) -> DataFrame:
        return self.store.appended(
            "requests", f"{ZONE_REQUESTS.ddl}, error string, bucket int"
        )

    def _live(self) -> DataFrame:
        """Return the versions that were current in `base`, plus all later ``streamed`` versions."""
        initial_df = self.base.where("is_current").select(
            *self.columns, F.lit(False).alias("streamed")
        )
        initial_df = initial_df.withColumn("bucket", location_bucket(LOCATION))
        return (
            self.store.partitioned("live", initial_df.schema)
            if self.store.runs()
            else initial_df
        )

    def _rewound(self, live_df: DataFrame, replay_start_times: Lookup) -> DataFrame:
        """Roll back each location's live versions to their state just before ``since``."""
        since = F.col("since")
        is_retained = since.isNull() | ~F.col("streamed") | (F.col(START) < since)
        end_ts = F.when(since.isNull() | (F.col(END) < since), F.col(END))
        retained_df = replay_start_times.join_to(live_df, [LOCATION]).where(is_retained)
        return runtime.checkpoint(
            retained_df.withColumns(period_columns(F.col(START), end_ts)).drop("since")
        )

    def _apply(self, upserts_df: DataFrame, live_df: DataFrame) -> DataFrame:
        current_versions = Lookup.stored(live_df.where("is_current")).select(
            LOCATION,
            F.col("version").alias("current_version"),
            ZONES.content().alias("current_content"),
        )
        new_versions_df = runtime.checkpoint(
            assign_upsert_versions(
                runtime.checkpoint(current_versions.join_to(upserts_df, [LOCATION])),
                ZONES,
            )
            .where("opens")
            .withColumns(period_columns(F.col("requested_at"), F.col("ends_at")))
            .select(*self.columns, F.lit(True).alias("streamed"), "bucket")
        )
        return close_superseded_versions(live_df, new_versions_df, ZONES).unionByName(
            new_versions_df
        )


class ApprovalPairs(StreamJob):
    """Matches each new zone version to its first approval within `max_wait_hours`.

    Creation and approval events can arrive in either order and arbitrarily late, so all events are
    retained. They are partitioned into time buckets of `max_wait_hours`, and each batch reads only
    its own and adjacent buckets, then appends its matches. A matched approval can only be
    superseded by an earlier one, so the earliest is selected on read.
    """

    def __init__(self, store: RunStore, max_wait_hours: int = 168):
        super().__init__(store)
        self.max_wait_hours = max_wait_hours

    def transform(self, stream_df: DataFrame) -> DataFrame:
        time_bucket = F.floor(
            epoch_micros("at_ts") / (self.max_wait_hours * MICROS_PER_HOUR)
        )
        return (
            get_zone_events(stream_df)
            .where(F.isnotnull("version"))
            .withColumn("span", time_bucket)
        )

    def store_batch(self, batch_df: DataFrame, run: Run) -> None:
        version_keys = ["record_bk", "version"]
        new_events_df = run.write("events", batch_df, partition_by=["span"])
        time_buckets = new_events_df.agg(F.collect_set("span")).first()[0]
        in_nearby_buckets = F.col("span").isin(
            [bucket + offset for bucket in time_buckets for offset in (-1, 0, 1)]
        )
        existing_events_df = Lookup.computed(
            new_events_df.select(*version_keys).distinct()
        ).join_to(
            self.store.appended("events", batch_df.schema).where(in_nearby_buckets),
            version_keys,
            "left_semi",
        )

        # Look ahead from each creation event to its version's next approval, to avoid joining all.
        approval = F.when(F.col("is_approval"), F.struct("at_ts", "audit_id", "actor"))
        timeline_df = with_running_aggregates(
            runtime.checkpoint(new_events_df.union(existing_events_df).distinct()),
            version_keys,
            ["at_ts", "is_approval", "audit_id"],
            {"next": following(approval)},
        )
        matched_approval = F.when(
            hours_between("at_ts", "next.at_ts") <= self.max_wait_hours, F.col("next")
        )
        pairs_df = timeline_df.where("NOT is_approval").select(
            "audit_id",
            *version_keys,
            F.col("at_ts").alias("opened_at"),
            matched_approval.alias("approval"),
        )
        run.write("pairs", pairs_df)

    def read(self) -> DataFrame:
        schema = """
            audit_id string, record_bk string, version int, opened_at timestamp_ntz,
            approval struct<at_ts timestamp_ntz, audit_id string, actor string>
        """
        first_approval = F.min("approval")
        return (
            self.store.appended("pairs", schema)
            .groupBy("audit_id", "record_bk", "version", "opened_at")
            .agg(
                first_approval["at_ts"].alias("approved_at"),
                first_approval["actor"].alias("approved_by"),
            )
        )
