"""Streaming jobs for raw trips.

These jobs do not use watermarks. Trips arrive weeks late and some are dated years in the future,
so any watermark would either drop rows or never evict state. Instead, state is either bounded by
the number of calendar periods or persisted in the job's output table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbstone import runtime
from curbstone.functions.numbers import cents_to_money
from curbstone.functions.times import truncate_to_day, truncate_to_hour, hours_between
from curbstone.operators.lookup import Lookup
from curbstone.operators.rules import pass_rates
from curbstone.operators.summaries import weighted_sums
from curbstone.plans.reports.counted_zones import CountedZones
from curbstone.plans.reports.traffic import with_additive_measures
from curbstone.plans.trips.layers import (
    CLEAN_TRIPS,
    CLEANING_RULES,
    ENRICHED_TRIPS,
    STAGED_TRIPS,
    clean,
    enrich,
    stage,
)
from curbstone.sources.run_store import Run, RunStore
from curbstone.streaming.job import StreamJob


class CuratedTrips(StreamJob):
    """Stages, cleans and enriches trips, and appends them to the curated table."""

    def __init__(self, store: RunStore, zone_names: Lookup):
        super().__init__(store)
        self.zone_names = zone_names

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean(stage(stream_df))

    def store_batch(self, batch_df: DataFrame, run: Run) -> None:
        run.write(ENRICHED_TRIPS.name, enrich(batch_df, self.zone_names))

    def read(self) -> DataFrame:
        return self.store.appended(ENRICHED_TRIPS.name, ENRICHED_TRIPS.schema)


class DailyPassRates(StreamJob):
    """Maintains cleaning rule pass rates per load date, with one state row per day."""

    output_mode = "complete"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        staged_df = stage(stream_df, keep=["loaded_at"]).withColumn(
            "load_date", truncate_to_day("loaded_at")
        )
        return pass_rates(staged_df, CLEANING_RULES, by=["load_date"])

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        # Use few shuffle partitions: each has its own state store, committed on every batch.
        with runtime.settings(
            stream_df.sparkSession, {"spark.sql.shuffle.partitions": "2"}
        ):
            return super().start(stream_df, interval)

    def store_batch(self, batch_df: DataFrame, run: Run) -> None:
        run.write("pass_rates", batch_df)

    def read(self) -> DataFrame:
        schema = """
            load_date date, rule string, total_rows bigint, pass_rows bigint, pass_rate double
        """
        return self.store.latest("pass_rates", schema)


class DistinctTrips(StreamJob):
    """Deduplicates and appends clean trips, regardless of how far apart duplicates arrive.

    Duplicates share a pickup time, so each batch scans only the partitions for its pickup dates.
    """

    def transform(self, stream_df: DataFrame) -> DataFrame:
        pickup_date = truncate_to_day("pickup_ts").alias("pickup_date")
        return clean(stage(stream_df)).select(*STAGED_TRIPS.schema.names, pickup_date)

    def store_batch(self, batch_df: DataFrame, run: Run) -> None:
        pickup_times = Lookup.computed(batch_df.select("pickup_ts").distinct())
        pickup_dates = pickup_times.rows.agg(
            F.collect_set(truncate_to_day("pickup_ts"))
        ).first()[0]
        existing_df = self._by_day().where(F.col("pickup_date").isin(pickup_dates))
        candidates_df = pickup_times.prefilter(existing_df, ["pickup_ts"])
        # A single aggregation deduplicates both within the batch and against existing trips.
        new_trips_df = (
            batch_df.withColumn("is_stored", F.lit(False))
            .unionByName(candidates_df.withColumn("is_stored", F.lit(True)))
            .groupBy(*batch_df.columns)
            .agg(F.bool_or("is_stored").alias("is_stored"))
            .where("NOT is_stored")
        )
        run.write("trips", new_trips_df.drop("is_stored"), partition_by=["pickup_date"])

    def read(self) -> DataFrame:
        return self._by_day().drop("pickup_date")

    def _by_day(self) -> DataFrame:
        return self.store.appended("trips", f"{STAGED_TRIPS.ddl}, pickup_date date")


class HourlyDemand(StreamJob):
    """Maintains trip counts and revenue per pickup hour and borough.

    Only trips loaded within `max_age_hours` after pickup are counted. The rest are quarantined.
    """

    def __init__(self, store: RunStore, zones: CountedZones, max_age_hours: float = 72):
        super().__init__(store)
        self.zones = zones
        self.max_age_hours = max_age_hours

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean(stage(stream_df, keep=["loaded_at"]))

    def store_batch(self, batch_df: DataFrame, run: Run) -> None:
        is_on_time = hours_between("pickup_ts", "loaded_at").between(
            0, self.max_age_hours
        )
        trips_df = with_additive_measures(batch_df.where(is_on_time)).withColumn(
            "hour_start", truncate_to_hour("pickup_ts")
        )
        group_keys = ["hour_start", "pickup_borough"]
        measures = ["trips", "cents"]
        enriched_df = self.zones.join(trips_df, "pickup", ["borough"])
        batch_totals_df = weighted_sums(
            enriched_df, group_keys, measures, "pickup_matches"
        )
        run.write(
            "totals",
            weighted_sums(
                batch_totals_df.unionByName(self._totals()), group_keys, measures
            ),
        )
        run.write("untimely", batch_df.where(~is_on_time))

    def read(self) -> DataFrame:
        return (
            self._totals().withColumn("revenue", cents_to_money("cents")).drop("cents")
        )

    def untimely(self) -> DataFrame:
        """Return clean trips that arrived too late or have a pickup time after their load time."""
        return self.store.appended(
            "untimely", f"{CLEAN_TRIPS.ddl}, loaded_at timestamp_ntz"
        )

    def _totals(self) -> DataFrame:
        schema = "hour_start timestamp_ntz, pickup_borough string, trips bigint, cents double"
        return self.store.latest("totals", schema)
