"""Incremental loading of vendor deliveries into a table of clean trips."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.functions.numbers import sum_money
from curbstone.functions.times import truncate_to_day, truncate_to_month, time_literal
from curbstone.operators.lookup import Lookup
from curbstone.plans.trips.layers import CLEAN_TRIPS, clean, stage
from curbstone.sources.run_store import RunStore

_TRIPS_SCHEMA = (
    f"{CLEAN_TRIPS.ddl}, loaded_at timestamp_ntz, run string, pickup_month date"
)
_DELIVERIES_SCHEMA = """
    delivery struct<loaded_at timestamp_ntz, vendorid int>, row_count bigint,
    checksum decimal(38, 0)
"""


class IncrementalTrips:
    """An append-only table of clean trips in `store`, partitioned by pickup month.

    Runs are bounded by arrival time, never pickup time, so late-arriving trips land in a later
    run. A delivery is the set of rows sharing a vendor and arrival time. Each committed run records
    the row count and checksum of the deliveries it processed. Unchanged deliveries are skipped;
    for changed ones, only the trips not already stored are appended.
    """

    def __init__(self, store: RunStore):
        self.store = store

    def load(
        self,
        raw: DataFrame,
        since: datetime = datetime.min,
        until: datetime = datetime.max,
    ) -> bool:
        """Append clean trips that arrived in [`since`, `until`). Return False if nothing is new."""
        loaded_at = F.col("loaded_at")
        incoming = raw.where(
            (loaded_at >= time_literal(since)) & (loaded_at < time_literal(until))
        )
        delivery = F.struct("loaded_at", "vendorid").alias("delivery")
        incoming = incoming.select("*", delivery)
        row_hash = F.xxhash64(*sorted(raw.columns)).cast("decimal(38, 0)")
        processed = self.store.appended("deliveries", _DELIVERIES_SCHEMA)
        pending = Lookup.computed(
            incoming.groupBy("delivery")
            .agg(F.count("*").alias("row_count"), F.sum(row_hash).alias("checksum"))
            .subtract(processed)
        )
        if pending.is_empty:
            return False
        trips = clean(
            stage(pending.join_to(incoming, ["delivery"], "left_semi"), ["loaded_at"])
        )
        changed = Lookup.stored(pending.rows.join(processed, "delivery", "left_semi"))
        if not changed.is_empty:
            existing = changed.join_to(
                self.read().select("*", delivery), ["delivery"], "left_semi"
            )
            trips = trips.exceptAll(existing.select(*trips.columns))
        trips_with_month = trips.withColumn(
            "pickup_month", truncate_to_month("pickup_ts")
        )
        with self.store.run("load") as run:
            run.write("trips", trips_with_month, partition_by=["pickup_month"])
            run.write("deliveries", pending.rows)
        return True

    def read(self) -> DataFrame:
        """Read the trips from all committed runs, each tagged with the ``run`` that loaded it."""
        return self.store.appended("trips", _TRIPS_SCHEMA)

    def daily_summary(self) -> DataFrame:
        """Return trip count, revenue, run count and latest arrival time per pickup date."""
        return (
            self.read()
            .groupBy(truncate_to_day("pickup_ts").alias("pickup_date"))
            .agg(
                F.count("*").alias("trips"),
                sum_money("total_amount").alias("revenue"),
                F.count_distinct("run").cast("int").alias("runs"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )
