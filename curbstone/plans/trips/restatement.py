"""Restatement of stored trips with updated zone names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.functions.columns import any_of, explode_variants
from curbstone.operators.lookup import Lookup, update_matched
from curbstone.plans.trips.layers import ENRICHED_TRIPS, LOCATION_COLUMN_BY_ROLE
from curbstone.sources.run_store import RunStore


def restate(store: RunStore, zone_names_df: DataFrame) -> DataFrame:
    """Update the enriched trips in `store` from `zone_names_df` and return the changed trips.

    `zone_names_df` must have at most one row per location. Unmatched locations keep their existing
    names. The table is rewritten only if a name changes. Changed trips are written to a separate
    partition, with ``pickup_changed`` and ``dropoff_changed`` flagging which zone was updated.
    """
    trips_df = stored_df = store.latest(ENRICHED_TRIPS.name, ENRICHED_TRIPS.schema)
    zone_updates = Lookup.computed(_find_changed_zone_names(stored_df, zone_names_df))
    for role, location_column in LOCATION_COLUMN_BY_ROLE.items():
        assignments = {
            f"{role}_zone": F.col("zone"),
            f"{role}_borough": F.col("borough"),
        }
        has_changed = any_of(
            ~F.col(name).eqNullSafe(value) for name, value in assignments.items()
        )
        trips_df = update_matched(
            trips_df.withColumn(f"{role}_changed", F.lit(False)),
            zone_updates.select(
                F.col("location_id").alias(location_column), "zone", "borough"
            ),
            [location_column],
            {**assignments, f"{role}_changed": has_changed},
            keys_from=stored_df,
        )
    if zone_updates.is_empty:
        return trips_df.limit(0)
    trips_df = trips_df.withColumn(
        "restated", any_of(F.col(f"{role}_changed") for role in LOCATION_COLUMN_BY_ROLE)
    )
    with store.run("restatement") as run:
        trips_df = run.write(ENRICHED_TRIPS.name, trips_df, partition_by=["restated"])
    return trips_df.where("restated").drop("restated")


def _find_changed_zone_names(
    trips_df: DataFrame, zone_names_df: DataFrame
) -> DataFrame:
    """Return the zones (usually few) whose name or borough differs on any matching trip."""
    trip_zones = explode_variants(
        {
            "used_id": location_column,
            "used_zone": f"{role}_zone",
            "used_borough": f"{role}_borough",
        }
        for role, location_column in LOCATION_COLUMN_BY_ROLE.items()
    )
    has_changed = any_of(
        ~F.col(name).eqNullSafe(F.col(f"used_{name}")) for name in ("zone", "borough")
    )
    join_condition = (F.col("location_id") == F.col("used_id")) & has_changed
    return zone_names_df.join(
        trips_df.select(trip_zones).distinct(), join_condition, "left_semi"
    )
