"""Impact of missing, duplicate and changed zone data on clean trip metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.functions.columns import explode_variants, first_matching_label
from curbstone.functions.numbers import sum_cents, sum_money, cents_to_money
from curbstone.functions.times import truncate_to_day, truncate_to_month
from curbstone.operators.lookup import Lookup
from curbstone.operators.periods import END, START, Periods
from curbstone.plans.reports.counted_zones import CountedZones
from curbstone.plans.trips.layers import (
    LOCATION_COLUMN_BY_ROLE,
    clean,
    stage,
    with_lazy_timestamps,
)
from curbstone.plans.zones import LOCATION


def find_unresolved_locations(
    raw: DataFrame, crosswalk: DataFrame, golden: DataFrame
) -> DataFrame:
    """Find trip locations with no golden zone, with the cause, trip count and revenue per role."""
    exploded_locations = explode_variants(
        {"role": F.lit(role), "location_id": column}
        for role, column in LOCATION_COLUMN_BY_ROLE.items()
    )
    location_totals = (
        clean(stage(raw))
        .select(exploded_locations, "total_amount")
        .groupBy("role", "location_id")
        .agg(F.count("*").alias("trips"), sum_money("total_amount").alias("revenue"))
    )
    current_ids = (
        golden.where("current_flag").select("golden_zone_id", "current_flag").distinct()
    )
    mapping_counts = (
        Lookup.computed(current_ids)
        .join_to(crosswalk, ["golden_zone_id"])
        .groupBy("location_id")
        .agg(
            F.count_if("active_flag").alias("active"),
            F.count_if(F.col("active_flag") & F.col("current_flag")).alias("resolving"),
        )
    )
    cause = first_matching_label(
        {
            "null_location": F.isnull("location_id"),
            "unmapped": F.isnull("active"),
            "inactive": F.col("active") == 0,
            "no_current_golden": F.col("resolving") == 0,
        }
    )
    return (
        location_totals.join(mapping_counts, "location_id", "left")
        .select("role", "location_id", cause.alias("cause"), "trips", "revenue")
        .where(F.isnotnull("cause"))
    )


def measure_join_fanout(raw: DataFrame, zones: CountedZones) -> DataFrame:
    """Measure the extra rows and revenue caused by enrichment join fan-out, per pickup date."""
    trips = zones.join_both(clean(stage(raw)), names=[], keys_from=raw)
    fanout = F.col("copies")
    return trips.groupBy(truncate_to_day("pickup_ts").alias("pickup_date")).agg(
        F.count("*").alias("clean_trips"),
        F.sum(fanout).alias("enriched_rows"),
        F.count_if(fanout > 1).alias("multiplied_trips"),
        F.max(fanout).alias("max_factor"),
        sum_money(F.col("total_amount") * (fanout - 1)).alias("excess_revenue"),
    )


def measure_restatement_impact(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Report monthly trips and revenue whose current and point-in-time pickup boroughs differ."""
    month = truncate_to_month("pickup_ts")
    location = F.col("pulocationid")
    location_totals = (
        Periods.exclusive(
            history.select(LOCATION, START, END, "version", "borough"), LOCATION
        )
        .as_of(
            clean(stage(raw)),
            "pulocationid",
            "pickup_ts",
            {"borough": "borough_then"},
            keys_from=with_lazy_timestamps(raw),
        )
        .groupBy(month.alias("pickup_month"), location.alias(LOCATION), "borough_then")
        .agg(F.count("*").alias("trips"), sum_cents("total_amount").alias("cents"))
    )
    current_boroughs = history.where("is_current").select(
        LOCATION, F.col("borough").alias("borough_now")
    )
    return (
        location_totals.join(current_boroughs, LOCATION, "left")
        .where(~F.col("borough_then").eqNullSafe(F.col("borough_now")))
        .groupBy("pickup_month", "borough_then", "borough_now")
        .agg(
            F.sum("trips").alias("trips"),
            F.count("*").alias("locations"),
            cents_to_money(F.sum("cents")).alias("revenue"),
        )
    )
