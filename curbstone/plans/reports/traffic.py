"""Traffic and revenue reports on enriched trips, by zone and borough."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstone.functions.columns import first_matching_label
from curbstone.functions.numbers import to_cents, sum_cents, cents_to_money
from curbstone.functions.times import truncate_to_day, truncate_to_month
from curbstone.operators.summaries import median_summary, top_n_per_group, weighted_sums
from curbstone.plans.reports.counted_zones import CountedZones
from curbstone.plans.trips.layers import LOCATION_COLUMN_BY_ROLE, clean, stage

_NAME_COLUMNS = ("borough", "zone")
_PICKUP_NAME_COLUMNS = ("pickup_borough", "pickup_zone")


def aggregate_daily_by_zone(raw: DataFrame, zones: CountedZones) -> DataFrame:
    """Return trip count, revenue, and average distance and duration per pickup date and zone."""
    return _aggregate_by_pickup_zone(raw, zones, truncate_to_day("pickup_ts")).select(
        F.col("period").alias("pickup_date"),
        *_PICKUP_NAME_COLUMNS,
        "trips",
        cents_to_money("cents").alias("revenue"),
        (F.col("trip_distance") / F.col("trips")).alias("avg_distance"),
        (F.col("trip_minutes") / F.col("trips")).alias("avg_minutes"),
    )


def build_monthly_rollup(raw: DataFrame, zones: CountedZones) -> DataFrame:
    """Roll up trips and revenue by zone, borough and month, with month-over-month trip change."""
    month = F.col("pickup_month")
    trips = F.col("trips")
    level = first_matching_label(
        {
            "zone": F.grouping("pickup_zone") == 0,
            "borough": F.grouping("pickup_borough") == 0,
            "month": F.lit(True),
        }
    )
    grouping_sets = [[month, *_PICKUP_NAME_COLUMNS[:depth]] for depth in range(3)]
    totals = (
        _aggregate_by_pickup_zone(raw, zones, truncate_to_month("pickup_ts"))
        .withColumnRenamed("period", "pickup_month")
        .groupingSets(grouping_sets, month, *_PICKUP_NAME_COLUMNS)
        .agg(
            level.alias("level"),
            F.sum(trips).alias("trips"),
            cents_to_money(F.sum("cents")).alias("revenue"),
        )
    )
    window = Window.partitionBy("level", *_PICKUP_NAME_COLUMNS).orderBy(month)
    has_previous_month = F.lag(month).over(window) == F.add_months(month, -1)
    change = F.when(has_previous_month, trips - F.lag(trips).over(window)).alias(
        "trips_change"
    )
    return totals.select(
        "level", month, *_PICKUP_NAME_COLUMNS, trips, "revenue", change
    )


def aggregate_borough_flows(raw: DataFrame, zones: CountedZones) -> DataFrame:
    """Return trip count, revenue, exact median duration and outbound share per borough pair."""
    trips = zones.join_both(clean(stage(raw)), ["borough"], keys_from=raw)
    group_keys = ["pickup_borough", "dropoff_borough"]
    weight = F.col("copies")
    cents = sum_cents(F.col("total_amount") * weight)
    outbound_trips = F.sum("count").over(Window.partitionBy("pickup_borough"))
    return median_summary(
        trips, group_keys, F.col("trip_minutes"), weight, cents=cents
    ).select(
        *group_keys,
        F.col("count").alias("trips"),
        cents_to_money("cents").alias("revenue"),
        F.col("median").alias("median_minutes"),
        (F.col("count") / outbound_trips).alias("share"),
    )


def get_top_routes(raw: DataFrame, zones: CountedZones, n: int) -> DataFrame:
    """Return the `n` busiest routes per pickup borough, excluding null zone or borough names."""
    tiebreakers = ["pickup_zone", "dropoff_borough", "dropoff_zone"]
    route_keys = ["pickup_borough", *tiebreakers]
    measures = ["trips", "cents"]
    by_locations = weighted_sums(
        with_additive_measures(clean(stage(raw))),
        list(LOCATION_COLUMN_BY_ROLE.values()),
        measures,
    )
    enriched = zones.join_both(by_locations, _NAME_COLUMNS, keys_from=raw).dropna(
        subset=route_keys
    )
    routes = weighted_sums(enriched, route_keys, measures, "copies")
    top_routes = top_n_per_group(
        routes, ["pickup_borough"], [F.desc("trips"), *tiebreakers], n
    )
    revenue = cents_to_money("cents").alias("revenue")
    return top_routes.select(
        "pickup_borough", "position", *tiebreakers, "trips", revenue
    )


def with_additive_measures(trips: DataFrame) -> DataFrame:
    """Add the additive measures ``trips`` and ``cents``, whose sums can be re-aggregated."""
    return trips.withColumns({"trips": F.lit(1), "cents": to_cents("total_amount")})


def _aggregate_by_pickup_zone(
    raw: DataFrame, zones: CountedZones, period: Column
) -> DataFrame:
    """Sum by ``period`` and pickup zone, pre-aggregating by location before joining zone names."""
    measures = ["trips", "cents", "trip_distance", "trip_minutes"]
    trips = with_additive_measures(clean(stage(raw))).withColumn("period", period)
    weighted = zones.join(trips, "dropoff", names=[], keys_from=raw)
    by_location = weighted_sums(
        weighted, ["period", "pulocationid"], measures, "dropoff_matches"
    )
    enriched = zones.join(by_location, "pickup", _NAME_COLUMNS, keys_from=raw)
    return weighted_sums(
        enriched, ["period", *_PICKUP_NAME_COLUMNS], measures, "pickup_matches"
    )
