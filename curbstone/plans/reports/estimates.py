"""Sketch-based estimates of metrics whose exact computation would shuffle nearly every trip."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.columns import explode_variants
from curbstone.functions.numbers import is_finite
from curbstone.functions.times import truncate_to_day, truncate_to_month
from curbstone.operators.summaries import coalesce_for_sketching
from curbstone.plans.trips.layers import LOCATION_COLUMN_BY_ROLE

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99, "p999": 0.999}

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
# HyperLogLog (HLL) sketches with 2**14 registers take 16 KB and have a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_vendor_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate distance and total amount quantiles per vendor, ignoring non-finite values."""
    estimates = F.percentile_approx("value", list(QUANTILES.values()), _RANK_ACCURACY)
    return (
        coalesce_for_sketching(raw)
        .unpivot("vendorid", ["trip_distance", "total_amount"], "measure", "value")
        .where(is_finite("value"))
        .groupBy("vendorid", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def build_daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Count trips and build HLL sketches of pickup locations and routes per pickup date.

    Trips with a null pickup or dropoff location are excluded.
    """
    location_columns = list(LOCATION_COLUMN_BY_ROLE.values())
    return (
        trips.dropna(subset=location_columns)
        .groupBy(truncate_to_day("pickup_ts").alias("pickup_date"))
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg("pulocationid", _SKETCH_BITS).alias("pickup_locations"),
            F.hll_sketch_agg(F.xxhash64(*location_columns), _SKETCH_BITS).alias(
                "routes"
            ),
        )
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct pickup locations and routes per day and per month from daily sketches."""
    periods = explode_variants(
        [
            {"period": F.lit("day"), "period_start": "pickup_date"},
            {
                "period": F.lit("month"),
                "period_start": truncate_to_month("pickup_date"),
            },
        ]
    )

    def estimate_distinct(name: str) -> Column:
        merged = F.hll_union_agg(name)
        # Union the sketch with itself: the estimate of an unmerged sketch depends on row order.
        return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(name)

    return (
        sketches.select(periods, "*")
        .groupBy("period", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            estimate_distinct("pickup_locations"),
            estimate_distinct("routes"),
        )
    )
