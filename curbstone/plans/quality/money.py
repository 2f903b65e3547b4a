"""Reconciliation checks on trip amounts that the fixed cleaning thresholds cannot cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.functions.numbers import is_finite, sum_money
from curbstone.functions.times import truncate_to_day, truncate_to_month
from curbstone.operators.rules import passes_all_rules
from curbstone.plans.trips.layers import (
    AMOUNT,
    DISTANCE,
    LOCATION_COLUMN_BY_ROLE,
    TIME_ORDER,
    clean,
    stage,
)

# The amounts that make up a trip's total.
CHARGE_COLUMNS = ("fare_amount", "extra", "tip_amount", "tolls_amount")


def refunds(raw: DataFrame) -> DataFrame:
    """Report refund counts, matched refunds and reversed revenue per vendor and pickup month.

    A refund repeats a trip with a negated total and reverses at most one copy of that trip.
    Cleaning drops large refunds but keeps the original trips; the resulting excess is reported
    as ``overstated_revenue``.
    """
    total = F.col("total_amount")
    abs_total = F.col("size")
    trips = (
        stage(raw)
        .where(passes_all_rules([TIME_ORDER, DISTANCE]) & (F.abs(total) <= AMOUNT.high))
        .groupBy(
            "vendorid",
            "pickup_ts",
            "dropoff_ts",
            *LOCATION_COLUMN_BY_ROLE.values(),
            F.abs(total).alias("size")
        )
        .agg(
            F.count_if(total > 0).alias("charges"),
            F.count_if(total < 0).alias("refunds"),
        )
    )
    matched_count = F.least("charges", "refunds")
    dropped_count = F.when(-abs_total < AMOUNT.low, matched_count).otherwise(0)
    return (
        trips.where(F.col("refunds") > 0)
        .groupBy("vendorid", truncate_to_month("pickup_ts").alias("pickup_month"))
        .agg(
            F.sum("refunds").alias("refunds"),
            F.sum(matched_count).alias("matched_refunds"),
            sum_money(matched_count * abs_total).alias("reversed_revenue"),
            sum_money(dropped_count * abs_total).alias("overstated_revenue"),
        )
    )


def find_unbalanced_totals(raw: DataFrame) -> DataFrame:
    """Find vendors and load dates with clean trips whose total is not the sum of their charges.

    Null and non-finite charges count as zero. ``unexplained_amount`` is the net excess of those
    totals over their charges.
    """
    charge_sum = sum(
        F.when(is_finite(name), F.col(name)).otherwise(0) for name in CHARGE_COLUMNS
    )
    excess = F.col("total_amount") - charge_sum
    is_unbalanced = F.abs(excess) >= 0.005
    return (
        clean(stage(raw, keep=["extra", "loaded_at"]))
        .groupBy("vendorid", truncate_to_day("loaded_at").alias("load_date"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_unbalanced).alias("unbalanced_trips"),
            sum_money(F.when(is_unbalanced, excess)).alias("unexplained_amount"),
        )
        .where(F.col("unbalanced_trips") > 0)
    )
