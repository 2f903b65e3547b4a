"""Quality drift and freshness of vendor feeds. Inputs are staged trips with ``loaded_at``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.numbers import as_fraction, to_decimal_count
from curbstone.functions.times import truncate_to_day, hours_between
from curbstone.operators.rules import pass_rates
from curbstone.operators.running import previous, with_running_aggregates
from curbstone.plans.trips.layers import CLEANING_RULES


def detect_pass_rate_drift(
    staged: DataFrame, baseline_days: int = 7, max_drop: float = 0.05
) -> DataFrame:
    """Compute daily pass rates per vendor and flag those more than `max_drop` below baseline."""
    with_load_date = staged.withColumn("load_date", truncate_to_day("loaded_at"))
    # Each window partition has one row per calendar day, regardless of the vendor's trip volume.
    baseline_window = (
        Window.partitionBy("vendorid", "rule")
        .orderBy(F.unix_date("load_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_passed = F.sum("pass_rows").over(baseline_window)
    baseline_total = F.sum("total_rows").over(baseline_window)

    # Compare exact fractions so that rounding cannot trigger an alert exactly at the threshold.
    passed = to_decimal_count("pass_rows")
    total = to_decimal_count("total_rows")
    numerator = to_decimal_count(baseline_passed) * total - passed * to_decimal_count(
        baseline_total
    )
    denominator = total * to_decimal_count(baseline_total)
    threshold = as_fraction(max_drop)
    alert = numerator * threshold.denominator > denominator * threshold.numerator
    return pass_rates(
        with_load_date, CLEANING_RULES, by=["vendorid", "load_date"]
    ).withColumns(
        {
            "baseline_rate": baseline_passed / baseline_total,
            "alert": F.coalesce(alert, F.lit(False)),
        }
    )


def freshness(staged: DataFrame, late_after_hours: float = 72) -> DataFrame:
    """Compute freshness metrics for each delivery.

    These are the counts of late, future-dated and undated rows, the ingestion lag, and the time
    since the vendor's previous delivery.
    """
    age_hours = hours_between("pickup_ts", "loaded_at")
    deliveries = staged.groupBy("vendorid", "loaded_at").agg(
        F.count("*").alias("row_count"),
        F.count_if(age_hours > late_after_hours).alias("late_rows"),
        F.count_if(age_hours < 0).alias("future_rows"),
        F.count_if(F.isnull("pickup_ts")).alias("undated_rows"),
        F.max(F.when(age_hours >= 0, F.col("pickup_ts"))).alias("newest_pickup"),
    )
    with_previous_load = with_running_aggregates(
        runtime.checkpoint(deliveries),
        ["vendorid"],
        ["loaded_at"],
        {"last": previous("loaded_at")},
    )
    return with_previous_load.select(
        *deliveries.columns,
        hours_between("newest_pickup", "loaded_at").alias("lag_hours"),
        hours_between("last", "loaded_at").alias("silent_hours"),
    )
