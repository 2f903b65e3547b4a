"""Approval backlog and turnaround metrics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.functions.numbers import sum_money
from curbstone.functions.times import hours_between, time_literal, whole_days_between
from curbstone.operators.lookup import Lookup
from curbstone.operators.periods import END, START
from curbstone.operators.summaries import median_summary
from curbstone.plans.trips.layers import clean, stage
from curbstone.plans.zones import LOCATION, ZONES


def backlog(history: DataFrame, raw_trips: DataFrame, now: datetime) -> DataFrame:
    """Return unapproved current versions with days pending and totals for affected clean trips."""
    cutoff = time_literal(now)
    pickup_ts = F.col("pickup_ts")
    join_key = "pulocationid"
    pending = history.where(
        F.col("is_current") & F.isnull("approved_at") & (F.col(START) < cutoff)
    )
    trips = clean(stage(raw_trips)).where(pickup_ts < cutoff)
    trip_totals = (
        Lookup.stored(pending.select(F.col(LOCATION).alias(join_key), START))
        .join_to(
            trips,
            [join_key],
            "left_semi",
            pickup_ts >= F.col(START),
            keys_from=raw_trips,
        )
        .groupBy(F.col(join_key).alias(LOCATION))
        .agg(F.count("*").alias("trips"), sum_money("total_amount").alias("revenue"))
    )
    return (
        pending.join(trip_totals, LOCATION, "left")
        .fillna(0, ["trips", "revenue"])
        .select(
            ZONES.surrogate_key,
            LOCATION,
            "version",
            "zone_name",
            "created_by",
            whole_days_between(START, cutoff).alias("waiting_days"),
            "trips",
            "revenue",
        )
    )


def summarize_turnaround(history: DataFrame) -> DataFrame:
    """Return median and max turnaround, self-approvals and post-close approvals per approver."""
    return median_summary(
        history.where(F.isnotnull("approved_at")),
        ["approved_by"],
        hours_between("created_at", "approved_at"),
        self_approvals=F.count_if(F.col("created_by") == F.col("approved_by")),
        after_close=F.count_if(F.col(END) <= F.col("approved_at")),
    ).select(
        "approved_by",
        F.col("count").alias("approvals"),
        "self_approvals",
        "after_close",
        F.col("median").alias("median_hours"),
        F.col("maximum").alias("max_hours"),
    )
