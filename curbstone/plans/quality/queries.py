"""Pass rates, samples, profiles and other quality reports on trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from curbstone.operators import rules
from curbstone.operators.summaries import profile_numeric_columns
from curbstone.plans.quality import money, offenders, rule_files, vendors
from curbstone.plans.trips.layers import (
    AMOUNT,
    CLEANING_RULES,
    DISTANCE,
    NEGATIVE_DISTANCE,
    NULL_TIME,
    LOCATION_COLUMN_BY_ROLE,
    STAGED_TRIPS,
    STAGING_TESTS,
    TIME_ORDER,
    read_clean,
    read_staged,
)
from curbstone.sources.run_store import RunStore
from curbstone.sources.tables import RAW_TRIPS, ZONE_SNAPSHOTS

SAMPLE_SIZE = 10


def trip_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pass rate of each cleaning rule on staged trips."""
    return rules.pass_rates(read_staged(spark, data_dir), CLEANING_RULES)


def time_order_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of staged trips with pickup before dropoff."""
    return rules.pass_rates(read_staged(spark, data_dir), [TIME_ORDER])


def distance_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of staged trips with a distance in the valid range."""
    return rules.pass_rates(RAW_TRIPS.read(spark, data_dir), [DISTANCE])


def amount_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of staged trips with a total amount in the valid range."""
    return rules.pass_rates(RAW_TRIPS.read(spark, data_dir), [AMOUNT])


def trips_with_both_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with non-null pickup and dropoff timestamps."""
    return read_staged(spark, data_dir).where(NULL_TIME.holds())


def trips_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with pickup strictly before dropoff."""
    return read_staged(spark, data_dir).where(TIME_ORDER.holds())


def trips_within_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with distance and total amount in range, regardless of timestamps."""
    return read_staged(spark, data_dir).where(
        rules.passes_all_rules([DISTANCE, AMOUNT])
    )


def trip_violation_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of the trips that fail each staging test."""
    return rules.sample_violations(
        read_staged(spark, data_dir), STAGING_TESTS, SAMPLE_SIZE
    )


def null_time_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of trips with a missing or unparseable timestamp."""
    return rules.sample_violations(
        read_staged(spark, data_dir), [NULL_TIME], SAMPLE_SIZE
    )


def time_order_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of trips with dropoff at or before pickup."""
    return rules.sample_violations(
        read_staged(spark, data_dir), [TIME_ORDER], SAMPLE_SIZE
    )


def negative_distance_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of trips with a negative distance."""
    return rules.sample_violations(
        read_staged(spark, data_dir), [NEGATIVE_DISTANCE], SAMPLE_SIZE
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged and clean row counts, one cleaning rule at a time."""
    not_null_rules = [
        rules.NotNull(f"{role}_present", [f"{role}_ts"])
        for role in LOCATION_COLUMN_BY_ROLE
    ]
    return rules.build_rule_funnel(
        read_staged(spark, data_dir), [*not_null_rules, *CLEANING_RULES]
    )


def configured_quality_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Evaluate the rules in a configuration file across tables and save the result counts."""
    tables = {
        RAW_TRIPS.name: read_staged(spark, data_dir, keep=["loaded_at"]),
        ZONE_SNAPSHOTS.name: ZONE_SNAPSHOTS.read(spark, data_dir),
    }
    results = rule_files.evaluate_rules(
        tables, rule_files.read_rules(tables, rules_file)
    )
    return RunStore(spark, out_dir).replace("rule_results", results)


def trip_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean trips and quarantine the rejected ones with all the rules they fail."""
    return offenders.quarantine(
        RAW_TRIPS.read(spark, data_dir), RunStore(spark, out_dir)
    )


def trip_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the timestamp strings that would fail to cast in strict staging, by vendor."""
    return offenders.find_unparseable_timestamps(RAW_TRIPS.read(spark, data_dir))


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clean trips that were delivered more than once."""
    return offenders.find_duplicates(read_clean(spark, data_dir, keep=["loaded_at"]))


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to their trips and report the revenue overstated by dropping refunds."""
    return money.refunds(RAW_TRIPS.read(spark, data_dir))


def unbalanced_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors and load dates with trips whose total is not the sum of their charges."""
    return money.find_unbalanced_totals(RAW_TRIPS.read(spark, data_dir))


def quality_drift_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each vendor's daily pass rates and flag sharp drops from the previous seven days."""
    return vendors.detect_pass_rate_drift(
        read_staged(spark, data_dir, keep=["loaded_at"])
    )


def delivery_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's data freshness and the time since the vendor's previous delivery."""
    return vendors.freshness(read_staged(spark, data_dir, keep=["loaded_at"]))


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric staging columns before any cleaning, to see where rules are needed."""
    fields = STAGED_TRIPS.schema
    numeric_columns = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    return profile_numeric_columns(RAW_TRIPS.read(spark, data_dir), numeric_columns)
