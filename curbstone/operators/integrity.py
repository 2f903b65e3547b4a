"""Database-style integrity constraints, implemented as checks on file-based tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.columns import any_of, matching_labels
from curbstone.functions.identifiers import next_version
from curbstone.operators.periods import END, START
from curbstone.operators.rules import NotNull, count_rule_results
from curbstone.operators.running import previous, with_running_aggregates


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with the table's ``total_rows`` and the column's ``null_rows``."""
    counts = count_rule_results(df, [NotNull(name, [name]) for name in columns])
    return counts.select(
        F.col("rule").alias("column_name"),
        "total_rows",
        F.col("fail_rows").alias("null_rows"),
    )


def find_missing_required(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return rows with nulls in `required_cols`, listing those columns in ``missing_columns``."""
    null_checks = {name: F.isnull(name) for name in required_cols}
    return df.where(any_of(null_checks.values())).withColumn(
        "missing_columns", matching_labels(null_checks)
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null values of `key` with counts of ``copies`` and ``distinct_rows``."""
    return (
        df.where(F.isnotnull(key))
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(key)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("distinct_rows"))
        .where(F.col("copies") > 1)
    )


def find_multiple_current_rows(history: DataFrame, key: str) -> DataFrame:
    """Return keys with more than one current row, along with the version range of those rows."""
    return (
        history.where(F.col("is_current") & F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.count("*").alias("current_rows"),
            F.min("version").alias("min_version"),
            F.max("version").alias("max_version"),
        )
        .where(F.col("current_rows") > 1)
    )


def find_broken_version_chains(history: DataFrame, key: str) -> DataFrame:
    """Return keys whose versions are not 1..n with contiguous periods and exactly one current row."""
    order_cols = [START, "version", "is_open", END]
    version_counts = (
        history.where(F.isnotnull(key))
        .withColumn("is_open", F.isnull(END))
        .groupBy(key, *order_cols)
        .agg(
            F.count("*").alias("copies"), F.count_if("is_current").alias("current_rows")
        )
    )
    chain = with_running_aggregates(
        version_counts,
        [key],
        order_cols,
        {"before": previous(F.struct("version", END))},
    )

    # Check the first of several duplicates against the previous group, and the rest against a copy.
    first_row_violations = _chain_violations(F.col("before"))
    duplicate_violations = _chain_violations(F.struct("version", END))
    violation_counts = {
        name: F.count_if(first_row_violations[name])
        + F.sum(F.when(violation, F.col("copies") - 1).otherwise(0))
        for name, violation in duplicate_violations.items()
    }
    return (
        chain.groupBy(key)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("current_rows").alias("current_rows"),
            *(count.alias(name) for name, count in violation_counts.items()),
        )
        .where(
            (F.col("current_rows") != 1)
            | any_of(F.col(name) > 0 for name in violation_counts)
        )
    )


def _chain_violations(previous_row: Column) -> dict[str, Column]:
    """Build version break, gap and overlap conditions against `previous_row`, which may be null."""
    expected_version = next_version(previous_row["version"].cast("bigint"))
    previous_is_open = previous_row.isNotNull() & previous_row[END].isNull()
    return {
        "version_breaks": F.col("version") != expected_version,
        "gap_count": previous_row[END] < F.col(START),
        "overlap_count": previous_is_open | (previous_row[END] > F.col(START)),
    }
