"""Not-null, uniqueness and version chain checks for the master tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.operators import integrity
from curbstone.plans.zones import LOCATION, REQUIRED_COLUMNS
from curbstone.sources.run_store import RunStore
from curbstone.sources.tables import (
    GOLDEN_ZONES,
    VERSION_AUDIT,
    ZONE_BULK_HISTORY,
    ZONE_CROSSWALK,
    ZONE_VERSIONS,
)


def check_required(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count nulls in each required column and write out the rows that fail the check."""
    reports = []
    with RunStore(spark, out_dir).run("check") as run:
        for table in (ZONE_BULK_HISTORY, ZONE_VERSIONS, VERSION_AUDIT):
            df, required = table.read(spark, data_dir), REQUIRED_COLUMNS[table.name]
            run.write(
                f"{table.name}_offenders", integrity.find_missing_required(df, required)
            )
            null_counts = integrity.count_nulls(df, required)
            reports.append(
                null_counts.select(F.lit(table.name).alias("table_name"), "*")
            )
    return reduce(DataFrame.union, reports).withColumn(
        "passed", F.col("null_rows") == 0
    )


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys, audit IDs and lookup keys (which fan out trip joins)."""
    active = ZONE_CROSSWALK.read(spark, data_dir).where("active_flag")
    current = GOLDEN_ZONES.read(spark, data_dir).where("current_flag")
    checks = {
        "surrogate_key": (ZONE_VERSIONS.read(spark, data_dir), "sk_zone_id"),
        "audit_id": (VERSION_AUDIT.read(spark, data_dir), "audit_id"),
        "active_mapping": (active, "location_id"),
        "current_golden": (current, "golden_zone_id"),
    }
    violations = (
        integrity.find_duplicate_keys(df, key).select(
            F.lit(name).alias("check_name"),
            F.col(key).cast("string").alias("key_value"),
            "copies",
            "distinct_rows",
        )
        for name, (df, key) in checks.items()
    )
    return reduce(DataFrame.union, violations)


def check_single_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the locations with more than one current row in the bulk table."""
    return integrity.find_multiple_current_rows(
        ZONE_BULK_HISTORY.read(spark, data_dir), LOCATION
    )


def check_history_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps, out-of-sequence versions and missing current rows in the bulk table."""
    return integrity.find_broken_version_chains(
        ZONE_BULK_HISTORY.read(spark, data_dir), LOCATION
    )
