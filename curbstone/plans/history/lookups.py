"""Audit lookups for the versions of a location that were in effect during a time window."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbstone.functions.times import UTC_NOW_SQL
from curbstone.operators.periods import END, START, Periods
from curbstone.plans.zones import LOCATION, ZONES
from curbstone.sources.catalog import quote_identifier

LOOKUP_RESULT_COLUMNS = (
    LOCATION,
    "version",
    *ZONES.attributes,
    START,
    END,
    "is_current",
    "approved_by",
    "approved_at",
    "rollback_of_version",
    "change_reason",
)


def lookup_versions(lookups: DataFrame, history: DataFrame, now: datetime) -> DataFrame:
    """Return the versions overlapping each lookup's window, ordered by lookup ID and version."""
    periods = Periods(history.select(*LOOKUP_RESULT_COLUMNS), LOCATION)
    windows = lookups.withColumnRenamed("location_id", LOCATION).dropna()
    matches = periods.overlapping(windows, "start_ts", "end_ts", now)
    return matches.select("lookup_id", *LOOKUP_RESULT_COLUMNS).orderBy(
        "lookup_id", "version"
    )


def register_history_function(
    spark: SparkSession, table: str, name: str = "zone_history"
) -> None:
    """Register a SQL table function over `table`: ``SELECT * FROM zone_history(7, start, end)``.

    A qualified `name` is persisted in the catalog. An unqualified one is scoped to the session.
    """
    modifier = "" if "." in name else "TEMPORARY"
    spark.sql(f"""
        CREATE OR REPLACE {modifier} FUNCTION {quote_identifier(name)}(
            location_id BIGINT, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ
        ) RETURNS TABLE
        RETURN SELECT {", ".join(LOOKUP_RESULT_COLUMNS)} FROM {quote_identifier(table)}
        WHERE {LOCATION} = location_id AND end_ts > {START}
            AND start_ts <= ifnull({END}, {UTC_NOW_SQL})
        ORDER BY version
        """)
