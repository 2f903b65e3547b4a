"""Deploy the trip layers as persistent catalog views.

The views are not materialized, so SQL users see new deliveries and lookup changes immediately. A
view cannot measure its inputs in advance, so its joins rely on adaptive query execution (AQE) to
choose broadcasts from runtime sizes and split partitions skewed by hot locations.
"""

from pyspark.sql import SparkSession

from curbstone.functions.times import MICROS_PER_MINUTE, TIMESTAMP_PATTERN
from curbstone.plans.trips.layers import (
    AMOUNT,
    CLEAN_TRIPS,
    DISTANCE,
    ENRICHED_TRIPS,
    RAW_TIMESTAMP_COLUMNS,
    LOCATION_COLUMN_BY_ROLE,
    STAGED_TRIPS,
    TIME_ORDER,
)
from curbstone.sources.catalog import publish_table, quote_identifier
from curbstone.sources.files import qualify_path
from curbstone.sources.tables import (
    CATALOG_PREFIX,
    GOLDEN_ZONES,
    RAW_TRIPS,
    ZONE_CROSSWALK,
)

INPUT_TABLES = (RAW_TRIPS, ZONE_CROSSWALK, GOLDEN_ZONES)


def register_input_tables(
    spark: SparkSession, data_dir: str, namespace: str
) -> list[str]:
    """Return the catalog names of `INPUT_TABLES`, registering file-based inputs in `namespace`."""
    if data_dir.startswith(CATALOG_PREFIX):
        return [
            f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table.name}"
            for table in INPUT_TABLES
        ]
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(namespace)}")
    for table in INPUT_TABLES:
        path = qualify_path(spark, f"{data_dir}/{table.name}.parquet")
        publish_table(
            spark, f"{namespace}.{table.name}", path, table.load(spark, path).schema
        )
    return [f"{namespace}.{table.name}" for table in INPUT_TABLES]


def deploy_layers(
    spark: SparkSession,
    raw: str,
    crosswalk: str,
    golden: str,
    staging: str,
    curated: str,
) -> str:
    """Create the layer views over the three input tables and return the enriched view's name.

    The staged view is created in the `staging` namespace and the others in `curated`. Missing
    namespaces are created and existing views are replaced; no tables are modified.
    """
    for table, name in zip(INPUT_TABLES, (raw, crosswalk, golden), strict=True):
        table.from_catalog(spark, name)
    for namespace in (staging, curated):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(namespace)}")
    staged_view = f"{staging}.{STAGED_TRIPS.name}"
    clean_view = f"{curated}.{CLEAN_TRIPS.name}"
    enriched_view = f"{curated}.{ENRICHED_TRIPS.name}"
    definitions = {
        staged_view: _build_staged_sql(quote_identifier(raw)),
        clean_view: _build_clean_sql(quote_identifier(staged_view)),
        enriched_view: _build_enriched_sql(
            quote_identifier(clean_view),
            quote_identifier(crosswalk),
            quote_identifier(golden),
        ),
    }
    for name, definition in definitions.items():
        spark.sql(f"CREATE OR REPLACE VIEW {quote_identifier(name)} AS {definition}")
    return enriched_view


def _build_staged_sql(raw: str) -> str:
    timestamp_exprs = {
        name: f"if({raw_column} RLIKE r'{TIMESTAMP_PATTERN}', try_cast({raw_column} AS timestamp_ntz), NULL) AS {name}"
        for name, raw_column in RAW_TIMESTAMP_COLUMNS.items()
    }
    columns = (timestamp_exprs.get(name, name) for name in STAGED_TRIPS.schema.names)
    return f"SELECT {', '.join(columns)} FROM {raw}"


def _build_clean_sql(staged_view: str) -> str:
    range_checks = (
        f"{rule.column} BETWEEN {rule.low} AND {rule.high}"
        for rule in (DISTANCE, AMOUNT)
    )
    duration_micros = "(dropoff_ts - pickup_ts) DIV INTERVAL 1 MICROSECOND"
    return f"""
        SELECT *, ({duration_micros}) / {MICROS_PER_MINUTE} AS trip_minutes FROM {staged_view}
        WHERE {TIME_ORDER.earlier} < {TIME_ORDER.later} AND {" AND ".join(range_checks)}
    """


def _build_enriched_sql(clean_view: str, crosswalk: str, golden: str) -> str:
    name_columns = (
        f"{role}.{name} AS {role}_{name}"
        for role in LOCATION_COLUMN_BY_ROLE
        for name in ("zone", "borough")
    )
    joins = (
        f"LEFT JOIN zones {role} ON {role}.location_id = {key}"
        for role, key in LOCATION_COLUMN_BY_ROLE.items()
    )
    return f"""
        WITH zones AS (
            SELECT location_id, canonical_zone_name AS zone, golden.borough
            FROM {crosswalk} mapping
            LEFT JOIN {golden} golden
                ON golden.golden_zone_id = mapping.golden_zone_id AND current_flag
            WHERE active_flag
        )
        SELECT trip.*, {", ".join(name_columns)} FROM {clean_view} trip {" ".join(joins)}
    """
