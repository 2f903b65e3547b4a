"""The three trip layers: staged (typed), clean (validated) and enriched (joined to zones)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from curbstone.functions.casts import cast_column
from curbstone.functions.columns import evaluate_once
from curbstone.functions.times import minutes_between, parse_timestamp
from curbstone.operators.lookup import Lookup
from curbstone.operators.periods import END, START, Periods
from curbstone.operators.rules import InRange, NotNull, Precedes, passes_all_rules
from curbstone.plans.golden.resolution import read_zone_names
from curbstone.plans.zones import LOCATION
from curbstone.sources.tables import RAW_TRIPS, Table, find_fields

STAGED_TRIPS = Table(
    "staged_trips",
    """
    vendorid int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, passenger_count int,
    trip_distance double, ratecodeid int, pulocationid bigint, dolocationid bigint,
    payment_type int, fare_amount double, tip_amount double, tolls_amount double,
    total_amount double
    """,
)
CLEAN_TRIPS = Table("clean_trips", f"{STAGED_TRIPS.ddl}, trip_minutes double")
ENRICHED_TRIPS = Table(
    "enriched_trips",
    f"""
    {CLEAN_TRIPS.ddl},
    pickup_zone string, pickup_borough string, dropoff_zone string, dropoff_borough string
    """,
)

# Maps staged timestamp columns to their raw source columns. All other columns keep their raw names.
RAW_TIMESTAMP_COLUMNS = {
    "pickup_ts": "tpep_pickup_datetime",
    "dropoff_ts": "tpep_dropoff_datetime",
}
# The location join key for each role of the zone dimension.
LOCATION_COLUMN_BY_ROLE = {"pickup": "pulocationid", "dropoff": "dolocationid"}

TIME_ORDER = Precedes("time_order", "pickup_ts", "dropoff_ts")
DISTANCE = InRange("distance", "trip_distance", 0, 200)
AMOUNT = InRange("amount", "total_amount", -50, 1000)
CLEANING_RULES = (TIME_ORDER, DISTANCE, AMOUNT)

# Data tests are named after the violation they detect.
NULL_TIME = NotNull("null_time", ("pickup_ts", "dropoff_ts"))
NEGATIVE_DISTANCE = InRange("negative_distance", "trip_distance", low=0)
STAGING_TESTS = (NULL_TIME, TIME_ORDER, NEGATIVE_DISTANCE)


def stage(
    raw_df: DataFrame,
    keep: Sequence[str] = (),
    strict: bool = False,
    source: str = RAW_TRIPS.name,
) -> DataFrame:
    """Cast raw trips to the staging schema and append the raw columns listed in `keep`.

    No rows are dropped. Columns are resolved by name, regardless of case and type. A value that
    cannot be cast becomes null, or fails the job if `strict`. `source` identifies the input in
    error messages.
    """
    raw_names = {
        name: RAW_TIMESTAMP_COLUMNS.get(name, name)
        for name in STAGED_TRIPS.schema.names
    }
    fields = find_fields(raw_df.schema, raw_names.values(), source)
    cast_exprs = {
        field.name: cast_column(fields[raw_names[field.name]], field.dataType, strict)
        for field in STAGED_TRIPS.schema
    }
    string_columns = [
        name
        for name in RAW_TIMESTAMP_COLUMNS
        if fields[raw_names[name]].dataType == StringType()
    ]
    if string_columns:
        raw_df = raw_df.select(
            "*",
            evaluate_once(**{f"_{name}": cast_exprs[name] for name in string_columns}),
        )
        cast_exprs.update({name: F.col(f"_{name}") for name in string_columns})
    return raw_df.select(
        *(expr.alias(name) for name, expr in cast_exprs.items()), *keep
    )


def clean(staged_df: DataFrame) -> DataFrame:
    """Filter staged trips to those that pass all cleaning rules, and add ``trip_minutes``."""
    minutes = minutes_between("pickup_ts", "dropoff_ts")
    return staged_df.where(passes_all_rules(CLEANING_RULES)).withColumn(
        "trip_minutes", minutes
    )


def enrich(
    trips_df: DataFrame, zone_lookup: Lookup, raw_df: DataFrame | None = None
) -> DataFrame:
    """Add pickup and dropoff zone names from a (``location_id``, ``zone``, ``borough``) lookup.

    Unmatched locations yield nulls, and duplicate lookup keys fan a trip out into multiple rows.
    If `raw_df` is given, a shuffle join uses it to detect skewed keys without parsing timestamps.
    """
    enriched_df = trips_df
    keys_df = trips_df if raw_df is None else raw_df
    for role, location_column in LOCATION_COLUMN_BY_ROLE.items():
        role_lookup = zone_lookup.select(
            F.col("location_id").alias(location_column),
            F.col("zone").alias(f"{role}_zone"),
            F.col("borough").alias(f"{role}_borough"),
        )
        enriched_df = role_lookup.join_to(
            enriched_df,
            [location_column],
            keys_from=keys_df,
            spread_by=list(RAW_TIMESTAMP_COLUMNS),
        )
    return enriched_df


def curate(raw_df: DataFrame, zone_lookup: Lookup) -> DataFrame:
    """Stage, clean and enrich raw trips."""
    return enrich(clean(stage(raw_df)), zone_lookup, raw_df)


def enrich_as_of(
    trips_df: DataFrame, zone_versions_df: DataFrame, raw_df: DataFrame | None = None
) -> DataFrame:
    """Like `enrich`, but use as-of joins to get the zone versions valid at pickup and dropoff."""
    suffixes = {"zone_name": "zone", "borough": "borough", "version": "version"}
    periods = Periods.exclusive(
        zone_versions_df.select(LOCATION, START, END, *suffixes), LOCATION
    )
    enriched_df = trips_df
    keys_df = trips_df if raw_df is None else with_lazy_timestamps(raw_df)
    for role, location_column in LOCATION_COLUMN_BY_ROLE.items():
        aliases = {name: f"{role}_{suffix}" for name, suffix in suffixes.items()}
        enriched_df = periods.as_of(
            enriched_df, location_column, f"{role}_ts", aliases, keys_from=keys_df
        )
    version_columns = [f"{role}_version" for role in LOCATION_COLUMN_BY_ROLE]
    return enriched_df.select(
        *enriched_df.drop(*version_columns).columns, *version_columns
    )


def with_lazy_timestamps(raw_df: DataFrame) -> DataFrame:
    """Add the staged timestamp columns lazily, so that sampling parses only the sampled rows."""
    return raw_df.withColumns(
        {
            name: parse_timestamp(raw_name)
            for name, raw_name in RAW_TIMESTAMP_COLUMNS.items()
        }
    )


def read_staged(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the staged layer from the tables in `data_dir`."""
    return stage(RAW_TRIPS.read(spark, data_dir), keep)


def read_clean(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the clean layer from the tables in `data_dir`."""
    return clean(read_staged(spark, data_dir, keep))


def read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched layer from the tables in `data_dir`."""
    return curate(RAW_TRIPS.read(spark, data_dir), read_zone_names(spark, data_dir))
