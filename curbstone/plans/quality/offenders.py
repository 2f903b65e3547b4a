"""Detection of invalid and duplicate trips for correction at the source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.errors import IntegrityError
from curbstone.functions.columns import any_of, explode_variants, matching_labels
from curbstone.plans.trips.layers import (
    AMOUNT,
    CLEAN_TRIPS,
    DISTANCE,
    NULL_TIME,
    RAW_TIMESTAMP_COLUMNS,
    STAGED_TRIPS,
    TIME_ORDER,
    clean,
    stage,
)
from curbstone.sources.run_store import RunStore


def quarantine(raw: DataFrame, store: RunStore) -> DataFrame:
    """Write clean and rejected trips separately; return the rejected ones with ``failed_rules``.

    Nothing is published unless the row counts of the two tables add up to the input row count.
    """
    failure_conditions = {
        NULL_TIME.name: NULL_TIME.fails(),
        TIME_ORDER.name: TIME_ORDER.is_broken(),
        DISTANCE.name: DISTANCE.fails(),
        AMOUNT.name: AMOUNT.fails(),
    }
    rejected_trips = (
        stage(raw, keep=[*RAW_TIMESTAMP_COLUMNS.values(), "loaded_at"])
        .where(any_of(failure_conditions.values()))
        .withColumn(
            "failed_rules", F.array_join(matching_labels(failure_conditions), ",")
        )
    )
    with store.run("quarantine") as run:
        clean_trips = run.write(CLEAN_TRIPS.name, clean(stage(raw)))
        rejected_trips = run.write("quarantine", rejected_trips)
        output_count = clean_trips.count() + rejected_trips.count()
        input_count = raw.count()
        if output_count != input_count:
            raise IntegrityError(
                f"{input_count} trips were delivered, but {output_count} were stored"
            )
    return rejected_trips


def find_unparseable_timestamps(raw: DataFrame) -> DataFrame:
    """Count each unparseable timestamp by vendor and column, with its first and last load time."""
    exploded_timestamps = explode_variants(
        {
            "column_name": F.lit(raw_column),
            "raw_text": raw_column,
            "parsed": parsed_column,
        }
        for parsed_column, raw_column in RAW_TIMESTAMP_COLUMNS.items()
    )
    return (
        stage(raw, keep=[*RAW_TIMESTAMP_COLUMNS.values(), "loaded_at"])
        .where(NULL_TIME.fails())
        .select("vendorid", "loaded_at", exploded_timestamps)
        .where(F.isnotnull("raw_text") & F.isnull("parsed"))
        .groupBy("vendorid", "column_name", "raw_text")
        .agg(F.count("*").alias("row_count"), *_load_time_bounds())
    )


def find_duplicates(trips: DataFrame) -> DataFrame:
    """Find trips that are identical in all staged columns, with their copy and delivery counts."""
    key_columns = STAGED_TRIPS.schema.names
    return (
        trips.groupBy(*key_columns, "loaded_at")
        .count()
        .groupBy(*key_columns)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("deliveries"),
            *_load_time_bounds(),
        )
        .where(F.col("copies") > 1)
    )


def _load_time_bounds() -> list[Column]:
    return [
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ]
