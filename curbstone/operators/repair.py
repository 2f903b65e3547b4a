"""Repair a versioned table that has duplicate rows, gaps or inconsistent version numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.columns import explode_variants
from curbstone.operators.lookup import Lookup
from curbstone.operators.periods import END, START, period_columns
from curbstone.operators.versioning import Dimension, track_changes


def repair(history_df: DataFrame, dimension: Dimension) -> tuple[DataFrame, DataFrame]:
    """Rebuild versions and validity periods from start times; return the table and dropped rows.

    A dropped row's ``reason`` is ``missing_value``, ``same_start`` (another row with the same key
    and start time has a higher version or sorts first) or ``no_change``.
    """
    # Count exact duplicates instead of ranking them, so no single task has to process them all.
    distinct_df = runtime.checkpoint(
        history_df.groupBy(*history_df.columns).agg(
            F.count("*").alias("_copies"), F.struct(*history_df.columns).alias("_row")
        )
    )
    sort_key = F.struct(-F.col("version").cast("bigint"), dimension.content(), "_row")
    deduplicated_df = runtime.checkpoint(
        distinct_df.where(~dimension.incomplete())
        .groupBy(dimension.key, START)
        .agg(F.min_by("_row", sort_key).alias("_winner"))
        .select("_winner.*", "_winner")
    )
    survivors = Lookup.computed(track_changes(deduplicated_df, dimension, [START]))
    repaired_df = (
        survivors.rows.where("opens")
        .withColumns(period_columns(F.col(START), F.col("ends_at")))
        .select(
            dimension.key, "version", *dimension.attributes, START, END, "is_current"
        )
    )
    return repaired_df, _dropped(distinct_df, survivors, dimension)


def _dropped(
    distinct_df: DataFrame, survivors: Lookup, dimension: Dimension
) -> DataFrame:
    """Return every input row that does not become a version, including duplicates, with a reason."""
    join_keys = [dimension.key, START]
    is_survivor = F.col("_row").eqNullSafe(F.col("_winner"))
    drop_reason = F.when(dimension.incomplete(), "missing_value").otherwise(
        "same_start"
    )
    drop_counts = explode_variants(
        [
            {
                "reason": drop_reason,
                "_dropped": F.col("_copies") - is_survivor.cast("bigint"),
            },
            {
                "reason": F.lit("no_change"),
                "_dropped": (is_survivor & ~F.col("opens")).cast("bigint"),
            },
        ]
    )
    joined_df = survivors.select(*join_keys, "_winner", "opens").join_to(
        distinct_df, join_keys
    )
    return _replicate_rows(joined_df.select("_row.*", drop_counts), "_dropped")


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, splitting large counts across tasks first."""
    chunk_size = runtime.get_max_group_rows(df.sparkSession)
    offsets = F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(chunk_size)))
    copies = F.explode(
        F.sequence(
            F.lit(1), F.least(F.col(count_col) - F.col("_offset"), F.lit(chunk_size))
        )
    )
    chunks_df = df.where(F.col(count_col) > 0).withColumn("_offset", offsets)
    repartitioned_df = chunks_df.repartition(
        runtime.get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    return repartitioned_df.withColumn("_copy", copies).drop(
        count_col, "_offset", "_copy"
    )
