"""SCD Type 2 versioning from full snapshots, each identified by its ``snapshot_ts``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.columns import first_matching_label
from curbstone.functions.identifiers import next_version
from curbstone.operators.lookup import Lookup, update_matched
from curbstone.operators.periods import END, START, period_columns
from curbstone.operators.running import sum_before, with_running_aggregates
from curbstone.operators.versioning import Dimension, track_changes


def get_valid_rows(snapshots_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the rows that have all required values and a unique key within their snapshot."""
    key_cols = ["snapshot_ts", dimension.key]
    value_aggs = (
        F.first(name).alias(name)
        for name in snapshots_df.columns
        if name not in key_cols
    )
    return (
        snapshots_df.groupBy(*key_cols)
        .agg(F.count("*").alias("_copies"), *value_aggs)
        .where((F.col("_copies") == 1) & ~dimension.incomplete())
        .select(*snapshots_df.columns)
    )


def get_invalid_rows(
    snapshots_df: DataFrame, dimension: Dimension, null_errors: Mapping[str, str]
) -> DataFrame:
    """Return the rows with a null or duplicate key or a null required attribute, with an ``error``.

    `null_errors` maps each required attribute to the error reported when it is null.
    """
    key_cols = ["snapshot_ts", dimension.key]
    counts_df = snapshots_df.groupBy(*key_cols).agg(F.count("*").alias("_copies"))
    error = first_matching_label(
        {
            "null_key": F.isnull(dimension.key),
            "repeated_key": F.isnotnull("_copies"),
            **{null_errors[name]: F.isnull(name) for name in dimension.required},
        }
    )
    joined_df = Lookup.computed(counts_df.where("_copies > 1")).join_to(
        snapshots_df, key_cols
    )
    return joined_df.select(*snapshots_df.columns, error.alias("error")).where(
        F.isnotnull("error")
    )


def compare_with_current(
    valid_df: DataFrame, history_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add ``stored_version``, ``stored_content``, ``equals_stored`` and ``is_stale`` to each row.

    A row is stale if it is older than its key's current row. A corrupt table can have several
    current rows per key. These are aggregated before the join, using the highest version and the
    latest start time, and ``equals_stored`` is only true if the row matches all of them.
    """
    comparable = dimension.comparable()
    current_df = (
        history_df.where("is_current")
        .groupBy(dimension.key)
        .agg(
            F.max(F.struct("version", dimension.content().alias("content"))).alias(
                "_newest"
            ),
            F.max(START).alias("_since"),
            F.when(F.min(comparable) == F.max(comparable), F.min(comparable)).alias(
                "_common"
            ),
        )
    )
    return valid_df.join(current_df, dimension.key, "left").select(
        *valid_df.columns,
        F.col("_newest.version").alias("stored_version"),
        F.col("_newest.content").alias("stored_content"),
        comparable.eqNullSafe(F.col("_common")).alias("equals_stored"),
        (F.col("snapshot_ts") < F.col("_since")).eqNullSafe(True).alias("is_stale"),
    )


def preview_changes(compared_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one compared snapshot's new and changed rows, with their previous and next versions."""
    return compared_df.where(~F.col("equals_stored")).select(
        dimension.key,
        *dimension.attributes,
        F.isnull("stored_version").alias("is_new"),
        F.isnotnull("stored_version").alias("is_changed"),
        F.col("stored_version").alias("prev_version"),
        next_version("stored_version").alias("next_version"),
    )


def build_new_versions(compared_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build new versions from any number of compared snapshots, with the content they replace."""
    tracked_df = track_changes(
        compared_df,
        dimension,
        ["snapshot_ts"],
        F.col("stored_version"),
        F.col("equals_stored"),
    )
    previous_content = F.coalesce("replaced", "stored_content")
    validity_cols = period_columns(F.col("snapshot_ts"), F.col("ends_at"))
    return tracked_df.where("opens").withColumns(
        {"replaced": previous_content, **validity_cols}
    )


def close_superseded_versions(
    history_df: DataFrame, new_versions_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the history with each key's current rows closed at the start of its first new version."""
    end_times_df = new_versions_df.groupBy(dimension.key).agg(
        F.min(START).alias("_closed_at")
    )
    return update_matched(
        history_df,
        Lookup.computed(end_times_df),
        [dimension.key],
        {END: F.col("_closed_at"), "is_current": F.lit(False)},
        condition=F.col("is_current"),
    )


def build_refresh_report(snapshots_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Count new, changed, unchanged and absent keys per snapshot, starting from an empty table."""
    tracked_df = track_changes(
        get_valid_rows(snapshots_df, dimension), dimension, ["snapshot_ts"]
    )
    creates_version = F.col("opens")
    is_first_version = F.col("version") == 1
    change_counts_df = tracked_df.groupBy("snapshot_ts").agg(
        F.count_if(creates_version & is_first_version).alias("new_keys"),
        F.count_if(creates_version & ~is_first_version).alias("changed_keys"),
        F.count_if(~creates_version).alias("unchanged_keys"),
    )
    input_counts_df = snapshots_df.groupBy("snapshot_ts").agg(
        F.count("*").alias("delivered_rows")
    )
    counts_df = runtime.checkpoint(
        input_counts_df.join(change_counts_df, "snapshot_ts", "left").fillna(0)
    )
    matched_key_count = F.col("changed_keys") + F.col("unchanged_keys")
    return with_running_aggregates(
        counts_df, [], ["snapshot_ts"], {"known": sum_before("new_keys")}
    ).select(
        "snapshot_ts",
        "delivered_rows",
        (F.col("delivered_rows") - F.col("new_keys") - matched_key_count).alias(
            "rejected_rows"
        ),
        "new_keys",
        "changed_keys",
        "unchanged_keys",
        (F.col("known") - matched_key_count).alias("absent_keys"),
    )
