"""Queries over a versioned (SCD Type 2) table whose history is assumed to be valid."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.functions.columns import explode_variants
from curbstone.functions.times import days_before, time_literal
from curbstone.operators.graphs import resolve_link_chains
from curbstone.operators.lookup import Lookup
from curbstone.operators.periods import START, in_force_at, overlaps
from curbstone.operators.versioning import Dimension


def get_versions_for_keys(
    history: DataFrame, keys: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return all versions of the records whose key is in `keys`, ordered by key and version."""
    key_lookup = Lookup.computed(keys.select(dimension.key).distinct())
    return key_lookup.join_to(history, [dimension.key], "left_semi").orderBy(
        dimension.key, "version"
    )


def get_recent_versions(
    history: DataFrame, dimension: Dimension, now: datetime, days: int
) -> DataFrame:
    """Return versions in effect at any time in the `days` before `now`, ordered by key and version."""
    end = time_literal(now)
    recent = history.where(overlaps(days_before(end, days), end, now=end))
    return recent.orderBy(dimension.key, "version")


def get_versions_as_of(
    history: DataFrame, dimension: Dimension, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return a snapshot of the dimension at each of `timestamps`, identified by ``as_of_ts``.

    If several versions of a record are in effect at once, the highest version is used.
    """
    matching_timestamps = F.filter(F.array(*map(time_literal, timestamps)), in_force_at)
    return (
        history.withColumn("as_of_ts", F.explode(matching_timestamps))
        .groupBy("as_of_ts", dimension.key)
        .agg(F.max(F.struct("version", *dimension.attributes)).alias("highest"))
        .select("as_of_ts", dimension.key, "highest.*")
    )


def get_latest_approved_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each record's highest approved version and how far it lags the latest version."""
    output_cols = [
        dimension.surrogate_key,
        "version",
        *dimension.attributes,
        "approved_at",
        "approved_by",
    ]
    approved_version = F.when(F.isnotnull("approved_at"), F.col("version"))
    versions_behind = F.col("newest") - F.col("approved.version")
    return (
        history.groupBy(dimension.key)
        .agg(
            F.max_by(F.struct(*output_cols), approved_version).alias("approved"),
            F.max("version").alias("newest"),
        )
        .where(F.isnotnull("approved"))
        .select(dimension.key, "approved.*", versions_behind.alias("versions_behind"))
    )


def get_attribute_changes(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version and attribute that changed since the previous version."""
    previous_versions = history.select(
        dimension.key,
        (F.col("version") + 1).alias("version"),
        dimension.content().alias("old"),
    )
    old = dimension.comparable(F.col("old"))
    new = dimension.comparable()
    attribute_diffs = explode_variants(
        {
            "attribute": F.lit(name),
            "old_value": F.col("old")[name].cast("string"),
            "new_value": F.col(name).cast("string"),
            "differs": ~old[name].eqNullSafe(new[name]),
        }
        for name in dimension.attributes
    )
    return (
        history.join(previous_versions, [dimension.key, "version"])
        .select(
            dimension.key,
            "version",
            attribute_diffs,
            F.col(START).alias("changed_at"),
            F.col("created_by").alias("changed_by"),
            F.isnotnull("rollback_of_version").alias("is_rollback"),
        )
        .where("differs")
        .drop("differs")
    )


def resolve_rollback_origins(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Trace each rollback through its rollback chain to the original version, counting the hops."""
    key = dimension.key
    links = history.where(F.isnotnull("rollback_of_version")).select(
        key, "version", F.col("rollback_of_version").alias("origin_version")
    )
    origin_cols = ("version", "created_at", "created_by")
    origins = history.where(
        F.isnull("rollback_of_version") & ~F.col("is_current")
    ).select(key, *(F.col(name).alias(f"origin_{name}") for name in origin_cols))
    resolved_links = resolve_link_chains(links, [key], "version", "origin_version")
    return (
        Lookup.stored(origins)
        .join_to(resolved_links, [key, "origin_version"])
        .select(key, "version", *origins.columns[1:], "hops")
    )
