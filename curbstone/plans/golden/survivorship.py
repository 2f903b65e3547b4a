"""Rebuild the golden tables from the governed zones to propagate steward changes to trips.

The output has one active mapping per location and one current record per golden zone, so joins
to trips never fan out. Superseded mappings and records are deactivated rather than deleted, and
the rebuild is idempotent.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.operators.periods import START
from curbstone.operators.running import rows_before, with_running_aggregates
from curbstone.plans.golden.resolution import resolve_locations
from curbstone.plans.zones import LOCATION


class GoldenTables(NamedTuple):
    """A crosswalk and the golden records it references."""

    crosswalk: DataFrame
    golden: DataFrame


def build(history: DataFrame, existing: GoldenTables) -> GoldenTables:
    """Build updated golden tables from the governed `history` and the `existing` tables."""
    governed = history.where("is_current").withColumnRenamed(LOCATION, "location_id")
    mappings = runtime.checkpoint(_select_surviving_mappings(governed, existing))
    records = _select_surviving_records(
        governed.join(mappings, "location_id"), existing.golden
    )
    return GoldenTables(
        _supersede(existing.crosswalk, mappings, "active_flag"),
        _supersede(existing.golden, records, "current_flag"),
    )


def _select_surviving_mappings(
    governed: DataFrame, existing: GoldenTables
) -> DataFrame:
    """Select one golden zone ID per mapped or governed location.

    Prefer active mappings that resolve to a current record, breaking ties by lowest ID. Unmapped
    governed locations are assigned new IDs greater than any previously used.
    """
    priority = F.struct(~F.col("resolved"), "golden_zone_id")
    survivors = runtime.checkpoint(
        resolve_locations(*existing)
        .where(F.isnotnull("golden_zone_id"))
        .groupBy("location_id")
        .agg(F.min_by("golden_zone_id", priority).alias("golden_zone_id"))
    )
    used_ids = existing.crosswalk.unionByName(existing.golden, allowMissingColumns=True)
    next_id = (used_ids.agg(F.max("golden_zone_id")).first()[0] or 0) + 1
    unmapped = governed.select("location_id").join(
        survivors, "location_id", "left_anti"
    )
    numbered = with_running_aggregates(
        unmapped, [], ["location_id"], {"position": rows_before()}
    )
    return survivors.union(numbered.select("location_id", F.col("position") + next_id))


def _select_surviving_records(members: DataFrame, golden: DataFrame) -> DataFrame:
    """Select one name and borough per golden zone ID.

    Values come from one of the zone's governed locations, preferring approved versions, then the
    most recent. A zone with no governed locations keeps its most complete current record.
    """
    name = F.col("zone_name").alias("canonical_zone_name")
    candidates = members.select(
        "golden_zone_id", name, "borough", "approved_at", START
    ).unionByName(
        golden.where(F.col("current_flag") & F.isnotnull("golden_zone_id")),
        allowMissingColumns=True,
    )
    priority = F.struct(
        F.isnotnull("approved_at"), START, "canonical_zone_name", "borough"
    )
    survivors = candidates.groupBy("golden_zone_id").agg(F.max(priority).alias("best"))
    return survivors.select(
        "golden_zone_id", "best.canonical_zone_name", "best.borough"
    )


def _supersede(existing: DataFrame, survivors: DataFrame, flag_col: str) -> DataFrame:
    """Union and deduplicate both inputs, setting `flag_col` to true only for `survivors`."""
    inactive = existing.withColumn(flag_col, F.lit(False))
    flagged = survivors.withColumn(flag_col, F.lit(True)).unionByName(inactive)
    return flagged.groupBy(*survivors.columns).agg(F.bool_or(flag_col).alias(flag_col))
