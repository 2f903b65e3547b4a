"""Repair the bulk history table and reconcile it against the governed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.errors import IntegrityError
from curbstone.functions.columns import first_matching_label
from curbstone.operators.integrity import find_broken_version_chains
from curbstone.operators.repair import repair
from curbstone.plans.zones import LOCATION, ZONES
from curbstone.sources.run_store import RunStore


def write_repaired_history(history: DataFrame, store: RunStore) -> DataFrame:
    """Write a repaired copy of `history` and the dropped rows, and return the repaired copy.

    The run is only committed if every location has one current row and contiguous periods.
    """
    repaired, dropped = repair(history, ZONES)
    with store.run("repair") as run:
        repaired = run.write("repaired", repaired)
        run.write("dropped", dropped)
        if violation := find_broken_version_chains(repaired, LOCATION).first():
            raise IntegrityError(f"the repaired table is not sound: {violation}")
    return repaired


def find_attribute_drift(bulk: DataFrame, governed: DataFrame) -> DataFrame:
    """Return locations whose current attributes differ between the tables, with a ``status``."""

    def summarize_current(history: DataFrame, side: str) -> DataFrame:
        row_count = F.count("*")
        content = F.when(row_count == 1, F.first(ZONES.content()))
        return (
            history.where(F.col("is_current") & F.isnotnull(LOCATION))
            .groupBy(LOCATION)
            .agg(row_count.alias(f"{side}_rows"), content.alias(side))
        )

    status = first_matching_label(
        {
            "bulk_ambiguous": F.col("bulk_rows") > 1,
            "bulk_only": F.isnull("governed_rows"),
            "governed_only": F.isnull("bulk_rows"),
            "differs": ZONES.comparable(F.col("bulk"))
            != ZONES.comparable(F.col("governed")),
        }
    )
    attributes = (
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("bulk", "governed")
        for name in ZONES.attributes
    )
    return (
        summarize_current(bulk, "bulk")
        .join(summarize_current(governed, "governed"), LOCATION, "full")
        .select(LOCATION, status.alias("status"), *attributes)
        .where(F.isnotnull("status"))
    )
