"""Jobs that validate, preview and apply stewardship requests."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.times import time_literal
from curbstone.operators import stewardship
from curbstone.operators.stewardship import APPROVE, ROLLBACK, UPSERT
from curbstone.plans.stewardship.master_tables import (
    AUDIT_TABLE,
    HISTORY_TABLE,
    MasterData,
)
from curbstone.plans.stewardship.table import GovernedHistory
from curbstone.plans.zones import LOCATION, ZONES
from curbstone.sources.run_store import RunStore
from curbstone.sources.tables import VERSION_AUDIT, ZONE_REQUESTS, ZONE_VERSIONS


def lookup_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored version that each pending request references."""
    history = ZONE_VERSIONS.read(spark, data_dir)
    return stewardship.get_referenced_versions(
        _requests(spark, data_dir).distinct(), history, ZONES
    )


def reject_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pending request independently and return the failures with their errors."""
    history = ZONE_VERSIONS.read(spark, data_dir)
    validated = stewardship.validate_requests(
        _requests(spark, data_dir).distinct(), history, ZONES
    )
    return validated.where(F.isnotnull("error")).select("request_id", "action", "error")


def creating_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the pending upserts that would create a location."""
    return _preview_upserts(spark, data_dir, "created")


def confirming_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the pending upserts with unchanged attributes, and the version each one matches."""
    return _preview_upserts(spark, data_dir, "unchanged")


def changing_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the pending upserts that would supersede a version, with the new version number."""
    return _preview_upserts(spark, data_dir, "changed")


def pending_audit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the audit entries that the pending requests would generate."""
    history = ZONE_VERSIONS.read(spark, data_dir)
    decisions = stewardship.resolve_request_outcomes(
        _requests(spark, data_dir).distinct(), history, ZONES
    )
    return stewardship.audit_entries(decisions, ZONES)


def scd2_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the pending upserts as SCD Type 2; unchanged locations only get a metadata update."""
    return _apply(spark, data_dir, out_dir, UPSERT)


def scd2_approve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the pending approvals to the versions they reference."""
    return _apply(spark, data_dir, out_dir, APPROVE)


def scd2_rollback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the pending rollbacks, each of which inserts a copy of an earlier version."""
    return _apply(spark, data_dir, out_dir, ROLLBACK)


def stewardship_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all pending requests as a batch, with the same result as applying them sequentially."""
    return _apply(spark, data_dir, out_dir)


def history_from_upserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a governed table from scratch by replaying the upsert log."""
    table = GovernedHistory(RunStore(spark, out_dir))
    table.apply(_requests(spark, data_dir, UPSERT))
    return table.read()


def stewardship_audit_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all pending requests and return the entries they append to the audit log."""
    table = GovernedHistory(RunStore(spark, out_dir))
    table.adopt(
        ZONE_VERSIONS.read(spark, data_dir), VERSION_AUDIT.read(spark, data_dir)
    )
    table.apply(_requests(spark, data_dir))
    return table.audit().where(F.isnotnull("request_id"))


def load_master_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Load the history and audit log into catalog tables and return the history table."""
    return _open_master_data(spark, data_dir, out_dir, namespace, "loaded").read()


def create_master_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Create and load the master data namespace, then profile the columns of both tables.

    The create step runs again after the load, as it would on every redeployment.
    """
    master_data = _open_master_data(spark, data_dir, out_dir, namespace, "created")
    namespace = MasterData(master_data.store, master_data.namespace).namespace
    return HISTORY_TABLE.describe(spark, namespace).union(
        AUDIT_TABLE.describe(spark, namespace)
    )


def steward_master_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
    cutoffs: Sequence[datetime] = (datetime(2024, 4, 8),),
    as_of: datetime = datetime(2024, 4, 15),
    days: int = 30,
) -> DataFrame:
    """Apply the requests to the master tables and query the result through the catalog.

    Runs one batch for the requests before each cutoff, then one for the rest. A new session then
    looks up each location's history for the `days` before `as_of` and counts its audit entries.
    """
    master_data = _open_master_data(spark, data_dir, out_dir, namespace, "stewarded")
    master_data.publish_lookup()
    requests = _requests(spark, data_dir)
    for cutoff in cutoffs:
        master_data.apply(requests.where(F.col("requested_at") < time_literal(cutoff)))
    master_data.apply(requests)

    reader_session = spark.newSession()
    reader_session.conf.set(
        "spark.sql.shuffle.partitions", runtime.get_shuffle_partitions(spark)
    )
    reader_session.catalog.setCurrentDatabase(master_data.namespace)
    return reader_session.sql(f"""
        WITH locations AS (
            SELECT DISTINCT {LOCATION} AS id FROM {ZONE_VERSIONS.name}
        ), logged AS (
            SELECT record_bk, count(*) AS entries FROM {VERSION_AUDIT.name}
            WHERE entity = '{ZONES.entity}' GROUP BY record_bk
        )
        SELECT found.*, zeroifnull(entries) AS audit_entries
        FROM locations
        LEFT JOIN logged ON record_bk = string(id)
        JOIN LATERAL zone_history(
            id, TIMESTAMP_NTZ '{as_of - timedelta(days)}', TIMESTAMP_NTZ '{as_of}'
        ) found
        """)


def _requests(
    spark: SparkSession, data_dir: str, action: str | None = None
) -> DataFrame:
    requests = ZONE_REQUESTS.read(spark, data_dir)
    return requests.where(F.col("action") == action) if action else requests


def _apply(
    spark: SparkSession, data_dir: str, out_dir: str | None, action: str | None = None
) -> DataFrame:
    table = GovernedHistory(RunStore(spark, out_dir))
    table.adopt(ZONE_VERSIONS.read(spark, data_dir))
    table.apply(_requests(spark, data_dir, action))
    return table.read()


def _preview_upserts(spark: SparkSession, data_dir: str, outcome: str) -> DataFrame:
    upserts = _requests(spark, data_dir, UPSERT).distinct()
    return (
        stewardship.resolve_request_outcomes(
            upserts, ZONE_VERSIONS.read(spark, data_dir), ZONES
        )
        .where(F.col("outcome") == outcome)
        .select(
            "request_id",
            "requested_at",
            LOCATION,
            "version",
            *ZONES.attributes,
            "actor",
        )
    )


def _open_master_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    namespace: str | None,
    job_label: str,
) -> MasterData:
    """Open the master data namespace, creating and seeding its tables as needed.

    The default name is derived from `out_dir`, so jobs writing to the same directory share it.
    Without `out_dir`, it is derived from `data_dir` and `job_label` to isolate each job's trial runs.
    """
    namespace_key = out_dir.rstrip("/") if out_dir else f"{job_label} {data_dir}"
    namespace = (
        namespace or f"master_data_{sha256(namespace_key.encode()).hexdigest()[:12]}"
    )
    if spark.catalog.databaseExists(namespace):
        out_dir = spark.catalog.getDatabase(namespace).locationUri
    master_data = MasterData(RunStore(spark, out_dir), namespace)
    master_data.adopt(
        ZONE_VERSIONS.read(spark, data_dir), VERSION_AUDIT.read(spark, data_dir)
    )
    return master_data
