"""Entry points for audit log reporting and archiving."""

from pyspark.sql import DataFrame, SparkSession

from curbstone.plans.audit import entries
from curbstone.sources.run_store import RunStore
from curbstone.sources.tables import VERSION_AUDIT, ZONE_VERSIONS


def audit_details_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each entry's JSON details into typed columns."""
    return entries.flatten_details(
        VERSION_AUDIT.read(spark, data_dir).drop("reason").distinct()
    )


def audit_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List versions whose creation is not logged exactly once, and entries matching no version."""
    history = ZONE_VERSIONS.read(spark, data_dir)
    audit_log = VERSION_AUDIT.read(spark, data_dir)
    return entries.reconcile_versions(history, audit_log)


def audit_approval_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List versions whose stored approval does not match their latest logged approval."""
    history = ZONE_VERSIONS.read(spark, data_dir)
    audit_log = VERSION_AUDIT.read(spark, data_dir)
    return entries.reconcile_approvals(history, audit_log)


def expected_audit_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the JSON details of each version's creation, for backfilling the audit log."""
    return entries.build_expected_details(ZONE_VERSIONS.read(spark, data_dir))


def audit_latest_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest action on each master record, with its actor, timestamp and reason."""
    return entries.get_latest_actions(VERSION_AUDIT.read(spark, data_dir))


def steward_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each actor's upserts, approvals and rollbacks per month."""
    return entries.summarize_monthly_activity(VERSION_AUDIT.read(spark, data_dir))


def archive_audit_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add an export's new entries to the append-only archive and return the full archive."""
    store = RunStore(spark, out_dir)
    archived = store.appended("archive", VERSION_AUDIT.schema)
    export = VERSION_AUDIT.read(spark, data_dir).distinct()
    with store.run("export") as run:
        run.write("archive", export.join(archived, "audit_id", "left_anti"))
    return store.appended("archive", VERSION_AUDIT.schema)
