"""Reports on an audit log export, which may contain duplicate entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.columns import evaluate_once, first_matching_label
from curbstone.functions.json_text import parse_json_fields, json_string
from curbstone.functions.text import blank_if_null
from curbstone.functions.times import truncate_to_month
from curbstone.operators.stewardship import APPROVE, ROLLBACK, UPSERT, audit_details
from curbstone.plans.zones import LOCATION, ZONES

VERSION_MEMBERS = (
    "created_version",
    "closed_version",
    "new_version",
    "approved_version",
    "from_version",
    "to_target_version",
)


def flatten_details(entries: DataFrame) -> DataFrame:
    """Flatten the JSON ``details`` into one typed column per field."""
    details_schema = ", ".join(
        [*(f"{name} int" for name in VERSION_MEMBERS), "sk variant"]
    )
    parsed = entries.select(
        "*", evaluate_once(members=parse_json_fields("details", details_schema))
    )
    return parsed.select(
        *entries.drop("details").columns,
        *(f"members.{name}" for name in VERSION_MEMBERS),
        json_string(F.col("members.sk")).alias("sk"),
    )


def get_zone_events(entries: DataFrame) -> DataFrame:
    """Return entries that create or approve a zone version; ``version`` is null if unparseable."""
    is_approval = F.col("action") == APPROVE
    new_version = F.coalesce("new_version", "created_version")
    is_zone_event = (F.col("entity") == ZONES.entity) & F.col("action").isin(
        UPSERT, APPROVE, ROLLBACK
    )
    return flatten_details(entries.where(is_zone_event)).select(
        "audit_id",
        "record_bk",
        F.when(is_approval, F.col("approved_version"))
        .otherwise(new_version)
        .alias("version"),
        "at_ts",
        "actor",
        is_approval.alias("is_approval"),
    )


def reconcile_versions(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Find versions whose creation is not logged exactly once, and entries matching no version."""
    join_keys = ["record_bk", "version"]
    entry_counts = (
        get_zone_events(entries.where(F.col("action") != APPROVE))
        .groupBy(*join_keys)
        .agg(F.count_distinct("audit_id").alias("entries"))
    )
    stored_versions = history.select(
        F.col(LOCATION).cast("string").alias("record_bk"),
        "version",
        F.lit(True).alias("stored"),
    )
    issue = first_matching_label(
        {
            "unreadable": F.isnull("version"),
            "unknown_version": F.isnull("stored"),
            "unlogged": F.col("entries") == 0,
            "logged_repeatedly": F.col("entries") > 1,
        }
    )
    return (
        stored_versions.join(entry_counts, join_keys, "full")
        .fillna(0, ["entries"])
        .select(*join_keys, issue.alias("issue"), "entries")
        .where(F.isnotnull("issue"))
    )


def reconcile_approvals(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Find versions whose stored approval does not match their latest logged approval."""
    latest_approvals = (
        get_zone_events(entries.where(F.col("action") == APPROVE))
        .groupBy("record_bk", "version")
        .agg(F.max(F.struct("at_ts", "audit_id", "actor")).alias("last"))
    )
    is_same_actor = F.col("approved_by").eqNullSafe(F.col("last.actor"))
    issue = first_matching_label(
        {
            "unlogged": F.isnotnull("approved_at") & F.isnull("last"),
            "not_stored": F.isnull("approved_at") & F.isnotnull("last"),
            "other_time": F.col("approved_at") != F.col("last.at_ts"),
            "other_approver": F.isnotnull("last") & ~is_same_actor,
        }
    )
    return (
        history.withColumn("record_bk", F.col(LOCATION).cast("string"))
        .join(latest_approvals, ["record_bk", "version"], "left")
        .select(
            LOCATION,
            "version",
            issue.alias("issue"),
            "approved_at",
            "approved_by",
            F.col("last.at_ts").alias("logged_at"),
            F.col("last.actor").alias("logged_by"),
        )
        .where(F.isnotnull("issue"))
    )


def build_expected_details(history: DataFrame) -> DataFrame:
    """Build the expected audit details for the creation of each stored version."""
    version = F.col("version")
    target_version = F.col("rollback_of_version")
    outcome = first_matching_label(
        {
            "restored": target_version.isNotNull(),
            "created": version == 1,
            "changed": version > 1,
        }
    )
    details = audit_details(
        outcome, version, target_version, F.col(ZONES.surrogate_key)
    )
    return history.select(LOCATION, "version", details.alias("details"))


def get_latest_actions(entries: DataFrame) -> DataFrame:
    """Return each record's latest entry, with its entry count and earliest entry timestamp."""
    entry_cols = ["audit_id", "action", "actor", "reason", "at_ts"]
    return (
        entries.select("entity", "record_bk", *entry_cols)
        .distinct()
        .groupBy("entity", "record_bk")
        .agg(
            F.max_by(F.struct(*entry_cols), F.struct("at_ts", "audit_id")).alias(
                "last"
            ),
            F.count("*").alias("entries"),
            F.min("at_ts").alias("first_at_ts"),
        )
        .select("entity", "record_bk", "last.*", "entries", "first_at_ts")
    )


def summarize_monthly_activity(entries: DataFrame) -> DataFrame:
    """Count entries by action, distinct records and missing reasons per actor and month."""

    def count_action(action: str) -> Column:
        return F.count_if(F.col("action") == action)

    month = truncate_to_month("at_ts").alias("activity_month")
    is_missing_reason = (blank_if_null("reason") == "").alias("unexplained")
    return (
        entries.select(
            "audit_id",
            "entity",
            "record_bk",
            "action",
            "actor",
            month,
            is_missing_reason,
        )
        .distinct()
        .groupBy("actor", "activity_month")
        .agg(
            F.count("*").alias("entries"),
            count_action(UPSERT).alias("upserts"),
            count_action(APPROVE).alias("approvals"),
            count_action(ROLLBACK).alias("rollbacks"),
            F.count_distinct("entity", "record_bk").alias("records"),
            F.count_if("unexplained").alias("unexplained"),
        )
    )
