"""Batch processing of upsert, approval and rollback requests on a governed dimension.

`resolve_request_outcomes` gives each request the outcome it would have if the requests were
applied sequentially. The updated history and the audit entries are derived from those decisions.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.columns import first_matching_label
from curbstone.functions.identifiers import stable_uuid
from curbstone.functions.json_text import json_object
from curbstone.operators.lookup import Lookup, update_matched
from curbstone.operators.periods import END, START
from curbstone.operators.replay import REQUEST_ORDER, resolve_rollback_targets
from curbstone.operators.versioning import Dimension, track_changes

UPSERT = "UPSERT"
APPROVE = "APPROVE"
ROLLBACK = "ROLLBACK"

_NEW_VERSION_OUTCOMES = ("created", "changed", "restored")


def join_referenced_versions(
    requests: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Left join each request to the stored versions it references.

    Upserts and rollbacks get their record's current version as ``current_*`` columns. Rollbacks
    and approvals get their target version, matched by number or surrogate key, as ``named_*``.
    """
    key = dimension.key
    surrogate_key = dimension.surrogate_key
    base_cols = (surrogate_key, key, "version", START, "is_current")
    versions = Lookup.stored(history.select(*base_cols, *dimension.attributes))
    fields = {
        **{name: F.col(name) for name in base_cols},
        "content": dimension.content(),
    }
    current_cols, target_cols = (
        [value.alias(f"{prefix}_{name}") for name, value in fields.items()]
        for prefix in ("current", "named")
    )
    by_key = versions.where("is_current").select(key, *current_cols)
    by_version = versions.select(
        key, F.col("version").alias("target_version"), *target_cols
    )
    by_surrogate_key = versions.select(surrogate_key, *target_cols)

    rollbacks = by_version.join_to(
        requests.where(_has_action(ROLLBACK)), [key, "target_version"]
    )
    writes = _union_by_name(rollbacks, requests.where(_has_action(UPSERT)))
    return _union_by_name(
        by_key.join_to(
            writes, [key], keys_from=requests.where(_has_action(UPSERT, ROLLBACK))
        ),
        by_surrogate_key.join_to(requests.where(_has_action(APPROVE)), [surrogate_key]),
        requests.where(~_has_action(UPSERT, APPROVE, ROLLBACK)),
    )


def get_referenced_versions(
    requests: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the stored version that each request acts on, dropping unmatched requests."""

    def get_referenced_column(name: str) -> Column:
        return F.when(_has_action(UPSERT), F.col(f"current_{name}")).otherwise(
            F.col(f"named_{name}")
        )

    key_cols = (dimension.surrogate_key, dimension.key, "version")
    return (
        join_referenced_versions(requests, history, dimension)
        .select(
            "request_id",
            "action",
            *(get_referenced_column(name).alias(name) for name in key_cols),
            *(
                get_referenced_column("content")[name].alias(name)
                for name in dimension.attributes
            ),
            get_referenced_column("is_current").alias("is_current"),
        )
        .where(F.isnotnull("version"))
    )


def validate_requests(
    requests: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Validate each request independently, adding an ``error`` column that is null if valid."""
    error = first_matching_label(_error_conditions(dimension)).alias("error")
    return join_referenced_versions(requests, history, dimension).select(
        *requests.columns, error
    )


def assign_upsert_versions(
    upserts: DataFrame, dimension: Dimension, change_override: Column | None = None
) -> DataFrame:
    """Assign versions to valid upserts, given ``current_version`` and ``current_content``."""
    stored = F.col("current_content")
    version = F.col("current_version")
    equals_stored = stored.isNotNull() & (
        dimension.comparable() == dimension.comparable(stored)
    )
    return track_changes(
        upserts, dimension, REQUEST_ORDER, version, equals_stored, change_override
    )


def resolve_request_outcomes(
    requests: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Resolve the outcomes of already deduplicated `requests`, in timestamp and ID order.

    ``outcome`` is created, changed, unchanged, restored, approved or refused; refused requests
    also have an ``error``. ``record`` and ``version`` identify the version that the request
    creates, leaves unchanged or approves, and ``content`` holds the attributes of a new version.
    """
    error_conditions = _error_conditions(dimension)
    # Earlier requests in the batch may create a rollback's record and target version.
    error_conditions["no_current_row"] = _has_action(ROLLBACK) & F.isnull(dimension.key)
    del error_conditions["no_target_version"]
    is_valid_write = F.isnull("error") & _has_action(UPSERT, ROLLBACK)
    validated, metrics = runtime.checkpoint_with_metrics(
        join_referenced_versions(requests, history, dimension).select(
            *requests.columns,
            *(
                f"{prefix}_{name}"
                for prefix in ("current", "named")
                for name in ("version", "content")
            ),
            F.coalesce(f"named_{dimension.key}", dimension.key).alias("record"),
            first_matching_label(error_conditions).alias("error"),
        ),
        reaching_ahead=F.count_if(is_valid_write & _versions_ahead().isNotNull()),
    )
    writes = validated.where(is_valid_write)
    if metrics["reaching_ahead"]:
        writes = _with_in_batch_targets(writes, dimension)
    versioned = _union_by_name(
        _assign_versions_in_parallel(writes, dimension),
        validated.where(~is_valid_write).withColumn("version", F.col("named_version")),
    )
    return versioned.select(
        *requests.columns, *_outcome_columns(), "record", "version", "content"
    )


def apply_decisions(
    history: DataFrame, decisions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Apply `decisions` to the governed table and return all existing and new versions."""
    requested_at = F.col("requested_at")
    actor = F.col("actor")
    new_versions = decisions.where(
        F.col("outcome").isin(*_NEW_VERSION_OUTCOMES)
    ).select(
        version_id(dimension, F.col("record"), F.col("version"), requested_at).alias(
            dimension.surrogate_key
        ),
        F.col("record").alias(dimension.key),
        "content.*",
        "version",
        requested_at.alias(START),
        F.lit(True).alias("is_current"),
        requested_at.alias("created_at"),
        actor.alias("created_by"),
        F.col("reason").alias("change_reason"),
        F.when(_has_action(ROLLBACK), F.col("target_version")).alias(
            "rollback_of_version"
        ),
    )

    def build_updates(struct_col: str, **field_mapping: str) -> dict[str, Column]:
        return {
            name: F.when(F.isnotnull(struct_col), F.col(struct_col)[field]).otherwise(
                F.col(name)
            )
            for name, field in field_mapping.items()
        }

    updates = {
        END: F.coalesce("closed_at", END),
        "is_current": F.col("is_current") & F.isnull("closed_at"),
        **build_updates("last_write", updated_at="requested_at", updated_by="actor"),
        **build_updates(
            "approval",
            approved_at="requested_at",
            approved_by="actor",
            approval_reason="reason",
        ),
    }
    return (
        history.unionByName(new_versions, allowMissingColumns=True)
        .join(
            _aggregate_version_updates(decisions, dimension),
            [dimension.key, "version"],
            "left",
        )
        .withColumns(updates)
        .select(*history.columns)
    )


def audit_entries(decisions: DataFrame, dimension: Dimension) -> DataFrame:
    """Build one audit entry for each request that created or approved a version."""
    entity = F.lit(dimension.entity)
    details = audit_details(
        F.col("outcome"),
        F.col("version"),
        F.col("target_version"),
        F.col(dimension.surrogate_key),
    )
    return decisions.where(
        F.col("outcome").isin("approved", *_NEW_VERSION_OUTCOMES)
    ).select(
        "request_id",
        stable_uuid(entity, *REQUEST_ORDER).alias("audit_id"),
        entity.alias("entity"),
        F.col("record").cast("string").alias("record_bk"),
        "action",
        "actor",
        "reason",
        F.col("requested_at").alias("at_ts"),
        details.alias("details"),
    )


def audit_details(
    outcome: Column, version: Column, target_version: Column, surrogate_key: Column
) -> Column:
    """Build the audit log's JSON details for an outcome."""
    closed_version = version - 1
    payloads = {
        "created": json_object(created_version=version),
        "changed": json_object(closed_version=closed_version, new_version=version),
        "approved": json_object(approved_version=version, sk=surrogate_key),
        "restored": json_object(
            from_version=closed_version,
            to_target_version=target_version,
            new_version=version,
        ),
    }
    return F.coalesce(
        *(F.when(outcome == name, payload) for name, payload in payloads.items())
    )


def version_id(
    dimension: Dimension, key: Column, version: Column, start: Column
) -> Column:
    """Generate a deterministic surrogate key for a new version."""
    return stable_uuid(F.lit(dimension.entity), key, version, start)


def _has_action(*actions: str) -> Column:
    return F.col("action").isin(*actions) & F.isnotnull("action")


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _error_conditions(dimension: Dimension) -> dict[str, Column]:
    """Return the error conditions for requests joined to their versions, in precedence order."""
    return {
        "unknown_action": ~_has_action(UPSERT, APPROVE, ROLLBACK),
        "unknown_sk": _has_action(APPROVE) & F.isnull("named_version"),
        "no_current_row": _has_action(ROLLBACK) & F.isnull("current_version"),
        "no_target_version": _has_action(ROLLBACK) & F.isnull("named_version"),
        "missing_value": F.isnull("actor")
        | (_has_action(UPSERT) & dimension.incomplete()),
        "stale": F.col("requested_at") < F.col(f"current_{START}"),
    }


def _outcome_columns() -> list[Column]:
    """Build ``outcome`` and ``error`` for validated requests, once writes have been versioned."""
    is_new_version = F.col("opens")
    version = F.col("version")
    is_failed_rollback = _has_action(ROLLBACK) & ~is_new_version
    rollback_errors = {
        "no_current_row": is_failed_rollback & (version == 0),
        "no_target_version": is_failed_rollback,
    }
    error = F.coalesce("error", first_matching_label(rollback_errors))
    outcome = first_matching_label(
        {
            "refused": error.isNotNull(),
            "approved": _has_action(APPROVE),
            "restored": _has_action(ROLLBACK),
            "unchanged": ~is_new_version,
            "created": version == 1,
            "changed": version > 1,
        }
    )
    return [outcome.alias("outcome"), error.alias("error")]


def _versions_ahead() -> Column:
    """Return how far a rollback's target exceeds the stored version, or null if it does not."""
    version_gap = F.col("target_version").cast("bigint") - F.zeroifnull(
        "current_version"
    )
    return F.when(_has_action(ROLLBACK) & (version_gap > 0), version_gap)


def _assign_versions_in_parallel(writes: DataFrame, dimension: Dimension) -> DataFrame:
    """Assign versions to writes whose rollback targets are already resolved.

    A rollback is treated as an upsert of its target's content that always creates a version. It
    is a no-op if the target does not exist.
    """
    is_rollback = _has_action(ROLLBACK)
    new_content = F.when(is_rollback, F.col("named_content")).otherwise(
        dimension.content()
    )
    upserts = writes.select("*", F.struct("*").alias("_request")).withColumns(
        {name: new_content[name] for name in dimension.attributes}
    )
    versioned = assign_upsert_versions(
        upserts, dimension, F.when(is_rollback, F.isnotnull("named_version"))
    )
    return versioned.select(
        "_request.*", "opens", "version", dimension.content().alias("content")
    )


def _with_in_batch_targets(writes: DataFrame, dimension: Dimension) -> DataFrame:
    """Populate ``named_*`` for rollbacks to versions created earlier in the same batch."""
    join_keys = [dimension.key]
    dependent_keys = Lookup.computed(
        writes.groupBy(*join_keys)
        .agg(
            F.count("*").alias("_requests"), F.min(_versions_ahead()).alias("_nearest")
        )
        .where("_nearest < _requests")
    )
    if dependent_keys.is_empty:
        return writes
    max_requests_per_key = dependent_keys.rows.agg(F.max("_requests")).first()[0]
    replay_writes = dependent_keys.join_to(writes, join_keys, "left_semi").withColumn(
        "restores", _has_action(ROLLBACK)
    )
    targets = Lookup.computed(
        resolve_rollback_targets(replay_writes, dimension, max_requests_per_key)
    )
    updates = {
        "named_version": F.col("target_version"),
        "named_content": F.col("content"),
    }
    return update_matched(writes, targets, ["request_id"], updates)


def _aggregate_version_updates(decisions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the close time, latest write and latest approval for each affected version."""
    closes_previous = F.col("closes")
    supersedes_version = F.col("outcome").isin("changed", "restored")
    close_flags = F.when(supersedes_version, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    version = (F.col("version") - closes_previous.cast("int")).alias("version")
    approval = F.when(_has_action(APPROVE), F.struct(*REQUEST_ORDER, "actor", "reason"))
    return (
        decisions.where(F.col("outcome") != "refused")
        .withColumn("closes", F.explode(close_flags))
        .groupBy(F.col("record").alias(dimension.key), version)
        .agg(
            F.max(F.when(closes_previous, F.col("requested_at"))).alias("closed_at"),
            F.max(F.struct(*REQUEST_ORDER, "actor")).alias("last_write"),
            F.max(approval).alias("approval"),
        )
    )
