"""Storage for the governed zone table and its audit log."""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.errors import RefusedRequestError
from curbstone.functions.times import utc_now
from curbstone.operators.stewardship import (
    APPROVE,
    ROLLBACK,
    UPSERT,
    apply_decisions,
    audit_entries,
    resolve_request_outcomes,
)
from curbstone.plans.zones import LOCATION, ZONES
from curbstone.sources.run_store import Run, RunStore
from curbstone.sources.tables import VERSION_AUDIT, ZONE_REQUESTS, ZONE_VERSIONS

_DECISIONS_SCHEMA = f"{ZONE_REQUESTS.ddl}, outcome string, error string, version int"
# Part of the storage layout: changing this breaks compatibility with existing tables.
_NUM_BUCKETS = 16


def location_bucket(location_column: str) -> Column:
    """Return the hash bucket of the governed table that holds all versions of a location."""
    return F.pmod(
        F.xxhash64(F.col(location_column).cast("bigint")), F.lit(_NUM_BUCKETS)
    ).cast("int")


class GovernedHistory:
    """The governed zone table in `store`, hash-partitioned by location.

    Each run commits its modified partitions, audit entries and request outcomes together. The
    recorded outcomes prevent a request from being applied twice.
    """

    def __init__(self, store: RunStore):
        self.store = store

    def adopt(self, history: DataFrame, audit: DataFrame | None = None) -> bool:
        """Seed the table from an existing history and audit log. Return False if it exists."""
        if self.store.runs("history"):
            return False
        with self.store.run("adopt") as run:
            _write_buckets(run, history)
            if audit is not None:
                run.write("audit", audit)
        return True

    def apply(self, requests: DataFrame, strict: bool = False) -> bool:
        """Apply unprocessed `requests` in chronological order. Return False if there are none.

        Rejected requests are quarantined. If `strict`, any rejection raises `RefusedRequestError`
        instead, and nothing is committed.
        """
        pending = requests.distinct().join(self.decisions(), "request_id", "left_anti")
        # Approvals carry no location ID, so they can affect any partition.
        pending, metrics = runtime.checkpoint_with_metrics(
            pending,
            buckets=F.collect_set(location_bucket(LOCATION)),
            approvals=F.count_if(F.col("action") == APPROVE),
        )
        if not metrics["buckets"]:
            return False
        candidates = self.read(None if metrics["approvals"] else metrics["buckets"])
        with self.store.run("requests") as run:
            changed_buckets = F.collect_set(
                F.when(F.isnull("error"), location_bucket("record"))
            )
            decisions, observation = runtime.observe(
                resolve_request_outcomes(pending, candidates, ZONES),
                buckets=changed_buckets,
            )
            decisions = run.write("decisions", decisions)
            rejected = decisions.where(F.isnotnull("error")).select(
                *requests.columns, "error"
            )
            if strict and (
                first := rejected.orderBy("requested_at", "request_id").first()
            ):
                raise RefusedRequestError(f"{first.error}: {first}")
            history = self.read(observation.get["buckets"])
            _write_buckets(run, apply_decisions(history, decisions, ZONES))
            entries = audit_entries(decisions, ZONES)
            run.write("audit", entries.sortWithinPartitions("record_bk", "at_ts"))
            run.write("quarantine", rejected)
        return True

    def upsert(
        self,
        location_id: int,
        zone_name: str,
        borough: str,
        service_zone: str | None,
        actor: str,
        reason: str | None = None,
        at: datetime | None = None,
    ) -> None:
        """Insert a location, or add a new version if any of its attributes changed."""
        attributes = dict(zip(ZONES.attributes, (zone_name, borough, service_zone)))
        self._call(UPSERT, {LOCATION: location_id, **attributes}, actor, reason, at)

    def approve(
        self,
        sk_zone_id: str,
        actor: str,
        reason: str | None = None,
        at: datetime | None = None,
    ) -> None:
        """Approve the version with the given surrogate key."""
        self._call(APPROVE, {ZONES.surrogate_key: sk_zone_id}, actor, reason, at)

    def roll_back(
        self,
        location_id: int,
        target_version: int,
        actor: str,
        reason: str | None = None,
        at: datetime | None = None,
    ) -> None:
        """Insert a copy of `target_version` as the location's current version."""
        payload = {LOCATION: location_id, "target_version": target_version}
        self._call(ROLLBACK, payload, actor, reason, at)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Read the full version history, optionally filtered to `buckets`."""
        history = self._partitioned()
        if buckets is not None:
            history = history.where(F.col("bucket").isin(buckets))
        return history.select(*ZONE_VERSIONS.schema.names)

    def audit(self) -> DataFrame:
        """Read the audit log. Entries seeded by `adopt` have a null ``request_id``."""
        return self.store.appended("audit", f"request_id bigint, {VERSION_AUDIT.ddl}")

    def decisions(self) -> DataFrame:
        """Return every processed request with its ``outcome`` and affected ``version``."""
        return self.store.appended("decisions", _DECISIONS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the rejected requests with their ``error``."""
        return self.store.appended("quarantine", f"{ZONE_REQUESTS.ddl}, error string")

    def _partitioned(self) -> DataFrame:
        return self.store.partitioned("history", f"{ZONE_VERSIONS.ddl}, bucket int")

    def _call(
        self,
        action: str,
        payload: dict,
        actor: str,
        reason: str | None,
        at: datetime | None,
    ) -> None:
        # Use negative IDs to avoid collisions with a request feed's incrementing IDs.
        metadata = {
            "request_id": -(uuid.uuid4().int >> 65),
            "requested_at": at or utc_now(),
        }
        request = {
            **metadata,
            "action": action,
            **payload,
            "actor": actor,
            "reason": reason,
        }
        self.apply(
            self.store.spark.createDataFrame([request], ZONE_REQUESTS.schema),
            strict=True,
        )


def _write_buckets(run: Run, history: DataFrame) -> None:
    # Rebalance to write one file per small partition and split large partitions across tasks.
    bucketed = history.withColumn("bucket", location_bucket(LOCATION)).hint(
        "rebalance", "bucket"
    )
    # Files have no indexes, so sort them to let a lookup by location skip most row groups.
    run.write(
        "history",
        bucketed.sortWithinPartitions("bucket", LOCATION, "version"),
        ["bucket"],
    )
