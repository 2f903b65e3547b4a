"""Test stewardship jobs and their persisted state against a sequential reference model."""

import json
import uuid
from collections import Counter
from datetime import datetime, timedelta

import pytest

from curbstone.errors import IntegrityError, RefusedRequestError, SchemaError
from curbstone.functions.times import utc_now
from curbstone.operators.stewardship import resolve_request_outcomes
from curbstone.plans.history.lookups import LOOKUP_RESULT_COLUMNS
from curbstone.plans.stewardship import queries
from curbstone.plans.stewardship.master_tables import (
    HISTORY_TABLE,
    MasterData,
    create_namespace,
)
from curbstone.plans.stewardship.table import GovernedHistory
from curbstone.plans.zones import LOCATION, ZONES
from curbstone.sources.tables import VERSION_AUDIT, ZONE_REQUESTS, ZONE_VERSIONS
from tests.one_by_one import SequentialModel
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    read_rows,
    rows_of,
    stopping_after,
)


def build_sequential_model(data_dir, action=None, stored=True):
    requests = read_rows(data_dir, "zone_requests")
    history = read_rows(data_dir, "zone_versions") if stored else []
    return SequentialModel(
        history,
        [request for request in requests if action in (None, request["action"])],
    )


def assert_same_history(result, model):
    assert result.dtypes == [
        (f.name, f.dataType.simpleString()) for f in ZONE_VERSIONS.schema
    ]
    rows = result.collect()
    assert len({uuid.UUID(row.sk_zone_id) for row in rows}) == len(rows)
    without_new_ids = (
        (row[0] if row[0] in model.by_id else None, *row[1:]) for row in rows
    )
    assert_same_rows(
        without_new_ids, (map(row.get, result.columns) for row in model.history())
    )


def assert_same_audit_entries(result, model):
    assert_same_rows(result.drop("audit_id").collect(), model.audit)
    assert len({uuid.UUID(row.audit_id) for row in result.collect()}) == len(
        model.audit
    )


@pytest.mark.parametrize(
    "job, action",
    [
        (queries.scd2_upsert, "UPSERT"),
        (queries.scd2_approve, "APPROVE"),
        (queries.scd2_rollback, "ROLLBACK"),
        (queries.stewardship_replay, None),
        (queries.history_from_upserts, "UPSERT"),
    ],
)
def test_batch_matches_sequential_model(spark, data_dir, store, job, action):
    model = build_sequential_model(
        data_dir, action, stored=job is not queries.history_from_upserts
    )
    assert_same_history(job(spark, data_dir, store.folder), model)
    table = GovernedHistory(store)
    assert_same_audit_entries(table.audit(), model)
    assert rows_of(table.quarantine(), "request_id") == sorted(
        (request_id,) for request_id in model.refused
    )


def test_pending_audit_entries_match_sequential_model(spark, awkward):
    assert_same_audit_entries(
        queries.pending_audit_entries(spark, awkward), build_sequential_model(awkward)
    )


def test_audit_log_is_append_only_and_idempotent(spark, sample, store):
    for _ in range(2):
        new_entries = queries.stewardship_audit_log(spark, sample, store.folder)
        assert_same_audit_entries(new_entries, build_sequential_model(sample))
    imported_entries = (
        GovernedHistory(store).audit().where("request_id IS NULL").drop("request_id")
    )
    assert rows_of(imported_entries) == rows_of(VERSION_AUDIT.read(spark, sample))


def test_requests_apply_exactly_once_across_failures_and_overlapping_runs(
    spark, awkward, store
):
    requests = ZONE_REQUESTS.read(spark, awkward)
    table = GovernedHistory(store)
    table.adopt(ZONE_VERSIONS.read(spark, awkward))
    assert table.apply(requests.where("requested_at < '2024-04-01 12:00:00'"))
    state_before = rows_of(table.read()), rows_of(table.audit())
    with stopping_after("history"):
        table.apply(requests)
    assert (rows_of(table.read()), rows_of(table.audit())) == state_before

    assert table.apply(requests) and not table.apply(requests)
    assert_same_history(table.read(), build_sequential_model(awkward))
    assert_same_audit_entries(table.audit(), build_sequential_model(awkward))


def test_location_lifecycle_with_individual_requests(store):
    created_at, renamed_at, approved_at, rolled_back_at = (
        datetime(2024, 2, day) for day in (1, 2, 3, 4)
    )
    table = GovernedHistory(store)
    table.upsert(12, "Elm", "East", None, "loader", "load", at=created_at)
    table.upsert(12, "Elm Area", "East", None, "loader", "rename", at=renamed_at)
    renamed_sk = table.read().where("version = 2").first().sk_zone_id
    table.approve(renamed_sk, "steward", at=approved_at)
    table.roll_back(12, 1, "steward", "undo", at=rolled_back_at)

    columns = [
        "version",
        "zone_name",
        "effective_to_ts",
        "approved_at",
        "rollback_of_version",
    ]
    assert rows_of(table.read(), *columns) == [
        (1, "Elm", renamed_at, None, None),
        (2, "Elm Area", rolled_back_at, approved_at, None),
        (3, "Elm", None, None, 1),
    ]
    assert [
        json.loads(details) for _, details in rows_of(table.audit(), "at_ts", "details")
    ] == [
        {"created_version": 1},
        {"closed_version": 1, "new_version": 2},
        {"approved_version": 2, "sk": renamed_sk},
        {"from_version": 2, "to_target_version": 1, "new_version": 3},
    ]

    invalid_calls = {
        "unknown_sk": lambda: table.approve("none", "steward"),
        "no_current_row": lambda: table.roll_back(13, 1, "steward"),
        "no_target_version": lambda: table.roll_back(12, 4, "steward"),
    }
    for error, call in invalid_calls.items():
        with pytest.raises(RefusedRequestError, match=f"^{error}"):
            call()
    assert len(store.runs()) == 4


def test_rollbacks_to_stored_versions_avoid_python_udf(spark, sample):
    history = ZONE_VERSIONS.read(spark, sample)
    requests = (
        ZONE_REQUESTS.read(spark, sample)
        .distinct()
        .join(history, LOCATION, "left_semi")
    )
    outcomes = resolve_request_outcomes(
        requests.where("action = 'UPSERT' OR target_version = 1"), history, ZONES
    )
    assert "MapInArrow" not in get_physical_plan(outcomes)
    assert not outcomes.where("outcome = 'restored'").isEmpty()


def test_master_tables_reflect_all_requests(spark, data_dir):
    model = build_sequential_model(data_dir)
    start = datetime(2024, 3, 16)
    end = datetime(2024, 4, 15)
    stored_entries = {
        row["audit_id"]: row for row in read_rows(data_dir, "version_audit")
    }.values()
    audit_counts = Counter((row["entity"], row["record_bk"]) for row in stored_entries)
    audit_counts.update(tuple(entry[1:3]) for entry in model.audit)
    expected = [
        (
            *map(row.get, LOOKUP_RESULT_COLUMNS),
            audit_counts[ZONES.entity, str(row[LOCATION])],
        )
        for row in model.history()
        if row["effective_from_ts"] < end
        and (row.get("effective_to_ts") or end) >= start
    ]
    assert_same_rows(queries.steward_master_tables(spark, data_dir).collect(), expected)
    namespaces = spark.catalog.listDatabases()
    assert_same_rows(queries.steward_master_tables(spark, data_dir).collect(), expected)
    assert spark.catalog.listDatabases() == namespaces


def test_requests_update_catalog_tables_and_rewrite_one_partition(spark, sample, store):
    master = MasterData(store, "stewarded")
    master.adopt(ZONE_VERSIONS.read(spark, sample))
    master.publish_lookup()
    files_before = set(master.read().inputFiles())
    master.upsert(-12, "Elm", "East", None, "ann", at=datetime(2024, 2, 1))
    master.roll_back(-12, 1, "bo", at=datetime(2024, 2, 2))
    assert len(files_before - set(master.read().inputFiles())) == 1 < len(files_before)

    session = spark.newSession()
    session.sql("USE stewarded")
    history = session.sql("SELECT * FROM zone_history(-12, '2024-01-01', '2024-03-01')")
    assert rows_of(history, "version", "rollback_of_version") == [(1, None), (2, 1)]
    assert rows_of(session.table("stewarded.version_audit"), "actor") == [
        ("ann",),
        ("bo",),
    ]
    assert rows_of(MasterData(store, "reopened").read()) == rows_of(master.read())


class TestMasterTables:
    GIVEN = """
        sk_zone_id string, zone_bk_location_id bigint, zone_name string, borough string,
        version int, created_by string, updated_by string
    """

    @pytest.fixture
    def namespace(self, spark, tmp_path):
        name = f"master_{uuid.uuid4().hex}"
        create_namespace(spark, name, str(tmp_path))
        return name

    def versions(self, spark, *ids_and_names):
        rows = [(id_, 1, name, "East", 1, "ann", "ann") for id_, name in ids_and_names]
        return create_df(spark, self.GIVEN, rows)

    def test_ids_flags_and_timestamps_have_defaults(self, spark, namespace):
        HISTORY_TABLE.load(
            self.versions(spark, (None, "Elm"), (None, "Elm")), namespace
        )
        HISTORY_TABLE.load(
            self.versions(spark, ("x", "Elm")).drop("sk_zone_id"), namespace
        )
        rows = HISTORY_TABLE.read(spark, namespace).collect()
        assert len({uuid.UUID(row.sk_zone_id) for row in rows}) == 3
        for row in rows:
            assert row.is_current and row.effective_to_ts is None
            assert row.effective_from_ts == row.created_at == row.updated_at
            assert timedelta(0) <= utc_now() - row.created_at < timedelta(minutes=5)

    def test_constraint_violation_rejects_entire_load(self, spark, namespace):
        HISTORY_TABLE.load(self.versions(spark, ("a", "Elm")), namespace)
        for rows, message in [
            ([("b", "Oak"), ("c", None)], "requires zone_name"),
            ([("b", "Oak"), ("b", "Ash")], "b is repeated"),
            ([("b", "Oak"), ("a", "Ash")], "a is repeated"),
        ]:
            with pytest.raises(IntegrityError, match=message):
                HISTORY_TABLE.load(self.versions(spark, *rows), namespace)
        with pytest.raises(SchemaError, match="borough"):
            HISTORY_TABLE.load(
                self.versions(spark, ("b", "Oak")).drop("borough"), namespace
            )
        assert HISTORY_TABLE.read(spark, namespace).count() == 1
