"""Tests for the bulk versioning jobs: persisted output, failure recovery and idempotency."""

from collections import Counter
from datetime import datetime

import pytest

from curbstone.operators.repair import repair
from curbstone.plans.bulk import deliveries, queries, sql
from curbstone.plans.bulk.table import BulkHistory
from curbstone.plans.zones import LOCATION, ZONES
from curbstone.sources.tables import ZONE_BULK_HISTORY, ZONE_SNAPSHOTS
from tests.support import assert_matches_sql, create_df, rows_of, stopping_after


def make_snapshot(spark, day, *zones):
    rows = [
        (location, "East", name, None, datetime(2024, 4, day))
        for location, name in zones
    ]
    return create_df(spark, ZONE_SNAPSHOTS.ddl, rows)


def test_second_bootstrap_leaves_table_unchanged(spark, store):
    table = BulkHistory(store)
    assert table.bootstrap(
        make_snapshot(spark, 1, (1, "Elm"), (2, None), (3, "a"), (3, "a"))
    )
    assert not table.bootstrap(make_snapshot(spark, 2, (1, "Oak")))
    assert rows_of(table.read(), LOCATION, "zone_name", "version") == [(1, "Elm", 1)]
    errors = [(2, "null_name"), (3, "repeated_key"), (3, "repeated_key")]
    assert rows_of(table.quarantine(), LOCATION, "error") == errors


def test_interrupted_refresh_is_not_committed_and_completes_on_retry(
    spark, awkward, store
):
    with stopping_after("quarantine"):
        queries.scd2_refresh(spark, awkward, store.folder)
    table = BulkHistory(store)
    assert_matches_sql(table.read(), awkward, sql.FULL_BULK_HISTORY)
    for _ in range(2):
        refreshed_df = queries.scd2_refresh(spark, awkward, store.folder)
        assert_matches_sql(refreshed_df, awkward, sql.REFRESHED_HISTORY)
    assert len(store.runs()) == 2
    assert ("stale",) in rows_of(table.quarantine(), "error")


def test_incremental_refreshes_match_full_backfill(spark, awkward, store):
    snapshots_df = ZONE_SNAPSHOTS.read(spark, awkward)
    table = BulkHistory(store)
    for day in (5, 6, 13, 30):
        table.refresh(snapshots_df.where(f"day(snapshot_ts) < {day}"))
    assert_matches_sql(table.read(), awkward, sql.BACKFILLED_HISTORY)
    assert rows_of(table.applied()) == rows_of(
        snapshots_df.select("snapshot_ts").distinct()
    )
    assert (
        table.quarantine().count()
        == queries.zone_snapshot_rejects(spark, awkward).count()
    )


def test_late_arriving_snapshot_is_quarantined(spark, store):
    table = BulkHistory(store)
    table.refresh(
        make_snapshot(spark, 1, (1, "Elm")).union(make_snapshot(spark, 3, (1, "Elm")))
    )
    table.refresh(make_snapshot(spark, 2, (1, "Oak")))
    assert rows_of(table.read(), "zone_name") == [("Elm",)]
    assert rows_of(table.quarantine(), "zone_name", "error") == [
        ("Oak", "late_snapshot")
    ]


def test_repair_accounts_for_every_row_and_is_idempotent(
    spark, any_limits, awkward, store
):
    repaired_df = queries.repair_bulk_history(spark, awkward, store.folder)
    dropped_df = store.latest("dropped", f"{ZONE_BULK_HISTORY.ddl}, reason string")
    columns = [LOCATION, *ZONES.attributes, "effective_from_ts"]
    source_counts = Counter(rows_of(ZONE_BULK_HISTORY.read(spark, awkward), *columns))
    assert (
        Counter(rows_of(repaired_df, *columns) + rows_of(dropped_df, *columns))
        == source_counts
    )
    assert set(rows_of(dropped_df, "reason")) == {
        ("missing_value",),
        ("same_start",),
        ("no_change",),
    }

    rerun_df, rerun_dropped_df = repair(repaired_df, ZONES)
    assert rows_of(rerun_df) == rows_of(repaired_df) and rerun_dropped_df.isEmpty()


def test_repaired_versions_get_unique_deterministic_surrogate_keys(spark, awkward):
    keys_df = queries.bulk_surrogate_keys(spark, awkward)
    versions_sql = (
        f"SELECT {LOCATION}, version, effective_from_ts FROM ({sql.REPAIRED_HISTORY})"
    )
    assert_matches_sql(keys_df.drop("sk_zone_id"), awkward, versions_sql)
    assert keys_df.select("sk_zone_id").distinct().count() == keys_df.count()
    assert rows_of(keys_df) == rows_of(queries.bulk_surrogate_keys(spark, awkward))


class TestCsvIngest:
    """CSV ingestion tests using synthetic files with edge-case values and invalid headers."""

    HEADER = "LocationID,Borough,Zone,service_zone\n"

    @staticmethod
    def ingest(store, tmp_path, content):
        partition_dir = (
            tmp_path / "landing" / "snapshot_ts=2024-03-10 02%3A30%3A00.000005"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "zones.csv").write_bytes(content.encode())
        return deliveries.ingest_csv_files(
            str(tmp_path / "landing"), store, "ingested_zones"
        )

    def test_preserves_string_values_exactly(self, store, tmp_path):
        records = '1, East ,"a,""\0b""\\\r\nc",""\n,,,\n9000000000,#,\\N,null\n'
        staged_df = self.ingest(store, tmp_path, self.HEADER + records)
        assert rows_of(staged_df, LOCATION, "borough", "zone_name", "service_zone") == [
            (None, None, None, None),
            (1, " East ", 'a,"\0b"\\\r\nc', ""),
            (9_000_000_000, "#", "\\N", "null"),
        ]
        assert set(rows_of(staged_df, "snapshot_ts")) == {
            (datetime(2024, 3, 10, 2, 30, 0, 5),)
        }

    @pytest.mark.parametrize(
        "content",
        [
            "LocationID,Zone,Borough,service_zone\n1,a,b,c\n",
            "LocationID,Borough,Zone\n1,a,b\n",
            "LocationID,Borough,Zone,service_zone,note\n1,a,b,c,d\n",
            HEADER + "one,a,b,c\n",
        ],
    )
    def test_rejects_file_with_schema_mismatch(self, store, tmp_path, content):
        with pytest.raises(Exception, match=r"zones\.csv"):
            self.ingest(store, tmp_path, content)
        assert not store.runs()
