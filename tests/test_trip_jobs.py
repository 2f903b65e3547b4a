"""Test trip job outputs, published views, failure recovery and idempotency."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbstone.errors import SchemaError
from curbstone.plans.trips import deployment, ingest, layers, queries, sql
from curbstone.plans.trips.incremental import IncrementalTrips
from curbstone.plans.trips.layers import CLEAN_TRIPS, ENRICHED_TRIPS
from curbstone.plans.trips.release import ReleaseGate
from curbstone.sources.tables import RAW_TRIPS, RELEASE_APPROVALS
from tests.support import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    rows_of,
    stopping_after,
    trip,
)

FEBRUARY = datetime(2024, 2, 1)
MARCH = datetime(2024, 3, 1)


def test_cleaning_keeps_boundary_values_and_drops_invalid_rows(spark):
    valid_rows = [
        trip(trip_distance=d, total_amount=t)
        for d, t in [(0.0, -50.0), (200.0, 1000.0)]
    ]
    invalid_rows = [
        *(trip(trip_distance=value) for value in (-0.25, 200.25, None, float("nan"))),
        *(trip(total_amount=value) for value in (-50.25, 1000.25, None, float("nan"))),
        *(trip(tpep_dropoff_datetime=value) for value in (None, "2024-01-05 10:00:00")),
    ]
    cleaned_df = layers.clean(
        layers.stage(create_df(spark, RAW_TRIPS.ddl, valid_rows + invalid_rows))
    )
    assert rows_of(cleaned_df, "trip_distance", "trip_minutes") == [
        (0.0, 1.5),
        (200.0, 1.5),
    ]


def test_strict_staging_reports_unparseable_value(spark):
    raw = create_df(spark, RAW_TRIPS.ddl, [trip(tpep_pickup_datetime="soon")])
    with pytest.raises(
        Exception, match="tpep_pickup_datetime is no timestamp_ntz: soon"
    ):
        layers.stage(raw, strict=True).collect()


def test_enrichment_pushes_down_filters_parses_once_and_avoids_shuffle(spark, sample):
    plan = get_physical_plan(queries.enrich_trips(spark, sample))
    assert "GreaterThanOrEqual(trip_distance,0.0)" in plan
    assert plan.count("RLIKE") == 2
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_predicate_pushdown_through_salted_joins(spark, sample, tiny_limits):
    plan = get_physical_plan(queries.enrich_trips(spark, sample).where("vendorid = 2"))
    assert "SortMergeJoin" in plan and "EqualTo(vendorid,2)" in plan


def test_direct_parquet_reads_return_only_latest_successful_run(
    spark, sample, awkward, store
):
    for data_dir in (awkward, sample):
        queries.curate_trips(spark, data_dir, store.folder)
    with stopping_after(f"_incoming/{ENRICHED_TRIPS.name}"):
        queries.curate_trips(spark, awkward, store.folder)
    stored_df = spark.read.parquet(f"{store.folder}/{ENRICHED_TRIPS.name}")
    assert stored_df.where("pickup_month != trunc(pickup_ts, 'month')").isEmpty()
    assert_matches_sql(stored_df.drop("pickup_month"), sample, sql.ENRICHED_TRIPS)

    for data_dir in (awkward, sample):
        queries.run_trip_workflow(spark, data_dir, store.folder)
    report = spark.read.parquet(f"{store.folder}/step_report")
    assert_matches_sql(report, sample, sql.WORKFLOW_STEPS)


def test_deployed_views_reflect_table_changes_across_sessions(spark):
    spark.sql("CREATE SCHEMA landed")
    for table in deployment.INPUT_TABLES:
        spark.sql(f"CREATE TABLE landed.{table.name} ({table.ddl}) USING parquet")
    assert queries.publish_trip_layers(
        spark, "catalog:landed", curated="shown"
    ).isEmpty()

    def read_pickup_zones():
        return rows_of(spark.newSession().table("shown.enriched_trips"), "pickup_zone")

    create_df(spark, RAW_TRIPS.ddl, [trip()]).write.insertInto("landed.raw_trips")
    assert read_pickup_zones() == [(None,)]
    spark.sql("INSERT INTO landed.zone_crosswalk VALUES (1, 10, true)")
    spark.sql("INSERT INTO landed.golden_zones VALUES (10, 'Elm', 'East', true)")
    assert read_pickup_zones() == [("Elm",)]
    queries.publish_trip_layers(spark, "catalog:landed", curated="shown")
    assert (
        rows_of(queries.enrich_trips(spark, "catalog:landed"), "pickup_zone")
        == read_pickup_zones()
    )


def test_workflow_registers_sql_views(spark, sample):
    report = dict(queries.run_trip_workflow(spark, sample).collect())
    for layer in ("staged", "clean", "enriched"):
        assert (
            spark.sql(f"SELECT count(*) FROM {layer}_trips").first()[0] == report[layer]
        )


def test_incremental_load_handles_failures_reruns_and_overlapping_ranges(
    spark, sample, store
):
    raw = RAW_TRIPS.read(spark, sample)
    table = IncrementalTrips(store)
    assert table.load(raw.where("loaded_at < '2024-01-20'"))
    with stopping_after("trips"):
        table.load(raw, FEBRUARY, MARCH)
    assert table.load(raw, FEBRUARY, MARCH)
    assert not table.load(raw, FEBRUARY, MARCH)
    assert table.load(raw)
    assert len(store.runs()) == 3
    assert_matches_sql(
        table.read().select(*CLEAN_TRIPS.schema.names), sample, sql.CLEAN_TRIPS
    )


def test_incremental_load_appends_new_rows_with_same_load_timestamp(spark, store):
    table, rows = IncrementalTrips(store), []
    for new_row in (
        trip(),
        trip(vendorid=2),
        trip(vendorid=None),
        trip(),
        trip(trip_distance=2.0),
    ):
        rows.append(new_row)
        raw = create_df(spark, RAW_TRIPS.ddl, rows)
        assert table.load(raw)
    assert not table.load(raw)
    expected = layers.clean(layers.stage(raw))
    assert rows_of(table.read(), *expected.columns) == rows_of(expected)


def test_restatement_preserves_all_trips_and_is_idempotent(spark, sample, store):
    with stopping_after(ENRICHED_TRIPS.name, times=2):
        queries.restate_curated_trips(spark, sample, store.folder)
    assert len(store.runs()) == 1
    restated_df = queries.restate_curated_trips(spark, sample, store.folder)
    assert_matches_sql(restated_df, sample, sql.RESTATED_TRIPS)
    assert queries.restate_curated_trips(spark, sample, store.folder).isEmpty()
    assert len(store.runs()) == 2
    assert_matches_sql(
        store.latest(ENRICHED_TRIPS.name, CLEAN_TRIPS.ddl), sample, sql.CLEAN_TRIPS
    )


class TestReleaseGate:
    """Day 6 has a pass rate of exactly 95%, day 7 is just below that, and day 9 has only stale trips."""

    @pytest.fixture
    def raw(self, spark):
        def make_trips(load_day, valid_count, invalid_count, pickup_day):
            timestamps = {
                "tpep_pickup_datetime": f"2024-01-0{pickup_day} 02:00:00",
                "tpep_dropoff_datetime": f"2024-01-0{pickup_day} 02:30:00",
                "loaded_at": datetime(2024, 1, load_day, 2),
            }
            return [trip(**timestamps)] * valid_count + [
                trip(**timestamps, trip_distance=None)
            ] * invalid_count

        return create_df(
            spark,
            RAW_TRIPS.ddl,
            make_trips(6, 19, 1, 5) + make_trips(7, 18, 1, 6) + make_trips(9, 3, 0, 7),
        )

    def test_submit_is_idempotent(self, raw, store):
        gate = ReleaseGate(store)
        with stopping_after("held"):
            gate.submit(raw)
        assert gate.submit(raw.where("loaded_at < '2024-01-07'")) and gate.submit(raw)
        assert not gate.submit(raw)
        assert (gate.curated().count(), gate.waiting_rows().count()) == (19, 22)
        audit_log = rows_of(gate.audit(), "load_date", "checkpoint", "passed")
        assert [
            (load_date.day, check_name)
            for load_date, check_name, passed in audit_log
            if not passed
        ] == [
            (7, "quality"),
            (9, "freshness"),
        ]
        assert len(audit_log) == 6

    def test_thresholds_are_configurable(self, raw, store):
        gate = ReleaseGate(store, max_age_hours=48, min_pass_rate=0.9)
        gate.submit(raw)
        assert gate.curated().count() == 40

    def test_first_valid_approval_releases_held_day_once(self, spark, raw, store):
        def make_approval(approval_id, day, actor, hour):
            return (
                approval_id,
                date(2024, 1, day),
                actor,
                "checked",
                datetime(2024, 1, day, hour),
            )

        valid_rows = [
            make_approval(1, 7, "bo", 3),
            make_approval(2, 7, "", 2),
            make_approval(2, 7, "", 2),
        ]
        invalid_by_error = {
            "not_held": make_approval(3, 6, "ann", 3),
            "unknown_day": make_approval(4, 8, "ann", 3),
            "missing_actor": make_approval(5, 9, None, 3),
            "premature": make_approval(6, 9, "ann", 1),
        }
        approvals = create_df(
            spark, RELEASE_APPROVALS.ddl, [*valid_rows, *invalid_by_error.values()]
        )
        gate = ReleaseGate(store)
        gate.submit(raw)
        with stopping_after("audit"):
            gate.approve(approvals)
        assert gate.approve(approvals) and not gate.approve(approvals)

        assert rows_of(
            gate.status(), "status", "released_rows", "approval_id", "approved_by"
        ) == [
            ("approved", 18, 2, ""),
            ("held", 0, None, None),
            ("released", 19, None, None),
        ]
        assert gate.waiting_rows().count() == 3
        errors = dict(rows_of(gate.quarantine(), "error", "approval_id"))
        assert errors == {error: row[0] for error, row in invalid_by_error.items()}

    def test_late_rows_are_held_without_blocking_other_days(self, raw, store):
        gate = ReleaseGate(store)
        earlier_trips = raw.where("loaded_at < '2024-01-08'")
        gate.submit(earlier_trips)
        assert gate.submit(raw.union(earlier_trips)) and not gate.submit(
            raw.union(earlier_trips)
        )
        assert (gate.decisions().count(), gate.curated().count()) == (3, 19)
        assert gate.late_trips().count() == 19 + 18
        assert gate.audit().where("checkpoint = 'completeness'").count() == 2

    def test_late_trips_are_admitted_once_and_only_for_released_days(self, raw, store):
        gate = ReleaseGate(store)
        assert gate.submit(raw) and not gate.admit_late_trips("ann")
        gate.submit(raw.union(raw))
        assert gate.admit_late_trips("ann") and not gate.admit_late_trips("ann")
        assert (gate.curated().count(), gate.late_trips().count()) == (2 * 19, 18 + 3)
        assert rows_of(
            gate.audit().where("checkpoint = 'late'"), "load_date", "actor"
        ) == [(date(2024, 1, 6), "ann")]
        assert gate.submit(raw.union(raw).union(raw)) and gate.admit_late_trips("bo")
        assert gate.curated().count() == 3 * 19


class TestIngest:
    """The input files, including their malformed records, are synthetic test data."""

    @staticmethod
    def write_csv(path, *trips):
        columns = RAW_TRIPS.schema.names
        records = ([str(row.get(column, "")) for column in columns] for row in trips)
        path.parent.mkdir(exist_ok=True)
        path.write_text(
            "".join(",".join(fields) + "\r\n" for fields in (columns, *records))
        )

    def test_each_csv_file_is_loaded_once(self, spark, store, tmp_path):
        landing_dir = tmp_path / "landing"
        self.write_csv(
            landing_dir / "day 1 [a].csv", trip(), trip(), trip(trip_distance="far")
        )
        assert ingest.ingest_csv_files(str(landing_dir), store, "ingested").count() == 2
        assert ingest.ingest_csv_files(str(landing_dir), store, "ingested").count() == 2
        self.write_csv(
            landing_dir / "day2.csv", trip(store_and_fwd_flag='"a,""b""\nc"')
        )
        ingest.ingest_csv_files(str(landing_dir), store, "ingested")

        flags = rows_of(spark.table("ingested"), "store_and_fwd_flag")
        assert flags == [(None,), (None,), ('a,"b"\nc',)]
        [(source_file, raw_record)] = rows_of(ingest.read_malformed_records(store))
        assert (
            "day" in source_file
            and source_file.endswith(".csv")
            and ",far," in raw_record
        )

    def test_backlog_loads_in_batches_and_resumes_after_failure(self, store, tmp_path):
        landing_dir = tmp_path / "landing"
        for vendor_id in range(5):
            self.write_csv(landing_dir / f"{vendor_id}.csv", trip(vendorid=vendor_id))
        with stopping_after("records", times=2):
            ingest.ingest_csv_files(str(landing_dir), store, "backlog", files_per_run=2)
        loaded_df = ingest.ingest_csv_files(
            str(landing_dir), store, "backlog", files_per_run=2
        )
        assert rows_of(loaded_df, "vendorid") == [
            (vendor_id,) for vendor_id in range(5)
        ]
        assert len(store.runs()) == 3

    def test_file_with_only_malformed_records_produces_empty_table(
        self, store, tmp_path
    ):
        self.write_csv(tmp_path / "landing" / "a.csv", trip(vendorid="one"))
        assert (
            ingest.ingest_csv_files(str(tmp_path / "landing"), store, "all_bad").count()
            == 0
        )

    def test_stages_parquet_files_with_different_schemas(self, spark, tmp_path):
        row = {**dict.fromkeys(RAW_TRIPS.schema.names, 1), **trip()}
        retyped_row = {
            **row,
            "passenger_count": 1.0,
            "tpep_pickup_datetime": datetime(2024, 1, 5, 10),
        }
        uppercase_row = {name.upper(): value for name, value in reversed(row.items())}
        for name, record in {
            "plain": row,
            "typed [1]": retyped_row,
            "shouting": uppercase_row,
        }.items():
            pq.write_table(pa.Table.from_pylist([record]), tmp_path / f"{name}.parquet")
        staged_rows = rows_of(ingest.stage_parquet_files(spark, str(tmp_path)))
        assert (
            len(staged_rows) == 3
            and len(set(staged_rows)) == 1
            and None not in staged_rows[0]
        )

        del row["tip_amount"]
        pq.write_table(pa.Table.from_pylist([row]), tmp_path / "short.parquet")
        with pytest.raises(SchemaError, match=r"short\.parquet lacks .* tip_amount"):
            ingest.stage_parquet_files(spark, str(tmp_path))
