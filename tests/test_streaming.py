"""Test streaming jobs with failures, replayed batches and out-of-order data."""

import pytest
from pyspark.sql import functions as F

from curbstone.functions.times import epoch_micros
from curbstone.plans.bulk import sql as bulk_sql
from curbstone.plans.bulk.table import BulkHistory
from curbstone.plans.golden.resolution import read_zone_names
from curbstone.plans.reports.counted_zones import CountedZones
from curbstone.plans.stewardship.sql import FAILING_REQUESTS
from curbstone.plans.trips import sql as trips_sql
from curbstone.sources import tables
from curbstone.streaming import queries, sql, trips, zones
from tests.support import Stopped, assert_matches_sql, rows_of, stopping_after


def shuffled_arrival_order(df):
    """Return a hash-based arrival order that is uncorrelated with event time."""
    return F.pmod(F.xxhash64(*df.columns), F.lit(1000))


def backfill(job, df, arrival_order):
    """Write `df` in three batches by `arrival_order` and run the job after each, reusing existing files."""
    min_order, max_order = df.agg(F.min(arrival_order), F.max(arrival_order)).first()
    landing_dir = f"{job.store.folder}/landing"
    reader = df.sparkSession.readStream.schema(df.schema)
    for batch_index in range(3):
        batch = df.where(
            F.floor((arrival_order - min_order) * 3 / (max_order - min_order + 1))
            == batch_index
        )
        batch.write.parquet(f"{landing_dir}/{batch_index}", mode="ignore")
        result = job.catch_up(reader.parquet(f"{landing_dir}/*"))
    return result


def run_with_a_crash(job, df, arrival_order, fail_after_table):
    """Fail the second batch after it writes `fail_after_table`, then rerun the backfill."""
    with stopping_after(fail_after_table, times=2):
        backfill(job, df, arrival_order)
    assert len(job.store.runs()) == 1
    result = backfill(job, df, arrival_order)
    assert len(job.store.runs()) == 3
    return result


@pytest.fixture
def raw(spark, awkward):
    return tables.RAW_TRIPS.read(spark, awkward)


def test_curated_trips_recover_from_crash(spark, awkward, raw, store):
    job = trips.CuratedTrips(store, read_zone_names(spark, awkward))
    result = run_with_a_crash(job, raw, shuffled_arrival_order(raw), "enriched_trips")
    assert_matches_sql(result, awkward, trips_sql.ENRICHED_TRIPS)


def test_daily_pass_rates_recover_from_crash(awkward, raw, store):
    result = run_with_a_crash(
        trips.DailyPassRates(store), raw, shuffled_arrival_order(raw), "pass_rates"
    )
    assert_matches_sql(result, awkward, sql.DAILY_PASS_RATES)


def test_distinct_trips_recover_from_crash(awkward, raw, store):
    result = run_with_a_crash(
        trips.DistinctTrips(store), raw, shuffled_arrival_order(raw), "trips"
    )
    assert_matches_sql(result, awkward, sql.DISTINCT_CLEAN_TRIPS)


def test_hourly_demand_and_out_of_window_trips_recover_from_crash(
    spark, awkward, raw, store
):
    job = trips.HourlyDemand(store, CountedZones.read(spark, awkward))
    result = run_with_a_crash(job, raw, shuffled_arrival_order(raw), "totals")
    assert_matches_sql(result, awkward, sql.HOURLY_DEMAND)
    out_of_window_sql = f"""
        SELECT {trips_sql.TRIP_COLUMNS}, trip_minutes, loaded_at FROM ({trips_sql.VALIDATED_TRIPS})
        WHERE is_clean AND loaded_at NOT BETWEEN pickup_ts AND pickup_ts + INTERVAL 72 HOUR
    """
    assert_matches_sql(job.untimely(), awkward, out_of_window_sql)


def test_snapshot_versions_and_history_recover_from_crash(spark, awkward, store):
    snapshots = tables.ZONE_SNAPSHOTS.read(spark, awkward)
    job = zones.SnapshotVersions(store)
    result = run_with_a_crash(job, snapshots, epoch_micros("snapshot_ts"), "history")
    assert_matches_sql(result, awkward, sql.ZONE_CHANGE_FEED)
    assert_matches_sql(BulkHistory(store).read(), awkward, bulk_sql.BACKFILLED_HISTORY)


def test_upsert_versions_and_quarantine_survive_crash_and_replay(spark, awkward, store):
    requests = tables.ZONE_REQUESTS.read(spark, awkward)
    job = zones.UpsertVersions(store, tables.ZONE_VERSIONS.read(spark, awkward))
    run_with_a_crash(job, requests, shuffled_arrival_order(requests), "requests")
    job.process(job.transform(requests), batch_id=3)
    assert_matches_sql(job.read(), awkward, sql.UPSERTED_VERSIONS)
    rejected_sql = (
        f"SELECT request_id, error FROM ({FAILING_REQUESTS}) WHERE action = 'UPSERT'"
    )
    assert_matches_sql(
        job.quarantine().select("request_id", "error"), awkward, rejected_sql
    )


def test_approval_pairs_survive_crash_and_replay(spark, awkward, store):
    audit_log = tables.VERSION_AUDIT.read(spark, awkward)
    job = zones.ApprovalPairs(store)
    run_with_a_crash(job, audit_log, shuffled_arrival_order(audit_log), "events")
    job.process(job.transform(audit_log), batch_id=3)
    assert_matches_sql(job.read(), awkward, sql.APPROVAL_PAIRS)


@pytest.mark.parametrize(
    "job, table, expected",
    [
        (queries.stream_curate_trips, tables.RAW_TRIPS, trips_sql.ENRICHED_TRIPS),
        (queries.stream_pass_rates, tables.RAW_TRIPS, sql.DAILY_PASS_RATES),
        (queries.stream_trip_dedup, tables.RAW_TRIPS, sql.DISTINCT_CLEAN_TRIPS),
        (queries.stream_hourly_demand, tables.RAW_TRIPS, sql.HOURLY_DEMAND),
        (queries.stream_scd2_upsert, tables.ZONE_REQUESTS, sql.UPSERTED_VERSIONS),
        (queries.stream_approval_matching, tables.VERSION_AUDIT, sql.APPROVAL_PAIRS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_rerun_processes_out_of_order_rows(
    spark, awkward, tmp_path, job, table, expected
):
    df = table.read(spark, awkward)
    for batch in (
        df.where(shuffled_arrival_order(df) < 700),
        df.where(shuffled_arrival_order(df) >= 700),
    ):
        batch.write.parquet(f"{tmp_path}/{table.name}.parquet", mode="append")
        result = job(spark, awkward, f"{tmp_path}/out", str(tmp_path))
    assert_matches_sql(result, awkward, expected)


def test_late_snapshot_rows_are_quarantined(spark, sample, store, tmp_path):
    snapshots = tables.ZONE_SNAPSHOTS.read(spark, sample)
    late_snapshot = snapshots.dropna().limit(1).withColumn("locationid", F.lit(2**40))
    for batch in (snapshots, late_snapshot):
        batch.write.parquet(f"{tmp_path}/zone_snapshots.parquet", mode="append")
        result = queries.stream_scd2_refresh(spark, str(tmp_path), store.folder)
    assert_matches_sql(result, sample, sql.ZONE_CHANGE_FEED)
    quarantined_df = BulkHistory(store).quarantine().where("error = 'late_snapshot'")
    assert rows_of(quarantined_df, "zone_bk_location_id") == [(2**40,)]


@pytest.mark.parametrize(
    "job_type, expected",
    [
        (trips.DailyPassRates, sql.DAILY_PASS_RATES),
        (trips.DistinctTrips, sql.DISTINCT_CLEAN_TRIPS),
    ],
    ids=["with_state", "without_state"],
)
def test_batch_completed_before_crash_is_not_written_twice(
    awkward, raw, store, job_type, expected
):
    class CrashingJob(job_type):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            if batch_id == 1:
                raise Stopped

    with pytest.raises(Exception, match="Stopped"):
        backfill(CrashingJob(store), raw, shuffled_arrival_order(raw))
    assert_matches_sql(
        backfill(job_type(store), raw, shuffled_arrival_order(raw)), awkward, expected
    )
    assert [run.label for run in store.runs()] == ["batch-0", "batch-1", "batch-2"]
