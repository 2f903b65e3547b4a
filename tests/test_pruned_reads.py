"""Test partition pruning: incremental runs read only the partitions affected by new data."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

from curbstone.plans.trips.release import ReleaseGate
from curbstone.sources.tables import (
    RAW_TRIPS,
    RELEASE_APPROVALS,
    ZONE_REQUESTS,
    ZONE_VERSIONS,
)
from curbstone.streaming.trips import DistinctTrips
from curbstone.streaming.zones import UpsertVersions
from tests.support import create_df, rows_of, trip, unreadable


def list_files_outside_partition(store, column, value):
    """List the Parquet files in every `column` partition except the one for `value`."""
    files = Path(urlparse(store.folder).path).rglob(f"{column}=*/*.parquet")
    return [file for file in files if file.parent.name != f"{column}={value}"]


def make_trip_on_day(day, **overrides):
    times = {
        "tpep_pickup_datetime": f"{day} 10:00:00",
        "tpep_dropoff_datetime": f"{day} 10:30:00",
    }
    return trip(**times, **overrides)


def test_approval_reads_only_its_load_month_partition(spark, store):
    stale_trips = [trip(loaded_at=datetime(2024, month, 1)) for month in (2, 3, 4)]
    approval = {
        "load_date": date(2024, 3, 1),
        "actor": "ann",
        "decided_at": datetime(2024, 5, 1),
    }
    gate = ReleaseGate(store)
    gate.submit(create_df(spark, RAW_TRIPS.ddl, stale_trips))
    with unreadable(list_files_outside_partition(store, "load_month", "2024-03-01")):
        assert gate.approve(create_df(spark, RELEASE_APPROVALS.ddl, [approval]))
    assert rows_of(gate.curated(), "load_date") == [(date(2024, 3, 1),)]


def test_trip_batch_reads_only_its_pickup_date_partitions(spark, store):
    job = DistinctTrips(store)
    first_batch = [make_trip_on_day(f"2024-01-0{day}") for day in (1, 2, 3)]
    second_batch = [
        make_trip_on_day("2024-01-02"),
        make_trip_on_day("2024-01-02", vendorid=2),
    ]
    job.process(job.transform(create_df(spark, RAW_TRIPS.ddl, first_batch)), batch_id=0)
    with unreadable(list_files_outside_partition(store, "pickup_date", "2024-01-02")):
        job.process(
            job.transform(create_df(spark, RAW_TRIPS.ddl, second_batch)), batch_id=1
        )
    assert job.read().count() == 4


def test_upsert_batch_reads_only_its_location_buckets(spark, store):
    def make_upserts(day, locations):
        base = {
            "action": "UPSERT",
            "actor": "ann",
            "zone_name": f"Elm {day}",
            "borough": "East",
        }
        base["requested_at"] = datetime(2024, 1, day)
        rows = [
            {**base, "request_id": 100 * day + n, "zone_bk_location_id": n}
            for n in locations
        ]
        return create_df(spark, ZONE_REQUESTS.ddl, rows)

    job = UpsertVersions(store, create_df(spark, ZONE_VERSIONS.ddl, []))
    job.process(make_upserts(1, range(40)), batch_id=0)
    stored_requests = store.appended(
        "requests", "zone_bk_location_id bigint, bucket int"
    )
    bucket = stored_requests.where("zone_bk_location_id = 7").first().bucket
    with unreadable(list_files_outside_partition(store, "bucket", bucket)):
        job.process(make_upserts(2, [7]), batch_id=1)
    assert rows_of(job.read(), "version") == [(1,)] * 40 + [(2,)]
