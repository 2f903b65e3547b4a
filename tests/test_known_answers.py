"""Tests for checks and lookups on small tables with hand-computed expected results."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from curbstone.functions.casts import cast_column
from curbstone.functions.json_text import parse_json_fields
from curbstone.plans.bulk import queries as bulk
from curbstone.plans.golden import queries as golden
from curbstone.plans.integrity import queries as integrity
from curbstone.plans.quality import queries as quality
from curbstone.plans.stewardship import queries as stewardship
from tests.support import assert_same_rows, create_df, rows_of, trip, write_tables

JAN, FEB, MAR, APR = (datetime(2024, month, 1) for month in (1, 2, 3, 4))


def version(location, version_number, name, start, end=None):
    return {
        "sk_zone_id": f"sk-{location}-{version_number}",
        "zone_bk_location_id": location,
        "version": version_number,
        "zone_name": name,
        "borough": "East",
        "effective_from_ts": start,
        "effective_to_ts": end,
        "is_current": end is None,
    }


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    valid_history = [version(1, 1, "Elm", JAN, FEB), version(1, 2, "Elm Park", FEB)]
    history_with_gap = [version(2, 1, "Oak", JAN, FEB), version(2, 3, "Oak", MAR)]
    multiple_current_versions = [version(3, 1, "Ash", JAN), version(3, 2, "Ash", FEB)]
    return write_tables(
        tmp_path_factory.mktemp("known"),
        raw_trips=[
            trip(vendorid=1),
            trip(
                vendorid=2,
                tpep_pickup_datetime="2024-02-30 10:00:00",
                trip_distance=200.5,
            ),
            trip(
                vendorid=3,
                tpep_dropoff_datetime="2024-01-05 10:00:00",
                trip_distance=None,
            ),
            trip(vendorid=4, trip_distance=-1.0, total_amount=-50.01),
        ],
        zone_crosswalk=[(1, 10, True), (1, 10, True), (2, 20, True), (3, 10, False)],
        golden_zones=[(10, "Elm", "East", True), (20, "Old Oak", "East", False)],
        zone_bulk_history=valid_history + history_with_gap + multiple_current_versions,
        zone_snapshots=[
            (1, "East", "Elm Park", "", APR),
            (2, "West", "Oak", None, APR),
            (4, "East", "Fir", None, APR),
        ],
        zone_versions=valid_history,
        zone_requests=[
            {"request_id": 1, "action": "UPSERT", "zone_bk_location_id": 1},
            {"request_id": 2, "action": "APPROVE", "sk_zone_id": "sk-1-1"},
            {
                "request_id": 3,
                "action": "ROLLBACK",
                "zone_bk_location_id": 1,
                "target_version": 1,
            },
            {
                "request_id": 4,
                "action": "ROLLBACK",
                "zone_bk_location_id": 1,
                "target_version": 3,
            },
        ],
    )


RATE_COLUMNS = "total_rows pass_rows pass_rate"
EXPECTED_RESULTS = {
    quality.time_order_pass_rate: (RATE_COLUMNS, [(4, 2, 0.5)]),
    quality.distance_pass_rate: (RATE_COLUMNS, [(4, 1, 0.25)]),
    quality.amount_pass_rate: (RATE_COLUMNS, [(4, 3, 0.75)]),
    quality.null_time_samples: ("vendorid", [(2,)]),
    quality.time_order_samples: ("vendorid", [(3,)]),
    quality.negative_distance_samples: ("vendorid", [(4,)]),
    bulk.detect_changes: (
        "zone_bk_location_id is_new is_changed prev_version next_version",
        [(2, False, True, 3, 4), (4, True, False, None, 1)],
    ),
    golden.resolve_golden: (
        "location_id canonical_zone_name resolved",
        [(1, "Elm", True), (1, "Elm", True), (2, None, False)],
    ),
    stewardship.lookup_version: ("request_id version", [(1, 2), (2, 1), (3, 1)]),
    integrity.check_unique_key: ("*", [("active_mapping", "1", 2, 1)]),
    integrity.check_single_current: ("*", [(3, 2, 1, 2)]),
    integrity.check_history_chain: ("*", [(2, 2, 1, 1, 1, 0), (3, 2, 2, 0, 0, 1)]),
}


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result(spark, tables, job):
    columns, expected = EXPECTED_RESULTS[job]
    assert_same_rows(rows_of(job(spark, tables), *columns.split()), expected)


def test_integer_cast_rejects_fractional_values(spark):
    df = create_df(spark, "n double", [(2.0,), (1.5,), (float("nan"),)])
    cast_df = df.select(cast_column(df.schema["n"], IntegerType()))
    assert_same_rows(cast_df.collect(), [(2,), (None,), (None,)])
    with pytest.raises(Exception, match="n is no int: 1.5"):
        df.where("n < 3").select(
            cast_column(df.schema["n"], IntegerType(), True)
        ).collect()


def test_json_with_injected_end_sentinel_is_invalid(spark):
    # Synthetic test data: the JSON is deliberately malformed.
    malformed_json = F.lit('{"n":1},{"_seal":"0"}] junk')
    assert (
        spark.range(1).select(parse_json_fields(malformed_json, "n int")).first()[0]
        is None
    )
