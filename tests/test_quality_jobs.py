"""Test quality rule files, quarantine, vendor alerts and persisted integrity violations."""

import json
from datetime import date, datetime

import pytest

from curbstone.errors import ConfigurationError
from curbstone.plans.integrity.queries import check_required
from curbstone.plans.quality import money, queries, vendors
from curbstone.plans.trips import sql
from curbstone.plans.trips.layers import CLEAN_TRIPS, stage
from curbstone.sources.tables import RAW_TRIPS
from tests.support import assert_matches_sql, create_df, rows_of, trip, write_tables

TIP_RULE = dict(
    name="tip", table="raw_trips", kind="in_range", column="tip_amount", high=5
)


@pytest.mark.parametrize("suffix", ["json", "yaml"])
def test_loads_rules_from_config_file(spark, tmp_path, suffix):
    if suffix == "yaml":
        pytest.importorskip("yaml")
    tips = [-1.0, 5.0, 5.5, None, float("nan")]
    data_dir = write_tables(tmp_path, raw_trips=[trip(tip_amount=tip) for tip in tips])
    rules_file = tmp_path / f"rules.{suffix}"
    rules_file.write_text(json.dumps({"rules": [TIP_RULE]}))
    result = queries.configured_quality_rules(
        spark, data_dir, rules_file=str(rules_file)
    )
    assert rows_of(result) == [("tip", "raw_trips", 5, 2, 1, 2)]


@pytest.mark.parametrize(
    "mistake, message",
    [
        ({"kind": "between"}, "unknown kind between"),
        ({"table": "trips"}, "unknown table trips"),
        ({"column": "tips"}, "unknown column raw_trips.tips"),
        ({"top": 5}, "wrong settings"),
        ({}, "defined twice"),
    ],
)
def test_invalid_rule_is_rejected_before_execution(
    spark, sample, store, tmp_path, mistake, message
):
    rules_file = tmp_path / "rules.json"
    rules_file.write_text(json.dumps({"rules": [TIP_RULE, {**TIP_RULE, **mistake}]}))
    with pytest.raises(ConfigurationError, match=message):
        queries.configured_quality_rules(spark, sample, store.folder, str(rules_file))
    assert not store.runs()


def test_quarantine_also_persists_clean_trips(spark, awkward, store):
    queries.trip_quarantine(spark, awkward, store.folder)
    assert_matches_sql(
        store.latest(CLEAN_TRIPS.name, CLEAN_TRIPS.ddl), awkward, sql.CLEAN_TRIPS
    )


def test_pass_rate_drop_at_exact_threshold_does_not_alert(spark):
    def make_trips(vendor, day, num_valid, num_invalid):
        delivery = {"vendorid": vendor, "loaded_at": datetime(2024, 1, day)}
        return [trip(**delivery)] * num_valid + [
            trip(**delivery, total_amount=None)
        ] * num_invalid

    rows = [
        *make_trips(1, 1, 20, 0) + make_trips(1, 8, 19, 1),
        *make_trips(2, 1, 20, 0) + make_trips(2, 8, 18, 1),
        *make_trips(3, 1, 20, 0) + make_trips(3, 9, 0, 1),
    ]
    drift = vendors.detect_pass_rate_drift(
        stage(create_df(spark, RAW_TRIPS.ddl, rows), keep=["loaded_at"])
    )
    amount_drift = drift.where("rule = 'amount' AND load_date > '2024-01-01'")
    expected = [(1, 1.0, False), (2, 1.0, True), (3, None, False)]
    assert rows_of(amount_drift, "vendorid", "baseline_rate", "alert") == expected


def test_refund_reverses_at_most_one_trip(spark):
    totals = [10.0, 10.0, -10.0, 80.0, -80.0, -80.0, -5.0]
    raw_df = create_df(
        spark, RAW_TRIPS.ddl, [trip(total_amount=total) for total in totals]
    )
    assert rows_of(money.refunds(raw_df)) == [(1, date(2024, 1, 1), 4, 2, 90.0, 80.0)]


def test_not_null_violations_are_persisted_with_column_names(spark, awkward, store):
    failed_checks = check_required(spark, awkward, store.folder).where("NOT passed")
    violations = store.latest(
        "zone_bulk_history_offenders", "missing_columns array<string>"
    )
    null_counts = (
        violations.selectExpr("explode(missing_columns) AS name")
        .groupBy("name")
        .count()
    )
    assert (
        rows_of(null_counts) == rows_of(failed_checks, "column_name", "null_rows") != []
    )
