"""Tests for history reports (ordering, parameters, catalog registration) and audit archiving."""

from datetime import datetime

import pytest

from curbstone.plans.audit import sql as audit_sql
from curbstone.plans.audit.queries import archive_audit_log
from curbstone.plans.history import lookups, queries, sql
from curbstone.plans.zones import LOCATION
from curbstone.sources.catalog import publish_view
from curbstone.sources.tables import ZONE_VERSIONS
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "job, group",
    [
        (queries.scd2_history, "lookup_id"),
        (queries.scd2_history_lookback, LOCATION),
        (queries.list_versions, LOCATION),
    ],
)
def test_versions_are_sorted_ascending(spark, awkward, job, group):
    sort_keys = [(row[group], row.version) for row in job(spark, awkward).collect()]
    assert sort_keys == sorted(sort_keys) != []


def test_current_time_and_lookback_window_are_configurable(spark, awkward):
    now = datetime(2024, 1, 31)
    history_df = queries.scd2_history(spark, awkward, now)
    assert_matches_sql(
        history_df, awkward, sql.LOOKUP_RESULTS.replace("2024-04-01", "2024-01-31")
    )
    recent_sql = sql.RECENT_VERSIONS.replace("2024-04-01", "2024-01-31").replace(
        "03-02", "01-30"
    )
    assert_matches_sql(
        queries.scd2_history_lookback(spark, awkward, now, days=1), awkward, recent_sql
    )


def test_sql_function_returns_history_for_one_location(spark, awkward):
    publish_view(ZONE_VERSIONS.read(spark, awkward), "governed_zones")
    lookups.register_history_function(spark, "governed_zones")
    history_df = spark.sql(
        "SELECT * FROM zone_history(7, TIMESTAMP_NTZ '2023-12-01', TIMESTAMP_NTZ '2024-03-01')"
    )
    expected_sql = f"""
        SELECT {", ".join(lookups.LOOKUP_RESULT_COLUMNS)} FROM zone_versions WHERE {LOCATION} = 7
            AND effective_from_ts < '2024-03-01' AND effective_to_ts >= '2023-12-01'
    """
    assert_matches_sql(history_df, awkward, expected_sql)
    versions = [row.version for row in history_df.collect()]
    assert versions == sorted(versions) != []


def test_approved_dimension_table_is_replaced_on_rerun(spark, sample, awkward, store):
    for data_dir in (sample, awkward):
        queries.approved_zone_dimension(spark, data_dir, store.folder, name="approved")
        assert_matches_sql(
            spark.table("approved"), data_dir, sql.LATEST_APPROVED_VERSIONS
        )


def test_archive_audit_log_is_idempotent(spark, awkward, store):
    archive_audit_log(spark, awkward, store.folder)
    archived_df = archive_audit_log(spark, awkward, store.folder)
    assert_matches_sql(archived_df, awkward, audit_sql.DISTINCT_ENTRIES)
