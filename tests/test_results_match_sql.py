"""Test that every job expressible in SQL returns the same columns, types and rows as DuckDB."""

import pytest

from curbstone.plans.audit import queries as audit
from curbstone.plans.audit import sql as audit_sql
from curbstone.plans.bulk import queries as bulk
from curbstone.plans.bulk import sql as bulk_sql
from curbstone.plans.golden import queries as golden
from curbstone.plans.golden import sql as golden_sql
from curbstone.plans.history import queries as history
from curbstone.plans.history import sql as history_sql
from curbstone.plans.integrity import queries as integrity
from curbstone.plans.integrity import sql as integrity_sql
from curbstone.plans.quality import queries as quality
from curbstone.plans.quality import sql as quality_sql
from curbstone.plans.reports import queries as reports
from curbstone.plans.reports import sql as reports_sql
from curbstone.plans.stewardship import queries as stewardship
from curbstone.plans.stewardship import sql as stewardship_sql
from curbstone.plans.trips import queries as trips
from curbstone.plans.trips import sql as trips_sql
from curbstone.streaming import queries as streaming
from curbstone.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    trips.register_raw_trips: trips_sql.ALL_RAW_TRIPS,
    trips.stage_trips: trips_sql.STAGED_TRIPS,
    trips.parsed_trip_times: trips_sql.PARSED_TRIP_TIMES,
    trips.trip_durations: trips_sql.TRIP_DURATIONS,
    trips.clean_trips: trips_sql.CLEAN_TRIPS,
    trips.enrich_trips: trips_sql.ENRICHED_TRIPS,
    trips.enrich_trips_from_lookup: trips_sql.TRIPS_ENRICHED_FROM_LOOKUP,
    trips.enrich_trips_as_of: trips_sql.TRIPS_ENRICHED_AS_OF,
    trips.curate_trips: trips_sql.ENRICHED_TRIPS,
    trips.publish_trip_layers: trips_sql.ENRICHED_TRIPS,
    trips.run_trip_workflow: trips_sql.WORKFLOW_STEPS,
    trips.curate_trips_incremental: trips_sql.INCREMENTAL_DAILY_SUMMARY,
    trips.governed_release_gate: trips_sql.RELEASE_DECISIONS,
    trips.release_held_days: trips_sql.RELEASE_STATUS,
    trips.restate_curated_trips: trips_sql.RESTATED_TRIPS,
    quality.trip_pass_rates: quality_sql.PASS_RATES,
    quality.time_order_pass_rate: quality_sql.TIME_ORDER_PASS_RATE,
    quality.distance_pass_rate: quality_sql.DISTANCE_PASS_RATE,
    quality.amount_pass_rate: quality_sql.AMOUNT_PASS_RATE,
    quality.trips_with_both_times: quality_sql.TRIPS_WITH_BOTH_TIMES,
    quality.trips_in_time_order: quality_sql.TRIPS_IN_TIME_ORDER,
    quality.trips_within_limits: quality_sql.TRIPS_WITHIN_LIMITS,
    quality.trip_violation_samples: quality_sql.VIOLATION_SAMPLES,
    quality.null_time_samples: quality_sql.NULL_TIME_SAMPLES,
    quality.time_order_samples: quality_sql.TIME_ORDER_SAMPLES,
    quality.negative_distance_samples: quality_sql.NEGATIVE_DISTANCE_SAMPLES,
    quality.cleaning_funnel: quality_sql.CLEANING_FUNNEL,
    quality.configured_quality_rules: quality_sql.CONFIGURED_RULE_COUNTS,
    quality.trip_quarantine: quality_sql.QUARANTINED_TRIPS,
    quality.trip_cast_failures: quality_sql.UNPARSEABLE_TIMESTAMPS,
    quality.duplicate_trips: quality_sql.DUPLICATE_TRIPS,
    quality.refund_reconciliation: quality_sql.REFUND_RECONCILIATION,
    quality.unbalanced_trip_totals: quality_sql.UNBALANCED_TOTALS,
    quality.quality_drift_by_vendor: quality_sql.VENDOR_DRIFT,
    quality.delivery_freshness: quality_sql.DELIVERY_FRESHNESS,
    quality.trip_column_profile: quality_sql.COLUMN_PROFILE,
    bulk.stage_zones: bulk_sql.STAGED_ZONES,
    bulk.zone_snapshot_rejects: bulk_sql.SNAPSHOT_REJECTS,
    bulk.scan_current: bulk_sql.CURRENT_ZONES,
    bulk.detect_changes: bulk_sql.DETECTED_CHANGES,
    bulk.changed_locations: bulk_sql.CHANGED_LOCATIONS,
    bulk.blank_service_zone_flips: bulk_sql.BLANK_SERVICE_ZONE_FLIPS,
    bulk.pending_versions: bulk_sql.PENDING_VERSIONS,
    bulk.close_changed_versions: bulk_sql.HISTORY_WITH_CLOSED_VERSIONS,
    bulk.adopt_bulk_history: bulk_sql.FULL_BULK_HISTORY,
    bulk.scd2_bootstrap: bulk_sql.FIRST_VERSIONS,
    bulk.scd2_refresh: bulk_sql.REFRESHED_HISTORY,
    bulk.scd2_daily_backfill: bulk_sql.BACKFILLED_HISTORY,
    bulk.scd2_refresh_report: bulk_sql.REFRESH_REPORT,
    bulk.repair_bulk_history: bulk_sql.REPAIRED_HISTORY,
    bulk.bulk_governed_drift: bulk_sql.BULK_GOVERNED_DRIFT,
    stewardship.load_master_tables: stewardship_sql.FULL_GOVERNED_HISTORY,
    stewardship.create_master_tables: stewardship_sql.MASTER_TABLE_COLUMNS,
    stewardship.lookup_version: stewardship_sql.TARGETED_VERSIONS,
    stewardship.reject_requests: stewardship_sql.FAILING_REQUESTS,
    stewardship.creating_upserts: stewardship_sql.INSERT_UPSERTS,
    stewardship.confirming_upserts: stewardship_sql.NOOP_UPSERTS,
    stewardship.changing_upserts: stewardship_sql.UPDATE_UPSERTS,
    stewardship.scd2_approve: stewardship_sql.APPROVED_HISTORY,
    history.scd2_history: history_sql.LOOKUP_RESULTS,
    history.lookback_windows: history_sql.LOOKBACK_WINDOWS,
    history.scd2_history_lookback: history_sql.RECENT_VERSIONS,
    history.list_versions: history_sql.REQUESTED_LOCATION_VERSIONS,
    history.next_version_numbers: history_sql.NEXT_VERSION_NUMBERS,
    history.zones_as_of: history_sql.ZONES_AT_MONTH_STARTS,
    history.version_attribute_changes: history_sql.ATTRIBUTE_CHANGES,
    history.rollback_origin: history_sql.ROLLBACK_ORIGINS,
    history.approved_zone_dimension: history_sql.LATEST_APPROVED_VERSIONS,
    history.approval_backlog: history_sql.APPROVAL_BACKLOG,
    history.approval_turnaround: history_sql.APPROVAL_TURNAROUND,
    audit.audit_details_flatten: audit_sql.FLATTENED_ENTRIES,
    audit.audit_history_reconcile: audit_sql.LOGGING_EXCEPTIONS,
    audit.audit_approval_reconcile: audit_sql.APPROVAL_EXCEPTIONS,
    audit.expected_audit_details: audit_sql.EXPECTED_DETAILS,
    audit.audit_latest_action: audit_sql.LATEST_ACTIONS,
    audit.steward_activity: audit_sql.STEWARD_ACTIVITY,
    audit.archive_audit_log: audit_sql.DISTINCT_ENTRIES,
    integrity.check_required: integrity_sql.REQUIRED_COLUMN_NULLS,
    integrity.check_unique_key: integrity_sql.DUPLICATE_KEYS,
    integrity.check_single_current: integrity_sql.MULTIPLE_CURRENT_ROWS,
    integrity.check_history_chain: integrity_sql.BROKEN_VERSION_CHAINS,
    golden.resolve_golden: golden_sql.RESOLVED_LOCATIONS,
    golden.golden_zone_clusters: golden_sql.LOCATION_CLUSTERS,
    reports.zone_daily_report: reports_sql.ZONE_DAILY_TOTALS,
    reports.borough_flow_matrix: reports_sql.BOROUGH_FLOWS,
    reports.borough_revenue_rollup: reports_sql.MONTHLY_ROLLUP,
    reports.top_routes_per_borough: reports_sql.TOP_ROUTES,
    reports.unresolved_locations: reports_sql.UNRESOLVED_LOCATIONS,
    reports.enrichment_fanout: reports_sql.ENRICHMENT_FANOUT,
    reports.zone_restatement_impact: reports_sql.RESTATEMENT_IMPACT,
    reports.frequent_routes: reports_sql.FREQUENT_ROUTES,
    streaming.stream_curate_trips: trips_sql.ENRICHED_TRIPS,
    streaming.stream_pass_rates: streaming_sql.DAILY_PASS_RATES,
    streaming.stream_trip_dedup: streaming_sql.DISTINCT_CLEAN_TRIPS,
    streaming.stream_hourly_demand: streaming_sql.HOURLY_DEMAND,
    streaming.stream_scd2_refresh: streaming_sql.ZONE_CHANGE_FEED,
    streaming.stream_scd2_upsert: streaming_sql.UPSERTED_VERSIONS,
    streaming.stream_approval_matching: streaming_sql.APPROVAL_PAIRS,
}


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_result_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, EXPECTED_SQL[job])
