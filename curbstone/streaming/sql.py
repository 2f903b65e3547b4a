"""DuckDB SQL for the streaming jobs' final results, using views named after the input tables."""

from curbstone.plans.audit.sql import FLATTENED_ENTRIES, VERSION_CREATION_EVENTS
from curbstone.plans.bulk.sql import BACKFILLED_HISTORY
from curbstone.plans.quality.sql import RULE_RESULTS
from curbstone.plans.stewardship.sql import UPSERT_OUTCOMES
from curbstone.plans.trips.sql import (
    GOLDEN_ZONE_NAMES,
    VALIDATED_TRIPS,
    REVENUE,
    TRIP_COLUMNS,
)

DAILY_PASS_RATES = f"""
    SELECT loaded_at::DATE AS load_date, rule, count(*) AS total_rows,
        count(*) FILTER (passed) AS pass_rows, pass_rows / total_rows AS pass_rate
    FROM ({RULE_RESULTS}) GROUP BY load_date, rule
"""

DISTINCT_CLEAN_TRIPS = (
    f"SELECT DISTINCT {TRIP_COLUMNS} FROM ({VALIDATED_TRIPS}) WHERE is_clean"
)

HOURLY_DEMAND = f"""
    SELECT date_trunc('hour', pickup_ts) AS hour_start, borough AS pickup_borough,
        count(*) AS trips, {REVENUE} AS revenue
    FROM ({VALIDATED_TRIPS}) LEFT JOIN ({GOLDEN_ZONE_NAMES}) ON location_id = pulocationid
    WHERE is_clean AND pickup_ts BETWEEN loaded_at - INTERVAL 72 HOUR AND loaded_at GROUP BY ALL
"""

ZONE_CHANGE_FEED = f"""
    SELECT zone_bk_location_id, version, effective_from_ts AS changed_at,
        zone_name, borough, service_zone,
        lag(zone_name) OVER timeline AS old_zone_name, lag(borough) OVER timeline AS old_borough,
        lag(service_zone) OVER timeline AS old_service_zone
    FROM ({BACKFILLED_HISTORY})
    WINDOW timeline AS (PARTITION BY zone_bk_location_id ORDER BY version)
"""

UPSERTED_VERSIONS = f"""
    SELECT zone_bk_location_id, version, zone_name, borough, service_zone, effective_from_ts,
        if(NOT is_current, effective_to_ts, lead(effective_from_ts) OVER timeline)
            AS effective_to_ts,
        lead(version) OVER timeline IS NULL AS is_current
    FROM (
        FROM zone_versions UNION ALL BY NAME
        SELECT *, requested_at AS effective_from_ts FROM ({UPSERT_OUTCOMES}) WHERE opens
    ) WINDOW timeline AS (PARTITION BY zone_bk_location_id ORDER BY version)
"""

APPROVAL_PAIRS = f"""
    SELECT DISTINCT ON (opening.audit_id) opening.*, at_ts AS approved_at, actor AS approved_by
    FROM ({VERSION_CREATION_EVENTS}) opening LEFT JOIN (
        FROM ({FLATTENED_ENTRIES}) WHERE entity = 'taxi_zone' AND action = 'APPROVE'
    ) approval ON approval.record_bk = opening.record_bk AND approved_version = version
        AND at_ts BETWEEN opened_at AND opened_at + INTERVAL 168 HOUR
    WHERE version NOT NULL ORDER BY at_ts, approval.audit_id
"""
