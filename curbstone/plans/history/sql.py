"""DuckDB SQL equivalents of the history reports, using views named after the input tables."""

from curbstone.plans.history.lookups import LOOKUP_RESULT_COLUMNS
from curbstone.plans.trips.sql import CLEAN_TRIPS, REVENUE

_RESULT_COLUMNS_SQL = ", ".join(LOOKUP_RESULT_COLUMNS)

LOOKUP_RESULTS = f"""
    SELECT lookup_id, {_RESULT_COLUMNS_SQL}
    FROM history_lookups JOIN zone_versions ON location_id = zone_bk_location_id
    WHERE end_ts > effective_from_ts AND start_ts <= ifnull(effective_to_ts, '2024-04-01')
"""

LOOKBACK_WINDOWS = (
    "SELECT * REPLACE (end_ts - INTERVAL 720 HOUR AS start_ts) FROM history_lookups"
)

RECENT_VERSIONS = f"""
    SELECT {_RESULT_COLUMNS_SQL} FROM zone_versions
    WHERE effective_from_ts < '2024-04-01' AND (effective_to_ts < '2024-03-02') IS NOT TRUE
"""

REQUESTED_LOCATION_VERSIONS = """
    SELECT sk_zone_id, zone_bk_location_id, version, zone_name, is_current
    FROM zone_versions SEMI JOIN zone_requests USING (zone_bk_location_id)
"""

NEXT_VERSION_NUMBERS = """
    SELECT zone_bk_location_id, max(version) AS version, ifnull(max(version) + 1, 1) AS next_version
    FROM (SELECT DISTINCT zone_bk_location_id FROM zone_requests)
    LEFT JOIN zone_versions USING (zone_bk_location_id)
    WHERE zone_bk_location_id NOT NULL GROUP BY zone_bk_location_id
"""

ZONES_AT_MONTH_STARTS = """
    SELECT as_of_ts, zone_bk_location_id, version, zone_name, borough, service_zone
    FROM generate_series(TIMESTAMP '2023-11-01', TIMESTAMP '2024-04-01', INTERVAL 1 MONTH)
        months(as_of_ts)
    JOIN zone_versions
        ON as_of_ts >= effective_from_ts AND as_of_ts < ifnull(effective_to_ts, 'infinity')
    QUALIFY version = max(version) OVER (PARTITION BY as_of_ts, zone_bk_location_id)
"""

ATTRIBUTE_CHANGES = """
    FROM (
        SELECT later.zone_bk_location_id, later.version,
            unnest(['zone_name', 'borough', 'service_zone']) AS attribute,
            unnest([earlier.zone_name, earlier.borough, earlier.service_zone]) AS old_value,
            unnest([later.zone_name, later.borough, later.service_zone]) AS new_value,
            later.effective_from_ts AS changed_at, later.created_by AS changed_by,
            later.rollback_of_version NOT NULL AS is_rollback
        FROM zone_versions later JOIN zone_versions earlier
            ON earlier.zone_bk_location_id = later.zone_bk_location_id
            AND earlier.version = later.version - 1
    ) WHERE ifnull(old_value, '') <> ifnull(new_value, '')
"""

ROLLBACK_ORIGINS = """
    WITH RECURSIVE path AS (
        SELECT zone_bk_location_id, version AS start, rollback_of_version AS version, 1 AS hops
        FROM zone_versions WHERE rollback_of_version NOT NULL
        UNION ALL
        SELECT zone_bk_location_id, start, rollback_of_version, hops + 1
        FROM path JOIN zone_versions USING (zone_bk_location_id, version)
        WHERE rollback_of_version NOT NULL
    )
    SELECT zone_bk_location_id, start AS version, path.version AS origin_version,
        created_at AS origin_created_at, created_by AS origin_created_by, hops
    FROM path JOIN zone_versions USING (zone_bk_location_id, version)
    WHERE rollback_of_version IS NULL
"""

LATEST_APPROVED_VERSIONS = """
    SELECT DISTINCT ON (zone_bk_location_id)
        zone_bk_location_id, sk_zone_id, version, zone_name, borough, service_zone, approved_at,
        approved_by, newest - version AS versions_behind
    FROM (
        SELECT *, max(version) OVER (PARTITION BY zone_bk_location_id) AS newest FROM zone_versions
    ) WHERE approved_at NOT NULL ORDER BY version DESC
"""

APPROVAL_BACKLOG = f"""
    SELECT sk_zone_id, zone_bk_location_id, version, zone_name, created_by,
        date_sub('day', effective_from_ts, TIMESTAMP '2024-04-01')::INT AS waiting_days,
        count(pickup_ts) AS trips, ifnull({REVENUE}, 0) AS revenue
    FROM zone_versions LEFT JOIN (FROM ({CLEAN_TRIPS}) WHERE pickup_ts < '2024-04-01')
        ON pulocationid = zone_bk_location_id AND pickup_ts >= effective_from_ts
    WHERE is_current AND approved_at IS NULL AND effective_from_ts < '2024-04-01' GROUP BY ALL
"""

APPROVAL_TURNAROUND = """
    SELECT approved_by, count(*) AS approvals,
        count(*) FILTER (created_by = approved_by) AS self_approvals,
        count(*) FILTER (effective_to_ts <= approved_at) AS after_close,
        median(wait) AS median_hours, max(wait) AS max_hours
    FROM (
        SELECT *, date_diff('microsecond', created_at, approved_at) / 3.6e9 AS wait
        FROM zone_versions WHERE approved_at NOT NULL
    ) GROUP BY ALL
"""
