"""DuckDB SQL equivalents of the bulk SCD2 jobs, using views named after the input tables."""

# Serialize the tracked attributes into a single collision-free value for change detection.
CONTENT_EXPR = "to_json([zone_name, borough, ifnull(service_zone, '')])::VARCHAR"

FULL_BULK_HISTORY = "SELECT * FROM zone_bulk_history"

STAGED_ZONES = """
    SELECT snapshot_ts, locationid AS zone_bk_location_id, zone AS zone_name, borough, service_zone,
        'scd2_delta_job' AS updated_by, 'daily refresh' AS change_reason
    FROM zone_snapshots
"""

VALID_ZONES = f"""
    FROM ({STAGED_ZONES})
    QUALIFY count(zone_bk_location_id) OVER (PARTITION BY snapshot_ts, zone_bk_location_id) = 1
        AND zone_name NOT NULL AND borough NOT NULL
"""
EARLIEST_VALID_ZONES = f"""
    FROM ({VALID_ZONES}) WHERE snapshot_ts = (SELECT min(snapshot_ts) FROM zone_snapshots)
"""
LATEST_VALID_ZONES = f"""
    FROM ({VALID_ZONES}) WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM zone_snapshots)
"""

SNAPSHOT_REJECTS = """
    SELECT snapshot_ts, locationid, borough, zone, service_zone,
        CASE WHEN locationid IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY snapshot_ts, locationid) > 1 THEN 'repeated_key'
            WHEN zone IS NULL THEN 'null_name'
            WHEN borough IS NULL THEN 'null_borough'
        END AS error
    FROM zone_snapshots QUALIFY error NOT NULL
"""

CURRENT_ZONES = """
    SELECT zone_bk_location_id, zone_name, borough, service_zone, version
    FROM zone_bulk_history WHERE is_current
"""

_SNAPSHOT_COMPARISON = f"""
    SELECT delivered.*, max(stored.version) AS prev_version,
        arg_max_null(stored.service_zone, (stored.version, stored.service_zone NOT NULL))
            AS stored_service_zone,
        bool_or(stored.content <> delivered.content) IS TRUE AS is_changed,
        bool_or(stored.effective_from_ts > snapshot_ts) IS TRUE AS is_stale
    FROM (SELECT *, {CONTENT_EXPR} AS content FROM ({LATEST_VALID_ZONES})) delivered
    LEFT JOIN (SELECT *, {CONTENT_EXPR} AS content FROM zone_bulk_history WHERE is_current) stored
        USING (zone_bk_location_id)
    GROUP BY ALL
"""

DETECTED_CHANGES = f"""
    SELECT zone_bk_location_id, zone_name, borough, service_zone, prev_version IS NULL AS is_new,
        is_changed, prev_version, ifnull(prev_version + 1, 1) AS next_version
    FROM ({_SNAPSHOT_COMPARISON}) WHERE is_new OR is_changed
"""

CHANGED_LOCATIONS = (
    f"SELECT zone_bk_location_id FROM ({_SNAPSHOT_COMPARISON}) WHERE is_changed"
)

BLANK_SERVICE_ZONE_FLIPS = f"""
    SELECT zone_bk_location_id, stored_service_zone, service_zone FROM ({_SNAPSHOT_COMPARISON})
    WHERE prev_version NOT NULL AND NOT is_changed
        AND stored_service_zone IS DISTINCT FROM service_zone
"""

_STORED_COLUMNS = (
    "zone_bk_location_id, zone_name, borough, service_zone, updated_by, change_reason"
)
_OPEN_PERIOD = """
    snapshot_ts AS effective_from_ts, NULL::TIMESTAMP AS effective_to_ts, true AS is_current
"""

FIRST_VERSIONS = f"""
    SELECT {_STORED_COLUMNS}, 1 AS version, {_OPEN_PERIOD} FROM ({EARLIEST_VALID_ZONES})
"""

PENDING_VERSIONS = f"""
    SELECT {_STORED_COLUMNS}, ifnull(prev_version + 1, 1) AS version, {_OPEN_PERIOD}
    FROM ({_SNAPSHOT_COMPARISON}) WHERE (prev_version IS NULL OR is_changed) AND NOT is_stale
"""

HISTORY_WITH_CLOSED_VERSIONS = f"""
    SELECT stored.* REPLACE (
        ifnull(added.effective_from_ts, stored.effective_to_ts) AS effective_to_ts,
        stored.is_current AND added.version IS NULL AS is_current
    )
    FROM zone_bulk_history stored LEFT JOIN ({PENDING_VERSIONS}) added
        USING (zone_bk_location_id, is_current)
"""

REFRESHED_HISTORY = f"{HISTORY_WITH_CLOSED_VERSIONS} UNION ALL {PENDING_VERSIONS}"

_TIMELINE = f"""
    SELECT *, {CONTENT_EXPR} AS content,
        lag(content) OVER (PARTITION BY zone_bk_location_id ORDER BY snapshot_ts) AS last_content
    FROM ({VALID_ZONES})
"""

BACKFILLED_HISTORY = f"""
    SELECT {_STORED_COLUMNS}, (row_number() OVER timeline)::INT AS version,
        snapshot_ts AS effective_from_ts, lead(snapshot_ts) OVER timeline AS effective_to_ts,
        effective_to_ts IS NULL AS is_current
    FROM ({_TIMELINE}) WHERE content IS DISTINCT FROM last_content
    WINDOW timeline AS (PARTITION BY zone_bk_location_id ORDER BY snapshot_ts)
"""

REFRESH_REPORT = f"""
    WITH timeline AS ({_TIMELINE})
    SELECT snapshot_ts, delivered_rows, delivered_rows - count(content) AS rejected_rows,
        count(content) - count(last_content) AS new_keys,
        count(*) FILTER (content <> last_content) AS changed_keys,
        count(*) FILTER (content = last_content) AS unchanged_keys,
        (
            SELECT count(*) FROM (
                SELECT zone_bk_location_id FROM timeline WHERE snapshot_ts < delivery.snapshot_ts
                EXCEPT
                SELECT zone_bk_location_id FROM timeline WHERE snapshot_ts = delivery.snapshot_ts
            )
        ) AS absent_keys
    FROM (SELECT snapshot_ts, count(*) AS delivered_rows FROM zone_snapshots GROUP BY ALL) delivery
    LEFT JOIN timeline USING (snapshot_ts) GROUP BY delivery.snapshot_ts, delivered_rows
"""

REPAIRED_HISTORY = f"""
    WITH one_per_start AS (
        SELECT DISTINCT ON (zone_bk_location_id, effective_from_ts) *, {CONTENT_EXPR} AS content
        FROM zone_bulk_history
        WHERE zone_bk_location_id NOT NULL AND zone_name NOT NULL AND borough NOT NULL
        ORDER BY version DESC, zone_name, borough, service_zone NULLS FIRST
    ), changes AS (
        FROM one_per_start QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY zone_bk_location_id ORDER BY effective_from_ts)
    )
    SELECT zone_bk_location_id, (row_number() OVER timeline)::INT AS version,
        zone_name, borough, service_zone, effective_from_ts,
        lead(effective_from_ts) OVER timeline AS effective_to_ts,
        lead(effective_from_ts) OVER timeline IS NULL AS is_current
    FROM changes WINDOW timeline AS (PARTITION BY zone_bk_location_id ORDER BY effective_from_ts)
"""

BULK_GOVERNED_DRIFT = f"""
    WITH bulk AS (
        SELECT DISTINCT ON (zone_bk_location_id) *, {CONTENT_EXPR} AS content,
            count(*) OVER (PARTITION BY zone_bk_location_id) > 1 AS ambiguous
        FROM zone_bulk_history WHERE is_current AND zone_bk_location_id NOT NULL
    ), governed AS (
        SELECT *, {CONTENT_EXPR} AS content FROM zone_versions WHERE is_current
    )
    SELECT zone_bk_location_id,
        CASE WHEN ambiguous THEN 'bulk_ambiguous'
            WHEN governed.content IS NULL THEN 'bulk_only'
            WHEN bulk.content IS NULL THEN 'governed_only'
            WHEN bulk.content <> governed.content THEN 'differs'
        END AS status,
        if(ambiguous, NULL, bulk.zone_name) AS bulk_zone_name,
        if(ambiguous, NULL, bulk.borough) AS bulk_borough,
        if(ambiguous, NULL, bulk.service_zone) AS bulk_service_zone,
        governed.zone_name AS governed_zone_name, governed.borough AS governed_borough,
        governed.service_zone AS governed_service_zone
    FROM bulk FULL JOIN governed USING (zone_bk_location_id) WHERE status NOT NULL
"""
