"""DuckDB SQL for the stewardship jobs, run against views named after the input tables.

Results that contain generated IDs or depend on rollbacks have no reference SQL. The tests compare
them against applying the requests sequentially.
"""

from curbstone.plans.bulk.sql import CONTENT_EXPR

FULL_GOVERNED_HISTORY = "SELECT * FROM zone_versions"

TARGETED_VERSIONS = """
    SELECT DISTINCT request_id, action, stored.sk_zone_id, stored.zone_bk_location_id, version,
        stored.zone_name, stored.borough, stored.service_zone, is_current
    FROM zone_requests request JOIN (
        SELECT *, unnest([
            ['UPSERT', if(is_current, zone_bk_location_id::VARCHAR, 'closed')],
            ['APPROVE', sk_zone_id],
            ['ROLLBACK', zone_bk_location_id || '/' || version]
        ]) AS address
        FROM zone_versions
    ) stored ON address[1] = action AND address[2] = CASE action
        WHEN 'UPSERT' THEN request.zone_bk_location_id::VARCHAR
        WHEN 'APPROVE' THEN request.sk_zone_id
        ELSE request.zone_bk_location_id || '/' || target_version
    END
"""

FAILING_REQUESTS = f"""
    SELECT DISTINCT request_id, request.action,
        CASE WHEN request.action NOT IN ('UPSERT', 'APPROVE', 'ROLLBACK') THEN 'unknown_action'
            WHEN request.action = 'APPROVE' AND found.version IS NULL THEN 'unknown_sk'
            WHEN request.action = 'ROLLBACK' AND newest.version IS NULL THEN 'no_current_row'
            WHEN request.action = 'ROLLBACK' AND found.version IS NULL THEN 'no_target_version'
            WHEN actor IS NULL OR request.action = 'UPSERT' AND (
                request.zone_bk_location_id || request.zone_name || request.borough
            ) IS NULL THEN 'missing_value'
            WHEN request.action <> 'APPROVE' AND requested_at < effective_from_ts THEN 'stale'
        END AS error
    FROM zone_requests request
    LEFT JOIN (FROM zone_versions WHERE is_current) newest USING (zone_bk_location_id)
    LEFT JOIN ({TARGETED_VERSIONS}) found USING (request_id)
    WHERE error NOT NULL
"""

APPROVED_HISTORY = """
    SELECT stored.* REPLACE (
        ifnull(requested_at, updated_at) AS updated_at, ifnull(actor, updated_by) AS updated_by,
        ifnull(requested_at, approved_at) AS approved_at, ifnull(actor, approved_by) AS approved_by,
        if(actor IS NULL, approval_reason, reason) AS approval_reason
    )
    FROM zone_versions stored LEFT JOIN (
        SELECT DISTINCT ON (sk_zone_id) * FROM zone_requests
        WHERE action = 'APPROVE' AND actor NOT NULL ORDER BY requested_at DESC, request_id DESC
    ) USING (sk_zone_id)
"""

# Each accepted upsert, whether it creates a new version, and the resulting current version.
UPSERT_OUTCOMES = f"""
    WITH compared AS (
        SELECT request.*, ifnull(newest.version, 0) AS stored_version,
            request.content IS DISTINCT FROM lag(request.content, 1, newest.content) OVER (
                PARTITION BY zone_bk_location_id ORDER BY requested_at, request_id
            ) AS opens
        FROM (SELECT DISTINCT *, {CONTENT_EXPR} AS content FROM zone_requests) request
        ANTI JOIN ({FAILING_REQUESTS}) USING (request_id)
        LEFT JOIN (SELECT *, {CONTENT_EXPR} AS content FROM zone_versions WHERE is_current) newest
            USING (zone_bk_location_id)
        WHERE action = 'UPSERT'
    )
    SELECT request_id, requested_at, zone_bk_location_id,
        (stored_version + count(*) FILTER (opens) OVER (
            PARTITION BY zone_bk_location_id ORDER BY requested_at, request_id
        ))::INT AS version,
        zone_name, borough, service_zone, actor, opens
    FROM compared
"""
INSERT_UPSERTS = (
    f"SELECT * EXCLUDE opens FROM ({UPSERT_OUTCOMES}) WHERE opens AND version = 1"
)
UPDATE_UPSERTS = (
    f"SELECT * EXCLUDE opens FROM ({UPSERT_OUTCOMES}) WHERE opens AND version > 1"
)
NOOP_UPSERTS = f"SELECT * EXCLUDE opens FROM ({UPSERT_OUTCOMES}) WHERE NOT opens"

MASTER_TABLE_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name,
        column_name NOT IN (
            'service_zone', 'effective_to_ts', 'approved_at', 'approved_by', 'approval_reason',
            'change_reason', 'rollback_of_version', 'reason', 'details'
        ) AS required,
        row_count, row_count - filled AS null_count
    FROM (
        UNPIVOT (
            SELECT count(*) AS row_count, count(COLUMNS(*)) FROM (SELECT DISTINCT * FROM {table})
        )
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled
    )
    """ for table in ("zone_versions", "version_audit"))
