"""DuckDB reference queries for the audit reports, over views named after the input tables."""

from curbstone.plans.audit.entries import VERSION_MEMBERS

DISTINCT_ENTRIES = "SELECT DISTINCT * FROM version_audit"

_VERSION_COLUMNS = ", ".join(
    f"if(json_type(doc, '$.{name}') LIKE '%BIGINT', try_cast(doc ->> '{name}' AS INT), NULL) {name}"
    for name in VERSION_MEMBERS
)

FLATTENED_ENTRIES = f"""
    SELECT audit_id, entity, record_bk, action, actor, at_ts, {_VERSION_COLUMNS},
        if(json_type(doc, '$.sk') = 'VARCHAR', doc ->> 'sk', NULL) AS sk
    FROM (SELECT *, try_cast(details AS JSON) AS doc FROM ({DISTINCT_ENTRIES}))
"""

VERSION_CREATION_EVENTS = f"""
    SELECT audit_id, record_bk, ifnull(new_version, created_version) AS version, at_ts AS opened_at
    FROM ({FLATTENED_ENTRIES}) WHERE entity = 'taxi_zone' AND action IN ('UPSERT', 'ROLLBACK')
"""

LOGGING_EXCEPTIONS = f"""
    SELECT record_bk, version,
        CASE WHEN version IS NULL THEN 'unreadable'
            WHEN count(sk_zone_id) = 0 THEN 'unknown_version'
            WHEN count(audit_id) = 0 THEN 'unlogged'
            WHEN count(audit_id) > 1 THEN 'logged_repeatedly'
        END AS issue,
        count(audit_id) AS entries
    FROM (
        SELECT zone_bk_location_id::VARCHAR AS record_bk, version, sk_zone_id FROM zone_versions
        UNION ALL BY NAME {VERSION_CREATION_EVENTS}
    ) GROUP BY record_bk, version HAVING issue NOT NULL
"""

APPROVAL_EXCEPTIONS = f"""
    SELECT zone_bk_location_id, version,
        CASE WHEN at_ts IS NULL THEN if(approved_at IS NULL, NULL, 'unlogged')
            WHEN approved_at IS NULL THEN 'not_stored'
            WHEN approved_at <> at_ts THEN 'other_time'
            WHEN approved_by IS DISTINCT FROM actor THEN 'other_approver'
        END AS issue,
        approved_at, approved_by, at_ts AS logged_at, actor AS logged_by
    FROM zone_versions LEFT JOIN (
        SELECT DISTINCT ON (record_bk, approved_version) * FROM ({FLATTENED_ENTRIES})
        WHERE entity = 'taxi_zone' AND action = 'APPROVE' ORDER BY at_ts DESC, audit_id DESC
    ) ON record_bk = zone_bk_location_id::VARCHAR AND approved_version = version
    WHERE issue NOT NULL
"""

EXPECTED_DETAILS = """
    SELECT zone_bk_location_id, version,
        CASE WHEN rollback_of_version NOT NULL THEN to_json({
                from_version: version - 1, to_target_version: rollback_of_version,
                new_version: version
            })
            WHEN version > 1 THEN to_json({closed_version: version - 1, new_version: version})
            ELSE to_json({created_version: version})
        END::VARCHAR AS details
    FROM zone_versions
"""

LATEST_ACTIONS = f"""
    SELECT DISTINCT ON (entity, record_bk)
        entity, record_bk, audit_id, action, actor, reason, at_ts,
        count(*) OVER record AS entries, min(at_ts) OVER record AS first_at_ts
    FROM ({DISTINCT_ENTRIES}) WINDOW record AS (PARTITION BY entity, record_bk)
    ORDER BY at_ts DESC, audit_id DESC
"""

STEWARD_ACTIVITY = f"""
    SELECT actor, date_trunc('month', at_ts)::DATE AS activity_month, count(*) AS entries,
        count(*) FILTER (action = 'UPSERT') AS upserts,
        count(*) FILTER (action = 'APPROVE') AS approvals,
        count(*) FILTER (action = 'ROLLBACK') AS rollbacks,
        count(DISTINCT (entity, record_bk)) AS records,
        count(*) - count(nullif(reason, '')) AS unexplained
    FROM ({DISTINCT_ENTRIES}) GROUP BY ALL
"""
