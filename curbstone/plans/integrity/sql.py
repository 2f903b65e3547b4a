"""DuckDB SQL equivalents of the integrity checks, using views named after the input tables."""

_VERSION_COLUMNS = """
    zone_bk_location_id, zone_name, borough, version, effective_from_ts, is_current, updated_by
"""

REQUIRED_COLUMN_NULLS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, total_rows, total_rows - filled AS null_rows,
        null_rows = 0 AS passed
    FROM (
        UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM {table})
        ON {columns} INTO NAME column_name VALUE filled
    )
    """
    for table, columns in {
        "zone_bulk_history": _VERSION_COLUMNS,
        "zone_versions": f"{_VERSION_COLUMNS}, sk_zone_id, created_at, created_by, updated_at",
        "version_audit": "audit_id, entity, record_bk, action, actor, at_ts",
    }.items()
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{check}' AS check_name, {key}::VARCHAR AS key_value, count(*) AS copies,
        count(DISTINCT whole_row) AS distinct_rows
    FROM (FROM {source}) whole_row WHERE {key} NOT NULL GROUP BY {key} HAVING copies > 1
    """
    for check, key, source in [
        ("surrogate_key", "sk_zone_id", "zone_versions"),
        ("audit_id", "audit_id", "version_audit"),
        ("active_mapping", "location_id", "zone_crosswalk WHERE active_flag"),
        ("current_golden", "golden_zone_id", "golden_zones WHERE current_flag"),
    ]
)

MULTIPLE_CURRENT_ROWS = """
    SELECT zone_bk_location_id, count(*) AS current_rows, min(version) AS min_version,
        max(version) AS max_version
    FROM zone_bulk_history WHERE is_current AND zone_bk_location_id NOT NULL
    GROUP BY ALL HAVING current_rows > 1
"""

BROKEN_VERSION_CHAINS = """
    SELECT zone_bk_location_id, count(*) AS row_count, count(*) FILTER (is_current) AS current_rows,
        count(*) FILTER (version <> ifnull(last_version + 1, 1)) AS version_breaks,
        count(*) FILTER (effective_from_ts > last_end) AS gap_count,
        count(*) FILTER (effective_from_ts < last_end) AS overlap_count
    FROM (
        SELECT *, lag(version) OVER timeline AS last_version,
            lag(ifnull(effective_to_ts, 'infinity')) OVER timeline AS last_end
        FROM zone_bulk_history WHERE zone_bk_location_id NOT NULL
        WINDOW timeline AS (
            PARTITION BY zone_bk_location_id
            ORDER BY effective_from_ts, version, effective_to_ts NULLS LAST
        )
    ) GROUP BY ALL HAVING current_rows <> 1 OR version_breaks + gap_count + overlap_count > 0
"""
