"""DuckDB SQL equivalents of the golden zone reports, using views named after the input tables."""

RESOLVED_LOCATIONS = """
    SELECT location_id, golden_zone_id, canonical_zone_name, borough,
        current_flag IS TRUE AS resolved
    FROM zone_crosswalk LEFT JOIN (FROM golden_zones WHERE current_flag) USING (golden_zone_id)
    WHERE active_flag AND location_id NOT NULL
"""

LOCATION_CLUSTERS = """
    WITH RECURSIVE links AS (
        FROM zone_crosswalk WHERE location_id NOT NULL AND golden_zone_id NOT NULL
    ), reach(location_id, label) AS (
        SELECT location_id, location_id FROM links
        UNION
        SELECT neighbour.location_id, label
        FROM reach JOIN links own USING (location_id) JOIN links neighbour USING (golden_zone_id)
        WHERE label < neighbour.location_id
    ), members AS (
        SELECT location_id, min(label) AS cluster_id FROM reach GROUP BY ALL
    )
    FROM members JOIN (
        SELECT cluster_id, count(DISTINCT location_id) AS locations,
            count(DISTINCT golden_zone_id) AS golden_zones
        FROM members JOIN links USING (location_id) GROUP BY ALL
    ) USING (cluster_id)
"""
