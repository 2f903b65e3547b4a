"""DuckDB SQL for the exact trip reports, run against views named after the input tables."""

from curbstone.plans.trips.sql import (
    CLEAN_TRIPS,
    ENRICHED_TRIPS,
    GOLDEN_ZONE_NAMES,
    REVENUE,
    TRIPS_ENRICHED_AS_OF,
)

ZONE_DAILY_TOTALS = f"""
    SELECT pickup_ts::DATE AS pickup_date, pickup_borough, pickup_zone, count(*) AS trips,
        {REVENUE} AS revenue, avg(trip_distance) AS avg_distance, avg(trip_minutes) AS avg_minutes
    FROM ({ENRICHED_TRIPS}) GROUP BY ALL
"""

BOROUGH_FLOWS = f"""
    SELECT pickup_borough, dropoff_borough, count(*) AS trips, {REVENUE} AS revenue,
        median(trip_minutes) AS median_minutes,
        count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share
    FROM ({ENRICHED_TRIPS}) GROUP BY pickup_borough, dropoff_borough
"""

MONTHLY_ROLLUP = f"""
    WITH totals AS (
        SELECT ['zone', 'borough', NULL, 'month'][grouping(pickup_borough, pickup_zone) + 1]
                AS level,
            date_trunc('month', pickup_ts)::DATE AS pickup_month, pickup_borough, pickup_zone,
            count(*) AS trips, {REVENUE} AS revenue
        FROM ({ENRICHED_TRIPS}) GROUP BY pickup_month, ROLLUP (pickup_borough, pickup_zone)
    )
    SELECT later.*, later.trips - earlier.trips AS trips_change
    FROM totals later LEFT JOIN totals earlier ON earlier.level = later.level
        AND earlier.pickup_month + INTERVAL 1 MONTH = later.pickup_month
        AND earlier.pickup_borough IS NOT DISTINCT FROM later.pickup_borough
        AND earlier.pickup_zone IS NOT DISTINCT FROM later.pickup_zone
"""

TOP_ROUTES = f"""
    SELECT pickup_borough,
        (row_number() OVER (
            PARTITION BY pickup_borough
            ORDER BY count(*) DESC, pickup_zone, dropoff_borough, dropoff_zone
        ))::INT AS position,
        pickup_zone, dropoff_borough, dropoff_zone, count(*) AS trips, {REVENUE} AS revenue
    FROM ({ENRICHED_TRIPS})
    WHERE (pickup_borough || pickup_zone || dropoff_borough || dropoff_zone) NOT NULL
    GROUP BY pickup_borough, pickup_zone, dropoff_borough, dropoff_zone QUALIFY position <= 10
"""

UNRESOLVED_LOCATIONS = f"""
    SELECT role, location_id,
        CASE WHEN location_id IS NULL THEN 'null_location'
            WHEN location_id IN (SELECT location_id FROM zone_crosswalk WHERE active_flag)
                THEN 'no_current_golden'
            WHEN location_id IN (SELECT location_id FROM zone_crosswalk) THEN 'inactive'
            ELSE 'unmapped'
        END AS cause,
        trips, revenue
    FROM (
        SELECT role, location_id, count(*) AS trips, {REVENUE} AS revenue
        FROM (
            SELECT unnest(['pickup', 'dropoff']) AS role,
                unnest([pulocationid, dolocationid]) AS location_id, total_amount
            FROM ({CLEAN_TRIPS})
        ) GROUP BY ALL
    ) ANTI JOIN (
        FROM zone_crosswalk JOIN golden_zones USING (golden_zone_id)
        WHERE active_flag AND current_flag
    ) USING (location_id)
"""

ENRICHMENT_FANOUT = f"""
    WITH matches AS (SELECT location_id, count(*) AS n FROM ({GOLDEN_ZONE_NAMES}) GROUP BY ALL)
    SELECT pickup_ts::DATE AS pickup_date, count(*) AS clean_trips,
        sum(factor)::BIGINT AS enriched_rows, count(*) FILTER (factor > 1) AS multiplied_trips,
        max(factor) AS max_factor, {REVENUE} AS excess_revenue
    FROM (
        SELECT pickup_ts, ifnull(origin.n, 1) * ifnull(destination.n, 1) AS factor,
            total_amount * (factor - 1) AS total_amount
        FROM ({CLEAN_TRIPS})
        LEFT JOIN matches origin ON origin.location_id = pulocationid
        LEFT JOIN matches destination ON destination.location_id = dolocationid
    ) GROUP BY ALL
"""

RESTATEMENT_IMPACT = f"""
    SELECT date_trunc('month', pickup_ts)::DATE AS pickup_month, pickup_borough AS borough_then,
        today.borough AS borough_now, count(*) AS trips, count(DISTINCT pulocationid) AS locations,
        {REVENUE} AS revenue
    FROM ({TRIPS_ENRICHED_AS_OF})
    LEFT JOIN (FROM zone_versions WHERE is_current) today
        ON today.zone_bk_location_id = pulocationid
    WHERE pickup_borough IS DISTINCT FROM today.borough GROUP BY ALL
"""

ROUTE_COUNTS = f"""
    SELECT pulocationid, dolocationid, count(*) AS trips FROM ({CLEAN_TRIPS})
    WHERE pulocationid NOT NULL AND dolocationid NOT NULL GROUP BY ALL
"""

FREQUENT_ROUTES = f"""
    SELECT pulocationid, dolocationid, trips AS estimated_trips FROM ({ROUTE_COUNTS})
    QUALIFY 1000 * trips >= sum(trips) OVER ()
"""
