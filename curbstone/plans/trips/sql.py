"""DuckDB SQL equivalents of the trip layers and jobs, over views named after the input tables."""

from curbstone.plans.bulk.sql import EARLIEST_VALID_ZONES, LATEST_VALID_ZONES

TRIP_COLUMNS = """
    vendorid, pickup_ts, dropoff_ts, passenger_count, trip_distance, ratecodeid, pulocationid,
    dolocationid, payment_type, fare_amount, tip_amount, tolls_amount, total_amount
"""

REVENUE = "round(sum(total_amount::DECIMAL(28, 10)), 2)::DOUBLE"

# Raw trips with parsed timestamps and a pass/fail flag for each cleaning rule.
VALIDATED_TRIPS = """
    SELECT *,
        (pickup_ts < dropoff_ts) IS TRUE AS time_order,
        (trip_distance >= 0 AND trip_distance <= 200) IS TRUE AS distance,
        (total_amount >= -50 AND total_amount <= 1000) IS TRUE AS amount,
        time_order AND distance AND amount AS is_clean,
        date_diff('second', pickup_ts, dropoff_ts) / 60 AS trip_minutes
    FROM (
        SELECT * EXCLUDE (pickup, dropoff),
            if(strftime(pickup, '%Y-%m-%d %H:%M:%S') = tpep_pickup_datetime AND year(pickup) > 0,
                pickup, NULL) AS pickup_ts,
            if(strftime(dropoff, '%Y-%m-%d %H:%M:%S') = tpep_dropoff_datetime AND year(dropoff) > 0,
                dropoff, NULL) AS dropoff_ts
        FROM (
            SELECT *,
                try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup,
                try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff
            FROM raw_trips
        )
    )
"""

ALL_RAW_TRIPS = "SELECT * FROM raw_trips"

STAGED_TRIPS = f"SELECT {TRIP_COLUMNS} FROM ({VALIDATED_TRIPS})"

PARSED_TRIP_TIMES = f"""
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_ts, dropoff_ts
    FROM ({VALIDATED_TRIPS})
"""

TRIP_DURATIONS = (
    f"SELECT vendorid, pickup_ts, dropoff_ts, trip_minutes FROM ({VALIDATED_TRIPS})"
)

CLEAN_TRIPS = (
    f"SELECT {TRIP_COLUMNS}, trip_minutes FROM ({VALIDATED_TRIPS}) WHERE is_clean"
)

GOLDEN_ZONE_NAMES = """
    SELECT location_id, canonical_zone_name AS zone, borough
    FROM (FROM zone_crosswalk WHERE active_flag)
    LEFT JOIN (FROM golden_zones WHERE current_flag) USING (golden_zone_id)
"""

_TRIPS_WITH_ZONE_NAMES = f"""
    SELECT trip.*,
        origin.zone AS pickup_zone, origin.borough AS pickup_borough,
        destination.zone AS dropoff_zone, destination.borough AS dropoff_borough
    FROM ({CLEAN_TRIPS}) trip
    LEFT JOIN zone_names origin ON origin.location_id = pulocationid
    LEFT JOIN zone_names destination ON destination.location_id = dolocationid
"""

ENRICHED_TRIPS = f"WITH zone_names AS ({GOLDEN_ZONE_NAMES}) {_TRIPS_WITH_ZONE_NAMES}"

TRIPS_ENRICHED_FROM_LOOKUP = f"""
    WITH zone_names AS (
        SELECT zone_bk_location_id AS location_id, zone_name AS zone, borough
        FROM ({LATEST_VALID_ZONES})
    )
    {_TRIPS_WITH_ZONE_NAMES}
"""

TRIPS_ENRICHED_AS_OF = f"""
    SELECT trip.* EXCLUDE (trip_number),
        origin.zone_name AS pickup_zone, origin.borough AS pickup_borough,
        destination.zone_name AS dropoff_zone, destination.borough AS dropoff_borough,
        origin.version AS pickup_version, destination.version AS dropoff_version
    FROM (SELECT *, row_number() OVER () AS trip_number FROM ({CLEAN_TRIPS})) trip
    LEFT JOIN zone_versions origin ON origin.zone_bk_location_id = pulocationid
        AND pickup_ts >= origin.effective_from_ts
        AND pickup_ts < coalesce(origin.effective_to_ts, 'infinity')
    LEFT JOIN zone_versions destination ON destination.zone_bk_location_id = dolocationid
        AND dropoff_ts >= destination.effective_from_ts
        AND dropoff_ts < coalesce(destination.effective_to_ts, 'infinity')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trip_number ORDER BY origin.version DESC, destination.version DESC
    )
"""

WORKFLOW_STEPS = f"""
    UNPIVOT (
        SELECT count(*) AS staged,
            count(*) FILTER (time_order) AS check_time_order,
            count(*) FILTER (distance) AS check_distance,
            count(*) FILTER (amount) AS check_amount,
            count(*) FILTER (is_clean) AS clean,
            count(*) - count(trip_minutes) AS test_null_time,
            count(*) FILTER (trip_minutes <= 0) AS test_time_order,
            count(*) FILTER (trip_distance < 0) AS test_negative_distance,
            (SELECT count(*) FROM ({ENRICHED_TRIPS})) AS enriched
        FROM ({VALIDATED_TRIPS})
    ) ON COLUMNS(*) INTO NAME step VALUE row_count
"""

INCREMENTAL_DAILY_SUMMARY = f"""
    SELECT pickup_ts::DATE AS pickup_date, count(*) AS trips, {REVENUE} AS revenue,
        count(DISTINCT (loaded_at < '2024-02-01', loaded_at < '2024-03-01'))::INT AS runs,
        max(loaded_at) AS last_loaded_at
    FROM ({VALIDATED_TRIPS}) WHERE is_clean GROUP BY ALL
"""

RELEASE_DECISIONS = f"""
    SELECT load_date, total_rows, fresh, fewest / total_rows AS lowest_pass_rate,
        if(fresh AND 100 * fewest >= 95 * total_rows, 'released', 'held') AS status,
        if(status = 'released', clean_rows, 0) AS released_rows
    FROM (
        SELECT loaded_at::DATE AS load_date, count(*) AS total_rows,
            bool_or(pickup_ts BETWEEN loaded_at - INTERVAL 24 HOUR AND loaded_at) IS TRUE AS fresh,
            least(
                count(*) FILTER (time_order), count(*) FILTER (distance), count(*) FILTER (amount)
            ) AS fewest,
            count(*) FILTER (is_clean) AS clean_rows
        FROM ({VALIDATED_TRIPS}) GROUP BY ALL
    )
"""

RELEASE_STATUS = f"""
    WITH releasing AS (
        SELECT release_approvals.* FROM release_approvals
        JOIN ({RELEASE_DECISIONS}) USING (load_date)
        JOIN (
            SELECT loaded_at::DATE AS load_date, max(loaded_at) AS complete_at
            FROM raw_trips GROUP BY ALL
        ) USING (load_date)
        WHERE status = 'held' AND actor IS NOT NULL AND decided_at >= complete_at
        QUALIFY row_number() OVER (PARTITION BY load_date ORDER BY decided_at, approval_id) = 1
    )
    SELECT load_date, if(approval_id IS NULL, days.status, 'approved') AS status, total_rows,
        if(approval_id IS NULL, days.released_rows, clean_rows) AS released_rows, approval_id,
        actor AS approved_by, decided_at AS approved_at, reason AS approval_reason
    FROM ({RELEASE_DECISIONS}) days
    JOIN (
        SELECT loaded_at::DATE AS load_date, count(*) FILTER (is_clean) AS clean_rows
        FROM ({VALIDATED_TRIPS}) GROUP BY ALL
    ) USING (load_date)
    LEFT JOIN releasing USING (load_date)
"""

RESTATED_TRIPS = f"""
    WITH renamed AS (
        SELECT zone_bk_location_id AS location_id,
            coalesce(later.zone_name, earlier.zone_name) AS new_zone,
            coalesce(later.borough, earlier.borough) AS new_borough,
            (new_zone, new_borough) IS DISTINCT FROM (earlier.zone_name, earlier.borough) AS changed
        FROM ({EARLIEST_VALID_ZONES}) earlier
        FULL JOIN ({LATEST_VALID_ZONES}) later USING (zone_bk_location_id)
    )
    SELECT vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid, total_amount,
        origin.new_zone AS pickup_zone, origin.new_borough AS pickup_borough,
        destination.new_zone AS dropoff_zone, destination.new_borough AS dropoff_borough,
        origin.changed IS TRUE AS pickup_changed, destination.changed IS TRUE AS dropoff_changed
    FROM ({CLEAN_TRIPS})
    LEFT JOIN renamed origin ON origin.location_id = pulocationid
    LEFT JOIN renamed destination ON destination.location_id = dolocationid
    WHERE origin.changed OR destination.changed
"""
