"""DuckDB SQL versions of the quality reports, run against views named after the input tables."""

from curbstone.plans.trips.sql import VALIDATED_TRIPS, TRIP_COLUMNS

# One row per trip and cleaning rule.
RULE_RESULTS = f"""
    UNPIVOT (SELECT vendorid, loaded_at, time_order, distance, amount FROM ({VALIDATED_TRIPS}))
    ON time_order, distance, amount INTO NAME rule VALUE passed
"""

PASS_RATES = f"""
    SELECT rule, count(passed) AS total_rows, sum(passed::INT)::BIGINT AS pass_rows,
        pass_rows / total_rows AS pass_rate
    FROM unnest(['time_order', 'distance', 'amount']) rules(rule)
    LEFT JOIN ({RULE_RESULTS}) USING (rule) GROUP BY rule
"""
TIME_ORDER_PASS_RATE = f"FROM ({PASS_RATES}) WHERE rule = 'time_order'"
DISTANCE_PASS_RATE = f"FROM ({PASS_RATES}) WHERE rule = 'distance'"
AMOUNT_PASS_RATE = f"FROM ({PASS_RATES}) WHERE rule = 'amount'"

_TRIPS = f"SELECT {TRIP_COLUMNS} FROM ({VALIDATED_TRIPS})"
TRIPS_WITH_BOTH_TIMES = f"{_TRIPS} WHERE trip_minutes IS NOT NULL"
TRIPS_IN_TIME_ORDER = f"{_TRIPS} WHERE time_order"
TRIPS_WITHIN_LIMITS = f"{_TRIPS} WHERE distance AND amount"

_SAMPLE_LIMIT_CLAUSE = "ORDER BY ALL NULLS FIRST LIMIT 10"
NULL_TIME_SAMPLES = f"""
    SELECT 'null_time' AS test_name, * FROM ({_TRIPS} WHERE trip_minutes IS NULL) {_SAMPLE_LIMIT_CLAUSE}
"""
TIME_ORDER_SAMPLES = f"""
    SELECT 'time_order' AS test_name, * FROM ({_TRIPS} WHERE trip_minutes <= 0) {_SAMPLE_LIMIT_CLAUSE}
"""
NEGATIVE_DISTANCE_SAMPLES = f"""
    SELECT 'negative_distance' AS test_name, * FROM ({_TRIPS} WHERE trip_distance < 0) {_SAMPLE_LIMIT_CLAUSE}
"""
VIOLATION_SAMPLES = f"""
    ({NULL_TIME_SAMPLES}) UNION ALL ({TIME_ORDER_SAMPLES}) UNION ALL ({NEGATIVE_DISTANCE_SAMPLES})
"""

CLEANING_FUNNEL = f"""
    WITH verdicts AS (
        SELECT [pickup_ts NOT NULL, dropoff_ts NOT NULL, time_order, distance, amount] AS passed,
            coalesce(list_position(passed, false), 6) AS dropped_at
        FROM ({VALIDATED_TRIPS})
    )
    SELECT position, rule,
        count(*) FILTER (dropped_at >= position) AS rows_in,
        count(*) FILTER (dropped_at = position) AS rows_dropped,
        count(*) FILTER (dropped_at > position) AS rows_out,
        count(*) FILTER (NOT passed[position]) AS rows_failing
    FROM (
        VALUES (1, 'pickup_present'), (2, 'dropoff_present'), (3, 'time_order'), (4, 'distance'),
            (5, 'amount')
    ) rules(position, rule)
    LEFT JOIN (SELECT *, unnest([1, 2, 3, 4, 5]) AS position FROM verdicts) USING (position)
    GROUP BY ALL
"""

CONFIGURED_RULE_COUNTS = f"""
    WITH trips AS ({VALIDATED_TRIPS}), verdicts(rule, verdict) AS (
        SELECT 'pickup_present', pickup_ts NOT NULL FROM trips
        UNION ALL SELECT 'dropoff_present', dropoff_ts NOT NULL FROM trips
        UNION ALL SELECT 'time_order', trip_minutes > 0 FROM trips
        UNION ALL SELECT 'distance_non_negative', nullif(trip_distance, 'nan') >= 0 FROM trips
        UNION ALL SELECT 'distance', if(NOT isnan(trip_distance), distance, NULL) FROM trips
        UNION ALL SELECT 'amount', if(NOT isnan(total_amount), amount, NULL) FROM trips
        UNION ALL SELECT 'location_present', locationid NOT NULL FROM zone_snapshots
        UNION ALL SELECT 'zone_present', zone NOT NULL FROM zone_snapshots
        UNION ALL SELECT 'borough_present', borough NOT NULL FROM zone_snapshots
    ), rules(table_name, rule) AS (
        SELECT 'raw_trips', unnest([
            'pickup_present', 'dropoff_present', 'time_order', 'distance_non_negative', 'distance',
            'amount'
        ])
        UNION ALL
        SELECT 'zone_snapshots', unnest(['location_present', 'zone_present', 'borough_present'])
    )
    SELECT rules.rule, table_name, count(verdicts.rule) AS total_rows,
        count(*) FILTER (verdict) AS pass_rows, count(*) FILTER (NOT verdict) AS fail_rows,
        total_rows - count(verdict) AS unknown_rows
    FROM rules LEFT JOIN verdicts ON verdicts.rule = rules.rule GROUP BY rules.rule, table_name
"""

QUARANTINED_TRIPS = f"""
    SELECT {TRIP_COLUMNS}, tpep_pickup_datetime, tpep_dropoff_datetime, loaded_at,
        concat_ws(
            ',', if(trip_minutes IS NULL, 'null_time', NULL),
            if(trip_minutes <= 0, 'time_order', NULL), if(distance, NULL, 'distance'),
            if(amount, NULL, 'amount')
        ) AS failed_rules
    FROM ({VALIDATED_TRIPS}) WHERE NOT is_clean
"""

UNPARSEABLE_TIMESTAMPS = f"""
    WITH trips AS ({VALIDATED_TRIPS}), texts(vendorid, loaded_at, column_name, raw_text) AS (
        SELECT vendorid, loaded_at, 'tpep_pickup_datetime', tpep_pickup_datetime
        FROM trips WHERE pickup_ts IS NULL
        UNION ALL
        SELECT vendorid, loaded_at, 'tpep_dropoff_datetime', tpep_dropoff_datetime
        FROM trips WHERE dropoff_ts IS NULL
    )
    SELECT vendorid, column_name, raw_text, count(*) AS row_count,
        min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM texts WHERE raw_text NOT NULL GROUP BY ALL
"""

DUPLICATE_TRIPS = f"""
    SELECT {TRIP_COLUMNS}, count(*) AS copies, count(DISTINCT loaded_at) AS deliveries,
        min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM ({VALIDATED_TRIPS}) WHERE is_clean GROUP BY ALL HAVING copies > 1
"""

REFUND_RECONCILIATION = f"""
    WITH numbered AS (
        SELECT *, (vendorid, pickup_ts, dropoff_ts, pulocationid, dolocationid) AS ride,
            row_number() OVER (PARTITION BY ride, total_amount) AS copy_number
        FROM ({VALIDATED_TRIPS})
        WHERE time_order AND distance AND total_amount BETWEEN -1000 AND 1000
    )
    SELECT refund.vendorid, date_trunc('month', refund.pickup_ts)::DATE AS pickup_month,
        count(*) AS refunds, count(paid.total_amount) AS matched_refunds,
        round(sum(ifnull(paid.total_amount, 0)), 2) AS reversed_revenue,
        round(sum(if(paid.is_clean AND NOT refund.is_clean, paid.total_amount, 0)), 2)
            AS overstated_revenue
    FROM numbered refund LEFT JOIN numbered paid ON paid.ride IS NOT DISTINCT FROM refund.ride
        AND paid.total_amount = -refund.total_amount AND paid.copy_number = refund.copy_number
    WHERE refund.total_amount < 0 GROUP BY ALL
"""

UNBALANCED_TOTALS = f"""
    SELECT vendorid, loaded_at::DATE AS load_date, count(*) AS trips,
        count(*) FILTER (abs(excess) >= 0.005) AS unbalanced_trips,
        round(sum(excess) FILTER (abs(excess) >= 0.005), 2) AS unexplained_amount
    FROM (
        SELECT *, total_amount - list_sum(
            [x FOR x IN [0, fare_amount, extra, tip_amount, tolls_amount] IF isfinite(x)]
        ) AS excess
        FROM ({VALIDATED_TRIPS}) WHERE is_clean
    ) GROUP BY ALL HAVING unbalanced_trips > 0
"""

VENDOR_DRIFT = f"""
    WITH days AS (
        SELECT vendorid, loaded_at::DATE AS load_date, rule, count(*) AS total_rows,
            count(*) FILTER (passed) AS pass_rows
        FROM ({RULE_RESULTS}) GROUP BY ALL
    ), compared AS (
        SELECT today.*, sum(earlier.pass_rows) AS passed, sum(earlier.total_rows) AS total
        FROM days today LEFT JOIN days earlier
            ON earlier.vendorid IS NOT DISTINCT FROM today.vendorid AND earlier.rule = today.rule
            AND today.load_date - earlier.load_date BETWEEN 1 AND 7
        GROUP BY ALL
    )
    SELECT * EXCLUDE (passed, total), pass_rows / total_rows AS pass_rate,
        passed / total AS baseline_rate,
        (20 * (passed * total_rows - pass_rows * total) > total * total_rows) IS TRUE AS alert
    FROM compared
"""

DELIVERY_FRESHNESS = f"""
    SELECT vendorid, loaded_at, count(*) AS row_count,
        count(*) FILTER (pickup_ts < loaded_at - INTERVAL 72 HOUR) AS late_rows,
        count(*) FILTER (pickup_ts > loaded_at) AS future_rows,
        count(*) - count(pickup_ts) AS undated_rows,
        max(pickup_ts) FILTER (pickup_ts <= loaded_at) AS newest_pickup,
        date_diff('microsecond', newest_pickup, loaded_at) / 3.6e9 AS lag_hours,
        date_diff(
            'microsecond', lag(loaded_at) OVER (PARTITION BY vendorid ORDER BY loaded_at), loaded_at
        ) / 3.6e9 AS silent_hours
    FROM ({VALIDATED_TRIPS}) GROUP BY vendorid, loaded_at
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count(v) AS missing_rows,
        count(*) FILTER (v < 0) AS negative_rows, count(*) FILTER (v = 0) AS zero_rows,
        count(DISTINCT v) AS distinct_values,
        min(v)::DOUBLE AS min_value, max(v)::DOUBLE AS max_value
    FROM (SELECT if(isfinite({name}::DOUBLE), {name}, NULL) AS v FROM raw_trips)
    """ for name in map(str.strip, TRIP_COLUMNS.split(",")) if not name.endswith("_ts"))
