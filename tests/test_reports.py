"""Test report efficiency and compare approximate and iterative reports with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from curbstone.plans.reports import estimates, queries
from curbstone.plans.reports.sql import ROUTE_COUNTS
from curbstone.plans.trips.sql import CLEAN_TRIPS
from tests.support import get_physical_plan, rows_of, run_sql, trip, write_tables


@pytest.mark.parametrize(
    "report",
    [
        queries.zone_daily_report,
        queries.borough_flow_matrix,
        queries.borough_revenue_rollup,
        queries.top_routes_per_borough,
    ],
)
def test_reports_aggregate_trillion_row_fanout_without_materializing_it(
    spark, tmp_path, report
):
    data_dir = write_tables(
        tmp_path,
        raw_trips=[trip(pulocationid=1, dolocationid=1)],
        zone_crosswalk=[(1, 10, True)] * 1000,
        golden_zones=[(10, "Elm", "East", True)] * 1000,
    )
    assert set(rows_of(report(spark, data_dir), "trips", "revenue")) == {
        (10**12, 10.0**13)
    }


def test_report_prunes_unused_trip_columns(spark, any_limits, sample):
    assert "tip_amount" not in get_physical_plan(
        queries.zone_daily_report(spark, sample)
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = run_sql(
        data_dir,
        """
        SELECT vendorid, name, list(value ORDER BY value)
        FROM (UNPIVOT raw_trips ON trip_distance, total_amount) WHERE isfinite(value) GROUP BY ALL
        """,
    ).fetchall()
    approx = {
        row[:2]: row for row in queries.approx_trip_quantiles(spark, data_dir).collect()
    }
    assert len(approx) == len(groups)
    for vendor, measure, values in groups:
        row, tolerance = approx[vendor, measure], 0.0005 * len(values) + 1
        assert row.value_count == len(values)
        for name, quantile in estimates.QUANTILES.items():
            first = bisect_left(values, row[name]) + 1
            last = bisect_right(values, row[name])
            assert (
                first <= last
                and first - tolerance <= quantile * len(values) <= last + tolerance
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""
        SELECT period, date_trunc(period, pickup_ts)::DATE, count(*), count(DISTINCT pulocationid),
            count(DISTINCT (pulocationid, dolocationid))
        FROM (SELECT *, unnest(['day', 'month']) AS period FROM ({CLEAN_TRIPS}))
        WHERE pulocationid NOT NULL AND dolocationid NOT NULL GROUP BY ALL ORDER BY ALL
        """,
    ).fetchall()
    approx = rows_of(queries.approx_distinct_routes(spark, data_dir))
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    for approx_row, exact_row in zip(approx, exact):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=3)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    trips = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "TIMESTAMP_NTZ '2024-01-05' AS pickup_ts",
        "id % 9000 AS pulocationid",
        "id AS dolocationid",
    )

    def estimate_counts(df):
        result = estimates.estimate_distinct_routes(
            estimates.build_daily_route_sketches(df)
        )
        return rows_of(result, "pickup_locations", "routes")

    assert estimate_counts(trips) == estimate_counts(trips.union(trips).repartition(5))
    assert estimate_counts(trips)[0] == pytest.approx((9000, 50_000), rel=0.05)


def test_flow_rank_matches_reference_pagerank(spark, data_dir):
    edges = run_sql(data_dir, ROUTE_COUNTS).fetchall()
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for source, _, trips in edges:
        out_weights[source] += trips
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for source, target, trips in edges:
            contributions[target] += scores[source] * trips / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    actual_scores = dict(queries.zone_flow_rank(spark, data_dir).collect())
    assert actual_scores == pytest.approx(scores, rel=1e-9)
