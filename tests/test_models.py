"""Test model accuracy on holdout data and model behaviour on edge-case input."""

import math
import random
from collections import defaultdict
from statistics import mean, median

import numpy as np
import pytest

from curbstone.operators.regression import Model
from curbstone.plans.bulk.sql import LATEST_VALID_ZONES
from curbstone.plans.golden.sql import RESOLVED_LOCATIONS
from curbstone.plans.models import queries
from curbstone.plans.trips.sql import CLEAN_TRIPS
from tests.support import (
    assert_matches_sql,
    read_rows,
    rows_of,
    run_sql,
    sample_dir,
    trip,
    write_tables,
)

HOLDOUT_TRIPS = f"FROM ({CLEAN_TRIPS}) WHERE pickup_ts >= '2024-03-01'"


def test_predicts_valid_duration_for_every_holdout_trip(spark, data_dir):
    result = queries.trip_minutes_model(spark, data_dir)
    inputs = result.drop("predicted_minutes")
    assert_matches_sql(
        inputs, data_dir, f"SELECT {', '.join(inputs.columns)} {HOLDOUT_TRIPS}"
    )
    assert all(0 < row.predicted_minutes < math.inf for row in result.collect())


def test_duration_model_beats_median_baseline(spark, sample, store):
    rows = queries.trip_minutes_model(spark, sample, store.folder).collect()
    median_sql = f"SELECT median(trip_minutes) FROM ({CLEAN_TRIPS}) WHERE pickup_ts < '2024-03-01'"
    [(training_median,)] = run_sql(sample, median_sql).fetchall()
    model_error = median(abs(row.trip_minutes - row.predicted_minutes) for row in rows)
    baseline_error = median(abs(row.trip_minutes - training_median) for row in rows)
    assert model_error <= 0.6 * baseline_error

    stored_errors = store.latest(
        "median_errors", "model double, baseline double"
    ).first()
    assert tuple(stored_errors) == pytest.approx(
        (model_error, baseline_error), rel=0.02
    )
    assert Model.load(store.runs("model")[-1].path("model")).numFeatures > 0


def test_fare_model_scores_every_paid_holdout_trip(spark, data_dir, store):
    result = queries.fare_outlier_model(spark, data_dir, store.folder)
    inputs = result.drop("expected_fare", "is_outlier")
    paid_trips_sql = f"{HOLDOUT_TRIPS} AND fare_amount > 0 AND isfinite(fare_amount)"
    assert_matches_sql(
        inputs, data_dir, f"SELECT {', '.join(inputs.columns)} {paid_trips_sql}"
    )
    for fare, expected, is_outlier in rows_of(
        result, "fare_amount", "expected_fare", "is_outlier"
    ):
        assert 0 < expected < math.inf
        assert is_outlier == (fare > 2 * expected or fare < expected / 2)
    assert rows_of(store.latest("review", result.schema)) == rows_of(
        result.where("is_outlier")
    )


def test_most_fare_predictions_are_within_tolerance(spark, sample):
    rows = queries.fare_outlier_model(spark, sample).collect()
    assert (
        mean(abs(row.expected_fare / row.fare_amount - 1) <= 0.15 for row in rows)
        >= 0.8
    )
    assert mean(row.is_outlier for row in rows) <= 0.05


@pytest.mark.parametrize(
    "training, minutes, fare", [([], None, None), ([trip()], 1.5, 8.0)]
)
def test_models_handle_empty_or_single_row_training_set(
    spark, tmp_path, training, minutes, fare
):
    holdout_trip = trip(
        tpep_pickup_datetime="2024-03-05 10:00:00",
        tpep_dropoff_datetime="2024-03-05 10:09:00",
    )
    data_dir = write_tables(tmp_path, raw_trips=[*training, holdout_trip])
    [minutes_row] = queries.trip_minutes_model(spark, data_dir).collect()
    [fare_row] = queries.fare_outlier_model(spark, data_dir).collect()
    assert (minutes_row.predicted_minutes, fare_row.expected_fare) == pytest.approx(
        (minutes, fare)
    )
    assert fare_row.is_outlier is False


def demand_profiles(data_dir):
    pickup_hours_sql = f"""
        SELECT pulocationid, list(hour(pickup_ts)) FROM ({CLEAN_TRIPS})
        WHERE pulocationid NOT NULL GROUP BY ALL HAVING count(*) >= 20
    """
    rows = run_sql(data_dir, pickup_hours_sql).fetchall()
    return {location: np.bincount(hours, minlength=24) for location, hours in rows}


def test_cluster_ids_and_distances_are_derived_from_members(spark, data_dir, store):
    counts = demand_profiles(data_dir)
    clusters = defaultdict(list)
    for row in queries.zone_demand_clusters(spark, data_dir, store.folder).collect():
        clusters[row.cluster_id].append(row)
    assert sorted(
        row.location_id for rows in clusters.values() for row in rows
    ) == sorted(counts)
    centroids = dict(
        store.latest("centres", "cluster_id bigint, centre array<double>").collect()
    )
    assert len(clusters) == len(centroids) == min(4, len(counts))
    for cluster_id, rows in clusters.items():
        profiles = np.array([counts[row.location_id] / row.trips for row in rows])
        assert cluster_id == min(row.location_id for row in rows)
        assert centroids[cluster_id] == pytest.approx(profiles.mean(axis=0))
        distances = np.linalg.norm(profiles - centroids[cluster_id], axis=1)
        assert [row.distance for row in rows] == pytest.approx(distances)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_clusters_explain_at_least_half_of_variance(spark, scale):
    profiles = np.array(
        [hist / hist.sum() for hist in demand_profiles(sample_dir(scale)).values()]
    )
    rows = queries.zone_demand_clusters(spark, sample_dir(scale)).collect()
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert sum(row.distance**2 for row in rows) <= total_sum_of_squares / 2


def test_proposed_matches_depend_only_on_name_and_borough(spark, data_dir):
    proposals = {
        row[0]: row[1:] for row in rows_of(queries.zone_match_model(spark, data_dir))
    }
    features_sql = (
        f"SELECT zone_bk_location_id, (zone_name, borough) FROM ({LATEST_VALID_ZONES})"
    )
    features = dict(run_sql(data_dir, features_sql).fetchall())
    assert proposals.keys() == features.keys()
    assert len({(features[key], proposals[key]) for key in proposals}) == len(
        set(features.values())
    )
    assert all(
        proposal == (None, None) or 0 <= proposal[1] <= 1
        for proposal in proposals.values()
    )


def test_zone_match_model_recovers_holdout_mappings(spark, tmp_path):
    source = sample_dir("sf0.01")
    tables = {
        name: read_rows(source, name) for name in ("zone_snapshots", "golden_zones")
    }
    mappings_sql = f"SELECT location_id, golden_zone_id FROM ({RESOLVED_LOCATIONS})"
    expected = set(
        run_sql(source, f"{mappings_sql} WHERE canonical_zone_name NOT NULL").fetchall()
    )
    locations = sorted({location for location, _ in expected})
    holdout_ids = set(random.Random(0).sample(locations, len(locations) // 2))
    crosswalk = read_rows(source, "zone_crosswalk")
    training_mappings = [
        row for row in crosswalk if row["location_id"] not in holdout_ids
    ]
    data_dir = write_tables(tmp_path, **tables, zone_crosswalk=training_mappings)

    proposals = rows_of(queries.zone_match_model(spark, data_dir))
    assert (
        mean(row[:2] in expected for row in proposals if row[0] in holdout_ids) >= 0.9
    )
    assert proposals == rows_of(queries.zone_match_model(spark, data_dir))
