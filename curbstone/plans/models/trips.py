"""Regression models for the duration and fare of clean trips."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.numbers import is_finite
from curbstone.functions.times import truncate_to_day, time_literal
from curbstone.operators.regression import (
    Model,
    Regression,
    one_hot_encode,
    is_prediction_outlier,
)
from curbstone.operators.summaries import coalesce_for_sketching
from curbstone.sources.run_store import Run, RunStore

# Rate codes with their own tariff: flat fare, two surcharged rates, and negotiated fare. Metered
# and unknown codes form the reference category.
SPECIAL_RATE_CODES = (2, 3, 4, 5)


def predict_minutes(trips: DataFrame, cutoff: datetime, store: RunStore) -> DataFrame:
    """Train on trips before `cutoff` and return the remaining trips with ``predicted_minutes``.

    Distance determines the base duration; hour, weekend and tariff are multiplicative factors.
    The model is saved with its median absolute error on the holdout trips, alongside that of a
    baseline that always predicts the training median.
    """
    regression = Regression(
        target="trip_minutes",
        measures=["trip_distance"],
        categories=["hour", "weekend", "tariff"],
        terms=[
            *(F.log1p("trip_distance") ** power for power in (0.5, 1, 2)),
            *one_hot_encode("trip_distance", [0]),
            *one_hot_encode("hour", range(1, 24)),
            *one_hot_encode("weekend", [True]),
            *one_hot_encode("tariff", SPECIAL_RATE_CODES),
        ],
        bounds=(1 / 60, 24 * 60.0),
        logarithmic=True,
    )
    training, holdout = _split_by_cutoff(trips, cutoff)
    minutes = F.col("trip_minutes")
    baseline = F.lit(
        coalesce_for_sketching(training).agg(_approx_median(minutes)).first()[0]
    ).cast("double")
    with store.run("train") as run:
        model = _train(regression, training, run)
        predictions = regression.predict(model, holdout, "predicted_minutes")
        errors = coalesce_for_sketching(predictions).agg(
            F.count("*").alias("trips"),
            _approx_median(F.abs(minutes - F.col("predicted_minutes"))).alias("model"),
            _approx_median(F.abs(minutes - baseline)).alias("baseline"),
        )
        run.write("median_errors", errors)
    return predictions.select(*trips.columns, "predicted_minutes")


def flag_fare_outliers(
    trips: DataFrame, cutoff: datetime, store: RunStore
) -> DataFrame:
    """Train on trips before `cutoff`; return the rest with ``expected_fare`` and ``is_outlier``.

    Each tariff has a base charge, a price per mile and a price per minute. The model and the
    flagged trips are saved. Trips without a finite, positive fare, such as refunds, are excluded.
    """
    measure_names = ["trip_distance", "trip_minutes"]
    measures = list(map(F.col, measure_names))
    tariffs = one_hot_encode("tariff", SPECIAL_RATE_CODES)
    regression = Regression(
        target="fare_amount",
        measures=measure_names,
        categories=["tariff"],
        terms=[
            *measures,
            *tariffs,
            *(tariff * measure for tariff in tariffs for measure in measures),
        ],
        bounds=(0.01, 1e6),
    )
    fare = F.col("fare_amount")
    training, holdout = _split_by_cutoff(
        trips.where((fare > 0) & is_finite(fare)), cutoff
    )
    is_outlier = is_prediction_outlier("fare_amount", "expected_fare").eqNullSafe(True)
    with store.run("train") as run:
        predictions = regression.predict(
            _train(regression, training, run), holdout, "expected_fare"
        )
        scored = predictions.select(
            *trips.columns, "expected_fare", is_outlier.alias("is_outlier")
        )
        run.write("review", scored.where("is_outlier"))
    return scored


def _split_by_cutoff(trips: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Add categorical features and split trips by pickup time: before and at or after `cutoff`."""
    rate_code = F.col("ratecodeid")
    with_features = trips.withColumns(
        {
            "tariff": F.when(rate_code.isin(*SPECIAL_RATE_CODES), rate_code),
            "hour": F.hour("pickup_ts"),
            "weekend": F.weekday(truncate_to_day("pickup_ts")) >= 5,
        }
    )
    is_before_cutoff = F.col("pickup_ts") < time_literal(cutoff)
    return with_features.where(is_before_cutoff), with_features.where(~is_before_cutoff)


def _approx_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, 1000)


def _train(regression: Regression, training: DataFrame, run: Run) -> Model | None:
    model = regression.fit(training)
    return None if model is None else run.save_model(model)
