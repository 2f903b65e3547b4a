"""Outlier-resistant linear regression for a positive target.

The input is scanned once and aggregated into bins of similar feature values. The median target of
a bin is robust to most outliers, and the number of bins does not grow with the row count. The
model is fitted to the bins.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.columns import evaluate_once

Model = GeneralizedLinearRegressionModel

# Bin width on a log scale: the values of a measure within one bin differ by about this fraction.
_CELL_WIDTH = 0.1


def one_hot_encode(column: str, levels: Iterable) -> list[Column]:
    """Return one indicator per level: 1 where `column` equals that level and 0 otherwise."""
    return [F.col(column).eqNullSafe(level).cast("double") for level in levels]


def is_prediction_outlier(actual_col: str, predicted_col: str) -> Column:
    """Return true where the actual value is more than twice or less than half the prediction."""
    return ~F.col(actual_col).between(
        F.col(predicted_col) / 2, F.col(predicted_col) * 2
    )


@dataclass(frozen=True, eq=False)
class Regression:
    """Models the `target` column, or its logarithm, as a linear combination of `terms`.

    The terms are derived from `measures` (non-negative numeric columns) and `categories`
    (low-cardinality columns). Predictions are clipped to `bounds`.
    """

    target: str
    measures: Sequence[str]
    categories: Sequence[str]
    terms: Sequence[Column]
    bounds: tuple[float, float]
    logarithmic: bool = False

    def fit(self, rows: DataFrame) -> Model | None:
        """Fit the model, then refit it without outlier bins. Return None for empty input."""
        bin_indices = (
            F.floor(F.log(F.col(name) + 0.01) / _CELL_WIDTH) for name in self.measures
        )
        bins_df = runtime.checkpoint(
            rows.groupBy(*self.categories, *bin_indices).agg(
                F.count("*").alias("rows"),
                F.percentile_approx(self.target, 0.5, 100).alias(self.target),
                *(F.avg(name).alias(name) for name in self.measures),
            )
        )
        if bins_df.isEmpty():
            return None
        initial_model = self._least_squares(bins_df)
        inliers_df = self.predict(initial_model, bins_df, "rough").where(
            ~is_prediction_outlier(self.target, "rough")
        )
        return (
            initial_model if inliers_df.isEmpty() else self._least_squares(inliers_df)
        )

    def predict(
        self, model: Model | None, rows: DataFrame, output_col: str
    ) -> DataFrame:
        """Add the prediction as `output_col`, which is null if `model` is None."""
        if model is None:
            return rows.withColumn(output_col, F.lit(None).cast("double"))
        weighted_terms = (
            term * coef for term, coef in zip(self.terms, model.coefficients.tolist())
        )
        prediction = sum(weighted_terms, F.lit(model.intercept))
        low, high = map(F.lit, self.bounds)
        clipped = F.least(
            F.greatest(F.exp(prediction) if self.logarithmic else prediction, low), high
        )
        return rows.select("*", evaluate_once(**{output_col: clipped}))

    def _least_squares(self, bins_df: DataFrame) -> Model:
        # On a linear scale errors grow with magnitude, and one extreme measure could skew the fit.
        magnitude = sum(map(F.col, self.measures), F.lit(1.0))
        training_df = bins_df.select(
            array_to_vector(F.array(*self.terms)).alias("features"),
            (F.log(self.target) if self.logarithmic else F.col(self.target)).alias(
                "label"
            ),
            (
                F.col("rows") if self.logarithmic else F.col("rows") / magnitude**2
            ).alias("weight"),
        )
        # Light regularization keeps the system solvable when a term is constant or collinear.
        return GeneralizedLinearRegression(weightCol="weight", regParam=1e-6).fit(
            training_df
        )
