"""Linear models fitted with MLlib and evaluated as native column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, exp, lit

from hexgrowth.workspace import materialize_with_metrics

# A small L2 penalty keeps the coefficients finite when features are collinear or the classes are separable.
_REG_PARAM = 1e-3


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: Sequence[float] = ()

    def score(self, features: Sequence[Column]) -> Column:
        terms = (
            feature.cast("double") * weight
            for feature, weight in zip(features, self.weights)
        )
        return sum(terms, lit(self.intercept))

    def probability(self, features: Sequence[Column]) -> Column:
        return 1 / (1 + exp(-self.score(features)))


def fit_logistic(
    df: DataFrame, features: Sequence[Column], label: Column
) -> LinearModel:
    """Fit a logistic regression on a boolean label.

    If either class is missing, the model predicts the Laplace-smoothed positive rate, which is 0.5 for empty input.
    """
    training_df, metrics = _prepare_training_data(df, features, label)
    positives = metrics["nonzero"]
    negatives = metrics["rows"] - metrics["nonzero"]
    if not positives or not negatives:
        return LinearModel(math.log((positives + 1) / (negatives + 1)))
    model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(training_df)
    return LinearModel(model.intercept, model.coefficients.toArray().tolist())


def fit_least_squares(
    df: DataFrame, features: Sequence[Column], label: Column, fallback: LinearModel
) -> LinearModel:
    """Fit a linear regression on a count label, or return ``fallback`` if the input is empty."""
    training_df, metrics = _prepare_training_data(df, features, label)
    if not metrics["rows"]:
        return fallback
    model = LinearRegression(regParam=_REG_PARAM, solver="normal").fit(training_df)
    return LinearModel(model.intercept, model.coefficients.toArray().tolist())


def _prepare_training_data(
    df: DataFrame, features: Sequence[Column], label: Column
) -> tuple[DataFrame, dict]:
    feature_array = array(*(feature.cast("double") for feature in features))
    training_df, metrics = materialize_with_metrics(
        df.select(feature_array.alias("values"), label.cast("double").alias("label")),
        nonzero=count_if(col("label") != 0),
    )
    return (
        training_df.select(array_to_vector("values").alias("features"), "label"),
        metrics,
    )
