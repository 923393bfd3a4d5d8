"""Fit Spark ML models on training data and return their predictions as column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit

REGULARISATION = 0.005


def feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*[feature.cast("double") for feature in features]))


def _fit_linear(
    estimator: LinearRegression | LogisticRegression,
    training_data: DataFrame,
    features: Sequence[Column],
    label: Column,
) -> Column | None:
    examples = training_data.select(
        feature_vector(features).alias("features"), label.cast("double").alias("label")
    )
    if examples.isEmpty():
        return None
    model = estimator.fit(examples)
    weights = map(float, model.coefficients)
    terms = [
        feature.cast("double") * weight for feature, weight in zip(features, weights)
    ]
    return sum(terms, lit(model.intercept))


def fit_least_squares(
    training_data: DataFrame,
    features: Sequence[Column],
    label: Column,
    untrained: float,
) -> Column:
    """Fit a ridge regression and return its prediction, or `untrained` if there is no training data.

    The normal equation solver needs only a single pass over the training data.
    """
    estimator = LinearRegression(solver="normal", regParam=REGULARISATION)
    prediction = _fit_linear(estimator, training_data, features, label)
    return lit(untrained) if prediction is None else prediction


def fit_probability(
    training_data: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return P(`label`), or 0.5 if there is no training data."""
    estimator = LogisticRegression(family="binomial", regParam=REGULARISATION, tol=1e-5)
    log_odds = _fit_linear(estimator, training_data, features, label)
    return lit(0.5) if log_odds is None else 1 / (1 + exp(-log_odds))
