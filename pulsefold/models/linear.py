"""Fit Spark ML linear models on column expressions and return predictions as column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps the fit stable with constant or collinear features.
_RIDGE_PENALTY = 1e-3


def fit_linear(
    df: DataFrame,
    label: Column,
    features: Sequence[Column],
    *,
    ridge: float = _RIDGE_PENALTY,
    weight: str | None = None,
) -> Column:
    """Return the least-squares prediction of `label`. `df` must not be empty."""
    estimator = LinearRegression(regParam=ridge, solver="normal", weightCol="weight")
    return _linear_predictor(
        estimator.fit(_build_training_data(df, label, features, weight)), features
    )


def fit_logistic(
    df: DataFrame,
    label: Column,
    features: Sequence[Column],
    *,
    weight: str | None = None,
) -> Column:
    """Return the predicted probability that `label` is true. `df` must contain both classes."""
    estimator = LogisticRegression(regParam=_RIDGE_PENALTY, weightCol="weight")
    model = estimator.fit(_build_training_data(df, label, features, weight))
    return sigmoid(_linear_predictor(model, features))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a non-null value to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _build_training_data(
    df: DataFrame, label: Column, features: Sequence[Column], weight: str | None = None
) -> DataFrame:
    vector = array_to_vector(F.array(*[feature.cast("double") for feature in features]))
    weights = F.col(weight) if weight else F.lit(1)
    return df.select(label.cast("double"), vector, weights).toDF(
        "label", "features", "weight"
    )


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    # The last digits of each coefficient depend on task completion order. Rounding them off
    # makes predictions reproducible across runs.
    def round_coefficient(coefficient: float) -> float:
        return float(f"{coefficient:.6g}")

    terms = [
        feature * round_coefficient(coef)
        for feature, coef in zip(features, model.coefficients)
    ]
    return sum(terms, F.lit(round_coefficient(model.intercept)))
