"""Shared helpers for prediction jobs: the holdout split and linear models as column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit


def is_held_out(id_column: str) -> Column:
    """Return whether an id ends in a digit. These rows are excluded from training and reserved for evaluation."""
    return col(id_column).rlike(r"\d\z")


def round_fitted_value(value: float) -> float:
    """Round a fitted value to 7 significant digits, since later digits vary with task completion order."""
    return float(f"{value:.7g}")


def feature_vector(features: Sequence[Column | str]) -> Column:
    """Assemble the features into an MLlib vector column."""
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def fit_linear(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str]
) -> Column:
    """Fit a linear or logistic regression and return its linear predictor as a column expression."""
    model = estimator.fit(train_df.select("*", feature_vector(features)))
    terms = (
        col(name) * round_fitted_value(weight)
        for name, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms, lit(round_fitted_value(model.intercept)))
