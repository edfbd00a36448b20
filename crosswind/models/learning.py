"""Fit MLlib linear models and apply them as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp

from crosswind.functions.columns import sum_columns


def fit_linear(
    train_df: DataFrame, features: Sequence[str], label: Column, fallback: Column
) -> Column:
    """Fit a ridge regression without an intercept and return its prediction as a column expression."""
    if not _has_multiple_labels(train_df, label):
        return fallback
    ridge = LinearRegression(solver="normal", regParam=1e-3, fitIntercept=False)
    return _weighted_sum(
        features,
        ridge.fit(_assemble_training_data(train_df, features, label)).coefficients,
    )


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: Column, fallback: Column
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true as a column expression."""
    if not _has_multiple_labels(train_df, label):
        return fallback
    model = LogisticRegression(regParam=1e-3).fit(
        _assemble_training_data(train_df, features, label)
    )
    return 1 / (
        1 + exp(-(_weighted_sum(features, model.coefficients) + model.intercept))
    )


def _has_multiple_labels(train_df: DataFrame, label: Column) -> bool:
    """Check for at least two distinct labels. With fewer there is nothing to fit, so callers use their fallback."""
    return bool(train_df.agg(F.min(label) < F.max(label)).first()[0])


def _assemble_training_data(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    vector = array_to_vector(
        array(*[col(feature).cast("double") for feature in features])
    )
    return train_df.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _weighted_sum(features: Sequence[str], weights: Sequence[float]) -> Column:
    return sum_columns(
        col(feature) * float(weight)
        for feature, weight in zip(features, weights, strict=True)
    )
