"""Linear models fitted with Spark ML and returned as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.sources.scratch import materialize

# Task completion order adds floating-point noise to a fit. Rounding the coefficients makes runs reproducible.
_COEFFICIENT_DIGITS = 5


def fit_linear(train_df: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Fit least squares with a small ridge penalty and return the prediction of ``label``, or 0 for empty input."""
    return _fit(
        LinearRegression(solver="normal", regParam=1e-5), train_df, features, label
    )


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: Column, decimals: int = 2
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true, or 0.5 for empty input.

    Training scans its input dozens of times, so features are first rounded to ``decimals`` places and identical rows
    aggregated into weighted ones. With a few bounded features, the cost per scan is then independent of input size.
    """
    rounded_features = [
        (F.rint(F.col(name) * 10**decimals) / 10**decimals).alias(name)
        for name in features
    ]
    weighted_df = materialize(
        train_df.groupBy(*rounded_features, label.alias("label")).agg(
            F.count("*").alias("weight")
        )
    )
    margin = _fit(
        LogisticRegression(regParam=1e-4, tol=1e-5, weightCol="weight"),
        weighted_df,
        features,
        F.col("label"),
    )
    return 1 / (1 + F.exp(-margin))


def _fit(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
) -> Column:
    assembled_df = train_df.withColumns(
        {"features": array_to_vector(F.array(*features)), "label": label.cast("double")}
    )
    if assembled_df.isEmpty():
        return F.lit(0.0)
    model = estimator.fit(assembled_df)
    weights = model.coefficients.toArray().tolist()
    terms = [
        F.col(name) * round(weight, _COEFFICIENT_DIGITS)
        for name, weight in zip(features, weights)
    ]
    return sum(terms, F.lit(round(model.intercept, _COEFFICIENT_DIGITS)))
