"""Shared helpers for fitting and applying the linear forecasting models."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LinearModel = GeneralizedLinearRegressionModel

# A small ridge penalty keeps the fit stable when features are constant or nearly collinear.
_RIDGE = 1e-4

_NEUTRAL_LABELS = {"binomial": [0.0, 1.0], "gaussian": [-0.01, 0.01]}


def fit(df: DataFrame, feature_cols: Sequence[str], family: str) -> LinearModel:
    """Fit a linear (family "gaussian") or logistic (family "binomial") regression to `label`.

    Two pseudo-observations with labels symmetric around "no effect" act as a prior. Their effect
    on real data is negligible; on empty input the model predicts 0, or a probability of 0.5.
    """
    prior_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(_NEUTRAL_LABELS[family])).alias("label"),
        *(F.lit(0.0).alias(name) for name in feature_cols),
    )
    combined_df = df.select(F.col("label").cast("double"), *feature_cols).unionByName(
        prior_df
    )
    training_df = _assemble_features(combined_df, feature_cols).select(
        "features", "label"
    )
    estimator = GeneralizedLinearRegression(family=family, regParam=_RIDGE)
    if family == "gaussian":
        # Least squares takes a single pass, so caching is unnecessary.
        return estimator.fit(training_df)
    try:
        return estimator.fit(training_df.persist())
    finally:
        training_df.unpersist()


def predict(
    model: LinearModel, df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Add a `prediction` column to `df`."""
    return model.transform(_assemble_features(df, feature_cols)).drop("features")


def clip_feature(feature: Column, limit: float) -> Column:
    """Clip a feature to [-limit, limit] so bad quotes cannot distort the fit. Nulls become 0."""
    return F.least(
        F.greatest(F.coalesce(feature, F.lit(0.0)), F.lit(-limit)), F.lit(limit)
    )


def _assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
