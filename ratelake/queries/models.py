"""Queries that train the models and apply them to out-of-sample dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.models import (
    anomalies,
    daily_range,
    delisting,
    outperformers,
    segments,
    volatility,
    volume,
)
from ratelake.plans.lake import Lake
from ratelake.session import materialize
from ratelake.sources.dataset import read_quotes, read_refined

# Default train/test split: train on earlier dates and evaluate from this date onward.
FIRST_TEST_DAY = date(2023, 1, 1)
DELISTING_AS_OF = date(2022, 12, 15)
HELD_OUT_DAY_OF_MONTH = 15


def forecast_daily_range(
    spark: SparkSession, data_dir: str, since: date = FIRST_TEST_DAY
) -> DataFrame:
    """Return the day-ahead forecast and actual value of each coin's high-low range."""
    refined_df = read_refined(spark, data_dir)
    model_path = Lake.scratch(spark).path("models", "daily_range")
    daily_range.train(refined_df, since, model_path)
    return daily_range.forecast(refined_df, since, model_path)


def predict_outperformers(
    spark: SparkSession, data_dir: str, since: date = FIRST_TEST_DAY
) -> DataFrame:
    """Return each coin's day-ahead probability of beating the median return, with the outcome."""
    features_df = materialize(
        outperformers.build_features(read_refined(spark, data_dir))
    )
    model_path = Lake.scratch(spark).path("models", "outperformers")
    outperformers.train(features_df, since, model_path)
    return outperformers.predict(features_df, since, model_path)


def predict_delisting(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DELISTING_AS_OF,
    gone_by: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Return each coin's risk of delisting by `gone_by`, predicted on `as_of`, with the outcome."""
    refined_df = read_refined(spark, data_dir)
    predictions_df = delisting.predict_delisting_risk(refined_df, as_of, gone_by)
    return delisting.with_outcome(predictions_df, refined_df, gone_by)


def estimate_missing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all missing volumes, plus one holdout day per month for evaluation."""
    is_holdout = F.dayofmonth("date") == HELD_OUT_DAY_OF_MONTH
    return volume.estimate_volumes(read_refined(spark, data_dir), is_holdout)


def cluster_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into five segments by size, turnover and daily range."""
    return segments.segment_coins(read_refined(spark, data_dir))


def score_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each raw quote relative to its coin's baseline."""
    return anomalies.score_quotes(
        read_quotes(spark, data_dir), read_refined(spark, data_dir)
    )


def fit_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per coin and forecast volatility and value at risk for seven days."""
    return volatility.fit_volatility(read_refined(spark, data_dir))
