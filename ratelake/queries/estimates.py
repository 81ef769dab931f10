"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from ratelake.analytics import estimates
from ratelake.plans.lake import Lake
from ratelake.plans.summaries import store_activity
from ratelake.sources.dataset import read_quotes, read_refined


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct coin and quote counts in the raw table, per day and overall."""
    return estimates.profile_raw_quotes(read_quotes(spark, data_dir))


def approx_active_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active coin counts over the trailing 1, 7 and 30 days from stored daily sketches."""
    sketches = store_activity(Lake.scratch(spark), read_refined(spark, data_dir))
    return estimates.active_coins(sketches.read())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of each day's returns."""
    return estimates.estimate_return_quantiles(read_refined(spark, data_dir))


def sample_quotes_by_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of up to 20 quotes per coin, with sampling weights."""
    return estimates.sample_by_coin(read_quotes(spark, data_dir))
