"""Intraday queries on individual raw quotes."""

from pyspark.sql import DataFrame, SparkSession

from ratelake.analytics import intraday
from ratelake.sources.dataset import read_quotes


def quotes_in_btc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each quote to BTC using the BTC rate as of its timestamp."""
    return intraday.convert_to_benchmark_units(read_quotes(spark, data_dir))


def rolling_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote with its coin's trailing 24-hour high and low."""
    return intraday.compute_trailing_24h_range(read_quotes(spark, data_dir))


def time_weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily time-weighted average rate to avoid polling frequency bias."""
    return intraday.compute_time_weighted_rates(read_quotes(spark, data_dir))
