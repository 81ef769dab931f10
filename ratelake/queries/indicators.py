"""Per-coin time series indicators."""

from pyspark.sql import DataFrame, SparkSession

from ratelake.analytics import indicators
from ratelake.sources.dataset import read_refined


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing returns over 1, 7, 30 and 90 days."""
    return indicators.compute_trailing_returns(read_refined(spark, data_dir))


def fill_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps in each coin's daily series with the last known rate."""
    return indicators.forward_fill_rates(read_refined(spark, data_dir))


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly and monthly OHLCV candles."""
    return indicators.build_period_candles(read_refined(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day and 30-day simple moving averages of the rate."""
    return indicators.compute_moving_averages(read_refined(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages with spans of 12 and 26 rows, and their ratio."""
    return indicators.compute_exponential_moving_averages(read_refined(spark, data_dir))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI)."""
    return indicators.compute_rsi(read_refined(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility over a rolling 30-day window."""
    return indicators.compute_rolling_volatility(read_refined(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown and its recovery date, if any."""
    return indicators.max_drawdown(read_refined(spark, data_dir))


def return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's historical one-day value at risk and expected shortfall at 95%."""
    return indicators.compute_tail_risk(read_refined(spark, data_dir))


def fit_coin_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a growth trend for each coin and project it one week ahead."""
    return indicators.fit_trends(read_refined(spark, data_dir))


def supply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a coin's supply changed by more than 1%."""
    return indicators.detect_supply_changes(read_refined(spark, data_dir))


def peg_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a stablecoin deviated from its peg by more than 1%."""
    return indicators.detect_peg_breaks(read_refined(spark, data_dir))
