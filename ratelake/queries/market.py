"""Market queries: rankings, aggregates, indices and comovement."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratelake.analytics import backtest, comovement, market, rankings
from ratelake.queries import DEFAULT_DAY
from ratelake.sources.dataset import read_refined


def daily_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten coins by market cap, supply, volume and rate."""
    return rankings.compute_daily_rankings(read_refined(spark, data_dir))


def top_ten_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins that enter or leave the top ten by market cap."""
    return rankings.compute_top_n_turnover(read_refined(spark, data_dir))


def daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's top ten gainers and losers."""
    return rankings.find_daily_movers(read_refined(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market size and concentration."""
    return market.compute_concentration(read_refined(spark, data_dir))


def market_cap_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily changes in total market cap to price, supply, and coin entries and exits."""
    return market.compute_market_cap_attribution(read_refined(spark, data_dir))


def backtest_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly portfolios of past winners and losers, net of trading costs."""
    return backtest.momentum(read_refined(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining coins per day and compute the advance-decline line."""
    return market.compute_market_breadth(read_refined(spark, data_dir))


def cap_tier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up coin counts and volume by month and market cap tier, with subtotals."""
    return market.rollup_by_cap_tier(read_refined(spark, data_dir))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coins in each monthly listing cohort that are still quoted in later months."""
    return market.compute_listing_survival(read_refined(spark, data_dir))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked, cap-weighted index of the 100 largest coins."""
    return market.compute_cap_weighted_index(read_refined(spark, data_dir))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily index weights for the 100 largest coins, capped at 10% each."""
    return market.compute_capped_weights(read_refined(spark, data_dir))


def cohort_correlation(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compute pairwise correlations among the day's ten largest coins."""
    return comovement.compute_cohort_correlation(read_refined(spark, data_dir), day)


def coin_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta against BTC."""
    return comovement.compute_betas(read_refined(spark, data_dir))


def comovement_groups(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Cluster the day's 1,000 largest coins by comovement."""
    return comovement.groups(read_refined(spark, data_dir), day)


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's loading on the common market factor in returns."""
    return comovement.compute_factor_loadings(read_refined(spark, data_dir))


def similar_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's five nearest neighbours by return similarity."""
    return comovement.find_similar_coins(read_refined(spark, data_dir))
