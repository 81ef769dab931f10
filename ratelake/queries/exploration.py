"""Exploratory queries on the refined table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ratelake.analytics import exploration
from ratelake.plans.lake import Lake
from ratelake.plans.report import write_report
from ratelake.queries import DEFAULT_DAY
from ratelake.sources.dataset import read_refined, get_table_path


def exploration_report(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Write the exploration report and return its rankings, series and returns in long format."""
    lake = Lake.scratch(spark)
    table = lake.attach(
        "refined_rates", get_table_path(spark, data_dir, "refined_rates")
    )
    return write_report(spark, table, day, lake.path("report"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100 arbitrary rows from the refined table."""
    return exploration.preview(read_refined(spark, data_dir))


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, coin and day counts and the date range."""
    return exploration.profile(read_refined(spark, data_dir))


def top_market_cap(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the day's top ten coins by market cap, in billions."""
    return exploration.top_market_cap(read_refined(spark, data_dir), day)


def top_supply(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the day's top ten coins by supply, in billions."""
    return exploration.top_supply(read_refined(spark, data_dir), day)


def top_volume(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the day's top ten coins by trading volume, in millions."""
    return exploration.top_volume(read_refined(spark, data_dir), day)


def top_exchange_rate(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the day's top ten coins by exchange rate."""
    return exploration.top_exchange_rate(read_refined(spark, data_dir), day)


def top_cohort(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the cohort used by the time series queries: the day's top ten coins by market cap."""
    return exploration.cohort(read_refined(spark, data_dir), day)


def series_exchange_rate(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the cohort's full exchange rate history."""
    return _cohort_series(spark, data_dir, day, "exchange_rate")


def series_market_cap(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the cohort's full market cap history, in billions."""
    return _cohort_series(spark, data_dir, day, "market_cap")


def series_supply(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the cohort's full supply history, in billions."""
    return _cohort_series(spark, data_dir, day, "supply")


def series_volume(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the cohort's full trading volume history, in billions."""
    return _cohort_series(spark, data_dir, day, "volume")


def series_spread(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the cohort's full history of daily high-low spreads."""
    return _cohort_series(spark, data_dir, day, "spread")


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist coin's return since its previous observation."""
    return exploration.daily_return(read_refined(spark, data_dir))


def sql_open_close(
    spark: SparkSession,
    data_dir: str,
    first_date: date = DEFAULT_DAY - timedelta(1),
    last_date: date = DEFAULT_DAY,
    query: str = exploration.OPEN_CLOSE_SQL,
) -> DataFrame:
    """Query each coin's open, close and return over a date range using parameterised SQL."""
    path = get_table_path(spark, data_dir, "refined_rates")
    table = Lake.scratch(spark).attach("refined_rates", path)
    return exploration.run_query(
        spark, query, table, first_date=first_date, last_date=last_date
    )


def watchlist_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the watchlist's rates into one column per coin."""
    return exploration.pivot_rates_by_coin(read_refined(spark, data_dir))


def _cohort_series(
    spark: SparkSession, data_dir: str, day: date, measure: str
) -> DataFrame:
    return exploration.select_series(
        exploration.get_cohort_history(read_refined(spark, data_dir), day), measure
    )
