"""Exploratory queries on the refined table: size, top coins, time series and returns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.measures import (
    BILLION,
    MILLION,
    scale_to_unit,
    relative_change,
    spread,
)
from ratelake.operators.calendar import history_window
from ratelake.operators.ranking import descending_order, top_n

# Well-known coins whose returns are tracked regardless of market cap.
WATCHLIST = ("BTC", "ETH", "USDT", "BNB", "XRP", "ADA", "DOGE", "LINK", "LTC", "TRX")

PREVIEW_ROWS = 100
TOP_N = 10

Coins = DataFrame | Sequence[str]

# Daily open, close and return per coin from :first_date to :last_date. Earlier history is reduced
# to each coin's latest row, which provides the open for the first day.
OPEN_CLOSE_SQL = """
WITH needed AS (
  SELECT date, coin_name, exchange_rate
  FROM IDENTIFIER(:refined)
  WHERE dt_partition BETWEEN :first_date AND :last_date
  UNION ALL
  SELECT max(date), coin_name, max_by(exchange_rate, date)
  FROM IDENTIFIER(:refined)
  WHERE dt_partition < :first_date
  GROUP BY coin_name
),
consecutive AS (
  SELECT date, coin_name, exchange_rate AS close,
         lag(exchange_rate) OVER (PARTITION BY coin_name ORDER BY date) AS open
  FROM needed
)
SELECT date, coin_name, open, close, try_divide(close - open, open) AS perc_diff
FROM consecutive
WHERE date >= :first_date
"""


def preview(refined: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to `num_rows` arbitrary rows."""
    return refined.limit(num_rows)


def profile(refined: DataFrame) -> DataFrame:
    """Summarize table size and coverage. The period counts loaded days, not the full date range."""
    return refined.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("coin_name").alias("total_coins"),
        F.count_distinct("date").alias("total_period_in_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("max_date"),
    )


def filter_by_day(refined: DataFrame, day: date) -> DataFrame:
    """Filter to one day, using partition pruning to read only that day's files."""
    return refined.filter(F.col("dt_partition") == day)


def largest(refined: DataFrame, day: date, measure: str, n: int = TOP_N) -> DataFrame:
    """Return a day's top `n` rows by `measure`. Nulls rank last; ties go to the lower ticker."""
    return top_n(filter_by_day(refined, day), descending_order(measure), n)


def top_market_cap(refined: DataFrame, day: date, n: int = TOP_N) -> DataFrame:
    billions = scale_to_unit("market_cap", BILLION).alias("market_cap_billion")
    return largest(refined, day, "market_cap", n).select("coin_name", billions)


def top_supply(refined: DataFrame, day: date, n: int = TOP_N) -> DataFrame:
    billions = scale_to_unit("supply_ammount", BILLION).alias("supply_ammount")
    return largest(refined, day, "supply_ammount", n).select("coin_name", billions)


def top_volume(refined: DataFrame, day: date, n: int = TOP_N) -> DataFrame:
    millions = scale_to_unit("volume_exchanged", MILLION).alias(
        "volume_exchanged_million"
    )
    return largest(refined, day, "volume_exchanged", n).select("coin_name", millions)


def top_exchange_rate(refined: DataFrame, day: date, n: int = TOP_N) -> DataFrame:
    return largest(refined, day, "exchange_rate", n).select(
        "coin_name", "exchange_rate"
    )


RANKINGS = {
    "top_market_cap": top_market_cap,
    "top_supply": top_supply,
    "top_volume": top_volume,
    "top_exchange_rate": top_exchange_rate,
}


def cohort(refined: DataFrame, day: date, n: int = TOP_N) -> DataFrame:
    """Return the tickers of the top `n` coins by market cap on `day`."""
    return largest(refined, day, "market_cap", n).select("coin_name")


def filter_by_coins(refined: DataFrame, coins: Coins) -> DataFrame:
    """Filter to the given coins, passed as a list or as a DataFrame of `coin_name`.

    A list uses predicate pushdown. A DataFrame uses a semi join, which shuffles unless it is small.
    """
    if isinstance(coins, DataFrame):
        return refined.join(coins, "coin_name", "left_semi").select(refined.columns)
    return refined.filter(F.col("coin_name").isin(list(coins)))


def get_cohort_history(refined: DataFrame, day: date, n: int = TOP_N) -> DataFrame:
    """Return the full history of a day's cohort, broadcasting its `n` tickers to avoid a shuffle."""
    return filter_by_coins(refined, F.broadcast(cohort(refined, day, n)))


def series_measures() -> dict[str, Column]:
    """Return the available series measures. Amounts keep their names but are scaled to billions."""
    return {
        "exchange_rate": F.col("exchange_rate"),
        "market_cap": scale_to_unit("market_cap", BILLION).alias("market_cap"),
        "supply": scale_to_unit("supply_ammount", BILLION).alias("supply_ammount"),
        "volume": scale_to_unit("volume_exchanged", BILLION).alias("volume_exchanged"),
        "spread": spread().alias("spread"),
    }


def select_series(refined: DataFrame, *measures: str) -> DataFrame:
    """Select `series_measures` from refined rows, usually from `get_cohort_history`, in one scan."""
    measure_cols = series_measures()
    return refined.select(
        "date", "coin_name", *(measure_cols[measure] for measure in measures)
    )


def open_close(refined: DataFrame) -> DataFrame:
    """Return each rate as `close` and the coin's previous rate, regardless of age, as `open`."""
    return refined.select(
        "date",
        "coin_name",
        F.lag("exchange_rate").over(history_window()).alias("open"),
        F.col("exchange_rate").alias("close"),
    )


def returns_since_previous_row(refined: DataFrame) -> DataFrame:
    """Compute `perc_diff`, the fractional change from open to close; null if the open is zero."""
    change = relative_change("open", "close").alias("perc_diff")
    return open_close(refined).select("date", "coin_name", change)


def daily_return(refined: DataFrame, coins: Coins = WATCHLIST) -> DataFrame:
    """Compute the return since the previous observation for each coin in a watchlist."""
    return returns_since_previous_row(filter_by_coins(refined, coins))


def pivot_rates_by_coin(
    refined: DataFrame, coins: Sequence[str] = WATCHLIST
) -> DataFrame:
    """Pivot rates to one row per date and one column per coin, named by its lowercase ticker."""
    rates = (
        F.max(F.when(F.col("coin_name") == coin, F.col("exchange_rate")))
        for coin in coins
    )
    columns = (
        rate.alias(coin.lower()) for rate, coin in zip(rates, coins, strict=True)
    )
    return filter_by_coins(refined, coins).groupBy("date").agg(*columns)


def run_query(
    spark: SparkSession, query: str, refined_table: str, **parameters: object
) -> DataFrame:
    """Run a SQL query in which `IDENTIFIER(:refined)` is the table and `:name` is a parameter.

    Values are bound by Spark and never interpolated into the query string.
    """
    return spark.sql(query, args={"refined": refined_table, **parameters})
