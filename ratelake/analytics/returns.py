"""Price filters and daily return definitions shared by all market analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.operators.calendar import history_window

# Minimum number of returns per coin for meaningful statistics.
MIN_RETURNS = 30


def priced(refined: DataFrame) -> DataFrame:
    """Keep rows with a positive rate. Zero, negative and null rates are feed errors."""
    return refined.filter(F.col("exchange_rate") > 0)


def filter_within_daily_range(refined: DataFrame) -> DataFrame:
    """Keep priced rows whose rate is between the day's low and high, to exclude misquoted rates."""
    in_range = F.col("exchange_rate").between(
        F.col("lowest_rate"), F.col("highest_rate")
    )
    return priced(refined).filter(in_range)


def compute_daily_returns(refined: DataFrame) -> DataFrame:
    """Return priced rows whose previous calendar day is also priced, adding `previous_rate`,
    `daily_return` and `log_return`."""
    is_consecutive = F.lag("date").over(history_window()) == F.date_sub("date", 1)
    previous_rate = F.when(
        is_consecutive, F.lag("exchange_rate").over(history_window())
    )
    ratio = F.col("exchange_rate") / F.col("previous_rate")
    return (
        priced(refined)
        .withColumn("previous_rate", previous_rate)
        .filter(F.col("previous_rate").isNotNull())
        .withColumns({"daily_return": ratio - 1, "log_return": F.log(ratio)})
    )


def demean_log_returns(returns: DataFrame) -> DataFrame:
    """Compute demeaned log returns (`centred`) and their sample standard deviation (`deviation`)
    per coin. Coins with fewer than `MIN_RETURNS` returns or zero variance are excluded.
    """
    log_return = F.col("log_return")
    coin_window = Window.partitionBy("coin_name")
    has_min_returns = F.count("*").over(coin_window) >= MIN_RETURNS
    has_variance = F.min(log_return).over(coin_window) < F.max(log_return).over(
        coin_window
    )
    demeaned = returns.select(
        "coin_name",
        "date",
        (log_return - F.avg(log_return).over(coin_window)).alias("centred"),
        F.stddev_samp(log_return).over(coin_window).alias("deviation"),
        (has_min_returns & has_variance).alias("qualifies"),
    )
    return demeaned.filter("qualifies").drop("qualifies")
