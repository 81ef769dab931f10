"""Momentum backtest: weekly portfolios of past winners and losers, net of trading costs.

To avoid look-ahead bias, portfolios are formed only from data available on the trade date. To avoid
survivorship bias, a coin that is no longer quoted is valued at its last price.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.analytics.returns import filter_within_daily_range
from ratelake.operators.calendar import build_calendar, history_window
from ratelake.operators.slices import with_position
from ratelake.session import materialize

LOOKBACK_DAYS = (7, 28, 84)
QUINTILES = 5
# Cost of replacing a holding, as a fraction of its value.
TRADING_COST = 0.002


def momentum(
    refined: DataFrame,
    lookbacks: Sequence[int] = LOOKBACK_DAYS,
    cost: float = TRADING_COST,
) -> DataFrame:
    """Return, per `lookback_days`, `quintile` and `trade_date`, the number of `coins`, their mean
    `growth` until the next trade date, the `turnover`, and the `equity` of one unit invested at
    the start.

    The trade date is the first date of each week with a valid rate. Coins quoted on that date are
    ranked by their change over the lookback, with ties broken by ticker; quintile 1 is the worst.
    """
    partition_cols = ["lookback_days", "trade_number"]
    candidates = materialize(
        _compute_momentum_signals(filter_within_daily_range(refined), lookbacks)
    )
    ranked = with_position(candidates, partition_cols, ["change", "coin_name"], "lot")
    quintile = (
        F.call_function("div", QUINTILES * F.col("position"), F.col("group_size")) + 1
    )
    holdings = ranked.withColumn("quintile", quintile.cast("int"))

    coin_window = Window.partitionBy("coin_name", "lookback_days").orderBy(
        "trade_number"
    )
    was_ranked = F.lag("trade_number").over(coin_window) == F.col("trade_number") - 1
    is_held = was_ranked & (F.lag("quintile").over(coin_window) == F.col("quintile"))
    weekly_stats = (
        holdings.withColumn("is_bought", F.when(is_held, 0).otherwise(1))
        .groupBy("lookback_days", "quintile", "trade_date")
        .agg(
            F.count("*").alias("coins"),
            F.avg("growth").alias("growth"),
            F.avg("is_bought").alias("turnover"),
        )
    )
    cumulative_window = Window.partitionBy("lookback_days", "quintile").orderBy(
        "trade_date"
    )
    net_growth = F.col("growth") * (1 - cost * F.col("turnover"))
    return weekly_stats.withColumn(
        "equity", F.product(net_growth).over(cumulative_window)
    )


def _compute_momentum_signals(
    valid_rates: DataFrame, lookbacks: Sequence[int]
) -> DataFrame:
    """Compute trailing `change` and forward `growth` per trade date, in one shuffle by coin."""
    week = F.trunc("date", "week").alias("week")
    rate = F.col("exchange_rate")
    trade_dates = build_calendar(
        valid_rates.groupBy(week).agg(F.min("date").alias("date")), "date"
    )

    def price_before(days: int) -> Column:
        return F.last(rate).over(
            history_window().rangeBetween(Window.unboundedPreceding, -days)
        )

    changes = (
        F.struct(
            F.lit(days).alias("lookback_days"),
            (rate / price_before(days)).alias("change"),
        )
        for days in lookbacks
    )
    latest_first = Window.partitionBy("coin_name", "week").orderBy(F.desc("date"))
    prices = valid_rates.select(
        "coin_name", "date", rate, week, F.array(*changes).alias("changes")
    )
    trade_prices = prices.withColumn(
        "week_close", F.first(rate).over(latest_first)
    ).join(F.broadcast(trade_dates), "date")
    # No coin has a rate between the end of a week and the next trade date.
    is_quoted_next = F.lead("date").over(history_window()) == F.col("next_day")
    next_price = F.when(is_quoted_next, F.lead(rate).over(history_window())).otherwise(
        F.col("week_close")
    )
    return (
        trade_prices.withColumn("growth", next_price / rate)
        .filter(F.col("next_day").isNotNull())
        .select(
            "coin_name",
            F.col("date").alias("trade_date"),
            F.col("day_number").alias("trade_number"),
            "growth",
            F.inline("changes"),
        )
        .filter(F.col("change").isNotNull())
        .withColumn("lot", F.xxhash64("coin_name", "trade_number", "lookback_days"))
    )
