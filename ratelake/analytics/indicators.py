"""Per-coin time series indicators. Each requires a single shuffle, partitioned by coin."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.analytics.returns import compute_daily_returns, priced
from ratelake.functions.measures import (
    correlation,
    not_negative,
    positive,
    relative_change,
    has_multiple_values,
)
from ratelake.operators.calendar import (
    history_window,
    with_run_id,
    trailing_days_window,
)
from ratelake.operators.series import (
    pack_histories,
    smooth_exponentially,
    unpack_histories,
)

DAYS_PER_YEAR = 365


def compute_trailing_returns(
    refined: DataFrame, horizons: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Compute each priced row's return since the latest priced row at least N days earlier, for
    each N in `horizons`."""

    def trailing_return(days: int) -> Column:
        lookback_window = history_window().rangeBetween(
            Window.unboundedPreceding, -days
        )
        base_rate = F.last("exchange_rate").over(lookback_window)
        return (F.col("exchange_rate") / base_rate - 1).alias(f"return_{days}d")

    return priced(refined).select("coin_name", "date", *map(trailing_return, horizons))


def forward_fill_rates(refined: DataFrame) -> DataFrame:
    """Expand each coin's history to every calendar day, forward-filling the rate and its date."""
    cumulative_window = history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rate_date = F.when(F.col("exchange_rate").isNotNull(), F.col("date"))
    observations = refined.select(
        "coin_name",
        F.col("date").alias("row_date"),
        F.coalesce(
            F.date_diff(F.lead("date").over(history_window()), "date"), F.lit(1)
        ).alias("days"),
        F.last("exchange_rate", ignorenulls=True)
        .over(cumulative_window)
        .alias("exchange_rate"),
        F.last(rate_date, ignorenulls=True).over(cumulative_window).alias("rate_date"),
    )
    filled = observations.filter(F.col("days") > 0).withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )
    return filled.select(
        "coin_name",
        F.date_add("row_date", "later").alias("date"),
        "exchange_rate",
        "rate_date",
        (F.col("later") == 0).alias("observed"),
    )


def build_period_candles(refined: DataFrame) -> DataFrame:
    """Build OHLCV candles per coin for each calendar week (starting Monday) and month."""
    periods = (
        F.struct(
            F.lit(period).alias("period"), F.trunc("date", period).alias("period_start")
        )
        for period in ("week", "month")
    )
    return (
        priced(refined)
        .select("*", F.inline(F.array(*periods)))
        .groupBy("coin_name", "period", "period_start")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.min_by("exchange_rate", "date").alias("open"),
            F.max(F.greatest("exchange_rate", "highest_rate")).alias("high"),
            F.min(F.least("exchange_rate", positive("lowest_rate"))).alias("low"),
            F.max_by("exchange_rate", "date").alias("close"),
            F.sum(not_negative("volume_exchanged")).alias("volume"),
        )
    )


def compute_moving_averages(
    refined: DataFrame, spans: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute the mean rate and the count of priced days over trailing calendar-day windows."""
    columns = []
    for days in spans:
        window = trailing_days_window(days)
        columns.append(F.avg("exchange_rate").over(window).alias(f"average_{days}d"))
        columns.append(F.count("*").over(window).cast("int").alias(f"days_{days}d"))
    return priced(refined).select("coin_name", "date", "exchange_rate", *columns)


def compute_exponential_moving_averages(
    refined: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Compute fast and slow EMAs over each coin's priced rows to date, and their ratio."""
    averages = {
        f"ema_{span}": smooth_exponentially("exchange_rate", 2 / (span + 1))
        for span in (fast_span, slow_span)
    }
    histories = pack_histories(priced(refined), "exchange_rate").withColumns(averages)
    ratio = F.col(f"ema_{fast_span}") / F.col(f"ema_{slow_span}")
    return unpack_histories(histories, *averages).withColumn("trend_ratio", ratio)


def compute_rsi(refined: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (0 to 100): the upward share of recent movement."""
    change = F.col("exchange_rate") - F.lag("exchange_rate").over(history_window())
    changes = (
        priced(refined)
        .select("coin_name", "date", change.alias("change"))
        .filter(F.col("change").isNotNull())
        .withColumn("gain", F.greatest("change", F.lit(0.0)))
        .withColumn("loss", F.greatest(-F.col("change"), F.lit(0.0)))
    )
    averages = {
        name: smooth_exponentially(name, 1 / periods, warm_up=periods)
        for name in ("gain", "loss")
    }
    histories = pack_histories(changes, "gain", "loss").filter(
        F.size("date") >= periods
    )
    smoothed = histories.withColumns(averages).withColumns(
        {
            name: F.slice(name, periods, F.size(name))
            for name in ("date", "gain", "loss")
        }
    )
    gain, loss = F.col("gain"), F.col("loss")
    rsi = F.coalesce(F.try_divide(100 * gain, gain + loss), F.lit(50.0))
    return unpack_histories(smoothed, "gain", "loss").select(
        "coin_name", "date", rsi.alias("rsi")
    )


def compute_rolling_volatility(
    refined: DataFrame, days: int = 30, min_returns: int = 10
) -> DataFrame:
    """Compute the annualised standard deviation of log returns over trailing calendar days."""
    window = trailing_days_window(days)
    rolling_stats = compute_daily_returns(refined).select(
        "coin_name",
        "date",
        F.count("*").over(window).cast("int").alias("return_days"),
        (F.stddev_samp("log_return").over(window) * math.sqrt(DAYS_PER_YEAR)).alias(
            "volatility"
        ),
    )
    has_min_returns = F.col("return_days") >= min_returns
    return rolling_stats.withColumn(
        "volatility", F.when(has_min_returns, F.col("volatility"))
    )


def max_drawdown(refined: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown, with its peak, trough and recovery dates."""
    rate, day = F.col("exchange_rate"), F.col("date")
    cumulative_window = history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    depth = 1 - rate / F.col("peak")
    drawdown = F.struct(
        depth.alias("depth"), -F.unix_date(day), day.alias("trough"), "peak"
    )
    drawdowns = (
        priced(refined)
        .withColumn("peak", F.max(rate).over(cumulative_window))
        .withColumn("worst", F.max(drawdown).over(full_window))
        .select("coin_name", day, rate, "worst.depth", "worst.trough", "worst.peak")
    )

    def first_date_where(condition: Column) -> Column:
        return F.min(F.when((F.col("depth") > 0) & condition, day))

    return drawdowns.groupBy("coin_name").agg(
        F.max("depth").alias("max_drawdown"),
        first_date_where(rate == F.col("peak")).alias("peak_date"),
        first_date_where(day == F.col("trough")).alias("trough_date"),
        first_date_where((day > F.col("trough")) & (rate >= F.col("peak"))).alias(
            "recovery_date"
        ),
    )


def compute_tail_risk(refined: DataFrame, tail_denominator: int = 20) -> DataFrame:
    """Compute historical value at risk and expected shortfall: the cutoff and mean of each coin's
    worst 1 / `tail_denominator` of daily returns (5% by default). Coins with fewer than
    `tail_denominator` returns are excluded."""
    daily_return = F.col("daily_return")
    coin_window = Window.partitionBy("coin_name")
    ranked = compute_daily_returns(refined).select(
        "coin_name",
        daily_return,
        F.row_number().over(coin_window.orderBy(daily_return)).alias("rank"),
        F.count("*").over(coin_window).alias("return_days"),
    )
    tail_return = F.when(
        (F.col("rank") - 1) * tail_denominator < F.col("return_days"), daily_return
    )
    return (
        ranked.filter(F.col("return_days") >= tail_denominator)
        .groupBy("coin_name", "return_days")
        .agg(
            F.max(tail_return).alias("value_at_risk"),
            F.avg(tail_return).alias("expected_shortfall"),
            F.min(daily_return).alias("worst_return"),
            F.max(daily_return).alias("best_return"),
        )
    )


def fit_trends(
    refined: DataFrame, min_days: int = 10, days_ahead: int = 7
) -> DataFrame:
    """Fit a least-squares line to each coin's log rates and project it `days_ahead` days."""
    x, y = F.unix_date("date"), F.log("exchange_rate")
    has_variance = has_multiple_values("exchange_rate")
    slope = F.when(has_variance, F.regr_slope(y, x)).otherwise(0.0)
    projected = F.exp(F.avg(y) + slope * (F.max(x) + days_ahead - F.avg(x)))
    fits = (
        priced(refined)
        .groupBy("coin_name")
        .agg(
            F.count("*").alias("days"),
            F.max("date").alias("last_date"),
            F.exp(slope).alias("daily_growth"),
            F.pow(correlation(x, y), 2).alias("r_squared"),
            F.when(has_variance, projected)
            .otherwise(F.max("exchange_rate"))
            .alias("projected_rate"),
        )
    )
    return fits.filter(F.col("days") >= min_days)


def detect_supply_changes(refined: DataFrame, min_change: float = 0.01) -> DataFrame:
    """Find relative supply changes larger than `min_change`, labelled 'minted' or 'burned'.

    These move the market cap without any trading. A change reversed by the next reading is marked
    `reverted`. It is more likely a feed error, so the reversal is not reported as another change.
    """
    supply = F.col("supply_ammount")
    previous_supply = F.col("previous_supply")
    readings = refined.filter(supply > 0).select(
        "coin_name",
        "date",
        F.lag("date").over(history_window()).alias("previous_date"),
        F.lag(supply).over(history_window()).alias("previous_supply"),
        supply.alias("supply"),
        F.lead(supply).over(history_window()).alias("next_supply"),
    )
    change = relative_change(previous_supply, "supply")
    is_reverted = F.abs(relative_change(previous_supply, "next_supply")) <= min_change
    readings = readings.withColumn(
        "is_undone",
        F.coalesce((F.abs(change) > min_change) & is_reverted, F.lit(False)),
    )

    # When the supply oscillates, every second change is a reversal of the previous one.
    runs = with_run_id(
        readings, history_window(), F.lag("is_undone").over(history_window())
    )
    is_reversal = (
        F.row_number().over(Window.partitionBy("coin_name", "run").orderBy("date")) % 2
        == 0
    )
    return (
        runs.withColumn("is_way_back", is_reversal)
        .filter((F.abs(change) > min_change) & ~F.col("is_way_back"))
        .select(
            "coin_name",
            "date",
            "previous_date",
            previous_supply,
            "supply",
            change.alias("change"),
            F.when(change > 0, "minted").otherwise("burned").alias("event"),
            F.col("is_undone").alias("reverted"),
        )
    )


def detect_peg_breaks(
    refined: DataFrame, tolerance: float = 0.01, min_days: int = 20
) -> DataFrame:
    """Find periods in which a stablecoin's rate deviated from 1 by more than `tolerance`.

    A coin is permanently classified as a stablecoin once it has stayed within the tolerance for
    `min_days` consecutive priced days. A break ends on the next priced day back in range, its
    `recovery_date`, which is null while the break is ongoing.
    """
    deviation = F.col("deviation")
    is_off_peg = F.abs("deviation") > tolerance
    trailing_window = history_window().rowsBetween(1 - min_days, Window.currentRow)
    cumulative_window = history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    off_peg_days = (
        priced(refined)
        .select("coin_name", "date", (F.col("exchange_rate") - 1).alias("deviation"))
        .withColumns(
            {
                "has_held": F.count_if(~is_off_peg).over(trailing_window) == min_days,
                "was_off": F.lag(is_off_peg).over(history_window()),
                "next_date": F.lead("date").over(history_window()),
            }
        )
        .withColumn("is_stable", F.bool_or("has_held").over(cumulative_window))
        .filter(F.col("is_stable") & is_off_peg)
    )
    return (
        with_run_id(off_peg_days, history_window(), F.col("was_off"))
        .groupBy("coin_name", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.max_by(deviation, F.struct(F.abs(deviation), deviation)).alias(
                "worst_deviation"
            ),
            F.max_by("next_date", "date").alias("recovery_date"),
        )
        .drop("run")
    )
