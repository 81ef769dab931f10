"""Score quotes for anomalies that static validation rules cannot detect.

A quote whose rate, high, low and cap are all off by the same factor is internally consistent and
passes every rule. It can only be detected against the coin's other days. Each signal is therefore
compared with its centred rolling median and scaled by the coin's typical deviation, which is
estimated from the refined history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions.arrays import array_median
from ratelake.functions.measures import positive
from ratelake.operators.calendar import history_window
from ratelake.operators.ranking import latest_per_group
from ratelake.operators.skew import salted_lookup
from ratelake.plans import transforms
from ratelake.plans.screening import violates_any_rule
from ratelake.session import materialize

# Minimum spread (typical deviation on the log scale) for each signal.
SIGNALS = {"rate": 0.01, "range": 0.01, "volume": 0.1, "cap": 0.01, "supply": 0.005}

ALERT_SCORE = 10.0

_WINDOW_RADIUS_DAYS = 3

# Days of history at which a coin's own spread and the market prior have equal weight.
_PRIOR_DAYS = 10

# Cap daily deviations at this multiple of the market spread when estimating a coin's spread.
_MAX_SPREADS = 6.0


def signal_columns() -> dict[str, Column]:
    """Return the log-scale signals of a refined row; null where a measure is not positive."""
    return {
        "rate": F.log(positive("exchange_rate")),
        "range": F.log(positive("highest_rate") / positive("lowest_rate")),
        "volume": F.log(positive("volume_exchanged")),
        "cap": F.log(positive("market_cap")),
        "supply": F.log(positive("supply_ammount")),
    }


def compute_baselines(quotes: DataFrame, refined: DataFrame) -> DataFrame:
    """Compute each signal's `<name>_level` and `<name>_spread` per coin and day with raw quotes."""

    def select_signals(df: DataFrame, is_raw: bool) -> DataFrame:
        columns = (value.alias(name) for name, value in signal_columns().items())
        return df.select("coin_name", "date", F.lit(is_raw).alias("is_raw"), *columns)

    # A coin has at most one refined and one raw closing row per day. The raw row is more recent.
    combined_df = select_signals(refined, False).unionByName(
        select_signals(transforms.get_closing_rows(quotes), True)
    )
    closes_df = latest_per_group(
        combined_df.repartition("coin_name"), ["coin_name", "date"], ["is_raw"]
    )
    centred_window = history_window().rangeBetween(
        -_WINDOW_RADIUS_DAYS, _WINDOW_RADIUS_DAYS
    )
    window_values = {
        f"{name}_level": F.collect_list(name).over(centred_window) for name in SIGNALS
    }
    medians = {level_col: array_median(F.col(level_col)) for level_col in window_values}
    daily_df = materialize(closes_df.withColumns(window_values).withColumns(medians))

    upper_quartiles = (
        F.percentile_approx(_absolute_deviation(name), 0.75, 1_000) for name in SIGNALS
    )
    market_spreads = dict(
        zip(SIGNALS, daily_df.agg(*upper_quartiles).first(), strict=True)
    )
    spreads_df = daily_df.groupBy("coin_name").agg(
        *(
            _coin_spread(name, market_spreads[name]).alias(f"{name}_spread")
            for name in SIGNALS
        )
    )
    return (
        daily_df.filter("is_raw")
        .select("coin_name", "date", *window_values)
        .join(spreads_df, "coin_name")
    )


def _absolute_deviation(signal: str) -> Column:
    return F.abs(F.col(signal) - F.col(f"{signal}_level"))


def _coin_spread(signal: str, market_spread: float | None) -> Column:
    """Aggregate a coin's mean deviation, shrunk towards the market spread for short histories."""
    min_spread = SIGNALS[signal]
    prior_spread = max(market_spread or 0.0, min_spread)
    deviation = _absolute_deviation(signal)
    max_deviation = _MAX_SPREADS * prior_spread
    clipped = F.when(deviation > max_deviation, max_deviation).otherwise(deviation)
    total = F.coalesce(F.sum(clipped), F.lit(0.0)) + _PRIOR_DAYS * prior_spread
    return F.greatest(total / (F.count(clipped) + _PRIOR_DAYS), F.lit(min_spread))


def score_quotes(
    quotes: DataFrame, refined: DataFrame, alert_score: float = ALERT_SCORE
) -> DataFrame:
    """Return one row per distinct quote with its `score`, most anomalous `signal`, `is_anomaly`,
    and whether it also violates a validation rule.

    The score is that signal's absolute deviation from its baseline, divided by the coin's spread.
    A quote with no timestamp or no valid measure gets a score of 0 and a null signal.
    """
    baselines_df = compute_baselines(quotes, refined)
    flagged_df = quotes.withColumn("breaks_rules", violates_any_rule())
    signals_df = transforms.refine(
        flagged_df, "quote_id", "breaks_rules", day_of="timestamp"
    ).select(
        "quote_id",
        "coin_name",
        "date",
        F.col("timestamp_data_collected").alias("timestamp"),
        "breaks_rules",
        *(value.alias(name) for name, value in signal_columns().items()),
    )
    join_cols = ["coin_name", "date"]
    joined_df = salted_lookup(
        signals_df.distinct(),
        join_cols,
        "quote_id",
        lambda keys: keys.join(baselines_df, join_cols),
    )

    signal_scores = {
        name: _absolute_deviation(name) / F.col(f"{name}_spread") for name in SIGNALS
    }
    score = F.greatest(*signal_scores.values(), F.lit(0.0))
    top_signal = F.coalesce(
        *(
            F.when(value == F.col("score"), name)
            for name, value in signal_scores.items()
        )
    )
    return joined_df.withColumn("score", score).select(
        "quote_id",
        F.col("coin_name").alias("name"),
        "timestamp",
        "score",
        top_signal.alias("signal"),
        (F.col("score") >= alert_score).alias("is_anomaly"),
        "breaks_rules",
    )
