"""Per-coin GARCH(1,1) volatility models (Bollerslev, 1986) and forecasts.

The next day's variance is `omega + alpha * shock ** 2 + beta * variance`, with `omega` set so that
it reverts to the coin's long-run variance. Spark partitions the data by coin and computes the
shocks; NumPy then maximises the likelihood for one batch of coins at a time.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.analytics.indicators import DAYS_PER_YEAR
from ratelake.analytics.market import MAX_PLAUSIBLE_FACTOR
from ratelake.analytics.returns import MIN_RETURNS
from ratelake.functions.measures import positive
from ratelake.operators.calendar import history_window
from ratelake.operators.series import pack_histories, to_offsets_and_values, steps
from ratelake.session import get_shuffle_partitions

FORECAST_DAYS = 7

_MAX_PERSISTENCE = 0.995
_INITIAL_PARAM_GRID = np.array(
    list(product((0.0, 0.05, 0.12, 0.25), (0.0, 0.4, 0.7, 0.85, 0.93)))
)
_SEARCH_DIRECTIONS = np.array(list(product((0, -1, 1), repeat=2)))
_STEP_SIZES = (0.08, 0.04, 0.04, 0.02, 0.02, 0.01, 0.005)

# The 5th percentile of the standard normal distribution.
_Z_SCORE_5_PERCENT = -1.6448536269514722

_FIT_SCHEMA = "alpha double, beta double, likelihood_gain double, next_variance double"


def fit_volatility(refined: DataFrame, horizon_days: int = FORECAST_DAYS) -> DataFrame:
    """Fit a model per coin and forecast daily risk for `horizon_days` after its last priced date.

    Volatilities are annualised. `value_at_risk` is the 5th percentile of the predicted daily
    return (95% VaR). `likelihood_gain` is the log-likelihood improvement over a constant-variance
    model.

    `model` is 'garch' if a coin has enough returns and they vary. Otherwise it is 'constant', with
    the mean squared return as the variance, or 'none', with null risks, if there are no returns.
    Spikes that revert on the next priced day, such as decimal point errors, are excluded;
    persistent moves are included regardless of size.
    """
    # Fitting is CPU-heavy for its input size, so fix the partition count to prevent coalescing.
    repartitioned_df = refined.repartition(
        get_shuffle_partitions(refined.sparkSession), "coin_name"
    )
    coins_df = pack_histories(
        _compute_shocks(repartitioned_df), "shock", "is_priced"
    ).select(
        "coin_name",
        F.array_compact("shock").alias("shocks"),
        F.coalesce(
            F.array_max(
                F.zip_with(
                    "date", "is_priced", lambda day, is_priced: F.when(is_priced, day)
                )
            ),
            F.array_max("date"),
        ).alias("last_date"),
    )

    def array_mean(array_col: str) -> Column:
        return F.try_divide(
            F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x),
            F.size(array_col),
        )

    num_returns = F.size("shocks")
    is_garch = F.col("model") == "garch"
    has_variance = F.array_min("shocks") < F.array_max("shocks")
    model_type = F.when((num_returns >= MIN_RETURNS) & has_variance, "garch").when(
        num_returns > 0, "constant"
    )
    means = F.array_repeat(
        F.when(is_garch, array_mean("shocks")).otherwise(0.0), num_returns
    )
    # Short histories fall back to a single unit shock, which yields a constant-variance fit.
    fit_input = F.when(is_garch, F.col("squared")).otherwise(F.array(F.lit(1.0)))
    models_df = (
        coins_df.withColumn("model", model_type.otherwise("none"))
        .withColumn(
            "squared", F.zip_with("shocks", means, lambda x, mean: F.pow(x - mean, 2))
        )
        .select(
            "coin_name",
            "model",
            num_returns.alias("return_days"),
            "last_date",
            array_mean("squared").alias("long_run"),
            F.arrow_udf(_fit_garch, _FIT_SCHEMA)(fit_input).alias("fit"),
        )
    )

    long_run_variance = F.col("long_run")
    days_ahead = F.col("days_ahead")
    persistence = F.col("fit.alpha") + F.col("fit.beta")
    variance = long_run_variance * (
        1 + F.pow(persistence, days_ahead - 1) * (F.col("fit.next_variance") - 1)
    )

    def to_annual_volatility(daily_variance: Column) -> Column:
        return F.sqrt(daily_variance * DAYS_PER_YEAR)

    forecast_offsets = F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    return models_df.withColumn("days_ahead", forecast_offsets).select(
        "coin_name",
        F.date_add("last_date", days_ahead).alias("date"),
        days_ahead,
        "model",
        "return_days",
        (long_run_variance * (1 - persistence)).alias("omega"),
        "fit.alpha",
        "fit.beta",
        "fit.likelihood_gain",
        to_annual_volatility(long_run_variance).alias("long_run_volatility"),
        to_annual_volatility(variance).alias("volatility"),
        F.expm1(_Z_SCORE_5_PERCENT * F.sqrt(variance)).alias("value_at_risk"),
    )


def _compute_shocks(refined: DataFrame) -> DataFrame:
    """Drop price spikes and add `shock`, the log return since the previous priced row.

    Returns spanning missing days are scaled to one day, so a crash after a gap is not lost.
    """
    log_rates_df = refined.select(
        "coin_name", "date", F.log(positive("exchange_rate")).alias("level")
    )
    preceding_window = history_window().rowsBetween(Window.unboundedPreceding, -1)
    level = F.col("level")
    previous_level = F.last("level", ignorenulls=True).over(preceding_window)
    descending_window = Window.partitionBy("coin_name").orderBy(F.desc("date"))
    next_level = F.last("level", ignorenulls=True).over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    threshold = math.log(MAX_PLAUSIBLE_FACTOR)
    exceeds_threshold = (
        F.least(F.abs(level - previous_level), F.abs(level - next_level)) >= threshold
    )
    is_spike = F.coalesce(
        exceeds_threshold & (F.abs(next_level - previous_level) < threshold),
        F.lit(False),
    )
    valid_df = log_rates_df.withColumn("is_spike", is_spike).filter(~F.col("is_spike"))

    elapsed_days = F.date_diff(
        "date", F.max(F.when(level.isNotNull(), F.col("date"))).over(preceding_window)
    )
    return valid_df.withColumns(
        {
            "shock": (level - previous_level) / F.sqrt(elapsed_days),
            "is_priced": level.isNotNull(),
        }
    )


def _fit_garch(squared_shocks: pa.Array) -> pa.Array:
    """Fit each coin's parameters by grid search, then local search with decreasing step sizes."""
    offsets, squares = to_offsets_and_values(squared_shocks)
    lengths = np.diff(offsets)
    squares = squares / np.repeat(
        np.add.reduceat(squares, offsets[:-1]) / lengths, lengths
    )
    coin_indices = np.arange(len(lengths))

    def select_best_candidate(
        candidates: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        alpha = candidates[..., 0].clip(0, _MAX_PERSISTENCE)
        beta = candidates[..., 1].clip(0, _MAX_PERSISTENCE - alpha)
        variance = np.ones_like(alpha)
        gain = np.zeros_like(alpha)
        for active, positions in steps(offsets):
            square = squares[positions, None]
            current_variance = variance[active]
            gain[active] += (
                square - np.log(current_variance) - square / current_variance
            ) / 2
            variance[active] = (
                1 + alpha[active] * (square - 1) + beta[active] * (current_variance - 1)
            )
        best = coin_indices, gain.argmax(axis=1)
        return np.column_stack([alpha[best], beta[best]]), gain[best], variance[best]

    parameters, gain, variance = select_best_candidate(
        np.tile(_INITIAL_PARAM_GRID, (len(coin_indices), 1, 1))
    )
    for step_size in _STEP_SIZES:
        parameters, gain, variance = select_best_candidate(
            parameters[:, None] + step_size * _SEARCH_DIRECTIONS
        )
    field_names = ("alpha", "beta", "likelihood_gain", "next_variance")
    return pa.StructArray.from_arrays(
        [*map(pa.array, (*parameters.T, gain, variance))], field_names
    )
