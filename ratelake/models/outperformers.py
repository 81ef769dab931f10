"""Predict which coins will outperform the market's median return the next day.

The features are a coin's recent excess returns over the median, so the model can learn either
momentum or reversal from the history.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.analytics.returns import compute_daily_returns
from ratelake.models import linear
from ratelake.operators.calendar import history_window, rolling_mean
from ratelake.operators.quantiles import MEDIAN, exact_quantiles

# Inclusive (start, end) day offsets for each mean excess return feature.
_FEATURE_WINDOWS = {
    "lead_yesterday": (-1, -1),
    "lead_day_before": (-2, -2),
    "lead_last_week": (-7, -3),
}
FEATURES = (*_FEATURE_WINDOWS, "side_yesterday")

# Clip excess returns so that decimal point errors are treated as ordinary large moves.
_MAX_EXCESS_RETURN = 0.3

# Avoids dividing by a near-zero scale for coins that closely track the median.
_EXCESS_RETURN_FLOOR = 1e-4


def build_features(refined: DataFrame) -> DataFrame:
    """Build strictly lagged features for rows where both the day and the day before have a return."""
    returns_df = compute_daily_returns(refined).select(
        "coin_name", "date", "daily_return"
    )
    medians_df = exact_quantiles(
        returns_df, ["date"], "daily_return", {"median": MEDIAN}
    )
    excess_returns_df = returns_df.join(
        F.broadcast(medians_df.select("date", "median")), "date"
    ).withColumns(
        {
            "outperformed": F.col("daily_return") > F.col("median"),
            "lead": linear.clip_feature(
                F.col("daily_return") - F.col("median"), _MAX_EXCESS_RETURN
            ),
        }
    )

    excess_return = F.col("lead")
    means = {
        name: rolling_mean(excess_return, *bounds)
        for name, bounds in _FEATURE_WINDOWS.items()
    }
    scaled = {
        name: F.col(name) / (F.col("usual_lead") + _EXCESS_RETURN_FLOOR)
        for name in means
    }
    previous_excess_return = F.max(excess_return).over(
        history_window().rangeBetween(-1, -1)
    )
    return (
        excess_returns_df.withColumns(
            {
                "side_yesterday": F.signum(previous_excess_return),
                "usual_lead": rolling_mean(F.abs(excess_return), -30, -1),
                **means,
            }
        )
        .filter(F.col("side_yesterday").isNotNull())
        .withColumns(
            {name: linear.clip_feature(value, 3.0) for name, value in scaled.items()}
        )
        .select("coin_name", "date", "outperformed", *FEATURES)
    )


def train(features_df: DataFrame, cutoff_date: date, model_path: str) -> None:
    """Fit the model on `build_features` rows before `cutoff_date` and save it to a new path."""
    training_df = features_df.filter(F.col("date") < cutoff_date).withColumn(
        "label", F.col("outperformed")
    )
    linear.fit(training_df, FEATURES, "binomial").save(model_path)


def predict(features_df: DataFrame, start_date: date, model_path: str) -> DataFrame:
    """Score `build_features` rows from `start_date` on, returning `probability` and the outcome."""
    model = linear.LinearModel.load(model_path)
    scored_df = linear.predict(
        model, features_df.filter(F.col("date") >= start_date), FEATURES
    )
    probability = F.col("prediction").alias("probability")
    return scored_df.select("coin_name", "date", "outperformed", probability)
