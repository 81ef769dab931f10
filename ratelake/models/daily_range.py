"""Forecast the next day's high-low range from historical ranges.

Ranges are skewed, so they are log-transformed. The model predicts the deviation from the coin's
long-run mean using the previous day, week and month.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.models import linear
from ratelake.operators.calendar import history_window, rolling_mean

# Avoids log(0) when the range is zero.
_RANGE_FLOOR = 1e-3

_MAX_DEVIATION = 3.0

_LOOK_BACK_DAYS = {"yesterday": 1, "last_week": 7, "last_month": 30}
FEATURES = tuple(_LOOK_BACK_DAYS)


def build_features(refined: DataFrame) -> DataFrame:
    """Build strictly lagged features for rows where both the day and the day before have a range."""
    high = F.col("highest_rate")
    low = F.col("lowest_rate")
    ranges_df = refined.filter((low > 0) & (low <= high)).select(
        "coin_name", "date", F.log(high / low).alias("actual_range")
    )
    log_range = F.col("size")
    baseline = F.col("usual")
    means = {
        name: rolling_mean(log_range, -days, -1)
        for name, days in _LOOK_BACK_DAYS.items()
    }
    return (
        ranges_df.withColumn("size", F.log(F.col("actual_range") + _RANGE_FLOOR))
        .withColumns(
            {
                "previous_range": F.max("actual_range").over(
                    history_window().rangeBetween(-1, -1)
                ),
                "usual": rolling_mean(log_range, Window.unboundedPreceding, -1),
                **means,
            }
        )
        .filter(F.col("previous_range").isNotNull())
        .withColumn("label", linear.clip_feature(log_range - baseline, _MAX_DEVIATION))
        .withColumns(
            {
                name: linear.clip_feature(F.col(name) - baseline, _MAX_DEVIATION)
                for name in means
            }
        )
    )


def train(refined: DataFrame, cutoff_date: date, model_path: str) -> None:
    """Fit the model on data before `cutoff_date` and save it to a new path."""
    training_df = build_features(refined.filter(F.col("dt_partition") < cutoff_date))
    linear.fit(training_df, FEATURES, "gaussian").save(model_path)


def forecast(refined: DataFrame, start_date: date, model_path: str) -> DataFrame:
    """Return the saved model's daily `predicted_range` and the actual range from `start_date` on."""
    features_df = build_features(refined).filter(F.col("date") >= start_date)
    scored_df = linear.predict(
        linear.LinearModel.load(model_path), features_df, FEATURES
    )
    predicted = F.greatest(
        F.exp(F.col("usual") + F.col("prediction")) - _RANGE_FLOOR, F.lit(0.0)
    )
    return scored_df.select(
        "coin_name",
        "date",
        "actual_range",
        "previous_range",
        predicted.alias("predicted_range"),
    )
