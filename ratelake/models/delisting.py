"""Predict which coins are about to be delisted (stop being quoted).

Volume and exchange rate tend to decline before a delisting. The model is trained only on days
whose outcome was already known as of the prediction date.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.measures import positive
from ratelake.models import linear
from ratelake.operators.calendar import history_window, rolling_mean

FEATURES = (
    "volume_vs_usual",
    "volume_vs_best",
    "volume_trend",
    "rate_trend",
    "no_volume",
    "age",
)

# A gap in quotes shorter than this many days may be temporary.
_CONFIRMATION_DAYS = 5

# Inclusive (start, end) day offsets relative to the current row.
_RECENT_WINDOW = (-3, 0)
_BASELINE_WINDOW = (-17, -7)


def build_features(history_df: DataFrame) -> DataFrame:
    """Build point-in-time features for each row and add the coin's `last_date` in `history_df`."""
    log_values_df = history_df.select(
        "coin_name",
        "date",
        F.log(positive("volume_exchanged")).alias("volume"),
        F.log(positive("exchange_rate")).alias("rate"),
    )
    volume = F.col("volume")
    rate = F.col("rate")
    recent_volume = F.col("recent_volume")
    cumulative_window = history_window().rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = history_window().rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stats_df = log_values_df.withColumns(
        {
            "recent_volume": rolling_mean(volume, *_RECENT_WINDOW),
            "earlier_volume": rolling_mean(volume, *_BASELINE_WINDOW),
            "usual_volume": F.avg(volume).over(cumulative_window),
            "rate_change": rolling_mean(rate, *_RECENT_WINDOW)
            - rolling_mean(rate, *_BASELINE_WINDOW),
            "rows": F.count("*").over(cumulative_window),
            "last_date": F.max("date").over(full_window),
        }
    )
    return stats_df.select(
        "coin_name",
        "date",
        "last_date",
        linear.clip_feature(recent_volume - F.col("usual_volume"), 4.0).alias(
            "volume_vs_usual"
        ),
        linear.clip_feature(
            recent_volume - F.max(recent_volume).over(cumulative_window), 6.0
        ).alias("volume_vs_best"),
        linear.clip_feature(recent_volume - F.col("earlier_volume"), 4.0).alias(
            "volume_trend"
        ),
        linear.clip_feature(F.col("rate_change"), 1.0).alias("rate_trend"),
        recent_volume.isNull().cast("double").alias("no_volume"),
        F.log(F.least("rows", F.lit(30))).alias("age"),
    )


def predict_delisting_risk(
    refined: DataFrame, as_of: date, delisted_by: date
) -> DataFrame:
    """Predict the `risk` that each coin quoted on `as_of` has no quotes on or after `delisted_by`.

    Rows after `as_of` do not affect the result.
    """
    horizon_days = (delisted_by - as_of).days
    features_df = build_features(refined.filter(F.col("dt_partition") <= as_of))
    training_df = features_df.filter(
        F.col("date") <= as_of - timedelta(horizon_days + _CONFIRMATION_DAYS)
    )
    is_delisted = F.col("last_date") < F.date_add("date", horizon_days)
    model = linear.fit(
        training_df.withColumn("label", is_delisted), FEATURES, "binomial"
    )
    scored_df = linear.predict(
        model, features_df.filter(F.col("date") == as_of), FEATURES
    )
    return scored_df.select("coin_name", F.col("prediction").alias("risk"))


def with_outcome(
    risks_df: DataFrame, refined: DataFrame, delisted_by: date
) -> DataFrame:
    """Add the ground-truth label `stopped` for evaluating the predictions."""
    future_df = refined.filter(F.col("dt_partition") >= delisted_by)
    active_coins_df = future_df.select(
        "coin_name", F.lit(False).alias("stopped")
    ).distinct()
    outcomes_df = risks_df.join(active_coins_df, "coin_name", "left").fillna(
        True, ["stopped"]
    )
    return outcomes_df.select("coin_name", "stopped", "risk")
