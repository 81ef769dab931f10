"""Impute trading volumes that are missing from the feed.

A coin's volume drifts slowly and rises on volatile days. The model predicts the deviation of a
day's log volume from the coin's mean, using the surrounding days and that day's price action.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.measures import positive
from ratelake.models import linear
from ratelake.operators.calendar import rolling_sum_and_count
from ratelake.session import materialize

_WINDOW_RADIUS_DAYS = {"adjacent": 1, "near": 3, "week": 7, "month": 21}
FEATURES = (*_WINDOW_RADIUS_DAYS, "liveliness", "size")

_MAX_DEVIATION = 8.0

# The exponential of any value within this bound is a positive, finite double.
_MAX_LOG = 700.0


def build_features(refined: DataFrame, held_out: Column) -> DataFrame:
    """Build features for each row from the coin's other days, masking held-out volumes first."""
    day_range = F.log(positive("highest_rate") / positive("lowest_rate"))
    log_values_df = refined.select(
        "coin_name",
        "date",
        held_out.alias("held_out"),
        "volume_exchanged",
        F.when(~held_out, F.log(positive("volume_exchanged"))).alias("log_volume"),
        F.log(positive("market_cap")).alias("log_cap"),
        F.log(positive(day_range)).alias("log_range"),
    )
    window_means = {
        name: _leave_one_out_mean("log_volume", -n, n)
        for name, n in _WINDOW_RADIUS_DAYS.items()
    }
    means_df = log_values_df.withColumns(
        {
            "usual": _leave_one_out_mean(
                "log_volume", Window.unboundedPreceding, Window.unboundedFollowing
            ),
            "liveliness": F.col("log_range") - _leave_one_out_mean("log_range", -3, 3),
            "size": F.col("log_cap") - _leave_one_out_mean("log_cap", -3, 3),
            **window_means,
        }
    )
    # A window with no volume data falls back to the mean of the next wider window.
    window_cols = list(_WINDOW_RADIUS_DAYS)
    deviations = {
        name: linear.clip_feature(
            F.coalesce(*window_cols[i:], "usual") - F.col("usual"), _MAX_DEVIATION
        )
        for i, name in enumerate(window_cols)
    }
    return means_df.withColumns(
        {
            **deviations,
            "liveliness": linear.clip_feature(F.col("liveliness"), 2.0),
            "size": linear.clip_feature(F.col("size"), 1.0),
        }
    )


def _leave_one_out_mean(value_col: str, start_offset: int, end_offset: int) -> Column:
    value = F.col(value_col)
    total, count = rolling_sum_and_count(value, start_offset, end_offset)
    return F.try_divide(
        total - F.coalesce(value, F.lit(0.0)), count - value.isNotNull().cast("int")
    )


def estimate_volumes(refined: DataFrame, held_out: Column) -> DataFrame:
    """Estimate missing volumes, and the volumes of `held_out` rows for evaluation.

    A coin with no volume data falls back to its market cap times the market's average turnover,
    or to the market's average volume if its market cap is also missing.
    """
    is_test = F.coalesce(held_out & (F.col("volume_exchanged") > 0), F.lit(False))
    features_df = materialize(build_features(refined, is_test))
    deviation = F.col("log_volume") - F.col("usual")
    label = linear.clip_feature(deviation, _MAX_DEVIATION)
    training_df = features_df.filter(deviation.isNotNull()).withColumn("label", label)
    model = linear.fit(training_df, FEATURES, "gaussian")

    mean_log_turnover = features_df.agg(
        F.avg(F.col("log_volume") - F.col("log_cap"))
    ).scalar()
    mean_log_volume = features_df.agg(F.avg("log_volume")).scalar()
    baseline = F.coalesce(
        "usual", F.col("log_cap") + mean_log_turnover, mean_log_volume, F.lit(0.0)
    )
    inference_df = features_df.filter(
        F.col("held_out") | F.col("volume_exchanged").isNull()
    )
    return linear.predict(model, inference_df, FEATURES).select(
        "coin_name",
        "date",
        "held_out",
        F.col("volume_exchanged").alias("actual_volume"),
        F.exp(linear.clip_feature(baseline + F.col("prediction"), _MAX_LOG)).alias(
            "estimated_volume"
        ),
    )
