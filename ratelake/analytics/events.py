"""Event study of market-relative coin performance around listings, delistings and renames."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.analytics.coins import detect_listing_changes
from ratelake.analytics.returns import compute_daily_returns, filter_within_daily_range
from ratelake.operators.calendar import history_window
from ratelake.operators.quantiles import MEDIAN, exact_quantiles

WINDOW_DAYS = 14


def extract_listing_events(snapshots: DataFrame) -> DataFrame:
    """Return `event` and `event_date` for each coin's first listing, final delisting and renames."""
    is_last = F.lead("event").over(history_window("ticker", "snapshot_date")).isNull()
    is_eligible = (
        F.col("event").isin("listed", "renamed")
        | (F.col("event") == "delisted") & is_last
    )
    events = (
        detect_listing_changes(snapshots)
        .withColumn("counts", is_eligible)
        .filter("counts")
    )
    events = events.select("ticker", "event", "snapshot_date")
    return events.toDF("coin_name", "event", "event_date")


def excess_growth(refined: DataFrame) -> DataFrame:
    """Compute `excess`: each coin's growth since the previous calendar day divided by the median."""
    ratio = (F.col("exchange_rate") / F.col("previous_rate")).alias("ratio")
    ratios = compute_daily_returns(filter_within_daily_range(refined)).select(
        "coin_name", "date", ratio
    )
    daily_medians = exact_quantiles(ratios, ["date"], "ratio", {"median": MEDIAN})
    return ratios.join(F.broadcast(daily_medians), "date").select(
        "coin_name", "date", (F.col("ratio") / F.col("median")).alias("excess")
    )


def run_event_study(
    events: DataFrame, refined: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return, per `event` type and `offset_days`, the number of `observations`, their geometric
    mean `excess_growth`, and its running product over the event window, `cumulative_growth`.
    """
    offsets = F.explode(F.sequence(F.lit(-days), F.lit(days)))
    event_days = events.withColumn("offset_days", offsets)
    event_days = event_days.withColumn("date", F.date_add("event_date", "offset_days"))
    means = (
        event_days.join(excess_growth(refined), ["coin_name", "date"])
        .groupBy("event", "offset_days")
        .agg(F.count("*").alias("observations"), F.avg(F.log("excess")).alias("mean"))
    )
    cumulative_window = Window.partitionBy("event").orderBy("offset_days")
    return means.withColumns(
        {
            "excess_growth": F.exp("mean"),
            "cumulative_growth": F.exp(F.sum("mean").over(cumulative_window)),
        }
    ).drop("mean")
