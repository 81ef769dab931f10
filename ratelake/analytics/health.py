"""Data quality checks for missing, late, stale or implausible data in the lake."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.analytics.market import MAX_PLAUSIBLE_FACTOR
from ratelake.analytics.returns import priced
from ratelake.functions.arrays import array_median
from ratelake.functions.measures import positive, relative_change
from ratelake.functions.utc import HOUR_SECONDS, seconds_between, utc_day
from ratelake.operators.calendar import (
    history_window,
    last_day,
    with_run_id,
    filter_to_matching_days,
    with_calendar,
)
from ratelake.operators.quantiles import MEDIAN, Quantile, exact_quantiles
from ratelake.schemas import MEASURE_SOURCES


def plan_backfill(
    responses: DataFrame, quotes: DataFrame, refined: DataFrame
) -> DataFrame:
    """Determine the next job to run for each calendar day: fetch, ingest, refine, or 'done'.

    A refined day must be reprocessed if quotes were loaded after its latest collection timestamp.
    """
    day = F.col("dt_partition").alias("day")
    landing_stats = responses.groupBy(F.col("request_date").alias("day")).agg(
        F.count_if(F.col("http_status") == 200).alias("responses")
    )
    raw_stats = quotes.groupBy(day).agg(
        F.count_distinct("quote_id").alias("raw_quotes"),
        F.max("loaded_at").alias("loaded_at"),
    )
    refined_stats = refined.groupBy(day).agg(
        F.count("*").alias("refined_rows"),
        F.max("timestamp_data_collected").alias("collected_at"),
    )
    layer_stats = (
        landing_stats.unionByName(raw_stats, True)
        .unionByName(refined_stats, True)
        .dropna(subset=["day"])
    )
    count_cols = ["responses", "raw_quotes", "refined_rows"]
    daily_stats = layer_stats.groupBy("day").agg(
        *(
            F.max(name).alias(name)
            for name in (*count_cols, "loaded_at", "collected_at")
        )
    )
    date_range = daily_stats.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    all_days = (
        date_range.select(F.explode("days").alias("day"))
        .join(daily_stats, "day", "left")
        .fillna(0, count_cols)
    )

    is_refined = F.col("refined_rows") > 0
    is_outdated = ~is_refined | (F.col("loaded_at") > F.col("collected_at"))
    action = (
        F.when((F.col("raw_quotes") > 0) & is_outdated, "refine")
        .when(is_refined, "done")
        .when(F.col("responses") > 0, "ingest")
        .otherwise("fetch")
    )
    return all_days.select("day", *count_cols, action.alias("action"))


def reconcile_rates(quotes: DataFrame, refined: DataFrame) -> DataFrame:
    """Compare each coin's last raw quote with its refined rate, on days present in both layers."""
    timestamped_quotes = quotes.filter(F.col("timestamp").isNotNull()).select(
        utc_day("timestamp").alias("date"),
        F.col("name").alias("coin_name"),
        "timestamp",
        "quote_id",
        "rates.rate",
    )
    refined_rates = refined.select(
        F.col("dt_partition").alias("date"),
        "coin_name",
        F.col("exchange_rate").alias("refined_rate"),
        F.lit(True).alias("in_refined"),
    )
    raw_closes = (
        filter_to_matching_days(timestamped_quotes, refined_rates, "date")
        .groupBy("date", "coin_name")
        .agg(
            F.max_by("rate", F.struct("timestamp", "quote_id")).alias("raw_rate"),
            F.lit(True).alias("in_raw"),
        )
    )
    status = (
        F.when(F.col("in_refined").isNull(), "only_raw")
        .when(F.col("in_raw").isNull(), "only_refined")
        .when(F.col("raw_rate").eqNullSafe(F.col("refined_rate")), "same")
        .otherwise("differs")
    )
    return raw_closes.join(
        filter_to_matching_days(refined_rates, timestamped_quotes, "date"),
        ["date", "coin_name"],
        "full",
    ).select(
        "date",
        "coin_name",
        "raw_rate",
        "refined_rate",
        status.alias("status"),
        relative_change("refined_rate", "raw_rate").alias("relative_diff"),
    )


def audit_change_pct(quotes: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Compare the API's reported `change_pct` with the day-over-day change in closing quotes,
    summarized per day; `tolerance` is in percentage points.

    The refined table drops that field. This check shows the days on which the two would disagree,
    for example after a missed close or a misplaced decimal point.
    """
    timestamped_quotes = quotes.filter(F.col("timestamp").isNotNull()).select(
        "name", utc_day("timestamp").alias("date"), "timestamp", "quote_id", "rates"
    )
    sort_key = F.struct("timestamp", "quote_id")
    rate = positive("rates.rate")
    closes = timestamped_quotes.groupBy("name", "date").agg(
        F.max_by(rate, sort_key).alias("close"),
        F.max_by("rates.change_pct", sort_key).alias("reported"),
    )
    previous_close = F.max("close").over(history_window("name").rangeBetween(-1, -1))
    abs_diff = F.abs(100 * relative_change(previous_close, "close") - F.col("reported"))
    return (
        closes.withColumn("gap", abs_diff)
        .groupBy("date")
        .agg(
            F.count("*").alias("coins"),
            F.count("gap").alias("compared"),
            F.count_if(F.col("gap") > tolerance).alias("disagreeing"),
            F.max("gap").alias("largest_gap"),
        )
    )


def profile_measures(refined: DataFrame) -> DataFrame:
    """Compute null, zero and negative counts and exact min, median and max per date and measure."""
    value = F.col("value")
    checks = {"zero_rows": value == 0, "negative_rows": value < 0}
    profiles = exact_quantiles(
        refined.unpivot("date", list(MEASURE_SOURCES), "measure", "value"),
        ["date", "measure"],
        "value",
        {"median_value": MEDIAN},
        sums={
            name: F.when(condition, 1).otherwise(0)
            for name, condition in checks.items()
        },
    )
    return profiles.select(
        "date",
        "measure",
        F.col("row_count").alias("total_rows"),
        (F.col("row_count") - F.col("value_count")).alias("null_rows"),
        *checks,
        "min_value",
        "median_value",
        "max_value",
    )


def summarize_load_latency(
    quotes: DataFrame, late_after_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Count duplicate and late quotes and compute exact load delay quantiles per UTC day."""
    delay = seconds_between("timestamp", "loaded_at")
    delays = (
        quotes.filter(F.col("timestamp").isNotNull())
        .groupBy("quote_id", utc_day("timestamp").alias("day"), delay.alias("delay"))
        .agg((F.count("*") - 1).alias("repeats"))
    )
    quantiles = {
        "median_delay": Quantile(Fraction(1, 2)),
        "p99_delay": Quantile(Fraction(99, 100)),
    }
    sums = {
        "repeated_rows": F.col("repeats"),
        "late_quotes": (F.col("delay") > late_after_seconds).cast("long"),
    }
    return exact_quantiles(delays, ["day"], "delay", quantiles, sums).select(
        "day",
        F.col("row_count").alias("quotes"),
        *sums,
        *quantiles,
        F.col("max_value").alias("max_delay"),
    )


def find_coverage_gaps(refined: DataFrame) -> DataFrame:
    """Find date gaps in each coin's history; `lake_wide_days` counts days missing for all coins."""
    gaps = with_calendar(refined.select("coin_name", "date"), "date").select(
        "coin_name",
        F.date_add(F.lag("date").over(history_window()), 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.col("day_number") - F.lag("day_number").over(history_window()) - 1).alias(
            "loaded_days"
        ),
    )
    missing_days = F.date_diff("gap_end", "gap_start") + 1
    return gaps.filter(missing_days > 0).select(
        "coin_name",
        "gap_start",
        "gap_end",
        missing_days.alias("missing_days"),
        (missing_days - F.col("loaded_days")).alias("lake_wide_days"),
    )


def find_stale_runs(refined: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive days on which a coin's rate was unchanged."""
    rate = F.col("exchange_rate")
    is_consecutive = F.lag("date").over(history_window()) == F.date_sub("date", 1)
    is_unchanged = F.lag(rate).over(history_window()) == rate
    runs = with_run_id(
        refined.filter(rate.isNotNull()),
        history_window(),
        is_consecutive & is_unchanged,
    )
    return (
        runs.groupBy("coin_name", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.max(rate).alias("exchange_rate"),
        )
        .filter(F.col("days") >= min_days)
        .withColumn("ongoing", F.col("last_date") == last_day(refined, "date"))
        .drop("run")
    )


def find_rate_outliers(
    refined: DataFrame, days_around: int = 3, min_rows: int = 3
) -> DataFrame:
    """Find rates that differ from the centred rolling median by more than `MAX_PLAUSIBLE_FACTOR`."""
    rate = F.col("exchange_rate")
    window_rates = F.collect_list(rate).over(
        history_window().rangeBetween(-days_around, days_around)
    )
    windowed = priced(refined).select(
        "coin_name", "date", rate, window_rates.alias("nearby")
    )

    def is_outlier(low: Column, high: Column) -> Column:
        return (rate / low > MAX_PLAUSIBLE_FACTOR) | (
            rate / high < 1 / MAX_PLAUSIBLE_FACTOR
        )

    # Prefilter on min and max, which are cheaper than the median and rule out nearly every row.
    is_candidate = is_outlier(F.array_min("nearby"), F.array_max("nearby"))
    median = F.col("local_median")
    return (
        windowed.filter((F.size("nearby") >= min_rows) & is_candidate)
        .withColumn("local_median", array_median(F.col("nearby")))
        .filter(is_outlier(median, median))
        .select("coin_name", "date", rate, median, (rate / median).alias("ratio"))
    )
