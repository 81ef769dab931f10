"""Quote-level analytics. The data is skewed: one coin may account for a third of all quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.analytics.market import BENCHMARK
from ratelake.analytics.returns import priced
from ratelake.functions.measures import relative_change
from ratelake.functions.utc import DAY_SECONDS, hour_start, utc_day
from ratelake.operators import timeline
from ratelake.operators.calendar import join_as_of_day
from ratelake.operators.skew import find_hot_keys, salted_lookup


def is_priced() -> Column:
    """Check whether a raw quote has a timestamp and a positive rate."""
    return F.col("timestamp").isNotNull() & (F.col("rates.rate") > 0)


def select_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Select `quote_id`, `name`, `timestamp` and `rate` from priced quotes, keeping duplicates."""
    return quotes.filter(is_priced()).select(
        "quote_id", "name", "timestamp", "rates.rate"
    )


def select_distinct_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate `select_priced_quotes`. Duplicate rows are identical, so `distinct` suffices."""
    return select_priced_quotes(quotes).distinct()


def convert_to_benchmark_units(
    quotes: DataFrame, benchmark: str = BENCHMARK, max_age_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Convert non-benchmark quotes to benchmark units using an as-of join on timestamp."""
    is_benchmark = F.col("name") == benchmark
    benchmark_columns = {"btc_quote_id": F.col("quote_id"), "btc_rate": F.col("rate")}
    benchmark_quotes = select_distinct_priced_quotes(
        quotes.filter(is_benchmark)
    ).withColumns(benchmark_columns)
    other_quotes = select_distinct_priced_quotes(quotes.filter(~is_benchmark))
    joined = timeline.join_as_of_timestamp(
        other_quotes, benchmark_quotes, list(benchmark_columns), max_age_seconds
    )
    converted_rate = F.col("rate") / F.col("btc_rate")
    return joined.select(
        *other_quotes.columns, *benchmark_columns, converted_rate.alias("rate_in_btc")
    )


def compute_trailing_24h_range(quotes: DataFrame) -> DataFrame:
    """Add the coin's trailing 24-hour quote count, high and low to each priced quote."""
    priced_quotes = select_priced_quotes(quotes)
    return timeline.with_trailing_range(
        priced_quotes, DAY_SECONDS, find_hot_keys(quotes, "name")
    ).select(
        *priced_quotes.columns,
        *(F.col(name).alias(f"{name}_24h") for name in ("quotes", "high", "low")),
    )


def compute_time_weighted_rates(quotes: DataFrame) -> DataFrame:
    """Average the rate per coin and UTC day, weighting each quote by how long it was in effect."""
    return timeline.daily_time_weighted_mean(select_distinct_priced_quotes(quotes))


def hourly_candles(priced_quotes: DataFrame) -> DataFrame:
    """Build OHLC candles per coin and UTC hour from deduplicated priced quotes."""
    sort_key = F.struct("timestamp", "quote_id")
    return priced_quotes.groupBy(
        "name", hour_start("timestamp").alias("hour_start")
    ).agg(
        F.min_by("rate", sort_key).alias("open"),
        F.max("rate").alias("high"),
        F.min("rate").alias("low"),
        F.max_by("rate", sort_key).alias("close"),
        F.count("*").alias("quotes"),
    )


def change_since_close(priced_quotes: DataFrame, refined: DataFrame) -> DataFrame:
    """Add the coin's latest refined close before each quote's day and the relative change since."""
    closes = priced(refined).select(
        F.col("coin_name").alias("name"),
        F.col("date").alias("dt_partition"),
        F.col("date").alias("close_date"),
        F.col("exchange_rate").alias("close_rate"),
    )
    join_keys = ["name", "dt_partition"]
    close_columns = ["close_date", "close_rate"]

    def join_previous_close(lookup_keys: DataFrame) -> DataFrame:
        coin_days = lookup_keys.select(join_keys).distinct()
        return lookup_keys.join(
            join_as_of_day(
                coin_days, closes, *join_keys, close_columns, same_day=False
            ),
            join_keys,
        )

    dated_quotes = priced_quotes.withColumn("dt_partition", utc_day("timestamp"))
    quotes_with_close = salted_lookup(
        dated_quotes, join_keys, "quote_id", join_previous_close
    )
    return quotes_with_close.withColumn(
        "perc_diff", relative_change("close_rate", "rate")
    )
