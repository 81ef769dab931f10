"""Individual ETL and exploration stages, each run in isolation over the full dataset.

These queries expose intermediate results, which helps debug unexpected output from a load.
"""

import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.analytics import exploration
from ratelake.analytics.coins import attribute_columns
from ratelake.functions.measures import BILLION, MILLION, scale_to_unit, spread
from ratelake.plans import ingest, transforms
from ratelake.plans.lake import Lake
from ratelake.queries import DEFAULT_DAY
from ratelake.schemas import COIN_LIST, MEASURE_SOURCES, RATES, Endpoint
from ratelake.sources import service
from ratelake.sources.dataset import (
    read_quotes,
    read_refined,
    read_responses,
    get_table_path,
)
from ratelake.sources.landing import is_accepted, validate_responses


def fetched_rate_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response body of each successful rates request."""
    return _fetch_bodies(spark, data_dir, RATES)


def fetched_coin_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response body of each successful coin-list request."""
    return _fetch_bodies(spark, data_dir, COIN_LIST)


def landed_rate_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted rates responses to the landing zone and read them back."""
    return _land_and_read_bodies(spark, data_dir, RATES)


def landed_coin_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted coin-list responses to the landing zone and read them back."""
    return _land_and_read_bodies(spark, data_dir, COIN_LIST)


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level fields and ticker count of each accepted rates document."""
    return _documents(spark, data_dir, RATES)


def coin_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level fields and ticker count of each accepted coin list."""
    return _documents(spark, data_dir, COIN_LIST)


def document_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each accepted rates document's collection time from epoch seconds to a timestamp."""
    parsed_df = transforms.parse_documents(
        _read_accepted_responses(spark, data_dir, RATES), RATES
    )
    return parsed_df.select(
        "response_id", F.timestamp_seconds("timestamp").alias("timestamp")
    )


def document_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request date and partition date of each accepted rates document."""
    return _read_accepted_responses(spark, data_dir, RATES).select(
        "response_id", "request_date", "dt_partition"
    )


def quoted_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ticker in each accepted rates document, including superseded documents."""
    raw_df = transforms.rates_to_raw(_read_accepted_responses(spark, data_dir, RATES))
    return raw_df.select(
        "response_id", "name", F.col("rates").isNotNull().alias("has_quote")
    )


def listed_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each accepted coin list into `name` (the map key) and flat attribute columns."""
    raw_df = transforms.coins_to_raw(
        _read_accepted_responses(spark, data_dir, COIN_LIST)
    )
    return raw_df.select("response_id", "name", *attribute_columns())


def dated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers in each accepted coin list with the run date."""
    raw_df = transforms.coins_to_raw(
        _read_accepted_responses(spark, data_dir, COIN_LIST)
    )
    return raw_df.select("response_id", "name", "dt_partition")


def raw_rate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the rows that ingestion would write to the raw rates table."""
    raw_df = transforms.rates_to_raw(
        transforms.get_latest_responses(
            _read_accepted_responses(spark, data_dir, RATES)
        )
    )
    return raw_df.select(
        "name", "timestamp", "target", "date", "rates.*", "dt_partition"
    )


def raw_coin_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the rows that ingestion would write to the raw coins table."""
    latest_df = transforms.get_latest_responses(
        _read_accepted_responses(spark, data_dir, COIN_LIST)
    )
    return transforms.coins_to_raw(latest_df).select(
        "name", *attribute_columns(), "dt_partition"
    )


def refined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every raw quote to the refined schema."""
    return transforms.refine(read_quotes(spark, data_dir))


def quote_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw quote's coin, timestamp and currency using the refined column names."""
    refined_df = transforms.refine(read_quotes(spark, data_dir), "quote_id")
    return refined_df.select(
        "quote_id", "coin_name", "timestamp_data_collected", "currency"
    )


def quote_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw quote's nested measures into columns."""
    refined_df = transforms.refine(read_quotes(spark, data_dir), "quote_id")
    return refined_df.select("quote_id", *MEASURE_SOURCES)


def quote_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each raw quote's collection timestamp to its UTC date."""
    return transforms.refine(read_quotes(spark, data_dir), "quote_id").select(
        "quote_id", "date"
    )


def quote_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100 arbitrary raw quotes in the refined schema for inspection before a load."""
    return exploration.preview(refined_rows(spark, data_dir))


def refined_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the refined table at its existing location and read it through the catalog."""
    return spark.table(_register_refined_table(spark, data_dir))


def refined_after_reload(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the refined table after overwriting one daily partition with the same rows."""
    table = Lake.scratch(spark).refined_rates
    refined_df = read_refined(spark, data_dir)
    table.replace(refined_df)
    table.replace(exploration.filter_by_day(refined_df, day))
    return table.read()


def refined_day(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the refined rows for `day`."""
    return exploration.filter_by_day(read_refined(spark, data_dir), day)


def all_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, coin and rate of every refined row."""
    return read_refined(spark, data_dir).select("date", "coin_name", "exchange_rate")


def chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refined rows with market cap in billions and an added spread column."""
    chart_measures = exploration.series_measures()
    derived_columns = {name: chart_measures[name] for name in ("market_cap", "spread")}
    return read_refined(spark, data_dir).withColumns(derived_columns)


def scaled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale market cap and supply to billions and volume to millions for every refined row."""
    return read_refined(spark, data_dir).select(
        "date",
        "coin_name",
        scale_to_unit("market_cap", BILLION).alias("market_cap_billion"),
        scale_to_unit("supply_ammount", BILLION).alias("supply_billion"),
        scale_to_unit("volume_exchanged", MILLION).alias("volume_exchanged_million"),
    )


def all_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-low spread for every refined row."""
    return read_refined(spark, data_dir).select(
        "date", "coin_name", spread().alias("spread")
    )


def watchlist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all refined rows for the coins on the watchlist."""
    return exploration.filter_by_coins(
        read_refined(spark, data_dir), exploration.WATCHLIST
    )


def cohort_rows(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the full refined history of the top ten coins by market cap on `day`."""
    return exploration.get_cohort_history(read_refined(spark, data_dir), day)


def largest_coin_rows(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return all columns for the top ten coins by market cap on `day`."""
    return exploration.largest(read_refined(spark, data_dir), day, "market_cap")


def most_traded_tickers(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the tickers of the top ten coins by trading volume on `day`."""
    return exploration.top_volume(read_refined(spark, data_dir), day).select(
        "coin_name"
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the refined table."""
    return exploration.profile(read_refined(spark, data_dir)).select("total_rows")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of coins and dates in the refined table."""
    profile_df = exploration.profile(read_refined(spark, data_dir))
    return profile_df.select("total_coins", "total_period_in_days")


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates in the refined table."""
    return exploration.profile(read_refined(spark, data_dir)).select(
        "first_date", "max_date"
    )


def all_opens_and_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rate as the close, with the coin's previous rate as the open."""
    return exploration.open_close(read_refined(spark, data_dir))


def all_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rate's fractional change from the coin's previous rate."""
    return exploration.returns_since_previous_row(read_refined(spark, data_dir))


def all_returns_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open, close and return over the full history using Spark SQL."""
    table_name = _register_refined_table(spark, data_dir)
    date_bounds = {
        "first_date": date.min.isoformat(),
        "last_date": date.max.isoformat(),
    }
    return exploration.run_query(
        spark, exploration.OPEN_CLOSE_SQL, table_name, **date_bounds
    )


def _fetch_bodies(spark: SparkSession, data_dir: str, endpoint: Endpoint) -> DataFrame:
    recorded_service = service.RecordedService(
        {endpoint.name: read_responses(spark, data_dir, endpoint)}
    )
    responses_df = service.fetch(
        recorded_service, endpoint, None, None, secrets.token_hex(16)
    )
    return responses_df.filter("succeeded").select("request_date", "batch_id", "body")


def _land_and_read_bodies(
    spark: SparkSession, data_dir: str, endpoint: Endpoint
) -> DataFrame:
    lake = Lake.scratch(spark)
    ingest.land(lake, endpoint, read_responses(spark, data_dir, endpoint))
    return (
        lake.landing(endpoint)
        .accepted.read()
        .select("response_id", "request_date", "body")
    )


def _read_accepted_responses(
    spark: SparkSession, data_dir: str, endpoint: Endpoint
) -> DataFrame:
    return validate_responses(
        read_responses(spark, data_dir, endpoint), endpoint
    ).filter(is_accepted())


def _documents(spark: SparkSession, data_dir: str, endpoint: Endpoint) -> DataFrame:
    parsed_df = transforms.parse_documents(
        _read_accepted_responses(spark, data_dir, endpoint), endpoint
    )
    top_level_fields = [
        name for name in endpoint.document.names if name != endpoint.map_field
    ]
    return parsed_df.select(
        "response_id", *top_level_fields, F.size("entries").alias("tickers")
    )


def _register_refined_table(spark: SparkSession, data_dir: str) -> str:
    return Lake.scratch(spark).attach(
        "refined_rates", get_table_path(spark, data_dir, "refined_rates")
    )
