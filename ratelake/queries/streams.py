"""Streaming queries. Each job runs until it has processed all available files in a dataset."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.plans.lake import Lake
from ratelake.schemas import (
    ENDPOINTS,
    MEASURE_SOURCES,
    RATES,
    RAW_QUOTES,
    RESPONSES,
    Endpoint,
)
from ratelake.sources.dataset import read_refined, get_responses_path, get_table_path
from ratelake.streaming import boards, loads, signals
from ratelake.streaming.runner import read_file_stream


def stream_ingest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rates response stream and return the flattened raw table."""
    raw_df = loads.IngestRates(Lake.scratch(spark)).catch_up(
        _responses(spark, data_dir, RATES)
    )
    measures = (f"rates.{field}" for field in MEASURE_SOURCES.values())
    return raw_df.select(
        "batch_id", "dt_partition", "name", "response_id", "timestamp", *measures
    )


def stream_refine_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and refine quotes that have a non-null date."""
    return loads.RefineQuotes(Lake.scratch(spark)).catch_up(
        _read_quote_stream(spark, data_dir)
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly failure metrics for both endpoints."""
    streams = (
        _responses(spark, data_dir, endpoint).withColumn(
            "endpoint", F.lit(endpoint.name)
        )
        for endpoint in ENDPOINTS
    )
    return loads.FetchHealth(Lake.scratch(spark)).catch_up(
        reduce(DataFrame.unionByName, streams)
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each coin."""
    return boards.LatestQuotes(Lake.scratch(spark)).catch_up(
        _read_quote_stream(spark, data_dir)
    )


def stream_daily_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten coins per day, ranked by their latest market cap on that day."""
    return boards.DailyTopTen(Lake.scratch(spark)).catch_up(
        _read_quote_stream(spark, data_dir)
    )


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly OHLC (open, high, low, close) candles for each coin."""
    return signals.HourlyCandles(Lake.scratch(spark)).catch_up(
        _read_quote_stream(spark, data_dir)
    )


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quotes that moved by more than 10% from the coin's previous one."""
    return signals.MoveAlerts(Lake.scratch(spark)).catch_up(
        _read_quote_stream(spark, data_dir)
    )


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each coin's quotes, starting a new session after a gap of over 30 minutes."""
    return signals.QuoteSessions(Lake.scratch(spark)).catch_up(
        _read_quote_stream(spark, data_dir)
    )


def stream_change_since_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote with its change since the coin's previous close in the refined table."""
    job = signals.ChangeSinceClose(Lake.scratch(spark), read_refined(spark, data_dir))
    return job.catch_up(_read_quote_stream(spark, data_dir))


def _read_quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_stream(
        spark, get_table_path(spark, data_dir, "raw_rates"), RAW_QUOTES
    )


def _responses(spark: SparkSession, data_dir: str, endpoint: Endpoint) -> DataFrame:
    return read_file_stream(
        spark, get_responses_path(spark, data_dir, endpoint), RESPONSES
    )
