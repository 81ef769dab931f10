"""Coin list queries: history, current state, and reconciliation with quotes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratelake.analytics import coins, events
from ratelake.plans import dimension
from ratelake.plans.lake import Lake
from ratelake.sources.dataset import read_refined, read_snapshots
from ratelake.sources.tables import collect_distinct_days, build_day_filter


def coin_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the SCD Type 2 coin dimension and return all versions with validity dates."""
    return _run_dimension_job(spark, data_dir, dimension.apply_snapshots).drop(
        "last_seen"
    )


def merge_coin_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge snapshots and return the current row for every coin ever listed."""
    return dimension.flatten_current_coins(
        _run_dimension_job(spark, data_dir, dimension.merge_snapshots)
    )


def coin_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect listings, delistings, relistings and renames between consecutive snapshots."""
    return coins.detect_listing_changes(read_snapshots(spark, data_dir))


def rates_with_coin_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each daily rate with the coin's name as of that date."""
    rates = read_refined(spark, data_dir).select(
        "coin_name", "date", "exchange_rate", "market_cap"
    )
    return coins.with_coin_names(rates, read_snapshots(spark, data_dir))


def unmatched_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins that are quoted but not listed, or vice versa, with likely spelling variants."""
    return coins.find_unmatched_coins(
        read_refined(spark, data_dir), read_snapshots(spark, data_dir)
    )


def ticker_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers that belong to the same coin and identify its current ticker."""
    return coins.build_ticker_lineage(read_snapshots(spark, data_dir))


def lineage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's daily rates under its current ticker, across all ticker changes."""
    return coins.build_lineage_history(
        read_refined(spark, data_dir), read_snapshots(spark, data_dir)
    )


def listing_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure market-adjusted returns within two weeks of a listing, delisting or rename."""
    listing_events = events.extract_listing_events(read_snapshots(spark, data_dir))
    return events.run_event_study(listing_events, read_refined(spark, data_dir))


def _run_dimension_job(spark: SparkSession, data_dir: str, job: Callable) -> DataFrame:
    """Run a dimension job on the historical snapshots, then incrementally on the latest one."""
    lake = Lake.scratch(spark)
    snapshots = read_snapshots(spark, data_dir)
    is_latest = build_day_filter("dt_partition", collect_distinct_days(snapshots)[-1:])
    job(lake, snapshots.filter(~is_latest))
    return job(lake, snapshots.filter(is_latest)).read()
