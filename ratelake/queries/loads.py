"""Queries that run the lake's batch jobs against a dataset."""

import secrets
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.analytics.coins import attribute_columns
from ratelake.functions.utc import utc_day
from ratelake.plans import (
    ingest,
    known_rates,
    maintenance,
    refine,
    retention,
    scheduled,
    trusted,
)
from ratelake.plans.lake import Lake
from ratelake.queries import DEFAULT_DAY
from ratelake.schemas import COIN_LIST, ENDPOINTS, MEASURE_SOURCES, RATES
from ratelake.session import materialize
from ratelake.sources.dataset import (
    read_quotes,
    read_refined,
    read_responses,
    get_table_path,
)
from ratelake.sources.service import RecordedService
from ratelake.sources.tables import collect_distinct_days, build_day_filter, write_days


def fetch_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged requests through the fetch job and return the last attempt for each."""
    lake = Lake.scratch(spark)
    service = RecordedService(
        {e.name: read_responses(spark, data_dir, e) for e in ENDPOINTS}
    )
    dummy_api_key = secrets.token_hex(16)
    results = (
        ingest.fetch_responses(
            lake, service, endpoint, None, None, dummy_api_key
        ).select(
            F.lit(endpoint.name).alias("endpoint"),
            "request_date",
            "batch_id",
            "tries",
            "succeeded",
            "response_id",
            "http_status",
            "body_bytes",
        )
        for endpoint in ENDPOINTS
    )
    return reduce(DataFrame.unionByName, results)


def ingest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, land and load all rates responses and return the flattened raw table."""
    lake = Lake.scratch(spark)
    ingest.ingest_rates(lake, read_responses(spark, data_dir, RATES))
    raw = lake.raw_rates.read()
    return raw.select(
        "response_id", "name", "timestamp", "target", "dt_partition", "rates.*"
    )


def ingest_coin_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, land and load all coin list responses and return the flattened snapshots."""
    lake = Lake.scratch(spark)
    ingest.ingest_coins(lake, read_responses(spark, data_dir, COIN_LIST))
    return lake.raw_coins.read().select(
        "response_id", "name", "dt_partition", *attribute_columns()
    )


def refine_rates_day(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Reload one daily partition from the raw quotes and return the full refined table."""
    lake = _create_lake_with_history(spark, data_dir)
    refine.refine_days(lake, [day], _attach_quotes(lake, data_dir))
    return lake.refined_rates.read()


def refine_rates_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the refined table from all daily raw partitions in one resumable run."""
    lake = Lake.scratch(spark)
    refine.backfill(lake, raw_table=_attach_quotes(lake, data_dir))
    return lake.refined_rates.read()


def run_lake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both endpoints, load the new days into the existing refined table and return it."""
    lake = _create_lake_with_history(spark, data_dir)
    rates, coins = (
        read_responses(spark, data_dir, endpoint) for endpoint in (RATES, COIN_LIST)
    )
    scheduled.run_lake(lake, rates, coins)
    return lake.refined_rates.read()


def upsert_refined_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw quotes into the refined table and return every row with its merge action."""
    lake = _create_lake_with_history(spark, data_dir)
    merge_result = refine.upsert(lake, read_quotes(spark, data_dir))
    unchanged = lake.refined_rates.read().filter(
        ~build_day_filter("dt_partition", merge_result.days)
    )
    return unchanged.withColumn("action", F.lit("kept")).unionByName(merge_result.log)


def recover_table_partitions(
    spark: SparkSession, data_dir: str, first_unregistered: date = DEFAULT_DAY
) -> DataFrame:
    """Write unregistered partitions, recover them and return daily row counts before and after."""
    table = Lake.scratch(spark).refined_rates
    refined = read_refined(spark, data_dir)
    is_registered = F.col("dt_partition") < first_unregistered
    table.replace(refined.filter(is_registered))
    write_days(refined.filter(~is_registered), table.path, "append")

    def count_rows_per_day(alias: str) -> DataFrame:
        return table.read().groupBy("dt_partition").agg(F.count("*").alias(alias))

    before = materialize(count_rows_per_day("rows_before"))
    table.recover()
    return before.join(count_rows_per_day("rows_after"), "dt_partition", "full").fillna(
        0
    )


def compact_raw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and compact the raw quotes and return per-partition statistics before and after."""
    table = Lake.scratch(spark).raw_quotes
    quotes = read_quotes(spark, data_dir)
    table.replace(quotes)
    maintenance.compact(table)
    before = quotes.groupBy("dt_partition").count().toDF("day", "rows_before")
    after = (
        table.read()
        .groupBy("dt_partition")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("name").alias("coins"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return before.join(after, F.col("day").eqNullSafe(F.col("dt_partition"))).select(
        "dt_partition", "rows_before", "rows_after", "coins", "last_loaded_at"
    )


def repair_refined_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct or null out clearly invalid values, then publish and return the trusted table."""
    lake = Lake.scratch(spark)
    trusted.publish(lake, read_refined(spark, data_dir))
    return trusted.get_trusted_rates_table(lake).read()


def point_in_time_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical loads, then the latest, and return the bitemporal daily rate history."""
    lake = Lake.scratch(spark)
    quotes = read_quotes(spark, data_dir)
    load_day = utc_day("loaded_at")
    is_latest = load_day.isin(collect_distinct_days(quotes, load_day)[-1:])
    for batch in (quotes.filter(~is_latest), quotes.filter(is_latest)):
        known_rates.merge_quotes_into_history(lake, batch)
    version_columns = ["coin_name", "date", "known_from", "known_to", "quote_id"]
    return (
        known_rates.get_history_table(lake)
        .read()
        .select(*version_columns, *MEASURE_SOURCES)
    )


def expire_raw_rates(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2023, 1, 16)
) -> DataFrame:
    """Write the raw quotes, archive expired intraday ones and return each quote's storage tier."""
    lake = Lake.scratch(spark)
    archive_path = lake.path("archive", "quotes")
    lake.raw_quotes.replace(read_quotes(spark, data_dir))
    retention.expire(lake, cutoff_date, archive_path)
    raw = lake.raw_quotes.read().withColumn("tier", F.lit("raw"))
    archived = (
        retention.get_archive_table(lake, archive_path)
        .read()
        .withColumn("tier", F.lit("archive"))
    )
    quote_columns = ["name", "timestamp", "dt_partition"]
    copy_counts = (
        raw.unionByName(archived)
        .groupBy("quote_id", "tier", *quote_columns, "rates.rate")
        .count()
    )
    return copy_counts.select(
        "quote_id", "tier", F.col("count").alias("copies"), *quote_columns, "rate"
    )


def _attach_quotes(lake: Lake, data_dir: str) -> str:
    return lake.attach("raw_rates", get_table_path(lake.spark, data_dir, "raw_rates"))


def _create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    lake.refined_rates.replace(read_refined(spark, data_dir))
    return lake
