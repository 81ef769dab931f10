"""Tests for the input directory layouts that queries support."""

from functools import partial

from pyspark.sql import functions as F

from ratelake.plans import ingest
from ratelake.queries import all_queries
from ratelake.schemas import ENDPOINTS
from ratelake.sources.dataset import (
    TABLES,
    read_quotes,
    read_refined,
    read_responses,
    read_snapshots,
    read_table,
)
from tests.support import (
    assert_tables_equal,
    run_sql,
    run_concurrently,
    get_reference_sql,
)

QUERIES = all_queries()


def assert_queries_match_sql(spark, query_names, data_dir, export_dir):
    futures = run_concurrently(
        {name: partial(QUERIES[name], spark, data_dir) for name in query_names}
    )
    for name, future in futures.items():
        assert_tables_equal(
            future.result(), run_sql(export_dir, get_reference_sql(QUERIES[name]))
        )


def test_queries_support_date_partitioned_datasets(spark, awkward_dataset, tmp_path):
    for table, schema in TABLES.items():
        partition_col = (
            "dt_partition" if "dt_partition" in schema.names else "request_date"
        )
        df = read_table(spark, awkward_dataset, table)
        df.write.partitionBy(partition_col).parquet(str(tmp_path / f"{table}.parquet"))

    query_names = (
        "refine_rates_day",
        "sql_open_close",
        "stream_refine_rates",
        "stream_ingest_rates",
    )
    assert_queries_match_sql(spark, query_names, str(tmp_path), awkward_dataset)


def test_query_results_match_between_lake_and_export(spark, lake, awkward_dataset):
    for endpoint in ENDPOINTS:
        ingest.land(lake, endpoint, read_responses(spark, awkward_dataset, endpoint))
    lake.raw_quotes.replace(read_quotes(spark, awkward_dataset))
    lake.refined_rates.replace(read_refined(spark, awkward_dataset))
    snapshots_df = read_snapshots(spark, awkward_dataset)
    lake.raw_coins.replace(
        snapshots_df.withColumn("response_id", F.lit(0).cast("long"))
    )

    query_names = (
        "plan_backfill",
        "rates_with_coin_names",
        "sql_open_close",
        "stream_fetch_health",
    )
    assert_queries_match_sql(spark, query_names, lake.root, awkward_dataset)
