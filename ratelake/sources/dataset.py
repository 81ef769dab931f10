"""Dataset readers. A dataset is either a lake or a Parquet export of its five input tables."""

from pyspark.sql import DataFrame, SparkSession

from ratelake import schemas
from ratelake.schemas import Endpoint
from ratelake.sources import files

TABLES = {
    "rate_responses": schemas.RESPONSES,
    "coin_responses": schemas.RESPONSES,
    "raw_rates": schemas.RAW_QUOTES,
    "raw_coins": schemas.RAW_COINS,
    "refined_rates": schemas.REFINED_RATES,
}

_LAKE_TABLE_PATHS = {
    "rate_responses": "landing/rates",
    "coin_responses": "landing/list",
    "raw_rates": "raw/quotes",
    "raw_coins": "raw/coins",
    "refined_rates": "refined/exchange_rates",
}

_RESPONSE_TABLES = {
    schemas.RATES.name: "rate_responses",
    schemas.COIN_LIST.name: "coin_responses",
}


def get_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path to a table's Parquet file or (optionally partitioned) folder."""
    root = data_dir.rstrip("/")
    lake_path = f"{root}/{_LAKE_TABLE_PATHS[table]}"
    return lake_path if files.exists(spark, lake_path) else f"{root}/{table}.parquet"


def get_responses_path(spark: SparkSession, data_dir: str, endpoint: Endpoint) -> str:
    return get_table_path(spark, data_dir, _RESPONSE_TABLES[endpoint.name])


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    schema = TABLES[table]
    path = get_table_path(spark, data_dir, table)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def read_responses(spark: SparkSession, data_dir: str, endpoint: Endpoint) -> DataFrame:
    return read_table(spark, data_dir, _RESPONSE_TABLES[endpoint.name])


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_rates")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_coins")


def read_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "refined_rates")
