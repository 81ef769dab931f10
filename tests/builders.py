"""Builders for test rows and JSON payloads. All tickers, prices and bodies are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratelake import schemas
from ratelake.sources.dataset import TABLES


def jan(day: int) -> date:
    """Return a date relative to January 2023, where 1 is January 1 and 0 is December 31."""
    return date(2023, 1, 1) + timedelta(day - 1)


def at(day: date, hours: float = 0, seconds: float = 0) -> datetime:
    midnight = datetime(day.year, day.month, day.day, tzinfo=UTC)
    return midnight + timedelta(hours=hours, seconds=seconds)


def closing_time(day: date) -> datetime:
    return at(day, 24, -1)


def refined_row(
    coin: str, day: date, rate: float | None = 1.0, **measures: float | None
) -> dict:
    """Build a refined row. Pass additional measures by their short raw field names."""
    values = {"rate": rate, **measures}
    return {
        "coin_name": coin,
        "timestamp_data_collected": closing_time(day),
        "currency": "USD",
        "date": day,
        **{
            column: values.get(field)
            for column, field in schemas.MEASURE_SOURCES.items()
        },
        "dt_partition": day,
    }


def quote(
    quote_id: int,
    coin: str,
    timestamp: datetime | None,
    rate: float | None = 1.0,
    **measures: float,
) -> dict:
    return {
        "quote_id": quote_id,
        "name": coin,
        "timestamp": timestamp,
        "target": "USD",
        "date": timestamp,
        "rates": {"rate": rate, **measures},
        "loaded_at": (timestamp or at(jan(11))) + timedelta(seconds=30),
        "dt_partition": timestamp and timestamp.date(),
    }


def listing(coin: str, day: date, **info: str | None) -> dict:
    return {"name": coin, "crypto_info": {"symbol": coin, **info}, "dt_partition": day}


def rates_body(day: date, **rates: float) -> str:
    entries = {coin: {"rate": rate} for coin, rate in rates.items()}
    timestamp = int(closing_time(day).timestamp())
    return json.dumps(
        {"success": True, "timestamp": timestamp, "target": "USD", "rates": entries}
    )


def coins_body(**names: str) -> str:
    entries = {coin: {"symbol": coin, "name": name} for coin, name in names.items()}
    return json.dumps({"success": True, "crypto": entries})


def response(
    response_id: int,
    day: date,
    body: str | None,
    batch: int = 0,
    status: int | None = 200,
) -> dict:
    """Build an API response row for request date `day`. Higher ids get a later `fetched_at`."""
    return {
        "response_id": response_id,
        "request_date": day,
        "batch_id": batch,
        "fetched_at": at(jan(20), seconds=response_id),
        "http_status": status,
        "body": body,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_refined_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.REFINED_RATES)


def make_quotes_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.RAW_QUOTES)


def make_responses_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.RESPONSES)


def make_snapshots_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.RAW_COINS)


def write_dataset(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a Parquet dataset. Tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def list_data_files(path: str) -> set[Path]:
    """Return the Parquet files under a table's directory."""
    return set(Path(path.removeprefix("file:")).rglob("*.parquet"))


def corrupt_files(files: Iterable[Path]) -> None:
    """Corrupt data files on purpose, so that a test fails if anything opens them."""
    bytes_written = [file.write_bytes(b"x" * file.stat().st_size) for file in files]
    assert bytes_written


# Nine quotes whose results are easy to compute by hand: a gain, a loss, a gap, a rate of zero,
# a tie on market cap and missing measures.
GOLDEN = [
    refined_row(
        "BTC", jan(9), 16000, high=16500, low=15500, vol=2e10, cap=3.2e11, sup=2e7
    ),
    refined_row(
        "BTC", jan(10), 20000, high=20500, low=16000, vol=3e10, cap=4e11, sup=2e7
    ),
    refined_row(
        "BTC", jan(11), 15000, high=20000, low=14000, vol=2.5e10, cap=3e11, sup=2e7
    ),
    refined_row(
        "ETH", jan(9), 1000, high=1100, low=900, vol=5e9, cap=1.2e11, sup=1.2e8
    ),
    refined_row(
        "ETH", jan(11), 1500, high=1600, low=1400, vol=6e9, cap=1.8e11, sup=1.2e8
    ),
    refined_row("DOGE", jan(10), 0, high=0, low=0, vol=0, cap=0, sup=1e11),
    refined_row(
        "DOGE", jan(11), 0.125, high=0.25, low=0.0625, vol=5e8, cap=1.25e10, sup=1e11
    ),
    refined_row("AAA", jan(11), 2.5, high=3, low=2, vol=1e6, cap=1.25e10, sup=5e9),
    refined_row("ZZZ", jan(11), 4, low=3),
]
