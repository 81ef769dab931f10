"""Explicit schemas for the quote service's JSON documents and the lake tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema` with `fields` appended."""
    return StructType([*schema, *build_struct(**fields)])


STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Quote payload for one coin: price, daily high and low, traded volume, market cap,
# supply, and the daily change as reported by the service.
QUOTE = build_struct(
    rate=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    vol=DOUBLE,
    cap=DOUBLE,
    sup=DOUBLE,
    change=DOUBLE,
    change_pct=DOUBLE,
)

# Metadata for one coin from the coin list endpoint.
COIN_INFO = build_struct(symbol=STRING, name=STRING, name_full=STRING, icon_url=STRING)

# `timestamp` is in epoch seconds.
RATES_DOCUMENT = build_struct(
    success=BOOLEAN,
    terms=STRING,
    privacy=STRING,
    timestamp=LONG,
    target=STRING,
    rates=MapType(STRING, QUOTE),
)

COINS_DOCUMENT = build_struct(success=BOOLEAN, crypto=MapType(STRING, COIN_INFO))


@dataclass(frozen=True)
class Endpoint:
    """A quote service endpoint whose documents contain a map of entries keyed by ticker."""

    name: str
    document: StructType
    map_field: str

    @property
    def entry(self) -> StructType:
        return self.document[self.map_field].dataType.valueType

    @property
    def has_timestamp(self) -> bool:
        return "timestamp" in self.document.names


RATES = Endpoint("rates", RATES_DOCUMENT, "rates")
COIN_LIST = Endpoint("list", COINS_DOCUMENT, "crypto")
ENDPOINTS = (RATES, COIN_LIST)

# One row per service response. Each request covers one date and one batch of tickers.
RESPONSES = build_struct(
    response_id=LONG,
    request_date=DATE,
    batch_id=LONG,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

# Raw rates extracted from the service's documents.
RAW_RATES = build_struct(
    name=STRING,
    timestamp=TIMESTAMP,
    target=STRING,
    date=TIMESTAMP,
    rates=QUOTE,
    response_id=LONG,
    batch_id=LONG,
    dt_partition=DATE,
)

# Raw rates delivered as individual quotes. Late arrivals and duplicates are possible.
RAW_QUOTES = build_struct(
    quote_id=LONG,
    name=STRING,
    timestamp=TIMESTAMP,
    target=STRING,
    date=TIMESTAMP,
    rates=QUOTE,
    loaded_at=TIMESTAMP,
    dt_partition=DATE,
)

# A full snapshot of the coin list per run date.
RAW_COINS = build_struct(name=STRING, crypto_info=COIN_INFO, dt_partition=DATE)
RAW_COINS_INGESTED = build_struct(
    name=STRING, crypto_info=COIN_INFO, response_id=LONG, dt_partition=DATE
)

# Maps each refined measure column to its raw source field. Existing reports depend on these
# column names, including the misspelled `supply_ammount`.
MEASURE_SOURCES = {
    "exchange_rate": "rate",
    "highest_rate": "high",
    "lowest_rate": "low",
    "volume_exchanged": "vol",
    "market_cap": "cap",
    "supply_ammount": "sup",
}

REFINED_RATES = build_struct(
    coin_name=STRING,
    timestamp_data_collected=TIMESTAMP,
    currency=STRING,
    date=DATE,
    **dict.fromkeys(MEASURE_SOURCES, DOUBLE),
    dt_partition=DATE,
)
