"""Pure DataFrame transformations between layers, with no I/O."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions import documents
from ratelake.functions.utc import utc_day
from ratelake.operators.ranking import latest_per_group
from ratelake.schemas import COIN_LIST, MEASURE_SOURCES, RATES, Endpoint


def get_latest_responses(accepted: DataFrame) -> DataFrame:
    """Return the most recently fetched accepted response for each batch and day."""
    return latest_per_group(
        accepted, ["batch_id", "dt_partition"], ["fetched_at", "response_id"]
    )


def parse_documents(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse `body` with the endpoint's fixed schema and replace it with the parsed fields."""
    document = documents.parse("body", endpoint)
    return responses.select("*", F.inline(F.array(document))).drop("body")


def explode_entries(parsed_df: DataFrame, entry_column: str) -> DataFrame:
    """Explode to one row per document and ticker (`name`), with its entry in `entry_column`."""
    return parsed_df.select("*", F.inline("entries").alias("name", entry_column)).drop(
        "entries"
    )


def rates_to_raw(accepted: DataFrame) -> DataFrame:
    """Convert accepted rates responses to raw rows, keeping the measures nested."""
    collected_at = F.timestamp_seconds("timestamp")
    return explode_entries(parse_documents(accepted, RATES), "rates").select(
        "name",
        collected_at.alias("timestamp"),
        "target",
        collected_at.alias("date"),
        "rates",
        "response_id",
        "batch_id",
        "dt_partition",
    )


def coins_to_raw(accepted: DataFrame) -> DataFrame:
    """Convert accepted coin-list responses to raw rows, labelled with their run date."""
    coins_df = explode_entries(parse_documents(accepted, COIN_LIST), "crypto_info")
    return coins_df.select("name", "crypto_info", "response_id", "dt_partition")


def refine(raw_df: DataFrame, *keep: str, day_of: str = "date") -> DataFrame:
    """Flatten raw rows to the refined schema, `keep` columns first, without cleaning or filtering."""
    day = utc_day(day_of)
    return raw_df.select(
        *keep,
        F.col("name").alias("coin_name"),
        F.col("timestamp").alias("timestamp_data_collected"),
        F.col("target").alias("currency"),
        day.alias("date"),
        *(
            F.col("rates")[field].alias(measure)
            for measure, field in MEASURE_SOURCES.items()
        ),
        day.alias("dt_partition"),
    )


def get_closing_rows(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each coin and UTC day as a refined row."""
    timestamped_df = quotes.filter(F.col("timestamp").isNotNull())
    refined_df = refine(timestamped_df, "quote_id", day_of="timestamp")
    closing_df = latest_per_group(
        refined_df, ["coin_name", "date"], ["timestamp_data_collected", "quote_id"]
    )
    return closing_df.drop("quote_id")
