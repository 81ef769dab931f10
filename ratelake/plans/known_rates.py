"""Point-in-time history of the daily rates as of each nightly load, for reproducing past reports.

A load is all data that arrived on one UTC day. After each load, the known quote for a coin and day
is the latest one loaded so far. Every such quote has a row, valid from `known_from` (inclusive) to
`known_to` (exclusive). The table is partitioned by quote date, and a load rewrites only the
affected partitions.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.utc import utc_day
from ratelake.operators.ranking import latest_per_group
from ratelake.plans.lake import Lake
from ratelake.plans.transforms import refine
from ratelake.schemas import DATE, LONG, REFINED_RATES, extend
from ratelake.sources.tables import Day, DayPartitionedTable, collect_distinct_days

KNOWN_RATES_SCHEMA = extend(
    REFINED_RATES, quote_id=LONG, known_from=DATE, known_to=DATE
)

_COIN_DAY_KEY = ["coin_name", "date"]
_QUOTE_ORDER = ["timestamp_data_collected", "quote_id"]


def get_history_table(lake: Lake) -> DayPartitionedTable:
    return lake.day_table("refined", "known_rates", KNOWN_RATES_SCHEMA, "coin_name")


def merge_quotes_into_history(lake: Lake, quotes: DataFrame) -> list[Day]:
    """Merge the raw `quotes` of one or more loads into the history and return the affected days.

    Quotes without a timestamp are ignored. A superseded quote can never become current, so the
    existing rows are the only state needed: the merge is idempotent and order-independent.
    """
    table = get_history_table(lake)
    timestamped_df = quotes.filter(F.col("timestamp").isNotNull())
    timestamped_df = timestamped_df.withColumn("known_from", utc_day("loaded_at"))
    rates_df = refine(timestamped_df, "quote_id", "known_from", day_of="timestamp")
    days = collect_distinct_days(rates_df)
    if (existing_df := table.stored(days)) is not None:
        rates_df = rates_df.unionByName(existing_df.drop("known_to"))
    table.rewrite(_build_versions(rates_df), days)
    return days


def read_rates_as_of(lake: Lake, load_day: date) -> DataFrame:
    """Return the rates as of the end of the load on `load_day`, with the refined table's schema."""
    is_current = F.col("known_to").isNull() | (F.col("known_to") > load_day)
    as_of_df = (
        get_history_table(lake)
        .read()
        .filter((F.col("known_from") <= load_day) & is_current)
    )
    return as_of_df.select(REFINED_RATES.names)


def _build_versions(rates_df: DataFrame) -> DataFrame:
    """Version each load's latest quote per coin and day if it supersedes all earlier loads."""
    load_window = Window.partitionBy(_COIN_DAY_KEY).orderBy("known_from")
    sort_key = F.struct(*_QUOTE_ORDER)
    return (
        latest_per_group(rates_df, [*_COIN_DAY_KEY, "known_from"], _QUOTE_ORDER)
        .withColumn("is_known", sort_key == F.max(sort_key).over(load_window))
        .filter("is_known")
        .withColumn("known_to", F.lead("known_from").over(load_window))
        .select(KNOWN_RATES_SCHEMA.names)
    )
