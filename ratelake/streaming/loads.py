"""Streaming versions of the lake's batch loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratelake.analytics.responses import summarize_hourly_health
from ratelake.functions.utc import utc_day
from ratelake.plans import transforms
from ratelake.plans.ingest import ingest_rates
from ratelake.plans.lake import Lake
from ratelake.schemas import (
    DOUBLE,
    LONG,
    RAW_QUOTES,
    REFINED_RATES,
    RESPONSES,
    STRING,
    TIMESTAMP,
    extend,
    build_struct,
)
from ratelake.streaming.runner import StreamJob


class IngestRates(StreamJob):
    """Write incoming rate responses to the landing zone and update the raw rates.

    Runs the batch ingestion on each micro-batch. The landing zone retains all responses, so the
    most recently fetched one takes precedence regardless of arrival order.
    """

    name = "ingest_rates"
    input_schema = RESPONSES

    def apply(self, batch_df: DataFrame) -> None:
        ingest_rates(self.lake, batch_df)

    def result(self) -> DataFrame:
        return self.lake.raw_rates.read()


class RefineQuotes(StreamJob):
    """Write each raw quote exactly once to `refined.quotes`, however late a duplicate arrives.

    Quotes with a null date go to `quarantine.undated_quotes`.
    """

    name = "refine_quotes"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = StructType([*build_struct(quote_id=LONG), *REFINED_RATES])
        self.refined = lake.day_table("refined", "quotes", schema, "coin_name")
        self.undated = lake.day_table("quarantine", "undated_quotes", RAW_QUOTES)

    def apply(self, batch_df: DataFrame) -> None:
        has_date = F.col("date").isNotNull()
        partition_day = F.when(has_date, utc_day("date")).otherwise(
            F.col("dt_partition")
        )
        partitions = batch_df.select(has_date, partition_day).distinct().collect()
        refined_df = transforms.refine(batch_df.filter(has_date), "quote_id")
        for table, df, is_dated in (
            (self.refined, refined_df, True),
            (self.undated, batch_df.filter(~has_date), False),
        ):
            days = [day for row_has_date, day in partitions if row_has_date == is_dated]
            table.append_new(df.distinct(), "quote_id", days)

    def result(self) -> DataFrame:
        return self.refined.read()


class FetchHealth(StreamJob):
    """Maintain `summary.fetch_health`, the failure counts per endpoint and hour, from a stream of
    responses with an `endpoint` column.

    Hourly aggregates are small enough to keep in Spark's state store without a watermark.
    """

    name = "fetch_health"
    input_schema = extend(RESPONSES, endpoint=STRING)
    output_mode = "complete"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        count_fields = dict.fromkeys(
            ("responses", "timeouts", "http_errors", "bad_bodies"), LONG
        )
        schema = build_struct(
            endpoint=STRING, hour_start=TIMESTAMP, **count_fields, failure_share=DOUBLE
        )
        self.hours = lake.table("summary", "fetch_health", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return summarize_hourly_health(stream_df)

    def apply(self, batch_df: DataFrame) -> None:
        self.hours.replace(batch_df)

    def result(self) -> DataFrame:
        return self.hours.read()
