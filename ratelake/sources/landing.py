"""The landing zone: an archive of all service responses, stored as received."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions import documents
from ratelake.functions.utc import utc_day
from ratelake.schemas import DATE, RESPONSES, STRING, Endpoint, extend
from ratelake.sources import files
from ratelake.sources.tables import (
    Day,
    DayPartitionedTable,
    collect_distinct_days,
    build_day_filter,
    sort_days,
    write_days,
)

# `reason` is the rejection reason; `dt_partition` is the event date of an accepted response.
LANDING_SCHEMA = extend(RESPONSES, reason=STRING, dt_partition=DATE)


def validate_responses(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Validate responses, adding the `reason`, `tickers` and `dt_partition` columns.

    A rates document's event date comes from its timestamp and may differ from the request date.
    A coin list has no timestamp, so it uses the request date.
    """
    # The generator blocks predicate pushdown, so downstream filters never reparse the body.
    validated_df = responses.select(
        "*", F.inline(F.array(documents.verdict("body", endpoint)))
    )
    day = utc_day("timestamp") if endpoint.has_timestamp else F.col("request_date")
    return validated_df.withColumn("dt_partition", F.when(is_accepted(), day)).drop(
        "timestamp"
    )


def is_accepted() -> Column:
    return F.col("reason").isNull()


class LandingZone:
    """An endpoint's `accepted` and `rejected` response tables, partitioned by request date.

    Both are append-only, so an invalid response cannot overwrite a valid one.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, endpoint: Endpoint):
        self.spark = spark
        self.endpoint = endpoint
        self.path = path
        self.accepted, self.rejected = (
            DayPartitionedTable(
                spark,
                f"{name}_{outcome}",
                f"{path}/outcome={outcome}",
                LANDING_SCHEMA,
                "request_date",
            )
            for outcome in ("accepted", "rejected")
        )

    def archive(self, responses: DataFrame) -> list[Day]:
        """Validate and append new responses. Return the request dates of all input responses."""
        responses = responses.select(RESPONSES.names)
        tables = (self.accepted, self.rejected)
        input_days = (
            collect_distinct_days(responses, "request_date")
            if any(t.days() for t in tables)
            else []
        )
        for table in tables:
            stored_df = table.stored(input_days)
            if stored_df is not None:
                responses = responses.join(
                    stored_df.select("response_id"), "response_id", "left_anti"
                )

        outcome = F.when(is_accepted(), "accepted").otherwise("rejected")
        validated_df = validate_responses(responses, self.endpoint).select(
            *LANDING_SCHEMA.names, outcome.alias("outcome")
        )
        written_days = write_days(
            validated_df,
            self.path,
            "append",
            "request_date",
            split_by=["outcome"],
            sort_by=["dt_partition"],
        )
        request_dates = sort_days({*input_days, *written_days})
        for table in tables:
            table.register(set(table.days()).intersection(request_dates))
        return request_dates

    def about_same_days(self, request_dates: Sequence[date]) -> DataFrame:
        """Return all accepted responses that share an event date with those for `request_dates`."""
        if not self.endpoint.has_timestamp:
            return self.accepted.read(request_dates)
        index = self._days_by_request_date(refresh=request_dates)
        days = set().union(
            *(index.get(request_date, ()) for request_date in request_dates)
        )
        partitions = [
            request_date
            for request_date, event_days in index.items()
            if not days.isdisjoint(event_days)
        ]
        return self.accepted.read(partitions).filter(
            build_day_filter("dt_partition", days)
        )

    def _days_by_request_date(self, refresh: Sequence[date]) -> dict[date, list[date]]:
        """Map request dates to event dates, using an index file to avoid a full scan on each load.

        Missing entries are recomputed from the archive, so losing the index is harmless.
        """
        path = f"{self.path}/_days.json"
        index = {
            date.fromisoformat(request_date): [date.fromisoformat(day) for day in days]
            for request_date, days in files.read_metadata(self.spark, path).items()
        }
        refresh_df = self.accepted.read(
            set(self.accepted.days()).difference(index).union(refresh)
        )
        index.update(
            refresh_df.groupBy("request_date")
            .agg(F.collect_set("dt_partition"))
            .collect()
        )
        metadata = {
            str(request_date): sorted(map(str, days))
            for request_date, days in sorted(index.items())
        }
        files.write_note(self.spark, path, metadata)
        return index


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive of one JSON file per date, such as `2023-01-11_result.json`, as responses.

    A file's name gives its request date and its modification time the time of fetching. This is
    the way to bring an existing landing folder into the lake.
    """
    archive_df = spark.read.option("pathGlobFilter", "????-??-??*.json").text(
        path, wholetext=True
    )
    file_metadata = F.col("_metadata")
    return archive_df.select(
        F.xxhash64(file_metadata["file_name"], "value").alias("response_id"),
        F.substring(file_metadata["file_name"], 1, 10)
        .cast("date")
        .alias("request_date"),
        F.lit(0).cast("long").alias("batch_id"),
        file_metadata["file_modification_time"].alias("fetched_at"),
        F.lit(None).cast("int").alias("http_status"),
        F.col("value").alias("body"),
    )
