"""Ingestion from the quote service into the raw layer: fetch, land, load."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.plans import transforms
from ratelake.plans.lake import Lake
from ratelake.schemas import COIN_LIST, RATES, Endpoint
from ratelake.sources import service
from ratelake.sources.tables import within

_REQUEST_KEY = ["request_date", "batch_id"]


def fetch_responses(
    lake: Lake,
    source: service.Service,
    endpoint: Endpoint,
    start: date | None,
    end: date | None,
    access_key: str,
) -> DataFrame:
    """Fetch a date range from an endpoint and store every result, partitioned by request date.

    Results are appended, so a failed request never overwrites an earlier successful response.
    Returns all stored results for the range.
    """
    table = lake.fetched(endpoint)
    table.append(service.fetch(source, endpoint, start, end, access_key))
    return table.read().filter(within("request_date", start, end))


def find_unanswered_requests(results_df: DataFrame) -> DataFrame:
    """Return the keys of the requests that have not succeeded in any run."""
    requests_df = results_df.groupBy(_REQUEST_KEY).agg(
        F.bool_or("succeeded").alias("answered")
    )
    return requests_df.filter(~F.col("answered")).select(_REQUEST_KEY)


def ingest_rates(
    lake: Lake, responses: DataFrame, start: date | None = None, end: date | None = None
) -> list[date]:
    """Land the rates responses for request dates from `start` to `end` and load the raw rates.

    Returns the days written. Reruns are idempotent.
    """
    return load_raw(lake, RATES, land(lake, RATES, responses, start, end))


def ingest_coins(
    lake: Lake, responses: DataFrame, start: date | None = None, end: date | None = None
) -> list[date]:
    """Land the coin-list responses for run dates from `start` to `end` and load `raw.coins`.

    Returns the snapshot dates written. Reruns are idempotent.
    """
    return load_raw(lake, COIN_LIST, land(lake, COIN_LIST, responses, start, end))


def land(
    lake: Lake,
    endpoint: Endpoint,
    responses: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> list[date]:
    """Archive accepted and rejected responses separately and return their request dates."""
    return lake.landing(endpoint).archive(
        responses.filter(within("request_date", start, end))
    )


def load_raw(
    lake: Lake, endpoint: Endpoint, request_dates: Sequence[date]
) -> list[date]:
    """Rebuild the raw partitions affected by the documents landed for `request_dates`.

    Each partition is rebuilt from all its landed documents, regardless of request date. A
    late-arriving document therefore corrects its own batch without dropping the others.
    """
    table, to_raw = (
        (lake.raw_rates, transforms.rates_to_raw)
        if endpoint is RATES
        else (lake.raw_coins, transforms.coins_to_raw)
    )
    landed_df = lake.landing(endpoint).about_same_days(request_dates)
    raw_df = to_raw(transforms.get_latest_responses(landed_df))
    return table.replace(raw_df, regroup=len(request_dates) > 1)


def find_rejected_requests(
    lake: Lake, endpoint: Endpoint, request_dates: Sequence[date]
) -> DataFrame:
    """Return the requests that loaded no data because all their responses were rejected."""
    landing = lake.landing(endpoint)
    rejected_df, accepted_df = (
        table.read(request_dates).select(_REQUEST_KEY)
        for table in (landing.rejected, landing.accepted)
    )
    return rejected_df.distinct().join(
        accepted_df.distinct(), _REQUEST_KEY, "left_anti"
    )
