"""Fetch data from the quote service on the executors, with bounded retries.

The access key is passed only in the fetch closure. It never appears in rows, plans or errors.
"""

import hashlib
import re
import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime
from http.client import HTTPException
from itertools import batched, count, islice
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ratelake.operators.ranking import top_n_per_group
from ratelake.schemas import BOOLEAN, INT, LONG, RESPONSES, Endpoint, extend
from ratelake.sources.tables import within

MAX_TRIES = 3

# The result of a request's final attempt. `body` is null unless the attempt succeeded.
FETCHED = extend(RESPONSES, tries=INT, succeeded=BOOLEAN, body_bytes=LONG)

_ANSWER_FIELDS = ("response_id", "fetched_at", "http_status", "body")
_ROWS_PER_BATCH = 64


class Client(Protocol):
    """An executor-side client that yields one response per request attempt."""

    def __call__(self, request: dict, access_key: str) -> Iterator[dict]: ...


class Service(Protocol):
    def requests(
        self, endpoint: Endpoint, start: date | None, end: date | None
    ) -> DataFrame:
        """Return one row per request: `request_date`, `batch_id` and client-specific columns."""

    def client(self) -> Client: ...


def fetch(
    service: Service,
    endpoint: Endpoint,
    start: date | None,
    end: date | None,
    access_key: str,
    max_tries: int = MAX_TRIES,
) -> DataFrame:
    """Fetch a date range and return one row per request, describing its final attempt.

    An attempt succeeds on HTTP 200 with a non-empty body. Every action on the result calls the
    service again, so write it once and use the written copy downstream.
    """
    if not access_key:
        raise ValueError("The access key is empty.")
    client = service.client()
    schema = to_arrow_schema(FETCHED)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        results = (
            _fetch_with_retries(client, request, access_key, max_tries)
            for request in requests
        )
        for rows in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    return service.requests(endpoint, start, end).mapInArrow(fetch_partition, FETCHED)


def _fetch_with_retries(
    client: Client, request: dict, access_key: str, max_tries: int
) -> dict:
    tries = 0
    response = dict.fromkeys(_ANSWER_FIELDS)
    succeeded = False
    for response in islice(client(request, access_key), max_tries):
        tries += 1
        succeeded = response["http_status"] == 200 and bool(response["body"])
        if succeeded:
            break
    body = response["body"]
    return response | {
        "request_date": request["request_date"],
        "batch_id": request["batch_id"],
        "tries": tries,
        "succeeded": succeeded,
        "body": _redact_access_key(body, access_key) if succeeded else None,
        "body_bytes": None if body is None else len(body.encode()),
    }


def _redact_access_key(body: str, access_key: str) -> str:
    """Redact the access key, which some error responses echo. If the body reports success, mask
    only the URL parameter, since a short key could also match part of a rate."""
    prefix = "access_key=" if re.search(r'"success"\s*:\s*true', body) else ""
    for key_variant in filter(None, (access_key, quote(access_key, safe=""))):
        body = body.replace(prefix + key_variant, f"{prefix}***")
    return body


@dataclass(frozen=True)
class HttpClient:
    """An HTTP client for the quote service, with exponential backoff between attempts."""

    base_url: str
    timeout_seconds: float = 30.0
    pause_seconds: float = 1.0

    def __call__(self, request: dict, access_key: str) -> Iterator[dict]:
        parameters = {"access_key": access_key, **dict(request["parameters"])}
        query = urlencode(parameters, safe=",", quote_via=quote)
        url = f"{self.base_url.rstrip('/')}/{request['resource']}?{query}"
        for attempt in count():
            status, body = self._get(url)
            now = datetime.now(UTC)
            hash_input = (
                f"{request['request_date']} {request['batch_id']} {now}".encode()
            )
            response_id = int.from_bytes(
                hashlib.sha256(hash_input).digest()[:8], signed=True
            )
            yield dict(
                zip(_ANSWER_FIELDS, (response_id, now, status, body), strict=True)
            )
            time.sleep(self.pause_seconds * 2**attempt)

    def _get(self, url: str) -> tuple[int | None, str | None]:
        """Return `(status, body)`, suppressing errors whose text could leak the key via the URL."""
        try:
            with urlopen(url, timeout=self.timeout_seconds) as response:
                return response.status or 200, response.read().decode(
                    "utf-8", "replace"
                )
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException, ValueError):
            return None, None


@dataclass(frozen=True)
class LiveService:
    """The live quote service, accessed over HTTP.

    Each row of `batches` (`batch_id`, comma-separated `symbols`) defines one request per date. By
    default, one request covers all coins. At most `max_parallel` requests run concurrently.
    """

    spark: SparkSession
    http: HttpClient
    batches: DataFrame | None = None
    max_parallel: int = 8

    def requests(
        self, endpoint: Endpoint, start: date | None, end: date | None
    ) -> DataFrame:
        """Build the requests for a date range. Rates are requested per day. The coin list has no
        history, so it is requested once, with `end` as its request date."""
        if start is None or end is None or start > end:
            raise ValueError(
                "The live service needs a first and a last date, in that order."
            )
        batches = self.batches
        if batches is None:
            batches = self.spark.sql(
                "SELECT 0L AS batch_id, CAST(NULL AS STRING) AS symbols"
            )

        has_history = endpoint.has_timestamp
        dates = F.sequence(F.lit(start if has_history else end), F.lit(end))
        resource = (
            F.col("request_date").cast("string")
            if has_history
            else F.lit(endpoint.name)
        )
        parameters = F.create_map(
            F.lit("expand"),
            F.lit("1" if has_history else None),
            F.lit("symbols"),
            F.col("symbols"),
        )
        return (
            batches.withColumn("request_date", F.explode(dates))
            .select(
                "request_date",
                "batch_id",
                resource.alias("resource"),
                F.map_filter(parameters, lambda _, value: value.isNotNull()).alias(
                    "parameters"
                ),
            )
            .repartition(self.max_parallel, "request_date", "batch_id")
        )

    def client(self) -> Client:
        return self.http


@dataclass(frozen=True)
class RecordedService:
    """A service that replays logged responses, keyed by endpoint name, for offline dry runs.

    Successive attempts of a request receive its logged responses in their original order.
    """

    logs: dict[str, DataFrame]
    max_tries: int = MAX_TRIES

    def requests(
        self, endpoint: Endpoint, start: date | None, end: date | None
    ) -> DataFrame:
        request_keys = ["request_date", "batch_id"]
        log_df = self.logs[endpoint.name].where(within("request_date", start, end))
        attempts_df = top_n_per_group(
            log_df, request_keys, ["fetched_at", "response_id"], self.max_tries
        )
        responses = F.sort_array(F.collect_list(F.struct("position", *_ANSWER_FIELDS)))
        return attempts_df.groupBy(request_keys).agg(responses.alias("answers"))

    def client(self) -> Client:
        return lambda request, access_key: iter(request["answers"])
