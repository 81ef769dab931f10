"""Tests for fetching, using a fake access key, synthetic bodies and `file:` URLs instead of HTTP."""

from itertools import islice
from urllib.error import HTTPError, URLError

import pytest

from ratelake.plans import ingest
from ratelake.schemas import COIN_LIST, RATES
from ratelake.sources import service
from ratelake.sources.service import HttpClient, LiveService, RecordedService
from tests.builders import coins_body, jan, rates_body, response, make_responses_df
from tests.support import assert_rows_equal

KEY = "made-up-key-123"


@pytest.fixture
def site(tmp_path):
    """Stub the API with files named after the request URLs, including the query string."""

    def stub_response(resource, body, query="&expand=1"):
        (tmp_path / f"{resource}?access_key={KEY}{query}").write_text(body)

    stub_response.client = HttpClient(f"file:{tmp_path}", pause_seconds=0)
    return stub_response


def test_fetches_each_date_and_attempts_missing_date_three_times(spark, lake, site):
    bodies = {day: rates_body(day, BTC=day.day) + "\n é" for day in (jan(9), jan(11))}
    for day, body in bodies.items():
        site(day, body)
    live_service = LiveService(spark, site.client)
    outcomes_df = ingest.fetch_responses(
        lake, live_service, RATES, jan(9), jan(11), KEY
    )
    assert_rows_equal(
        outcomes_df.select("request_date", "tries", "succeeded", "http_status", "body"),
        [(day, 1, True, 200, body) for day, body in bodies.items()]
        + [(jan(10), 3, False, None, None)],
    )
    assert_rows_equal(ingest.find_unanswered_requests(outcomes_df), [(jan(10), 0)])


def test_batch_requests_include_symbols_parameter(spark, site):
    site(jan(9), "first", "&expand=1&symbols=BTC,ETH")
    site(jan(9), "second", "&expand=1&symbols=DOGE")
    batches_df = spark.createDataFrame(
        [(1, "BTC,ETH"), (2, "DOGE")], "batch_id long, symbols string"
    )
    responses_df = service.fetch(
        LiveService(spark, site.client, batches_df), RATES, jan(9), jan(9), KEY
    )
    assert_rows_equal(
        responses_df.select("batch_id", "body"), [(1, "first"), (2, "second")]
    )


def test_coin_list_is_fetched_once_with_end_date_as_request_date(spark, site):
    site("list", coins_body(BTC="Bitcoin"), "")
    responses_df = service.fetch(
        LiveService(spark, site.client), COIN_LIST, jan(1), jan(9), KEY
    )
    assert_rows_equal(
        responses_df.select("request_date", "succeeded"), [(jan(9), True)]
    )


def test_access_key_does_not_leak_into_rows_or_query_plan(spark, lake, site):
    site(jan(9), f'{{"error": "unknown key {KEY}"}}')
    live_service = LiveService(spark, site.client)
    outcomes_df = ingest.fetch_responses(
        lake, live_service, RATES, jan(9), jan(10), KEY
    )
    assert KEY not in str(outcomes_df.collect())
    plan = (
        service.fetch(live_service, RATES, jan(9), jan(10), KEY)
        ._jdf.queryExecution()
        .toString()
    )
    assert KEY not in plan


def test_redacting_short_access_key_preserves_rates_in_valid_body():
    body = '{"success": true, "terms": "/terms?access_key=12", "rates": {"A": {"rate": 3.12}}}'
    assert service._redact_access_key(body, "12") == body.replace("key=12", "key=***")


def test_failed_refetch_preserves_earlier_response_body(spark, lake):
    for row in (response(1, jan(9), "good"), response(2, jan(9), None, status=503)):
        recorded_service = RecordedService(
            {RATES.name: make_responses_df(spark, [row])}
        )
        outcomes_df = ingest.fetch_responses(
            lake, recorded_service, RATES, jan(9), jan(9), KEY
        )
    assert_rows_equal(
        outcomes_df.select("response_id", "body"), [(1, "good"), (2, None)]
    )
    assert ingest.find_unanswered_requests(outcomes_df).isEmpty()


def test_client_yields_errors_as_responses_and_retries_with_backoff(monkeypatch):
    def generate_errors():
        yield HTTPError(
            f"https://service.example/?access_key={KEY}", 429, "slow down", {}, None
        )
        yield URLError(f"cannot reach ?access_key={KEY}")
        yield TimeoutError()

    def failing_urlopen(url, timeout, errors=generate_errors()):
        raise next(errors)

    delays = []
    monkeypatch.setattr(service, "urlopen", failing_urlopen)
    monkeypatch.setattr(service.time, "sleep", delays.append)
    request = {
        "request_date": jan(9),
        "batch_id": 0,
        "resource": "list",
        "parameters": [],
    }
    responses = list(islice(HttpClient("https://service.example")(request, KEY), 3))
    assert [resp["http_status"] for resp in responses] == [429, None, None]
    assert delays == [1, 2]
    assert KEY not in str(responses)


def test_invalid_arguments_are_rejected_before_any_request(spark, site):
    live_service = LiveService(spark, site.client)
    with pytest.raises(ValueError, match="access key"):
        service.fetch(live_service, RATES, jan(9), jan(9), "")
    with pytest.raises(ValueError, match="first and a last date"):
        service.fetch(live_service, RATES, jan(10), jan(9), KEY)
