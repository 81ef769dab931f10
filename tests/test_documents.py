"""Tests for response validation and parsing. All bodies, valid or malformed, are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratelake.analytics.responses import with_status
from ratelake.plans import transforms
from ratelake.schemas import COIN_LIST, QUOTE, RATES
from ratelake.sources.landing import is_accepted, validate_responses
from tests.builders import jan, response, make_responses_df


def document(rates: str, timestamp: str = "1673481599", success: str = "true") -> str:
    return f'{{"success": {success}, "timestamp": {timestamp}, "rates": {rates}}}'


VALID_DOCUMENT = document('{"A": {"rate": 1}}')

STATUS_CASES = [
    (VALID_DOCUMENT, "ok", 1),
    (f"\n  {VALID_DOCUMENT}\r\n", "ok", 1),
    (document('{"A": null, "a": {}, "A ": {"other": "x"}}'), "ok", 3),
    (document('{"A": {"rate": "x"}, "\\u0041": {"rate": 2}}'), "ok", 1),
    (document('{"A": 5, "A": {"rate": 2}}'), "ok", 1),
    (document('{"A": {"rate": 1, "rate": 2}}'), "ok", 1),
    (document('{"A": {"rate": 2}, "A": {"rate": "2"}}'), "partial", 1),
    (document('{"A": {"change_pct": ""}}'), "partial", 1),
    (document('{"A": {"vol": "NaN"}}'), "partial", 1),
    (document('{"A": {"cap": true}}'), "partial", 1),
    (document('{"A": {}}', timestamp="null"), "no_timestamp", 0),
    (document('{"A": {}}', timestamp='"1673481599"'), "no_timestamp", 0),
    (document('{"A": {}}', timestamp="1673481599.0"), "no_timestamp", 0),
    *(
        (document('{"A": {}}', timestamp=large_timestamp), "ok", 1)
        for large_timestamp in ("1673481599000", "9" * 18, "9" * 25)
    ),
    (document('{"A": {"rate": "x"}}', timestamp="1673481599000"), "partial", 1),
    (document("{}", timestamp="null"), "empty", 0),
    (document("null"), "api_error", 0),
    (document("{}", success="false"), "api_error", 0),
    (document('{"A": {}}', success='"true"'), "api_error", 0),
    ('{"success": false, "error": {"code": 104}}', "api_error", 0),
    (document("[]", success="false"), "malformed", 0),
    (document('{"A": 1.5}'), "malformed", 0),
    (document('{"A": "{}"}'), "malformed", 0),
    (document('{"A": {}, "A": 1}'), "malformed", 0),
    (document('{"A": {"rate": NaN}}'), "malformed", 0),
    (VALID_DOCUMENT.replace('"', "'"), "malformed", 0),
    *(
        (text, "malformed", 0)
        for text in (
            None,
            "",
            "null",
            "<html>",
            VALID_DOCUMENT[:-1],
            f"[{VALID_DOCUMENT}]",
        )
    ),
    *(
        (VALID_DOCUMENT + suffix, "malformed", 0)
        for suffix in ("}", "]", "]}", ",", " x", VALID_DOCUMENT, f",{VALID_DOCUMENT}")
    ),
    (VALID_DOCUMENT + '],"x":[1', "malformed", 0),
    ('{}],"documents":[{},' + VALID_DOCUMENT, "malformed", 0),
    (VALID_DOCUMENT + ',{"_seal":""}]}', "malformed", 0),
]


def answers(spark, bodies):
    return make_responses_df(
        spark, (response(i, jan(11), body) for i, body in enumerate(bodies))
    )


def collect_statuses(spark, bodies, endpoint=RATES):
    status_df = with_status(answers(spark, bodies), endpoint).orderBy("response_id")
    return [(row.status, row.tickers) for row in status_df.collect()]


def load_entries(spark, bodies):
    accepted_df = validate_responses(answers(spark, bodies), RATES).filter(
        is_accepted()
    )
    rows = transforms.rates_to_raw(accepted_df).toArrow().to_pylist()
    entries = {(row["response_id"], row["name"]): row["rates"] for row in rows}
    assert len(entries) == len(rows)
    return entries


@pytest.fixture(scope="module")
def found_statuses(spark):
    return collect_statuses(spark, [body for body, _, _ in STATUS_CASES])


@pytest.mark.parametrize("case", range(len(STATUS_CASES)))
def test_status(found_statuses, case):
    body, status, ticker_count = STATUS_CASES[case]
    assert found_statuses[case] == (status, ticker_count), body


def test_out_of_range_timestamp_is_quarantined_as_undatable(spark):
    validated_df = validate_responses(
        answers(spark, [document('{"A": {}}', timestamp="1673481599000")]), RATES
    )
    assert [(row.reason, row.dt_partition) for row in validated_df.collect()] == [
        ("undatable", None)
    ]


def test_coin_list_requires_no_timestamp_and_is_never_partial(spark):
    bodies = [
        '{"success": true, "crypto": {"A": {"name": 5}}}',
        '{"success": true, "rates": {}}',
    ]
    assert collect_statuses(spark, bodies, COIN_LIST) == [("ok", 1), ("api_error", 0)]


def test_keeps_last_value_for_duplicate_tickers_in_large_map(spark):
    entries = [f'"C{i % 5_000}": {{"rate": {i}}}' for i in range(12_000)]
    loaded = load_entries(spark, [document("{" + ", ".join(entries) + "}")])
    expected = {f"C{i % 5_000}": i for i in range(12_000)}
    assert {name: quote["rate"] for (_, name), quote in loaded.items()} == expected


def _format_json_object(pairs):
    return "{" + ", ".join(f"{json.dumps(key)}: {value}" for key, value in pairs) + "}"


numbers = st.floats(allow_nan=False, allow_infinity=False) | st.integers(
    -(10**25), 10**25
)
others = st.sampled_from([None, True, "", "1.5", "Infinity", [], {"a": 1}])
scalars = (numbers | others).map(json.dumps)
quotes = st.dictionaries(st.sampled_from([*QUOTE.names, "extra"]), scalars, max_size=3)
entries = st.one_of(
    *[quotes.map(lambda fields: _format_json_object(fields.items()))] * 4, scalars
)
maps = st.lists(
    st.tuples(st.sampled_from(["A", "a", "", "é", '"', "🚀"]), entries), max_size=4
)
well_formed_bodies = st.builds(
    document,
    maps.map(_format_json_object),
    st.sampled_from(["0", "-1", "1673481599"] * 3 + ["1.5", "null", "true"]),
    st.sampled_from(["true"] * 6 + ["false", "1"]),
)
corrupted_bodies = st.builds(
    lambda body, offset, length, replacement: body[: offset % len(body)]
    + replacement
    + body[offset % len(body) + length :],
    well_formed_bodies,
    st.integers(0, 500),
    st.sampled_from([0, 1, 500]),
    st.sampled_from(["", ",", "}", "]", '"', " "]),
)


def _is_number(value):
    return isinstance(value, int | float) and not isinstance(value, bool)


def compute_expected_status(body):
    try:
        payload = json.loads(body)
    except ValueError:
        return "malformed"
    if not isinstance(payload, dict) or not isinstance(
        rates := payload.get("rates"), dict | None
    ):
        return "malformed"
    if not all(isinstance(entry, dict | None) for entry in (rates or {}).values()):
        return "malformed"
    if payload.get("success") is not True or rates is None:
        return "api_error"
    if not rates:
        return "empty"
    if type(payload.get("timestamp")) is not int:
        return "no_timestamp"
    measures = [
        (entry or {}).get(name) for entry in rates.values() for name in QUOTE.names
    ]
    return (
        "ok"
        if all(value is None or _is_number(value) for value in measures)
        else "partial"
    )


def compute_expected_quote(entry):
    if entry is None:
        return None
    return {
        n: float(entry[n]) if _is_number(entry.get(n)) else None for n in QUOTE.names
    }


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(well_formed_bodies | corrupted_bodies, min_size=60, max_size=60))
def test_spark_parsing_matches_json_module(spark, bodies):
    expected = [compute_expected_status(body) for body in bodies]
    assert [status for status, _ in collect_statuses(spark, bodies)] == expected
    assert load_entries(spark, bodies) == {
        (index, name): compute_expected_quote(entry)
        for index, body in enumerate(bodies)
        if expected[index] in ("ok", "partial")
        for name, entry in json.loads(body)["rates"].items()
    }
