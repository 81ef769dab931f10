"""Tests for data quality audits of the lake, coin list and API, against hand-computed results."""

import json

from ratelake.analytics import coins, health, responses
from ratelake.schemas import RATES
from tests.builders import (
    at,
    jan,
    listing,
    quote,
    make_quotes_df,
    rates_body,
    make_refined_df,
    refined_row,
    response,
    make_responses_df,
    make_snapshots_df,
)
from tests.support import assert_rows_equal


def rates(coin, rates_by_day):
    return [refined_row(coin, jan(day), rate) for day, rate in rates_by_day.items()]


def test_detects_listing_changes_between_available_snapshots(spark):
    names = {
        "A": {1: "Old", 4: "New", 8: None},
        "B": {1: "Bee", 8: "Back"},
        "C": {4: "Sea", 8: "Sea"},
    }
    rows = [
        listing(coin, jan(day), name=name)
        for coin, names_by_day in names.items()
        for day, name in names_by_day.items()
    ]
    assert_rows_equal(
        coins.detect_listing_changes(make_snapshots_df(spark, rows * 2)),
        [
            (jan(4), "A", "renamed", "Old", "New"),
            (jan(4), "B", "delisted", "Bee", None),
            (jan(4), "C", "listed", None, "Sea"),
            (jan(8), "B", "relisted", None, "Back"),
        ],
    )


def test_reports_unmatched_tickers_with_near_matches_on_shared_days_only(spark):
    quoted = [refined_row(coin, jan(1)) for coin in ("BTC", "eth ", "É")] + [
        refined_row("X", jan(2))
    ]
    listed = [listing(coin, jan(1)) for coin in ("BTC", "btc", "ETH", "Eth", "é")] + [
        listing("Y", jan(3))
    ]
    assert_rows_equal(
        coins.find_unmatched_coins(
            make_refined_df(spark, quoted), make_snapshots_df(spark, listed)
        ).drop("date"),
        [
            ("eth ", "not_listed", "ETH"),
            ("É", "not_listed", None),
            ("btc", "not_quoted", "BTC"),
            ("ETH", "not_quoted", "eth "),
            ("Eth", "not_quoted", "eth "),
            ("é", "not_quoted", None),
        ],
    )


# C reuses A's icon URL and later shares another with B. Empty and null URLs do not link tickers.
ICONS = [
    ("A", 1, "x"),
    ("C", 2, "x"),
    ("C", 3, "y"),
    ("B", 3, "y"),
    ("D", 1, ""),
    ("E", 1, ""),
    ("F", 1, None),
]
RENAMES = [listing(coin, jan(day), icon_url=icon) for coin, day, icon in ICONS]


def test_lineage_links_shared_icons_and_picks_current_ticker_by_recency_then_name(
    spark,
):
    expected = [
        *((coin, "A", 3, "B") for coin in "ABC"),
        *((coin, coin, 1, coin) for coin in "DEF"),
    ]
    assert_rows_equal(
        coins.build_ticker_lineage(make_snapshots_df(spark, RENAMES)), expected
    )


def test_lineage_history_prefers_current_ticker_then_alphabetical_order(spark):
    rows = [
        *rates("A", {1: 1, 2: 2}),
        *rates("C", {1: 3, 3: 4}),
        *rates("B", {2: 5}),
        *rates("Z", {1: 6}),
    ]
    history_df = coins.build_lineage_history(
        make_refined_df(spark, rows), make_snapshots_df(spark, RENAMES)
    )
    assert_rows_equal(
        history_df.drop("market_cap"),
        [
            ("B", jan(1), "A", 1.0),
            ("B", jan(2), "B", 5.0),
            ("B", jan(3), "C", 4.0),
            ("Z", jan(1), "Z", 6.0),
        ],
    )


def test_reconciliation_uses_latest_quote_and_null_safe_equality(spark):
    quotes = [
        quote(1, "A", at(jan(1), 23), 9),
        quote(2, "A", at(jan(1), 23), 3),
        quote(3, "A", at(jan(1), 1), 7),
        quote(4, "NULL", at(jan(1)), None),
        quote(5, "RAW", at(jan(1)), 1),
        quote(6, "A", at(jan(2)), 1),
        quote(7, "OLD", None, 1),
    ]
    refined_rows = [
        *rates("A", {1: 2, 3: 1}),
        *rates("NULL", {1: None}),
        *rates("OLD", {1: 4}),
    ]
    assert_rows_equal(
        health.reconcile_rates(
            make_quotes_df(spark, quotes), make_refined_df(spark, refined_rows)
        ).drop("date"),
        [
            ("A", 3.0, 2.0, "differs", 0.5),
            ("NULL", None, None, "same", None),
            ("RAW", 1.0, None, "only_raw", None),
            ("OLD", None, 4.0, "only_refined", None),
        ],
    )


def test_change_pct_audit_compares_only_with_previous_calendar_day(spark):
    closes = [
        ("A", 1, 4, 0),
        ("A", 2, 5, 25.5),
        ("B", 1, 4, 0),
        ("B", 2, 2, -40),
        ("B", 4, 9, 0),
        ("C", 2, 1, 0),
    ]
    quotes = [
        quote(i, coin, at(jan(day)), rate, change_pct=pct)
        for i, (coin, day, rate, pct) in enumerate(closes)
    ]
    expected = [
        (jan(1), 2, 0, 0, None),
        (jan(2), 3, 2, 1, 10.0),
        (jan(4), 1, 0, 0, None),
    ]
    assert_rows_equal(health.audit_change_pct(make_quotes_df(spark, quotes)), expected)


def test_load_latency_deduplicates_and_flags_only_delays_over_one_hour(spark):
    delays = enumerate((1, 3_600, 3_601, 9_000))
    quotes = [
        quote(i, "A", at(jan(1))) | {"loaded_at": at(jan(1), seconds=delay)}
        for i, delay in delays
    ]
    latency_df = health.summarize_load_latency(
        make_quotes_df(spark, [*quotes, quotes[3], quotes[3], quote(9, "A", None)])
    )
    assert_rows_equal(latency_df, [(jan(1), 4, 2, 2, 3_600.0, 9_000.0, 9_000.0)])


def test_coverage_gap_counts_days_missing_for_all_coins(spark):
    rows = [*rates("A", {1: 1, 5: None, 6: 1}), *rates("B", {3: 1})]
    assert_rows_equal(
        health.find_coverage_gaps(make_refined_df(spark, rows)),
        [("A", jan(2), jan(4), 3, 2)],
    )


def test_stale_run_ends_at_gap_or_null(spark):
    rows = [
        *rates("A", {1: 2, 2: 2, 3: 2, 4: None, 5: 2, 6: 2, 8: 2}),
        *rates("B", {6: 0, 7: 0, 8: 0}),
    ]
    expected = [
        ("A", jan(1), jan(3), 3, 2.0, False),
        ("B", jan(6), jan(8), 3, 0.0, True),
    ]
    assert_rows_equal(health.find_stale_runs(make_refined_df(spark, rows)), expected)


def test_outliers_must_exceed_threshold_and_have_enough_neighbours(spark):
    rows = [
        *rates("HIGH", {1: 1, 4: 5, 7: 1}),
        *rates("LOW", {1: 10, 2: 1, 3: 20, 4: 30}),
        *rates("EDGE", {1: 1, 2: 4, 3: 1}),
        *rates("ALONE", {1: 1, 2: 0, 3: 99, 7: 1}),
    ]
    expected = [("HIGH", jan(4), 5.0, 1.0, 5.0), ("LOW", jan(2), 1.0, 15.0, 1 / 15)]
    assert_rows_equal(health.find_rate_outliers(make_refined_df(spark, rows)), expected)


def test_schema_drift_counts_undeclared_fields_once_per_parseable_response(spark):
    drifted_body = json.dumps(
        {"success": True, "note": 1, "rates": {"A": {"rank": 1}, "B": {"rank": None}}}
    )
    bodies = {
        1: drifted_body,
        2: rates_body(jan(2), A=1),
        3: drifted_body,
        4: drifted_body[:-1],
        5: '{"error": 1}',
    }
    responses_df = make_responses_df(
        spark, [response(day, jan(day), body) for day, body in bodies.items()]
    )
    assert_rows_equal(
        responses.detect_schema_drift(responses_df, RATES).drop("endpoint"),
        [
            ("document", "note", 2, jan(1), jan(3)),
            ("entry", "rank", 2, jan(1), jan(3)),
            ("document", "error", 1, jan(5), jan(5)),
        ],
    )


def test_request_is_failed_only_if_no_response_was_loaded(spark):
    rows = [
        response(1, jan(1), rates_body(jan(1), A=1)),
        response(2, jan(1), None, status=None),
        response(3, jan(1), "<html>", batch=1, status=502),
        response(4, jan(1), rates_body(jan(1)), batch=1),
    ]
    failed_df = responses.find_failed_requests(make_responses_df(spark, rows), RATES)
    assert_rows_equal(
        failed_df, [("rates", jan(1), 1, 2, at(jan(20), seconds=4), 200, "empty")]
    )


def test_revisions_compare_first_and_last_accepted_responses(spark):
    bodies = [
        rates_body(jan(1), SAME=1, MOVED=1, GONE=1),
        rates_body(jan(1), SAME=9, PASSING=1),
        rates_body(jan(1), SAME=1, MOVED=2, NEW=3),
        None,
        rates_body(jan(2), SAME=5),
    ]
    responses_df = make_responses_df(
        spark, [response(i, jan(1), body) for i, body in enumerate(bodies)]
    )
    assert_rows_equal(
        responses.detect_rate_revisions(responses_df).drop("batch_id", "dt_partition"),
        [
            ("MOVED", 0, 2, 1.0, 2.0, "revised"),
            ("GONE", 0, 2, 1.0, None, "dropped"),
            ("NEW", 0, 2, None, 3.0, "added"),
        ],
    )
