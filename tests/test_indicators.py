"""Tests for indicators and market metrics, using small inputs with hand-calculated results."""

import math
from datetime import date

import pytest

from ratelake.analytics import comovement, indicators, market, rankings
from tests.builders import jan, make_refined_df, refined_row
from tests.support import assert_rows_equal


def make_series(coin, values, measure="rate"):
    """Build a coin's rows from a list of daily values starting January 1st, or a day-to-value dict."""
    daily_values = values.items() if isinstance(values, dict) else enumerate(values, 1)
    return [
        refined_row(coin, jan(day), **{measure: value}) for day, value in daily_values
    ]


@pytest.fixture
def table(spark):
    return lambda *series: make_refined_df(
        spark, [row for rows in series for row in rows]
    )


def test_trailing_returns_look_back_past_gaps_and_invalid_rates(table):
    result_df = indicators.compute_trailing_returns(
        table(make_series("A", {1: 10, 2: 0, 3: 20, 8: 40, 9: None})), (1, 7)
    )
    assert_rows_equal(
        result_df,
        [("A", jan(1), None, None), ("A", jan(3), 1.0, None), ("A", jan(8), 1.0, 3.0)],
    )


def test_forward_fill_covers_missing_dates_and_null_rates(table):
    result_df = indicators.forward_fill_rates(
        table(make_series("A", {1: None, 2: 0, 4: None, 5: 7}))
    )
    assert_rows_equal(
        result_df.drop("coin_name"),
        [
            (jan(1), None, None, True),
            (jan(2), 0.0, jan(2), True),
            (jan(3), 0.0, jan(2), False),
            (jan(4), 0.0, jan(2), True),
            (jan(5), 7.0, jan(5), True),
        ],
    )


def test_candles_start_weeks_on_monday_and_ignore_invalid_measures(table):
    rows = [
        refined_row("A", jan(1), 5, high=4, low=0, vol=-1),
        refined_row("A", jan(2), 6, high=9, low=3, vol=10),
        refined_row("A", jan(3), 0, high=99, vol=99),
        refined_row("A", jan(8), 2, vol=5),
    ]
    assert_rows_equal(
        indicators.build_period_candles(table(rows)).drop("coin_name"),
        [
            ("week", date(2022, 12, 26), 1, 5.0, 5.0, 5.0, 5.0, None),
            ("week", jan(2), 2, 6.0, 9.0, 2.0, 2.0, 15.0),
            ("month", jan(1), 3, 5.0, 9.0, 2.0, 2.0, 15.0),
        ],
    )


def test_moving_average_window_spans_calendar_days_not_rows(table):
    result_df = indicators.compute_moving_averages(
        table(make_series("A", {1: 1, 4: -1, 7: 3, 8: 8})), (7,)
    )
    assert_rows_equal(
        result_df.drop("coin_name"),
        [(jan(1), 1.0, 1.0, 1), (jan(7), 3.0, 2.0, 2), (jan(8), 8.0, 5.5, 2)],
    )


def test_ema_updates_once_per_row_with_valid_rate(table):
    result_df = indicators.compute_exponential_moving_averages(
        table(make_series("A", {1: 8, 2: None, 9: 16, 10: 4})), 3, 7
    )
    expected = [
        (jan(1), 8.0, 8.0, 1.0),
        (jan(9), 12.0, 10.0, 1.2),
        (jan(10), 8.0, 8.5, 8 / 8.5),
    ]
    assert_rows_equal(result_df.drop("coin_name"), expected)


def test_rsi_skips_warmup_period_and_is_fifty_for_flat_rates(table):
    refined_df = table(
        make_series("A", [10, 13, 12, 14]),
        make_series("FLAT", [1, 1, 1]),
        make_series("NEW", [1, 2]),
    )
    expected = [("A", jan(3), 75.0), ("A", jan(4), 87.5), ("FLAT", jan(3), 50.0)]
    assert_rows_equal(indicators.compute_rsi(refined_df, 2), expected)


def test_rolling_volatility_requires_enough_consecutive_day_returns(table):
    result_df = indicators.compute_rolling_volatility(
        table(make_series("A", {1: 1, 2: math.e, 3: 1, 5: 9, 6: 9})), 3, 2
    )
    expected = [(jan(2), 1, None), (jan(3), 2, math.sqrt(2 * 365)), (jan(6), 1, None)]
    assert_rows_equal(result_df.drop("coin_name"), expected)


def test_max_drawdown_breaks_ties_by_earliest_date(table):
    refined_df = table(
        make_series("A", [10, 10, 5, 0, 10, 20, 10]),
        make_series("DOWN", [4, 1]),
        make_series("UP", [1, 2]),
    )
    assert_rows_equal(
        indicators.max_drawdown(refined_df),
        [
            ("A", 0.5, jan(1), jan(3), jan(5)),
            ("DOWN", 0.75, jan(1), jan(2), None),
            ("UP", 0.0, None, None, None),
        ],
    )


def test_tail_risk_rounds_tail_size_up(table):
    refined_df = table(
        make_series("A", [16, 8, 6, 6, 12, 36]), make_series("SHORT", [1, 2, 3, 4])
    )
    assert_rows_equal(
        indicators.compute_tail_risk(refined_df, 4),
        [("A", 5, -0.25, -0.375, -0.5, 2.0)],
    )


def test_trends_are_fitted_on_calendar_days(table):
    refined_df = table(
        make_series("A", {1: 1, 2: 2, 4: 8}),
        make_series("FLAT", [3, 3, 3]),
        make_series("SHORT", [1, 0, 2]),
    )
    expected = [("A", 3, jan(4), 2.0, 1.0, 32.0), ("FLAT", 3, jan(3), 1.0, None, 3.0)]
    assert_rows_equal(indicators.fit_trends(refined_df, 3, 2), expected)


def test_supply_changes_exclude_glitch_reversals(table):
    supplies = {
        "GLITCH": [100, 100, 1000, 100, 100],
        "MINT": [100, 1000, 1000],
        "TWICE": [100, 1000, 100, 1000, 1000],
        "BURN": [100, None, 0, 50],
        "EDGE": [100, 101],
    }
    result_df = indicators.detect_supply_changes(
        table(*(make_series(coin, values, "sup") for coin, values in supplies.items()))
    )
    assert_rows_equal(
        result_df,
        [
            ("GLITCH", jan(3), jan(2), 100.0, 1000.0, 9.0, "minted", True),
            ("MINT", jan(2), jan(1), 100.0, 1000.0, 9.0, "minted", False),
            ("TWICE", jan(2), jan(1), 100.0, 1000.0, 9.0, "minted", True),
            ("TWICE", jan(4), jan(3), 100.0, 1000.0, 9.0, "minted", False),
            ("BURN", jan(4), jan(1), 100.0, 50.0, -0.5, "burned", False),
        ],
    )


def test_sustained_depeg_is_reported_as_single_open_break(table):
    refined_df = table(
        make_series(
            "LOST", [2] + [1] * 20 + [1.5, None, 0.25] + [1] * 76 + [0.1] * 300
        ),
        make_series("NEVER", [1] * 19 + [2] + [1] * 19 + [2]),
    )
    expected = [
        ("LOST", jan(22), jan(24), 2, -0.75, jan(25)),
        ("LOST", jan(101), jan(400), 300, -0.9, None),
    ]
    assert_rows_equal(indicators.detect_peg_breaks(refined_df), expected)


def test_concentration_counts_only_positive_caps(table):
    small_caps = [make_series(f"C{i}", [1], "cap") for i in range(10)]
    refined_df = table(
        make_series("BTC", [10, 0], "cap"),
        make_series("X", [-5, 4], "cap"),
        *small_caps,
    )
    expected = [(jan(1), 11, 20.0, 0.5, 0.95, 0.275), (jan(2), 1, 4.0, None, 1.0, 1.0)]
    assert_rows_equal(market.compute_concentration(refined_df), expected)


def test_breadth_interpolates_median_and_accumulates_advance_decline_line(table):
    refined_df = table(
        make_series("A", [1, 2, 1]),
        make_series("B", [1, 1.5, 0]),
        make_series("C", [4, 4]),
        make_series("D", [4, 3]),
    )
    assert_rows_equal(
        market.compute_market_breadth(refined_df),
        [(jan(2), 2, 1, 1, 0.25, 1), (jan(3), 0, 1, 0, -0.5, 0)],
    )


def test_rollup_totals_count_distinct_coins_across_tiers(table):
    rows = [
        refined_row("A", jan(1), cap=1e9, vol=1),
        refined_row("A", jan(2), cap=1e7, vol=2),
        refined_row("B", jan(32), cap=0, vol=-1),
    ]
    assert_rows_equal(
        market.rollup_by_cap_tier(table(rows)),
        [
            *((month, "large", 1, 1, 1.0) for month in ("2023-01", "all")),
            *((month, "mid", 1, 1, 2.0) for month in ("2023-01", "all")),
            *((month, "unknown", 1, 1, None) for month in ("2023-02", "all")),
            ("2023-01", "all", 2, 1, 3.0),
            ("2023-02", "all", 1, 1, None),
            ("all", "all", 3, 2, 3.0),
        ],
    )


def test_listing_survival_counts_coins_that_return_after_inactive_month(table):
    refined_df = table(
        make_series("A", {31: 1, 60: None}),
        make_series("B", {1: 1}),
        make_series("C", {60: 1}),
    )
    expected = [
        (jan(1), 0, 2, 2, 1.0),
        (jan(1), 1, 2, 0, 0.0),
        (jan(1), 2, 2, 1, 0.5),
        (jan(60), 0, 1, 1, 1.0),
    ]
    assert_rows_equal(market.compute_listing_survival(refined_df), expected)


def test_index_weights_by_previous_loaded_day_and_skips_outliers(table):
    quotes = {
        "A": (30, [1, 4, 2]),
        "B": (10, [1, 2, 2]),
        "C": (10, [1, 1, 1]),
        "SLIP": (99, [1, 10, 1]),
    }
    rows = [
        refined_row(coin, jan(day), rate, cap=cap)
        for coin, (cap, rates) in quotes.items()
        for day, rate in zip((1, 2, 5), rates)
    ]
    expected = [
        (jan(1), 0, 1.0, 1000.0),
        (jan(2), 2, 3.5, 3500.0),
        (jan(5), 2, 0.625, 2187.5),
    ]
    assert_rows_equal(market.compute_cap_weighted_index(table(rows), 2), expected)


def test_redistributing_excess_weight_can_cap_next_coin(table):
    caps = {"A": [60, 9], "B": [25, 1], "C": [10, 0], "D": [5, None]}
    result_df = market.compute_capped_weights(
        table(*(make_series(coin, values, "cap") for coin, values in caps.items())),
        limit=0.35,
    )
    first_day_weights = [
        ("A", 0.6, 0.35),
        ("B", 0.25, 0.35),
        ("C", 0.1, 0.2),
        ("D", 0.05, 0.1),
    ]
    assert_rows_equal(
        result_df,
        [
            *((jan(1), *row) for row in first_day_weights),
            (jan(2), "A", 0.9, 0.5),
            (jan(2), "B", 0.1, 0.5),
        ],
    )


def test_turnover_compares_loaded_days_and_breaks_ties_by_ticker(table):
    caps = {"A": {1: 5, 4: 1}, "B": {1: 5, 4: 7, 5: None}, "C": {4: 3, 5: 2}}
    result_df = rankings.compute_top_n_turnover(
        table(*(make_series(coin, values, "cap") for coin, values in caps.items())), 1
    )
    assert_rows_equal(
        result_df,
        [
            (jan(4), "A", jan(1), "left", 3, 1),
            (jan(4), "B", jan(1), "entered", 1, 2),
            (jan(5), "B", jan(4), "left", None, 1),
            (jan(5), "C", jan(4), "entered", 1, 2),
        ],
    )


# BTC returns +100%, -50% and +100%; ANTI moves inversely; FLAT is constant; SHORT has only two returns.
OSCILLATING_RATES = {
    "BTC": [1, 2, 1, 2],
    "ANTI": [2, 1, 2, 1],
    "FLAT": [3, 3, 3, 3],
    "SHORT": [1, 2, 1],
}


def test_cohort_correlation_returns_one_row_per_pair(table):
    rows = [
        row | {"market_cap": 1.0}
        for coin, rates in OSCILLATING_RATES.items()
        for row in make_series(coin, rates)
    ]
    assert_rows_equal(
        comovement.compute_cohort_correlation(table(rows), jan(1), 4, 3),
        [
            ("ANTI", "BTC", 3, -1.0),
            *((coin, "FLAT", 3, None) for coin in ("ANTI", "BTC")),
            *((coin, "SHORT", 2, None) for coin in ("ANTI", "BTC", "FLAT")),
        ],
    )


def test_betas_require_minimum_overlapping_days(table):
    result_df = comovement.compute_betas(
        table(*(make_series(coin, rates) for coin, rates in OSCILLATING_RATES.items())),
        min_shared=3,
    )
    assert_rows_equal(
        result_df, [("ANTI", 3, -1.0, 0.5, 1.0), ("FLAT", 3, 0.0, 0.0, None)]
    )
