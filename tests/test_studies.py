"""Test the backtest, market cap attribution and event study against hand-calculated results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratelake.analytics import backtest, events, market
from ratelake.operators.slices import with_position
from ratelake.sources.dataset import read_refined
from tests.builders import jan, listing, make_refined_df, refined_row, make_snapshots_df
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    get_shared_dataset_path,
)


def make_rates_df(spark, **rates_by_coin):
    """Build refined rates with a daily range of 0 to 900, so a rate of 999 is out of range."""
    return make_refined_df(
        spark,
        [
            refined_row(coin, jan(day), rate, low=0, high=900)
            for coin, rates in rates_by_coin.items()
            for day, rate in rates.items()
        ],
    )


def test_backtest_forward_fills_prices_and_charges_for_new_positions(spark):
    # Weeks start on the 2nd, 9th, 16th and 23rd; there are no quotes on the 16th.
    refined = make_rates_df(
        spark,
        A={2: 10, 9: 20, 17: 40, 23: 20},
        B={1: 10, 9: 10, 12: 5, 17: 999},
        C={2: 10, 9: 10, 10: 999, 17: 11, 23: 22},
        D={9: 1},
    )
    assert_rows_equal(
        backtest.momentum(refined, lookbacks=[7], cost=0.5),
        [
            (7, 1, jan(9), 1, 0.5, 1.0, 0.25),
            (7, 2, jan(9), 1, 1.1, 1.0, 0.55),
            (7, 4, jan(9), 1, 2.0, 1.0, 1.0),
            (7, 1, jan(17), 1, 2.0, 1.0, 0.25),
            (7, 3, jan(17), 1, 0.5, 1.0, 0.25),
        ],
    )


def test_backtest_has_no_lookahead_bias(spark):
    refined = read_refined(spark, get_shared_dataset_path("sf0.01"))
    baseline = backtest.momentum(refined.filter(F.col("date") <= jan(-40)))
    cutoff = baseline.agg(F.max("trade_date")).first()[0]
    assert_tables_equal(
        backtest.momentum(refined).filter(F.col("trade_date") <= cutoff), baseline
    )
    assert baseline.filter("turnover < 1").count() > 0


def test_positions_in_skewed_group_match_row_number(spark):
    key = (F.col("id") % 3 == 0).alias("key")
    value = (F.xxhash64("id") % 50 / 7).alias("value")
    df = spark.range(3_000).select(key, value, "id")
    window = Window.partitionBy("key")
    position = F.row_number().over(window.orderBy("value", "id")).cast("long") - 1
    expected = df.withColumns(
        {"position": position, "group_size": F.count("*").over(window)}
    )
    assert_tables_equal(
        with_position(df, ["key"], ["value", "id"], "id", slice_rows=40), expected
    )


def test_each_market_cap_change_is_attributed_to_one_cause(spark):
    cap_and_supply = {
        "A": {1: (10, 5), 3: (24, 8), 4: (24, 8)},
        "B": {1: (7, 1), 3: (9, 0), 4: (6, 1)},
        "C": {3: (2, 1)},
    }
    rows = [
        refined_row(coin, jan(day), cap=cap * 1e9, sup=supply)
        for coin, days in cap_and_supply.items()
        for day, (cap, supply) in days.items()
    ]
    expected_jan_3 = {"price": 5.0, "supply": 9.0, "new": 2.0, "paused": -7.0}
    expected_jan_4 = {"price": 0.0, "supply": 0.0, "returned": 6.0, "gone": -2.0}
    assert_rows_equal(
        market.compute_market_cap_attribution(make_refined_df(spark, rows)),
        [
            (jan(day), cause, 1, amount)
            for day, amounts in ((3, expected_jan_3), (4, expected_jan_4))
            for cause, amount in amounts.items()
        ],
    )


def test_attribution_sums_to_total_market_cap_change(spark):
    refined = read_refined(spark, get_shared_dataset_path("sf0.01"))
    valid_df = refined.filter("market_cap > 0 AND supply_ammount > 0")
    totals = [
        total
        for _, total in sorted(valid_df.groupBy("date").sum("market_cap").collect())
    ]
    attribution_df = market.compute_market_cap_attribution(refined)
    attributed_totals = sorted(
        attribution_df.groupBy("date").sum("amount_billion").collect()
    )
    changes = [
        (current - previous) / 1e9 for previous, current in zip(totals, totals[1:])
    ]
    assert [amount for _, amount in attributed_totals] == pytest.approx(
        changes, abs=1e-6
    )


def test_events_include_only_first_listings_final_delistings_and_name_changes(spark):
    names = {
        "OLD": {1: "a", 2: None, 3: "b", 4: "c"},
        "AWAY": {1: "a", 3: "b"},
        "NEW": {2: "a", 4: "a"},
    }
    rows = [
        listing(c, jan(day), name=name) for c in names for day, name in names[c].items()
    ]
    assert_rows_equal(
        events.extract_listing_events(make_snapshots_df(spark, rows * 2)),
        [
            ("OLD", "renamed", jan(4)),
            ("AWAY", "delisted", jan(4)),
            ("NEW", "listed", jan(2)),
        ],
    )


def test_event_study_measures_growth_relative_to_market_median(spark):
    refined = make_rates_df(
        spark,
        A={1: 1, 2: 8, 3: 24, 4: 999},
        B={1: 1, 2: 2, 3: 2, 4: 6},
        C={1: 1, 2: 1, 4: 5},
    )
    events_df = spark.createDataFrame(
        [("A", "renamed", jan(3)), ("B", "renamed", jan(3)), ("A", "listed", jan(9))],
        "coin_name string, event string, event_date date",
    )
    assert_rows_equal(
        events.run_event_study(events_df, refined, days=1),
        [
            ("renamed", -1, 2, 2.0, 2.0),
            ("renamed", 0, 2, 0.75**0.5, 3**0.5),
            ("renamed", 1, 1, 1.0, 3**0.5),
        ],
    )
