"""Tests for exploratory queries on a nine-row dataset, against hand-computed results."""

import pytest

from ratelake.analytics import exploration
from ratelake.plans.report import write_report
from ratelake.queries import exploration as queries
from ratelake.queries import stages
from ratelake.sources.dataset import read_refined
from tests.builders import GOLDEN, jan, make_refined_df
from tests.support import assert_rows_equal, to_sorted_tuples

DAY = jan(11)


@pytest.fixture(scope="module")
def golden(spark):
    return make_refined_df(spark, GOLDEN)


def test_profile(golden):
    assert_rows_equal(exploration.profile(golden), [(9, 5, 3, jan(9), jan(11))])


@pytest.mark.parametrize(
    ("ranking", "n", "expected"),
    [
        ("top_market_cap", 3, [("BTC", 300), ("ETH", 180), ("AAA", 12.5)]),
        (
            "top_market_cap",
            9,
            [("BTC", 300), ("ETH", 180), ("AAA", 12.5), ("DOGE", 12.5), ("ZZZ", None)],
        ),
        ("top_supply", 3, [("DOGE", 100), ("AAA", 5), ("ETH", 0.12)]),
        ("top_volume", 3, [("BTC", 25000), ("ETH", 6000), ("DOGE", 500)]),
        ("top_exchange_rate", 3, [("BTC", 15000), ("ETH", 1500), ("ZZZ", 4)]),
    ],
)
def test_rankings_are_sorted(golden, ranking, n, expected):
    assert exploration.RANKINGS[ranking](golden, DAY, n).collect() == expected


def test_cohort_is_empty_for_day_without_rows(golden):
    assert exploration.cohort(golden, jan(12)).isEmpty()


@pytest.mark.parametrize("as_list", [False, True])
def test_selects_series_for_cohort(golden, as_list):
    coins = ["BTC", "ETH", "AAA"] if as_list else exploration.cohort(golden, DAY, 3)
    assert_rows_equal(
        exploration.select_series(
            exploration.filter_by_coins(golden, coins), "volume", "spread"
        ),
        [
            (jan(9), "BTC", 20.0, 1000.0),
            (jan(10), "BTC", 30.0, 4500.0),
            (jan(11), "BTC", 25.0, 6000.0),
            (jan(9), "ETH", 5.0, 200.0),
            (jan(11), "ETH", 6.0, 200.0),
            (jan(11), "AAA", 0.001, 1.0),
        ],
    )


def test_daily_returns_span_gaps_and_are_null_after_zero_rate(golden):
    assert_rows_equal(
        exploration.daily_return(golden),
        [
            (jan(9), "BTC", None),
            (jan(10), "BTC", 0.25),
            (jan(11), "BTC", -0.25),
            (jan(9), "ETH", None),
            (jan(11), "ETH", 0.5),
            (jan(10), "DOGE", None),
            (jan(11), "DOGE", None),
        ],
    )


def test_run_query_binds_values_as_parameters(spark, lake, golden):
    lake.refined_rates.replace(golden)
    sql = "SELECT count(*) FROM IDENTIFIER(:refined) WHERE coin_name = :coin"
    for coin, expected_count in (("BTC", 3), ("x' OR '1' = '1", 0)):
        result_df = exploration.run_query(
            spark, sql, lake.refined_rates.name, coin=coin
        )
        assert_rows_equal(result_df, [(expected_count,)])


def test_report_writes_one_directory_per_result(spark, lake, golden, tmp_path):
    lake.refined_rates.replace(golden)
    (tmp_path / "profile").mkdir()
    (tmp_path / "profile" / "_notes.txt").write_text("not the report's own")
    for _ in range(2):
        write_report(spark, lake.refined_rates.name, DAY, str(tmp_path))
    assert (tmp_path / "profile" / "_notes.txt").exists()
    row_counts = {
        f.name: spark.read.parquet(str(f)).count() for f in tmp_path.iterdir()
    }
    assert row_counts == {
        "preview": 9,
        "profile": 1,
        "cohort": 5,
        "daily_return": 7,
        **dict.fromkeys(exploration.RANKINGS, 5),
        **{f"series_{measure}": 9 for measure in exploration.series_measures()},
    }


def test_previews_return_100_rows_from_source_tables(spark, awkward_dataset):
    refined = to_sorted_tuples(queries.preview(spark, awkward_dataset))
    assert len(set(refined)) == 100
    assert set(refined) <= set(to_sorted_tuples(read_refined(spark, awkward_dataset)))
    quotes = to_sorted_tuples(stages.quote_preview(spark, awkward_dataset))
    assert len(quotes) == 100
    assert set(quotes) <= set(
        to_sorted_tuples(stages.refined_rows(spark, awkward_dataset))
    )
