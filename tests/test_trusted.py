"""Tests for the trusted daily rates table and its repair log."""

from ratelake.plans import trusted
from ratelake.schemas import MEASURE_SOURCES
from tests.builders import list_data_files, jan, make_refined_df, refined_row
from tests.support import assert_rows_equal

N = None
# Each case is (input measures, expected measures, expected repairs).
# Measures are ordered: rate, high, low, volume, market cap, supply.
CASES = {
    "sound": ((2, 3, 1, 0, 10, 5), (2, 3, 1, 0, 10, 5), N),
    "nothing left": ((0, -1, 0, -1, -1, 5), (N, N, N, N, N, 5), "blanked"),
    "all four": (
        (200, 1, 3, 7, -1, 5),
        (2, 3, 1, 7, 10, 5),
        "blanked,swapped,rescaled,derived",
    ),
    "at the edge": ((101, 100, 10, N, N, N), (101, 100, 10, N, N, N), N),
    "onto the edge": ((1010, 100, 50, N, N, N), (101, 100, 50, N, N, N), "rescaled"),
    "two slips fit": ((500, 60, 4, N, N, N), (500, 60, 4, N, N, N), N),
    "no slip fits": ((7, 3, 1, N, N, N), (7, 3, 1, N, N, N), N),
    "half a band": ((20, 3, 0, N, N, N), (20, 3, N, N, N, N), "blanked"),
    "derived last": ((0, 3, 1, N, 100, 5), (20, 3, 1, N, 100, 5), "blanked,derived"),
    "no supply": ((2, N, N, N, 10, N), (2, N, N, N, 10, 5), "derived"),
}


def row(coin, day, measures):
    return refined_row(coin, day, **dict(zip(MEASURE_SOURCES.values(), measures)))


def as_doubles(values):
    return [None if value is None else float(value) for value in values]


def test_repairs_are_applied_sequentially(spark, lake):
    rows = [row(coin, jan(1), before) for coin, (before, _, _) in CASES.items()]
    trusted.publish(lake, make_refined_df(spark, rows))
    assert_rows_equal(
        trusted.get_trusted_rates_table(lake).read(),
        [
            (coin, jan(1), *as_doubles(after), repairs)
            for coin, (_, after, repairs) in CASES.items()
        ],
    )
    expected_log_rows = [
        (coin, jan(1), measure, *as_doubles((old, new)))
        for coin, (before, after, _) in CASES.items()
        for measure, old, new in zip(MEASURE_SOURCES, before, after)
        if old != new
    ]
    assert_rows_equal(trusted.repair_log(lake).read(), expected_log_rows)


def test_rerun_overwrites_only_affected_partitions_in_table_and_log(spark, lake):
    invalid_rows = [refined_row(coin, jan(day), -1) for coin in "AB" for day in (1, 2)]
    lake.refined_rates.replace(make_refined_df(spark, invalid_rows))
    trusted.publish(lake, lake.refined_rates.read())
    other_files = {
        file
        for file in list_data_files(lake.root)
        if f"/date={jan(2)}" not in str(file)
    }

    assert trusted.publish(
        lake, make_refined_df(spark, [refined_row("A", jan(2), 5)])
    ) == [jan(2)]
    assert other_files <= list_data_files(lake.root)
    assert_rows_equal(
        spark.table(f"{lake.prefix}trusted.exchange_rates").select(
            "date", "exchange_rate"
        ),
        [(jan(1), None), (jan(1), None), (jan(2), 5.0)],
    )
    assert_rows_equal(
        spark.table(f"{lake.prefix}trusted.repair_log").select("date"), [(jan(1),)] * 2
    )
