"""Tests for the point-in-time history of rates as known after each load."""

import pytest

from ratelake.plans import known_rates
from ratelake.sources.tables import DayPartitionedTable
from tests.builders import at, list_data_files, jan, quote, make_quotes_df
from tests.support import assert_rows_equal, stop_at


def loaded(day, *quotes):
    return [row | {"loaded_at": at(jan(day), 23)} for row in quotes]


LOADS = [
    loaded(
        1, quote(5, "A", at(jan(1), 8), 10), *[quote(6, "A", at(jan(1), 9), 11)] * 2
    ),
    # A late-arriving quote with an older timestamp has no effect; one with a null timestamp is ignored.
    loaded(
        2,
        quote(7, "A", at(jan(1), 7), 12),
        quote(8, "A", at(jan(2)), 20),
        quote(9, "A", None),
    ),
    # A correction with the same timestamp, then a later quote with a lower ID and null measures.
    loaded(4, quote(10, "A", at(jan(1), 9), 13)),
    loaded(5, quote(1, "A", at(jan(1), 10)) | {"rates": None}),
]
VERSIONS = [
    (6, jan(1), jan(4)),
    (10, jan(4), jan(5)),
    (1, jan(5), None),
    (8, jan(2), None),
]


def versions(lake):
    return (
        known_rates.get_history_table(lake)
        .read()
        .select("quote_id", "known_from", "known_to")
    )


@pytest.mark.parametrize(
    "runs",
    [[[0, 1, 2, 3]], [[0], [1], [2], [3], [3]], [[3], [1, 2], [0]]],
    ids=["at once", "day by day, the last twice", "backwards"],
)
def test_history_is_independent_of_load_order_and_batching(spark, lake, runs):
    for load_indices in runs:
        known_rates.merge_quotes_into_history(
            lake, make_quotes_df(spark, [row for i in load_indices for row in LOADS[i]])
        )
    assert_rows_equal(versions(lake), VERSIONS)


def test_as_of_read_returns_rates_known_on_given_date(spark, lake):
    known_rates.merge_quotes_into_history(
        lake, make_quotes_df(spark, [row for load in LOADS for row in load])
    )
    for day, expected_rates in {
        0: [],
        1: [11.0],
        3: [11.0, 20.0],
        4: [13.0, 20.0],
        9: [None, 20.0],
    }.items():
        snapshot_df = known_rates.read_rates_as_of(lake, jan(day))
        assert snapshot_df.columns == lake.refined_rates.schema.names
        assert_rows_equal(
            snapshot_df.select("date", "exchange_rate"),
            zip((jan(1), jan(2)), expected_rates),
        )


def test_interrupted_merge_recovers_without_rewriting_other_partitions(
    spark, lake, monkeypatch
):
    known_rates.merge_quotes_into_history(
        lake, make_quotes_df(spark, LOADS[0] + LOADS[1])
    )
    second_day_files = {
        file for file in list_data_files(lake.root) if str(jan(2)) in str(file)
    }
    updates_df = make_quotes_df(spark, LOADS[2] + LOADS[3])
    with stop_at(monkeypatch, DayPartitionedTable, "register"):
        known_rates.merge_quotes_into_history(lake, updates_df)
    assert known_rates.merge_quotes_into_history(lake, updates_df) == [jan(1)]
    assert_rows_equal(versions(lake), VERSIONS)
    assert second_day_files and second_day_files <= list_data_files(lake.root)
