"""Test archival of expired raw quotes."""

import pytest

from ratelake.plans import retention
from ratelake.sources import files
from ratelake.sources.tables import DayPartitionedTable
from tests.builders import (
    at,
    list_data_files,
    jan,
    quote,
    make_quotes_df,
    corrupt_files,
)
from tests.support import assert_tables_equal, stop_at

QUOTES = [
    *[quote(1, "A", at(jan(1), 1))] * 2,
    quote(2, "A", at(jan(1), 2)),
    *[quote(3, "A", at(jan(1), 2), None)] * 2,
    quote(9, "A", None) | {"dt_partition": jan(1)},
    quote(4, "a", at(jan(1))),
    quote(5, "A", at(jan(2), 1)),
    quote(6, "A", at(jan(2))),
    quote(7, "A", at(jan(3))),
    quote(8, "A", at(jan(3), 1)),
    quote(10, "A", None),
]
EXPECTED_TIERS = [[3, 3, 4, 5, 7, 8, 10], [1, 1, 2, 6, 9]]


@pytest.fixture
def archive(spark, lake):
    lake.raw_quotes.replace(make_quotes_df(spark, QUOTES))
    return retention.get_archive_table(lake, lake.path("cold", "quotes"))


def collect_ids_by_tier(lake, archive):
    tier_dfs = (lake.spark.table(table.name) for table in (lake.raw_quotes, archive))
    return [sorted(row.quote_id for row in df.collect()) for df in tier_dfs]


def test_expire_retains_closing_quotes_and_recent_days_and_preserves_values(
    spark, lake, archive
):
    retained = {
        f
        for f in list_data_files(lake.root)
        if not any(str(jan(d)) in str(f) for d in (1, 2))
    }
    assert retention.expire(lake, jan(2), archive.path) == [jan(1)]
    assert retention.expire(lake, jan(3), archive.path) == [jan(2)]
    assert collect_ids_by_tier(
        lake, archive
    ) == EXPECTED_TIERS and retained <= list_data_files(lake.root)
    assert_tables_equal(
        lake.raw_quotes.read().union(archive.read()), make_quotes_df(spark, QUOTES)
    )


def test_rerun_reads_no_data_files(lake, archive):
    retention.expire(lake, jan(3), archive.path)
    corrupt_files(list_data_files(lake.root))
    assert retention.expire(lake, jan(3), archive.path) == []


def test_expired_partition_is_rearchived_after_late_data(spark, lake, archive):
    retention.expire(lake, jan(3), archive.path)
    lake.raw_quotes.append(
        make_quotes_df(spark, [QUOTES[0], quote(11, "A", at(jan(1), 3))])
    )
    assert retention.expire(lake, jan(3), archive.path) == [jan(1)]
    assert collect_ids_by_tier(lake, archive) == [
        [4, 5, 7, 8, 10, 11],
        [1, 1, 1, 2, 3, 3, 6, 9],
    ]


@pytest.mark.parametrize(
    "stop",
    [
        (DayPartitionedTable, "replace"),
        (DayPartitionedTable, "rewrite"),
        (DayPartitionedTable, "register", 2),
        (files, "write_note", 4),
    ],
    ids=[
        "before the archive",
        "between the tables",
        "within the raw table",
        "at the very end",
    ],
)
def test_expire_recovers_without_loss_or_duplicates(
    spark, lake, archive, monkeypatch, stop
):
    with stop_at(monkeypatch, *stop):
        retention.expire(lake, jan(3), archive.path)
    lake.raw_quotes.append(make_quotes_df(spark, [QUOTES[0]]))
    assert set().union(*collect_ids_by_tier(lake, archive)) == set(range(1, 11))
    retention.expire(lake, jan(3), archive.path)
    assert collect_ids_by_tier(lake, archive) == [
        EXPECTED_TIERS[0],
        [1, *EXPECTED_TIERS[1]],
    ]


def test_expire_rejects_archive_path_inside_raw_table(lake):
    with pytest.raises(ValueError, match="outside the raw table"):
        retention.expire(lake, jan(3), lake.raw_quotes.path)
