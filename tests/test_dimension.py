"""Tests for incremental updates to the coin dimension tables."""

import pytest
from pyspark.sql import functions as F

from ratelake.plans import dimension
from ratelake.queries import coins_sql
from ratelake.sources.dataset import read_snapshots
from ratelake.sources.tables import (
    DayPartitionedTable,
    collect_distinct_days,
    build_day_filter,
)
from tests.builders import jan, listing, make_snapshots_df
from tests.support import assert_rows_equal, assert_tables_equal, run_sql, stop_at


def test_closes_version_when_coin_changes_or_is_missing(spark, lake):
    names = {1: "Old", 2: "Old", 3: "New", 5: "New", 6: "Old"}
    rows = [listing("A", jan(day), name=name) for day, name in names.items()]
    rows.append(listing("B", jan(4)))
    versions_table = dimension.apply_snapshots(lake, make_snapshots_df(spark, rows))
    assert_rows_equal(
        versions_table.read().select(
            "ticker", "valid_from", "valid_to", "is_current", "display_name"
        ),
        [
            ("A", jan(1), jan(3), False, "Old"),
            ("A", jan(3), jan(4), False, "New"),
            ("A", jan(5), jan(6), False, "New"),
            ("A", jan(6), None, True, "Old"),
            ("B", jan(4), jan(5), False, None),
        ],
    )


def test_incremental_snapshots_are_idempotent_and_match_full_rebuild(
    spark, lake, awkward_dataset, monkeypatch
):
    snapshots_df = read_snapshots(spark, awkward_dataset)
    days = collect_distinct_days(snapshots_df)
    for day in days[:-1]:
        dimension.apply_snapshots(
            lake, snapshots_df.filter(F.col("dt_partition") == day)
        )
    latest_df = snapshots_df.filter(F.col("dt_partition") == days[-1])
    with stop_at(monkeypatch, DayPartitionedTable, "_overwrite"):
        dimension.apply_snapshots(lake, latest_df)
    for _ in range(2):
        versions_df = (
            dimension.apply_snapshots(lake, latest_df).read().drop("last_seen")
        )
        assert_tables_equal(
            versions_df, run_sql(awkward_dataset, coins_sql.COIN_DIMENSION_HISTORY)
        )


def test_in_order_snapshot_does_not_rewrite_closed_version_files(spark, lake):
    def apply_days(*days):
        rows = [listing("A", jan(day), name=f"Name {day}") for day in days]
        return dimension.apply_snapshots(lake, make_snapshots_df(spark, rows))

    closed_version_files = set(
        apply_days(1, 2, 3).stored([jan(2), jan(3)]).inputFiles()
    )
    versions_table = apply_days(4)
    assert len(closed_version_files) == 2 and closed_version_files < set(
        versions_table.stored().inputFiles()
    )
    expected = [(jan(1), jan(2)), (jan(2), jan(3)), (jan(3), jan(4)), (jan(4), None)]
    assert_rows_equal(versions_table.read().select("valid_from", "valid_to"), expected)


def test_rebuild_clears_stale_partitions(spark, lake):
    def apply_days(*days):
        rows = [
            listing("A", jan(day), name="Old" if day == 1 else "New") for day in days
        ]
        return dimension.apply_snapshots(lake, make_snapshots_df(spark, rows))

    apply_days(1, 3)
    versions_df = (
        apply_days(1, 2, 3).read().select("valid_from", "valid_to", "display_name")
    )
    assert_rows_equal(versions_df, [(jan(1), jan(2), "Old"), (jan(2), None, "New")])


def test_late_snapshot_triggers_rebuild_or_is_rejected(spark, lake):
    def apply_days(*days):
        rows = [
            listing("A", jan(day), name="Other" if day == 3 else "Same") for day in days
        ]
        versions_table = dimension.apply_snapshots(lake, make_snapshots_df(spark, rows))
        return versions_table.read().select("valid_from", "valid_to", "display_name")

    apply_days(1, 2, 4)
    assert_rows_equal(apply_days(2), [(jan(1), None, "Same")])
    with pytest.raises(ValueError, match="2023-01-03 is older"):
        apply_days(3)
    expected = [
        (jan(1), jan(3), "Same"),
        (jan(3), jan(4), "Other"),
        (jan(4), None, "Same"),
    ]
    assert_rows_equal(apply_days(1, 2, 3, 4), expected)


def test_merge_snapshots_is_idempotent_and_order_independent(
    spark, lake, awkward_dataset
):
    snapshots_df = read_snapshots(spark, awkward_dataset)
    days = collect_distinct_days(snapshots_df)
    for batch_days in (days[4:], days[:2], days[2:5], days[:1]):
        merged_table = dimension.merge_snapshots(
            lake, snapshots_df.filter(build_day_filter("dt_partition", batch_days))
        )
    expected = run_sql(awkward_dataset, coins_sql.MERGE_COIN_DIMENSION)
    assert_tables_equal(dimension.flatten_current_coins(merged_table.read()), expected)
