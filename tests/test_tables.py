"""Tests for replacing, registering and rewriting a table's daily partitions."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratelake.plans.lake import Lake
from ratelake.schemas import REFINED_RATES
from ratelake.session import materialize, setting, get_shared_folder
from ratelake.sources import files, tables
from ratelake.sources.tables import DayPartitionedTable, write_days
from tests.builders import (
    GOLDEN,
    at,
    list_data_files,
    jan,
    quote,
    make_quotes_df,
    make_refined_df,
    refined_row,
)
from tests.support import Stop, assert_rows_equal, assert_tables_equal, stop_at


@pytest.fixture
def table(spark, lake):
    lake.refined_rates.replace(make_refined_df(spark, GOLDEN))
    return lake.refined_rates


def count_rows_per_day(table):
    return dict(table.read().groupBy("dt_partition").count().collect())


def test_replace_is_idempotent(spark, table):
    assert table.replace(make_refined_df(spark, GOLDEN)) == [jan(9), jan(10), jan(11)]
    assert_tables_equal(table.read(), make_refined_df(spark, GOLDEN))


def test_replace_overwrites_whole_partition_and_preserves_other_files(spark, table):
    assert table.read().count() == 9
    other_files = {
        file for file in list_data_files(table.path) if "01-11" not in str(file)
    }
    table.replace(make_refined_df(spark, [refined_row("BTC", jan(11))]))
    assert count_rows_per_day(table) == {jan(9): 2, jan(10): 2, jan(11): 1}
    assert other_files < list_data_files(table.path)


def test_replace_with_empty_input_clears_only_specified_partitions(spark, table):
    empty_df = make_refined_df(spark, [])
    assert table.replace(empty_df) == []
    assert table.read().count() == 9
    table.replace(empty_df, days=[jan(10), jan(20)])
    assert count_rows_per_day(table) == {jan(9): 2, jan(11): 5}


def test_partitions_written_by_path_are_visible_only_after_recovery(spark, table):
    write_days(
        make_refined_df(spark, [refined_row("BTC", jan(12))]), table.path, "append"
    )
    files_before = list_data_files(table.path)
    assert table.read().count() == 9
    table.recover()
    table.recover()
    assert table.read().count() == 10
    assert list_data_files(table.path) == files_before


def test_new_catalog_discovers_existing_partitions(spark, lake, table):
    assert (
        Lake(spark, lake.root, f"{lake.prefix}again_").refined_rates.read().count() == 9
    )


def test_rejects_table_registered_at_different_location(spark, lake, table, tmp_path):
    with pytest.raises(ValueError, match="is registered at"):
        Lake(spark, str(tmp_path), lake.prefix).refined_rates.replace(
            make_refined_df(spark, GOLDEN)
        )
    assert not list_data_files(str(tmp_path))


def test_lake_root_supports_special_characters(spark, lake, tmp_path):
    special_char_lake = Lake(spark, str(tmp_path / "o'clock 100% é"), lake.prefix)
    special_char_lake.refined_rates.replace(make_refined_df(spark, GOLDEN))
    reopened_table = Lake(spark, special_char_lake.root, lake.prefix).refined_rates
    assert reopened_table.read().count() == reopened_table.stored().count() == 9


def test_rows_with_null_date_are_written_to_separate_partition(spark, lake):
    quotes_df = make_quotes_df(spark, [quote(1, "A", None), quote(2, "A", at(jan(9)))])
    assert lake.raw_quotes.replace(quotes_df) == [None, jan(9)]
    assert_rows_equal(lake.raw_quotes.read([None]).select("quote_id"), [(1,)])
    assert_rows_equal(lake.raw_quotes.stored([None]).select("quote_id"), [(1,)])


def test_append_new_adds_each_key_once(spark, lake):
    first, second = (quote(quote_id, "A", at(jan(9))) for quote_id in (1, 2))
    for batch in ([first], [first, second], [second]):
        lake.raw_quotes.append_new(make_quotes_df(spark, batch), "quote_id", [jan(9)])
    assert_rows_equal(lake.raw_quotes.read().select("quote_id"), [(1,), (2,)])


def test_rewrite_can_read_from_partitions_it_overwrites(table):
    doubled_df = table.stored([jan(9)]).withColumn(
        "exchange_rate", F.col("exchange_rate") * 2
    )
    table.rewrite(doubled_df, [jan(9)])
    assert_rows_equal(
        table.read([jan(9)]).select("exchange_rate"), [(32000.0,), (2000.0,)]
    )
    assert not list_data_files(f"{table.path}_staging")


def test_next_writer_completes_rewrite_interrupted_after_deleting_old_files(
    spark, lake, table, monkeypatch
):
    def delete_files_and_fail(df, path, *_, **__):
        for file in list_data_files(f"{path}/dt_partition={jan(11)}"):
            file.unlink()
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(tables, "write_days", delete_files_and_fail)
        table.rewrite(table.stored([jan(11)]).filter("coin_name <> 'ZZZ'"), [jan(11)])

    reopened_table = DayPartitionedTable(spark, table.name, table.path, REFINED_RATES)
    assert reopened_table.stored().count() == 8
    assert reopened_table.read().count() == 8


def test_rewrite_interrupted_during_staging_leaves_table_unchanged(table, monkeypatch):
    with stop_at(monkeypatch, DayPartitionedTable, "publish"):
        table.rewrite(table.stored([jan(11)]).limit(1), [jan(11)])
    assert table.stored().count() == 9


def test_large_partition_is_written_by_multiple_tasks(spark, lake):
    df = spark.range(0, 60_000, numPartitions=8).select(
        F.rand(1).alias("value"), F.lit(jan(9)).alias("dt_partition")
    )
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "150k"):
        write_days(df, lake.path("large"), "overwrite")
    assert len(list_data_files(lake.path("large"))) >= 3


def test_directory_listing_excludes_paths_ignored_by_spark(spark, tmp_path):
    visible_names = ["a b", "day=1, 2", "é%20"]
    for name in (*visible_names, "_temporary", ".hidden"):
        (tmp_path / name).mkdir()
    assert sorted(files.iter_child_names(spark, str(tmp_path))) == visible_names
    assert not any(files.iter_child_names(spark, str(tmp_path / "absent")))


def test_overlapping_config_overrides_restore_original_value(spark):
    first, second = (setting(spark, "ratelake.test", "changed") for _ in range(2))
    for override in (first, second):
        override.__enter__()
    for override in (first, second):
        override.__exit__(None, None, None)
    assert spark.conf.get("ratelake.test", None) is None


def test_truncated_metadata_file_reads_as_empty(spark, tmp_path):
    (tmp_path / "note.json").write_text('{"folder": "ab')
    assert files.read_metadata(spark, str(tmp_path / "note.json")) == {}


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert get_shared_folder(spark) == str(checkpoint_dir)
    assert all(
        str(checkpoint_dir) in file for file in materialize(spark.range(3)).inputFiles()
    )
