"""Test refined table loads and raw table maintenance."""

import pytest
from pyspark.sql import functions as F

from ratelake.plans import maintenance, refine
from ratelake.plans.lake import Lake
from ratelake.plans.screening import screen_quotes
from ratelake.queries import loads_sql
from ratelake.sources import tables
from ratelake.sources.dataset import read_quotes, get_table_path
from ratelake.sources.tables import DayPartitionedTable
from tests.builders import (
    GOLDEN,
    at,
    closing_time,
    list_data_files,
    jan,
    quote,
    make_quotes_df,
    make_refined_df,
    corrupt_files,
)
from tests.support import assert_rows_equal, assert_tables_equal, run_sql, stop_at


@pytest.fixture
def history(spark, lake):
    lake.refined_rates.replace(make_refined_df(spark, GOLDEN))
    return lake.refined_rates


@pytest.fixture
def raw_table(lake, awkward_dataset):
    return lake.attach(
        "raw_rates", get_table_path(lake.spark, awkward_dataset, "raw_rates")
    )


def list_files_excluding_day(table, day):
    return {file for file in list_data_files(table.path) if str(day) not in str(file)}


def test_daily_load_keeps_duplicates_and_preserves_other_partitions(
    spark, lake, history
):
    rows = [quote(1, "NEW", at(jan(11)))] * 2 + [quote(2, "NEW", at(jan(10)))]
    lake.raw_quotes.replace(make_quotes_df(spark, rows))
    other_files = list_files_excluding_day(history, jan(11))
    assert refine.refine_days(lake, [jan(11), jan(12)], lake.raw_quotes.name) == [
        jan(11)
    ]
    assert_rows_equal(history.read([jan(11)]).select("coin_name"), [("NEW",), ("NEW",)])
    assert list_files_excluding_day(history, jan(11)) == other_files


def test_backfill_row_counts_reconcile(spark, lake, raw_table):
    result = refine.backfill(lake, raw_table=raw_table)
    raw_df = spark.table(raw_table)
    num_undated = refine.undated_rates(lake, raw_df).read().count()
    assert result.rows_set_aside == num_undated > 0
    assert (
        result.rows_in_range
        == lake.refined_rates.read().count() + num_undated
        == raw_df.count()
    )


def test_out_of_order_backfills_match_full_backfill(
    spark, lake, raw_table, awkward_dataset
):
    for start, end in (
        (jan(12), jan(12)),
        (jan(13), None),
        (jan(11), jan(11)),
        (None, jan(10)),
    ):
        refine.backfill(lake, start, end, raw_table)
    expected = run_sql(awkward_dataset, loads_sql.REFINE_RATES_BACKFILL)
    assert_tables_equal(lake.refined_rates.read(), expected)
    raw_df = spark.table(raw_table)
    assert refine.undated_rates(lake, raw_df).read().count() == raw_df.count() - len(
        expected
    )


def test_single_day_backfill_reads_only_partitions_containing_that_day(spark, lake):
    def make_row(day, quote_id, event_day):
        return quote(quote_id, f"C{quote_id}", at(jan(event_day))) | {
            "dt_partition": jan(day)
        }

    def run_backfill():
        refine.backfill(lake, jan(2), jan(2), table.name)
        return lake.refined_rates.read().select("coin_name")

    table = lake.raw_quotes
    rows = [make_row(1, 1, 1), make_row(2, 2, 2), make_row(3, 3, 2), make_row(4, 4, 4)]
    table.replace(make_quotes_df(spark, rows))
    assert_rows_equal(run_backfill(), [("C2",), ("C3",)])
    corrupt_files(
        file for file in list_data_files(table.path) if str(jan(1)) in str(file)
    )
    table.append(make_quotes_df(spark, [make_row(4, 5, 2)]))
    assert_rows_equal(run_backfill(), [("C2",), ("C3",), ("C5",)])


def test_resumed_backfill_skips_completed_days(
    lake, raw_table, awkward_dataset, monkeypatch
):
    with stop_at(monkeypatch, refine.transforms, "refine", call=2):
        refine.backfill(lake, raw_table=raw_table, days_per_step=4)
    committed_files = list_data_files(lake.refined_rates.path)
    result = refine.backfill(lake, raw_table=raw_table, days_per_step=4)
    assert len(result.skipped_days) == 4 and min(result.loaded_days) > max(
        result.skipped_days
    )
    assert committed_files < list_data_files(lake.refined_rates.path)
    expected = run_sql(awkward_dataset, loads_sql.REFINE_RATES_BACKFILL)
    assert_tables_equal(lake.refined_rates.read(), expected)


CORRECTIONS = [
    quote(1, "BTC", closing_time(jan(11)), 1),
    quote(2, "BTC", closing_time(jan(11)), 2),
    quote(3, "ETH", at(jan(11), 12), 3),
    quote(4, "btc", at(jan(11), 12), 4),
    quote(5, "BTC", None, 5),
]
MERGED = [
    ("BTC", 2.0),
    ("ETH", 1500.0),
    ("btc", 4.0),
    ("DOGE", 0.125),
    ("AAA", 2.5),
    ("ZZZ", 4.0),
]


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, lake, history
):
    other_files = list_files_excluding_day(history, jan(11))
    merge = refine.upsert(lake, make_quotes_df(spark, CORRECTIONS))
    changed_df = merge.log.filter("action <> 'kept'").select("coin_name", "action")
    assert_rows_equal(changed_df, [("BTC", "updated"), ("btc", "inserted")])
    merge.discard()
    refine.upsert(lake, make_quotes_df(spark, CORRECTIONS)).discard()
    assert not list_data_files(f"{history.path}_staging")
    assert_rows_equal(
        history.read([jan(11)]).select("coin_name", "exchange_rate"), MERGED
    )
    assert list_files_excluding_day(history, jan(11)) == other_files


@pytest.mark.parametrize(
    ("owner", "step"), [(tables, "write_days"), (DayPartitionedTable, "register")]
)
def test_upsert_recovers_without_loss_or_duplicates(
    spark, lake, history, monkeypatch, owner, step
):
    with stop_at(monkeypatch, owner, step):
        refine.upsert(lake, make_quotes_df(spark, CORRECTIONS))
    restarted_lake = Lake(spark, lake.root, lake.prefix)
    refine.upsert(restarted_lake, make_quotes_df(spark, CORRECTIONS))
    table = restarted_lake.refined_rates
    assert_rows_equal(
        table.read([jan(11)]).select("coin_name", "exchange_rate"), MERGED
    )
    assert table.read().count() == 10


def test_compaction_deduplicates_and_writes_one_file_per_partition(
    spark, lake, awkward_dataset
):
    quotes = read_quotes(spark, awkward_dataset)
    table = lake.raw_quotes
    table.append(quotes)
    table.append(quotes)
    for _ in range(2):
        maintenance.compact(table)
        assert len(list_data_files(table.path)) == len(table.days())
        assert_tables_equal(table.read(), quotes.distinct())


def test_compaction_aborts_if_rows_would_be_lost(spark, lake, monkeypatch):
    table = lake.raw_quotes
    table.replace(
        make_quotes_df(spark, [quote(1, "A", None), quote(2, "A", at(jan(9)))])
    )
    files_before = list_data_files(table.path)
    original_stage = table.stage
    monkeypatch.setattr(
        table, "stage", lambda df: original_stage(df.filter("quote_id = 2"))
    )
    with pytest.raises(maintenance.LostRowsError):
        maintenance.compact(table)
    assert list_data_files(table.path) == files_before


def test_screening_splits_distinct_quotes_and_counts_violations(
    spark, lake, awkward_dataset
):
    quotes = read_quotes(spark, awkward_dataset)
    result = screen_quotes(lake, quotes)
    invalid = result.quarantine.read()
    assert_tables_equal(
        result.clean.read().unionByName(invalid.drop("rules")), quotes.distinct()
    )
    violations = invalid.select(F.explode("rules").alias("rule"), "dt_partition")
    expected = violations.groupBy("rule", "dt_partition").agg(
        F.count("*").alias("quotes")
    )
    assert_tables_equal(
        result.counts.read(), expected.select("rule", "quotes", "dt_partition")
    )


def test_screening_rerun_removes_stale_rows(spark, lake):
    def run_screening(first_rate, second_rate):
        rows = [
            quote(1, "A", at(jan(9)), first_rate),
            quote(2, "A", at(jan(10)), second_rate),
        ]
        return screen_quotes(lake, make_quotes_df(spark, rows))

    run_screening(1, -1)
    result = run_screening(-1, 1)
    assert_rows_equal(result.clean.read().select("quote_id"), [(2,)])
    assert_rows_equal(result.quarantine.read().select("quote_id"), [(1,)])
    assert_rows_equal(result.counts.read(), [("rate_not_positive", 1, jan(9))])

    screen_quotes(lake, make_quotes_df(spark, []), [jan(9), jan(10)])
    assert all(table.read().isEmpty() for table in vars(result).values())
