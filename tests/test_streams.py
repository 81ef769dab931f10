"""Test that streaming jobs match batch results regardless of arrival order and batching."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratelake.plans.lake import Lake
from ratelake.queries import streams_sql
from ratelake.schemas import RAW_QUOTES
from ratelake.sources.dataset import read_quotes, read_refined
from ratelake.sources.tables import Table
from ratelake.streaming import boards, loads, signals
from ratelake.streaming.runner import read_file_stream
from tests import awkward
from tests.builders import (
    make_arrow_table,
    at,
    list_data_files,
    jan,
    quote,
    make_quotes_df,
    make_refined_df,
    refined_row,
    corrupt_files,
)
from tests.support import (
    Stop,
    assert_rows_equal,
    assert_tables_equal,
    run_sql,
    run_concurrently,
)

JOBS = {
    loads.IngestRates: streams_sql.STREAM_INGEST_RATES,
    loads.RefineQuotes: streams_sql.STREAM_REFINE_RATES,
    loads.FetchHealth: streams_sql.STREAM_FETCH_HEALTH,
    boards.LatestQuotes: streams_sql.STREAM_LATEST_QUOTES,
    boards.DailyTopTen: streams_sql.STREAM_DAILY_TOP_TEN,
    signals.HourlyCandles: streams_sql.STREAM_HOURLY_CANDLES,
    signals.QuoteSessions: streams_sql.STREAM_QUOTE_SESSIONS,
    signals.MoveAlerts: streams_sql.STREAM_MOVE_ALERTS,
    signals.ChangeSinceClose: streams_sql.STREAM_CHANGE_SINCE_CLOSE,
}


def make_input_rows(kind):
    tables = awkward.generate_tables()
    if kind is loads.IngestRates:
        return tables["rate_responses"]
    if kind is loads.FetchHealth:
        logs = {"rates": tables["rate_responses"], "list": tables["coin_responses"]}
        return [row | {"endpoint": name} for name, rows in logs.items() for row in rows]
    return tables["raw_rates"]


def write_input_file(folder: Path, rows, schema=RAW_QUOTES):
    file_index = len(list(folder.iterdir()))
    pq.write_table(make_arrow_table(rows, schema), folder / f"{file_index}.parquet")


def stop_after_last_write(job):
    """Inject a failure after the micro-batch is fully written but before Spark commits it."""
    original_apply = job.apply

    def apply_and_fail(batch_df):
        original_apply(batch_df)
        raise Stop

    job.apply = apply_and_fail


def stop_before_last_write(job):
    """Inject a failure after the intermediate tables are written but before the output table."""
    *_, output = (table for table in vars(job).values() if isinstance(table, Table))

    def fail(*_):
        raise Stop

    output._overwrite = output._write = fail


def run_with_stops(spark, data_dir, kind, folder):
    """Process shuffled rows in four batches, restarting for each and injecting failures in two."""
    scratch_lake = Lake.scratch(spark)
    rows = make_input_rows(kind)
    random.Random(1).shuffle(rows)
    size = len(rows) // 25
    batches = (
        rows[:size],
        rows[size : -2 * size],
        rows[-2 * size : -size],
        rows[-size:],
    )

    def create_job():
        lake = Lake(spark, scratch_lake.root, scratch_lake.prefix)
        if kind is signals.ChangeSinceClose:
            return kind(lake, read_refined(spark, data_dir))
        job = kind(lake)
        if kind is loads.IngestRates:
            job.output = lake.raw_rates
        return job

    for batch, inject_failure in zip(
        batches, (None, stop_after_last_write, stop_before_last_write, None)
    ):
        write_input_file(folder, batch, kind.input_schema)
        stream = read_file_stream(spark, str(folder), kind.input_schema)
        if inject_failure:
            job = create_job()
            inject_failure(job)
            with pytest.raises(StreamingQueryException):
                job.catch_up(stream)
        result = create_job().catch_up(stream)
    return result


@pytest.fixture(scope="module")
def results(spark, awkward_dataset, tmp_path_factory):
    folders = {kind: tmp_path_factory.mktemp(kind.name) for kind in JOBS}
    run = partial(run_with_stops, spark, awkward_dataset)
    return run_concurrently(
        {kind: partial(run, kind, folder) for kind, folder in folders.items()}
    )


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.name)
def test_stream_matches_batch_despite_reordering_and_failures(
    results, awkward_dataset, kind
):
    expected = run_sql(awkward_dataset, JOBS[kind])
    actual = results[kind].result()
    if kind is loads.IngestRates:
        actual = actual.select("*", "rates.*")
    assert_tables_equal(actual.select(expected.column_names), expected)


def catch_up(job, folder, *rows):
    write_input_file(folder, rows)
    return job.catch_up(read_file_stream(job.lake.spark, str(folder), RAW_QUOTES))


def test_late_quote_retracts_and_emits_alerts_on_later_days(lake, tmp_path):
    job = signals.MoveAlerts(lake)

    def process_quotes(*rows):
        return catch_up(job, tmp_path, *rows).select("quote_id", "previous_quote_id")

    first = quote(1, "A", at(jan(1)), 100)
    last = quote(2, "A", at(jan(9)), 115)
    assert_rows_equal(process_quotes(first, last), [(2, 1)])
    assert_rows_equal(process_quotes(quote(3, "A", at(jan(4)), 108)), [])
    assert_rows_equal(
        process_quotes(quote(4, "A", at(jan(4), 1), 50)), [(4, 3), (2, 4)]
    )


def test_late_quote_merges_sessions_across_midnight(lake, tmp_path):
    job = signals.QuoteSessions(lake)
    before, after = at(jan(1), 23.5), at(jan(2), 0.5)
    assert (
        catch_up(job, tmp_path, quote(1, "A", before), quote(2, "A", after)).count()
        == 2
    )
    assert_rows_equal(
        catch_up(job, tmp_path, quote(3, "A", at(jan(2)))), [("A", before, after, 3)]
    )


@pytest.mark.parametrize(
    "kind",
    [
        signals.HourlyCandles,
        signals.QuoteSessions,
        signals.MoveAlerts,
        signals.ChangeSinceClose,
    ],
    ids=lambda kind: kind.name,
)
def test_in_order_batch_skips_earlier_partitions_and_only_appends(
    spark, lake, tmp_path, kind
):
    lake.refined_rates.replace(make_refined_df(spark, [refined_row("A", jan(0), 50)]))
    job = kind(lake)
    backlog = [quote(n, "AB"[n % 2], at(jan(1), 8 * n), 100 + 50 * n) for n in range(5)]
    catch_up(job, tmp_path, *backlog)
    partition_files = {
        file for file in list_data_files(lake.root) if "dt_partition=" in str(file)
    }
    corrupt_files(file for file in partition_files if str(jan(2)) not in str(file))

    write_input_file(tmp_path, [quote(9, "A", at(jan(2), 8.25), 600)])
    job.start(read_file_stream(spark, str(tmp_path), RAW_QUOTES)).awaitTermination()
    assert partition_files <= list_data_files(lake.root)
    if kind is signals.MoveAlerts:
        matched_df = job.alerts.read([jan(2)]).filter(
            "quote_id = 9 AND previous_quote_id = 4"
        )
    elif kind is signals.ChangeSinceClose:
        matched_df = job.changes.read([jan(2)]).filter(
            "quote_id = 9 AND close_rate = 50"
        )
    else:
        matched_df = job.current([jan(2)]).filter("name = 'A' AND quotes = 2")
    assert matched_df.count() == 1


def corrupt_other_partitions(lake, days):
    """Corrupt the data files of every date partition not listed in `days`."""
    partition_files = (
        file for file in list_data_files(lake.root) if "dt_partition=" in str(file)
    )
    corrupt_files(
        f for f in partition_files if not any(str(day) in str(f) for day in days)
    )


def apply(job, *rows):
    job.apply(job.prepare(make_quotes_df(job.lake.spark, rows)))


@pytest.mark.parametrize("first_day", [10, -60])
def test_late_quote_reads_only_nearby_partitions_regardless_of_history_length(
    lake, first_day
):
    job = signals.MoveAlerts(lake)
    coin_days = {
        "A": range(first_day, 31),
        "GAPS": (first_day, 17, 23, 30),
        "NEW": (21,),
    }
    backlog = [(coin, day) for coin, days in coin_days.items() for day in days]
    apply(
        job,
        *(quote(n, coin, at(jan(day)), 100) for n, (coin, day) in enumerate(backlog)),
    )

    corrupt_other_partitions(lake, list(map(jan, range(16, 25))))
    apply(
        job, quote(901, "GAPS", at(jan(20)), 200), quote(902, "NEW", at(jan(20)), 200)
    )
    assert_rows_equal(
        job.result().select("name", "timestamp", "move"),
        [
            ("GAPS", at(jan(20)), 1.0),
            ("GAPS", at(jan(23)), -0.5),
            ("NEW", at(jan(21)), -0.5),
        ],
    )
    nearby = list(map(jan, (19, 20, 21)))
    corrupt_other_partitions(lake, nearby)
    apply(job, quote(903, "A", at(jan(20), 1), 200))
    assert_rows_equal(
        job.alerts.read(nearby).filter("name = 'A'").select("move"), [(1.0,), (-0.5,)]
    )


def test_daily_closes_are_compacted_after_max_appends(lake, monkeypatch):
    monkeypatch.setattr(signals, "MAX_APPENDS", 2)
    job, write_counts = signals.MoveAlerts(lake), []
    for i in range(4):
        apply(job, quote(i, "AB"[i == 0], at(jan(1), i), 100 + i))
        write_counts.append(job.closes.writes(jan(1)))
    assert write_counts == [1, 2, 1, 2]
    assert_rows_equal(job.closes.read().select("quote_id"), [(0,), (2,), (3,)])


@pytest.mark.parametrize("first_day", [10, -60])
def test_late_quote_lookback_stops_at_previous_close(spark, lake, first_day):
    coin_days = {
        "A": range(first_day, 31),
        "GAPS": (first_day, 17, 30),
        "NEW": (20, 21),
    }
    rows = [
        refined_row(coin, jan(day), 100 + day)
        for coin in coin_days
        for day in coin_days[coin]
    ]
    lake.refined_rates.replace(
        make_refined_df(spark, [*rows, refined_row("GAPS", jan(19), 0)])
    )
    job = signals.ChangeSinceClose(lake)
    apply(job, quote(0, "A", at(jan(31))))

    corrupt_other_partitions(lake, list(map(jan, range(16, 20))))
    lake.refined_rates.replace(make_refined_df(spark, [refined_row("A", jan(31), 131)]))
    late_quotes = (
        quote(quote_id, coin, at(jan(20))) for quote_id, coin in enumerate(coin_days, 1)
    )
    apply(job, *late_quotes, quote(4, "A", at(jan(32))))
    assert_rows_equal(
        job.changes.read([jan(20), jan(32)]).select("quote_id", "close_rate"),
        [(1, 119.0), (2, 117.0), (3, None), (4, 131.0)],
    )


def test_corrected_partition_updates_last_close(spark, lake):
    job = signals.ChangeSinceClose(lake)
    lake.refined_rates.replace(make_refined_df(spark, [refined_row("A", jan(1), 1)]))
    for i, rate in enumerate((2, None)):
        lake.refined_rates.replace(
            make_refined_df(spark, [refined_row("A", jan(2), rate)])
        )
        apply(job, quote(i, "A", at(jan(3), i)))
    assert_rows_equal(
        job.result().select("quote_id", "close_rate"), [(0, 2.0), (1, 1.0)]
    )


def test_compaction_keeps_only_latest_candle_version(lake, tmp_path):
    job = signals.HourlyCandles(lake)
    for i in (1, 2):
        catch_up(job, tmp_path, quote(i, "A", at(jan(1), seconds=i), i))
    assert job.versions.read().count() == 2
    job.compact([jan(1)])
    assert_rows_equal(
        job.versions.read(), [("A", at(jan(1)), 1.0, 2.0, 1.0, 2.0, 2, jan(1))]
    )


def test_new_refined_partition_updates_last_close(spark, lake, tmp_path):
    job = signals.ChangeSinceClose(lake)
    for day in (1, 2):
        lake.refined_rates.replace(
            make_refined_df(spark, [refined_row("A", jan(day), day)])
        )
        changes = catch_up(job, tmp_path, quote(day, "A", at(jan(3), day)))
    assert_rows_equal(changes.select("quote_id", "close_rate"), [(1, 1.0), (2, 2.0)])


def test_market_cap_drop_promotes_eleventh_coin_to_top_ten(lake, tmp_path):
    job = boards.DailyTopTen(lake)
    catch_up(
        job,
        tmp_path,
        *(quote(n, f"C{n:02}", at(jan(1)), cap=n * 1e9) for n in range(1, 12)),
    )
    ranking = catch_up(job, tmp_path, quote(20, "C11", at(jan(1), 1), cap=0))
    expected = [(position, f"C{11 - position:02}") for position in range(1, 11)]
    assert_rows_equal(ranking.select("position", "coin_name"), expected)


@pytest.mark.parametrize("shortlist", [3, 16])
def test_top_ten_stays_correct_as_stale_market_caps_accumulate(
    lake, monkeypatch, shortlist
):
    monkeypatch.setattr(boards, "SHORTLIST", shortlist)
    monkeypatch.setattr(boards, "MAX_APPENDS", 3)
    job, rng, seen, write_counts = boards.DailyTopTen(lake), random.Random(0), [], []
    for batch_size in (200, 4, 90, 4, 4):
        offset = len(seen)
        seen += (
            (
                rng.randrange(24),
                offset + n,
                jan(1 + n % 2),
                f"C{rng.randrange(30)}",
                n % 17,
            )
            for n in range(batch_size)
        )
        rows = (
            quote(n, coin, at(day, h), cap=cap * 1e9)
            for h, n, day, coin, cap in seen[offset:]
        )
        apply(job, *rows)
        latest_caps = {(day, coin): cap for *_, day, coin, cap in sorted(seen)}
        ranked = sorted(latest_caps, key=lambda key: (-latest_caps[key], key))
        expected = [
            (day, position, key[1], float(latest_caps[key]))
            for day in (jan(1), jan(2))
            for position, key in enumerate(
                [key for key in ranked if key[0] == day][:10], 1
            )
        ]
        assert_rows_equal(job.result(), expected)
        write_counts.append(job.caps.writes(jan(1)))
    assert write_counts == [1, 2, 3, 1, 2]


def test_late_and_duplicate_quotes_do_not_rewrite_latest_quotes_table(lake):
    job = boards.LatestQuotes(lake)
    initial = (quote(5, "A", at(jan(2))), quote(6, "B", at(jan(2))))
    apply(job, *initial)
    files_before = list_data_files(lake.root)
    apply(job, initial[0], quote(4, "B", at(jan(2))), quote(7, "B", at(jan(1))))
    assert list_data_files(lake.root) == files_before
    apply(job, quote(8, "A", at(jan(2))), quote(1, "C", at(jan(1))))
    assert_rows_equal(
        job.result().select("name", "quote_id"), [("A", 8), ("B", 6), ("C", 1)]
    )


def test_undated_quotes_are_quarantined_once(spark, lake, awkward_dataset):
    job = loads.RefineQuotes(lake)
    quotes = read_quotes(spark, awkward_dataset)
    job.apply(quotes)
    job.apply(quotes)
    assert_tables_equal(job.undated.read(), quotes.filter("date IS NULL").distinct())


def test_running_job_processes_new_files(spark, lake, tmp_path):
    job = boards.LatestQuotes(lake)
    query = job.start(
        read_file_stream(spark, str(tmp_path), RAW_QUOTES), interval="100 milliseconds"
    )
    try:
        for i in (1, 2):
            staging_path = tmp_path / "_incomplete"
            pq.write_table(
                make_arrow_table([quote(i, "A", at(jan(i)))], RAW_QUOTES), staging_path
            )
            staging_path.rename(tmp_path / f"{i}.parquet")
            query.processAllAvailable()
            assert_rows_equal(job.result().select("quote_id"), [(i,)])
    finally:
        query.stop()
