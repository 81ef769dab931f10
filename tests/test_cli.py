"""End-to-end CLI tests, from fetch to report. The access key and response bodies are synthetic."""

import pyarrow.parquet as pq
import pytest

from ratelake import cli
from ratelake.schemas import RAW_QUOTES
from tests.builders import (
    make_arrow_table,
    at,
    coins_body,
    jan,
    quote,
    make_quotes_df,
    rates_body,
)
from tests.support import assert_rows_equal

KEY = "made-up-key"


@pytest.fixture
def ratelake(spark, lake):
    def run_cli(*args):
        cli.main([*map(str, args), "--lake", lake.root, "--prefix", lake.prefix], spark)

    return run_cli


def test_daily_pipeline_end_to_end(spark, lake, ratelake, tmp_path, monkeypatch):
    monkeypatch.setenv(cli.ACCESS_KEY_ENV_VAR, KEY)
    (tmp_path / f"list?access_key={KEY}").write_text(coins_body(BTC="Bitcoin"))
    for day, rate in ((jan(9), 100), (jan(10), 125)):
        (tmp_path / f"{day}?access_key={KEY}&expand=1").write_text(
            rates_body(day, BTC=rate)
        )

    date_args = ("--start", jan(9), "--end", jan(10))
    for endpoint in ("rates", "list"):
        ratelake("fetch", endpoint, "--url", f"file:{tmp_path}", *date_args)
    ratelake("run", *date_args)
    ratelake("dimensions", *date_args)
    ratelake("repair")
    ratelake("report", "--day", jan(10), "--output", tmp_path / "report")

    returns_df = spark.read.parquet(str(tmp_path / "report" / "daily_return"))
    assert_rows_equal(
        returns_df, [(jan(9), "BTC", None, jan(10)), (jan(10), "BTC", 0.25, jan(10))]
    )
    versions_df = spark.table(f"{lake.prefix}refined.coin_versions")
    assert_rows_equal(versions_df.select("ticker", "valid_from"), [("BTC", jan(10))])


def test_fetch_fails_without_access_key_or_response(ratelake, tmp_path, monkeypatch):
    fetch_args = (
        "fetch",
        "rates",
        "--url",
        f"file:{tmp_path}",
        "--start",
        jan(9),
        "--pause",
        0,
    )
    monkeypatch.delenv(cli.ACCESS_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=cli.ACCESS_KEY_ENV_VAR):
        ratelake(*fetch_args)
    monkeypatch.setenv(cli.ACCESS_KEY_ENV_VAR, KEY)
    with pytest.raises(SystemExit, match="1 requests have no answer"):
        ratelake(*fetch_args)


@pytest.mark.parametrize("command", ["refine", "backfill"])
def test_ingest_loads_valid_days_before_failing_on_missing_day(
    lake, ratelake, tmp_path, command
):
    (tmp_path / f"{jan(9)}_result.json").write_text(rates_body(jan(9), BTC=1))
    (tmp_path / f"{jan(10)}_result.json").write_text('{"success": false}')
    date_args = ("--start", jan(9), "--end", jan(10))
    with pytest.raises(SystemExit, match="1 requests have no good answer"):
        ratelake("ingest", "rates", "--documents", tmp_path, *date_args)
    ratelake(command, *date_args)
    assert_rows_equal(
        lake.refined_rates.read().select("date", "coin_name"), [(jan(9), "BTC")]
    )


def test_compact_screen_upsert_and_stream_commands(spark, lake, ratelake, tmp_path):
    rows = [quote(1, "A", at(jan(9)), 2)] * 2 + [quote(2, "A", at(jan(9), 1), 3)]
    lake.raw_quotes.replace(make_quotes_df(spark, rows))
    for command in ("compact", "screen", "upsert"):
        ratelake(command, "--start", jan(9))
    assert lake.raw_quotes.read().count() == 2
    assert spark.table(f"{lake.prefix}raw.clean_quotes").count() == 2

    new_quotes = make_arrow_table([quote(3, "A", at(jan(10)), 6)], RAW_QUOTES)
    pq.write_table(new_quotes, tmp_path / "new.parquet")
    ratelake("stream", "change_since_close", "--source", tmp_path)
    assert_rows_equal(
        spark.table(f"{lake.prefix}live.quote_changes").select("perc_diff"), [(1.0,)]
    )


def test_repair_history_and_retention_commands(spark, lake, ratelake, tmp_path):
    late_quote = quote(2, "A", at(jan(9), 1), 30, high=4, low=2) | {
        "loaded_at": at(jan(10))
    }
    lake.raw_quotes.replace(
        make_quotes_df(spark, [quote(1, "A", at(jan(9)), 2), late_quote])
    )
    for command in ("upsert", "trust", "remember"):
        ratelake(command, "--start", jan(9))
    assert_rows_equal(
        spark.table(f"{lake.prefix}trusted.repair_log").select("new_value"), [(3.0,)]
    )

    ratelake("recall", "--day", jan(10), "--output", tmp_path / "known")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "known")).select("exchange_rate"), [(2.0,)]
    )
    ratelake("expire", "--before", jan(10), "--archive", tmp_path / "cold" / "quotes")
    assert_rows_equal(
        spark.table(f"{lake.prefix}archive.quotes").select("quote_id"), [(1,)]
    )


def test_query_writes_result(spark, awkward_dataset, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        ["query", "top_cohort", "--data", awkward_dataset, "--output", output_path],
        spark,
    )
    assert spark.read.parquet(output_path).count() == 10


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert (
        "stream_move_alerts\n    The quotes that moved by more than"
        in capsys.readouterr().out
    )


def test_rejects_end_date_before_start_date(ratelake):
    with pytest.raises(SystemExit, match="before --start"):
        ratelake("refine", "--start", jan(9), "--end", jan(8))
