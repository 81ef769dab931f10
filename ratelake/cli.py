"""Command-line interface with one subcommand per job, for a scheduler or `spark-submit`."""

import argparse
import os
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake import schemas
from ratelake.functions.utc import day_start
from ratelake.plans import (
    dimension,
    ingest,
    known_rates,
    maintenance,
    refine,
    retention,
    scheduled,
    screening,
    trusted,
)
from ratelake.plans.lake import Lake
from ratelake.plans.report import write_report
from ratelake.queries import all_queries
from ratelake.schemas import COIN_LIST, ENDPOINTS, RATES, Endpoint
from ratelake.session import scratch_scope, session_builder
from ratelake.sources.landing import read_document_files
from ratelake.sources.service import HttpClient, LiveService
from ratelake.sources.tables import within
from ratelake.streaming import boards, loads, signals
from ratelake.streaming.runner import read_file_stream

# The key comes from the environment, since arguments show up in process lists and job logs.
ACCESS_KEY_ENV_VAR = "RATELAKE_ACCESS_KEY"

Arguments = argparse.Namespace

_ENDPOINTS = {endpoint.name: endpoint for endpoint in ENDPOINTS}

_STREAM_JOBS = {
    job.name: job
    for job in (
        loads.IngestRates,
        loads.RefineQuotes,
        loads.FetchHealth,
        boards.LatestQuotes,
        boards.DailyTopTen,
        signals.HourlyCandles,
        signals.QuoteSessions,
        signals.MoveAlerts,
        signals.ChangeSinceClose,
    )
}


def fetch(lake: Lake, arguments: Arguments) -> None:
    """Fetch and store API responses for a date range. Fails if any request fails."""
    access_key = os.environ.get(ACCESS_KEY_ENV_VAR)
    if not access_key:
        raise SystemExit(f"Set {ACCESS_KEY_ENV_VAR} to the service's access key.")
    batches_df = (
        lake.spark.read.parquet(arguments.batches) if arguments.batches else None
    )
    client = HttpClient(arguments.url, arguments.timeout, arguments.pause)
    service = LiveService(lake.spark, client, batches_df, arguments.max_parallel)
    endpoint = _ENDPOINTS[arguments.endpoint]
    results_df = ingest.fetch_responses(
        lake, service, endpoint, *_range(arguments), access_key
    )
    if failed_count := ingest.find_unanswered_requests(results_df).count():
        raise SystemExit(
            f"{failed_count} requests have no answer; see {lake.fetched(endpoint).name}."
        )


def ingest_endpoint(lake: Lake, arguments: Arguments) -> None:
    """Validate, land and load one endpoint's responses."""
    endpoint = _ENDPOINTS[arguments.endpoint]
    if arguments.documents:
        responses_df = read_document_files(lake.spark, arguments.documents)
    else:
        responses_df = _responses(lake, endpoint, arguments.responses)
    request_dates = ingest.land(lake, endpoint, responses_df, *_range(arguments))
    _print_days_summary("Loaded", ingest.load_raw(lake, endpoint, request_dates))
    if not arguments.allow_gaps and (
        rejected_count := ingest.find_rejected_requests(
            lake, endpoint, request_dates
        ).count()
    ):
        raise SystemExit(
            f"{rejected_count} requests have no good answer; see the landing zone's rejects."
        )


def refine_days(lake: Lake, arguments: Arguments) -> None:
    """Overwrite daily partitions of the refined table with data from the raw table."""
    _print_days_summary(
        "Refined", refine.refine_days(lake, _days(arguments), arguments.raw_table)
    )


def backfill(lake: Lake, arguments: Arguments) -> None:
    """Backfill the refined table over a long date range. Rerun to resume if interrupted."""
    result = refine.backfill(lake, *_range(arguments), arguments.raw_table)
    _print_days_summary("Refined", result.loaded_days)
    print(
        f"Set aside {result.rows_set_aside} of {result.rows_in_range} rows for having no day."
    )


def run(lake: Lake, arguments: Arguments) -> None:
    """Ingest both endpoints and refine the loaded data. Rerun to resume if interrupted."""
    rates_df = _responses(lake, RATES, arguments.rate_responses)
    coins_df = _responses(lake, COIN_LIST, arguments.coin_responses)
    _print_days_summary(
        "Refined", scheduled.run_lake(lake, rates_df, coins_df, *_range(arguments))
    )


def upsert(lake: Lake, arguments: Arguments) -> None:
    """Upsert the latest raw quote per coin and day into the refined table."""
    merge_result = refine.upsert(lake, lake.raw_quotes.read(_days(arguments)))
    _print_days_summary("Merged", merge_result.days)
    for action, row_count in sorted(
        merge_result.log.groupBy("action").count().collect()
    ):
        print(f"{row_count} rows {action}.")
    merge_result.discard()


def screen(lake: Lake, arguments: Arguments) -> None:
    """Split raw quotes into valid and invalid records."""
    screening.screen_quotes(lake, lake.raw_quotes.read(), _days(arguments))


def compact(lake: Lake, arguments: Arguments) -> None:
    """Compact daily partitions of the raw quotes and drop duplicate deliveries."""
    maintenance.compact(lake.raw_quotes, days=_days(arguments))


def expire(lake: Lake, arguments: Arguments) -> None:
    """Move old raw quotes to an archive, except for the latest quote per coin and day."""
    _print_days_summary(
        "Archived", retention.expire(lake, arguments.before, arguments.archive)
    )


def trust(lake: Lake, arguments: Arguments) -> None:
    """Publish refined partitions with obvious errors corrected, and log every changed value."""
    _print_days_summary(
        "Published", trusted.publish(lake, lake.refined_rates.read(_days(arguments)))
    )


def remember(lake: Lake, arguments: Arguments) -> None:
    """Merge the raw quotes loaded during a date range into the point-in-time rate history."""
    start, end = _range(arguments)
    start_ts, end_ts = (day_start(F.lit(day)) for day in (start, end + timedelta(1)))
    loaded_in_range = (F.col("loaded_at") >= start_ts) & (F.col("loaded_at") < end_ts)
    _print_days_summary(
        "Revised",
        known_rates.merge_quotes_into_history(
            lake, lake.raw_quotes.read().filter(loaded_in_range)
        ),
    )


def recall(lake: Lake, arguments: Arguments) -> None:
    """Export the daily rates as of the end of a given day's load."""
    known_rates.read_rates_as_of(lake, arguments.day).write.parquet(arguments.output)


def update_dimensions(lake: Lake, arguments: Arguments) -> None:
    """Update the current and versioned coin dimensions from the raw snapshots."""
    snapshots_df = lake.raw_coins.read()
    dimension.apply_snapshots(lake, snapshots_df)
    dimension.merge_snapshots(
        lake, snapshots_df.filter(within("dt_partition", *_range(arguments)))
    )


def repair(lake: Lake, arguments: Arguments) -> None:
    """Register partitions of the main tables that were written without updating the catalog."""
    for table in (lake.raw_rates, lake.raw_quotes, lake.raw_coins, lake.refined_rates):
        table.recover()


def report(lake: Lake, arguments: Arguments) -> None:
    """Write the exploratory market report: preview, profile, rankings, series and returns."""
    write_report(lake.spark, lake.refined_rates.name, arguments.day, arguments.output)


def stream(lake: Lake, arguments: Arguments) -> None:
    """Run a streaming job on a directory of incoming Parquet files."""
    job = _STREAM_JOBS[arguments.job](lake)
    stream_df = read_file_stream(lake.spark, arguments.source, job.input_schema)
    job.start(stream_df, arguments.interval).awaitTermination()


def query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a predefined query on a dataset or lake, and show a preview or write the full result."""
    with scratch_scope():
        result_df = all_queries()[arguments.name](spark, arguments.data)
        if arguments.output:
            result_df.write.parquet(arguments.output)
        else:
            result_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *, with_date_range: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        if action is not query:
            sub.add_argument("--lake", required=True, help="the lake's root folder")
            sub.add_argument(
                "--prefix", default="", help="put before the catalog's database names"
            )
        if with_date_range:
            sub.add_argument(
                "--start", type=date.fromisoformat, required=True, help="first day"
            )
            sub.add_argument(
                "--end", type=date.fromisoformat, help="last day; default: the first"
            )
        return sub

    sub = add_command("fetch", fetch)
    sub.add_argument("endpoint", choices=_ENDPOINTS)
    sub.add_argument("--url", required=True, help="the service's base URL")
    sub.add_argument(
        "--batches", help="Parquet with batch_id and symbols; default: one request"
    )
    sub.add_argument("--max-parallel", type=int, default=LiveService.max_parallel)
    sub.add_argument(
        "--timeout", type=float, default=HttpClient.timeout_seconds, help="seconds"
    )
    sub.add_argument(
        "--pause", type=float, default=HttpClient.pause_seconds, help="before a retry"
    )

    sub = add_command("ingest", ingest_endpoint)
    sub.add_argument("endpoint", choices=_ENDPOINTS)
    sub.add_argument(
        "--allow-gaps", action="store_true", help="do not fail on missing answers"
    )
    source_group = sub.add_mutually_exclusive_group()
    source_group.add_argument(
        "--responses", help="Parquet of responses; default: what fetch stored"
    )
    source_group.add_argument(
        "--documents", help="a folder with one JSON file per date"
    )

    for name, action in (("refine", refine_days), ("backfill", backfill)):
        add_command(name, action).add_argument(
            "--raw-table", help="default: the ingested raw rates"
        )

    sub = add_command("run", run)
    for option in ("--rate-responses", "--coin-responses"):
        sub.add_argument(
            option, help="Parquet of responses; default: what fetch stored"
        )

    add_command("upsert", upsert)
    add_command("screen", screen)
    add_command("compact", compact)
    add_command("dimensions", update_dimensions)
    add_command("repair", repair, with_date_range=False)
    add_command("trust", trust)
    add_command("remember", remember)

    sub = add_command("recall", recall, with_date_range=False)
    sub.add_argument(
        "--day", type=date.fromisoformat, required=True, help="the day of the load"
    )
    sub.add_argument(
        "--output", required=True, help="a new folder for the rates as Parquet"
    )

    sub = add_command("expire", expire, with_date_range=False)
    sub.add_argument(
        "--before", type=date.fromisoformat, required=True, help="first day to stay"
    )
    sub.add_argument("--archive", required=True, help="the archive table's folder")

    sub = add_command("report", report, with_date_range=False)
    sub.add_argument(
        "--day", type=date.fromisoformat, required=True, help="the ranking day"
    )
    sub.add_argument("--output", required=True)

    sub = add_command("stream", stream, with_date_range=False)
    sub.add_argument("job", choices=_STREAM_JOBS)
    sub.add_argument("--source", required=True)
    sub.add_argument(
        "--interval", help="such as '1 minute'; default: catch up, then end"
    )

    sub = add_command("query", query, with_date_range=False)
    queries = all_queries()
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(f"{name}\n    {queries[name].__doc__}" for name in queries)
    sub.add_argument("name", choices=queries, metavar="name", help="one of those below")
    sub.add_argument("--data", required=True, help="a dataset folder, or a lake's root")
    sub.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    spark = spark or session_builder(f"ratelake {arguments.command}").getOrCreate()
    target = (
        Lake(spark, arguments.lake, arguments.prefix) if "lake" in arguments else spark
    )
    arguments.action(target, arguments)


def _range(arguments: Arguments) -> tuple[date, date]:
    start = arguments.start
    end = arguments.end or arguments.start
    if end < start:
        raise SystemExit("--end lies before --start.")
    return start, end


def _days(arguments: Arguments) -> list[date]:
    start, end = _range(arguments)
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def _responses(lake: Lake, endpoint: Endpoint, path: str | None) -> DataFrame:
    if path:
        return lake.spark.read.schema(schemas.RESPONSES).parquet(path)
    return lake.fetched(endpoint).read()


def _print_days_summary(verb: str, days: Sequence[date]) -> None:
    print(f"{verb} {len(days)} days" + (f", {days[0]} to {days[-1]}." if days else "."))
