"""Scheduler entry point for the end-to-end pipeline."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ratelake.plans.ingest import land, load_raw
from ratelake.plans.lake import Lake
from ratelake.plans.progress import RunCheckpoint
from ratelake.plans.refine import refine_days
from ratelake.schemas import COIN_LIST, RATES, Endpoint


def run_lake(
    lake: Lake,
    rate_responses: DataFrame,
    coin_responses: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> list[date]:
    """Ingest both endpoints for a range of request dates, then refine the days that were written.

    After an interruption, the same call resumes at the first incomplete step. Returns the refined
    days, which are derived from the document timestamps and so may fall outside the range.
    """
    checkpoint = RunCheckpoint(lake, "run", start, end)

    def ingest(endpoint: Endpoint, responses: DataFrame) -> list[date]:
        land_step = partial(land, lake, endpoint, responses, start, end)
        request_dates = checkpoint.step(f"land_{endpoint.name}", land_step)
        load_step = partial(load_raw, lake, endpoint, request_dates)
        return checkpoint.step(f"load_{endpoint.name}", load_step)

    raw_days = ingest(RATES, rate_responses)
    ingest(COIN_LIST, coin_responses)
    refined_days = checkpoint.step("refine", partial(refine_days, lake, raw_days))
    checkpoint.complete()
    return refined_days
