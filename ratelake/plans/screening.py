"""Data quality checks that validate quotes and responses and quarantine invalid records."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ratelake.analytics.responses import LOADABLE_STATUSES, with_status
from ratelake.plans.lake import Lake
from ratelake.schemas import (
    DATE,
    LONG,
    RAW_QUOTES,
    RESPONSES,
    STRING,
    Endpoint,
    extend,
    build_struct,
)
from ratelake.session import materialize
from ratelake.sources.tables import Day, DayPartitionedTable, build_day_filter

CAP_TOLERANCE = 0.01

RULE_COUNTS_SCHEMA = build_struct(rule=STRING, quotes=LONG, dt_partition=DATE)


def validation_rules() -> dict[str, Column]:
    """Map each rule name to the condition under which a quote violates it."""
    rate, high, low, volume, cap, supply = (
        F.col("rates")[name] for name in ("rate", "high", "low", "vol", "cap", "sup")
    )
    has_cap = (rate > 0) & (cap > 0) & (supply > 0)
    return {
        "no_timestamp": F.col("timestamp").isNull(),
        "no_rate": rate.isNull(),
        "rate_not_positive": rate <= 0,
        "negative_amount": (volume < 0) | (cap < 0) | (supply < 0),
        "high_below_low": high < low,
        "rate_outside_range": (low <= high) & ((rate < low) | (rate > high)),
        "cap_mismatch": has_cap & (F.abs(cap - rate * supply) > CAP_TOLERANCE * cap),
    }


def violates_any_rule() -> Column:
    """Return whether a raw quote violates any rule. A comparison with null is not a violation."""
    return F.coalesce(reduce(or_, validation_rules().values()), F.lit(False))


def violated_rules() -> Column:
    """Return the names of the rules that a raw quote violates, as an array column."""
    rules = validation_rules()
    return F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )


@dataclass(frozen=True)
class Screening:
    """The output tables of `screen_quotes`, each partitioned by the raw quotes' `dt_partition`."""

    clean: DayPartitionedTable
    quarantine: DayPartitionedTable
    counts: DayPartitionedTable

    @classmethod
    def of(cls, lake: Lake) -> "Screening":
        quarantine_schema = extend(RAW_QUOTES, rules=ArrayType(STRING))
        return cls(
            lake.day_table("raw", "clean_quotes", RAW_QUOTES),
            lake.day_table("quarantine", "faulty_quotes", quarantine_schema),
            lake.day_table("quarantine", "rule_counts", RULE_COUNTS_SCHEMA),
        )


def screen_quotes(
    lake: Lake, quotes: DataFrame, days: Sequence[Day] | None = None
) -> Screening:
    """Split deduplicated quotes into clean and quarantined, and count violations per day and rule.

    Processes `days` (default: all) and overwrites those partitions in all three tables, so a
    reloaded day leaves no stale rows.
    """
    tables = Screening.of(lake)
    if days is not None:
        quotes = quotes.filter(build_day_filter("dt_partition", days))
    clean_days = tables.clean.replace(
        quotes.filter(~violates_any_rule()).distinct(), days or ()
    )
    invalid_df = (
        quotes.filter(violates_any_rule())
        .distinct()
        .withColumn("rules", violated_rules())
    )
    quarantine_days = tables.quarantine.replace(invalid_df, days or clean_days)
    tables.clean.clear(set(quarantine_days).difference(clean_days))

    violations_df = tables.quarantine.read(quarantine_days).withColumn(
        "rule", F.explode("rules")
    )
    counts_df = violations_df.groupBy("dt_partition", "rule").agg(
        F.count("*").alias("quotes")
    )
    tables.counts.replace(counts_df, days or clean_days)
    return tables


def screen_responses(lake: Lake, responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Classify responses by status without loading them, and quarantine the unloadable ones.

    Returns `endpoint`, `response_id`, `request_date`, `status` and `tickers` for every response.
    """
    is_loadable = F.col("status").isin(*LOADABLE_STATUSES)
    classified_df = with_status(responses, endpoint)
    classified_df = materialize(
        classified_df.withColumn("body", F.when(~is_loadable, F.col("body")))
    )
    get_response_quarantine_table(lake, endpoint).replace(
        classified_df.filter(~is_loadable)
    )
    return classified_df.select(
        "endpoint", "response_id", "request_date", "status", "tickers"
    )


def get_response_quarantine_table(
    lake: Lake, endpoint: Endpoint
) -> DayPartitionedTable:
    """Return the table of responses rejected by `screen_responses`, partitioned by request date."""
    schema = extend(RESPONSES, status=STRING)
    return lake.day_table(
        "quarantine", f"{endpoint.name}_responses", schema, by="request_date"
    )
