"""Time-series operators for raw quotes, which may be skewed towards one coin, minute or timestamp.

No operator runs such a group through a single window partition. They work on time-ordered `Slices`
and carry one summary per slice across boundaries. Quotes are ordered by `timestamp`, then
`quote_id`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratelake.functions.utc import (
    DAY_SECONDS,
    MICROS_PER_SECOND,
    day_start,
    add_seconds,
    time_bucket_index,
    utc_day,
)
from ratelake.operators.calendar import with_run_id
from ratelake.operators.slices import SLICE, SLICE_ROWS, Slices, with_previous
from ratelake.session import get_shuffle_partitions

# Trailing-window event types (exit, entry, query), in processing order for equal timestamps.
_LEAVES, _ENTERS, _ASKS = range(3)

# The metrics of a trailing range, and the functions that merge their partial aggregates.
_RANGE_AGGREGATES = {"quotes": F.sum, "high": F.max, "low": F.min}


def join_as_of_timestamp(
    quotes: DataFrame,
    ticks: DataFrame,
    value_cols: Sequence[str],
    max_age_seconds: int,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add to each quote the `value_cols` of the latest tick at or before its `timestamp`.

    `ticks` are the quotes of a single series. If the latest is more than `max_age_seconds` old,
    the values are null. Both sides are merged in one pass, which avoids generating candidate pairs.
    """
    order = ["_at", "_asks", "quote_id"]
    event_time = F.unix_micros("timestamp").alias("_at")
    sort_cols = (event_time, F.lit(False).alias("_asks"), "quote_id")
    tick_events = ticks.select(
        *sort_cols, F.struct(*sort_cols, *value_cols).alias("_tick")
    )
    query_events = quotes.select("*", event_time, F.lit(True).alias("_asks"))
    merged = query_events.unionByName(tick_events, allowMissingColumns=True)
    slices = Slices(merged, order, "quote_id", slice_rows)

    # Forward-fill each slice's last tick, up to and including the next slice that has a tick.
    next_tick_slice = F.lead(SLICE, default=slices.last).over(Window.orderBy(SLICE))
    carried_ticks = (
        slices.assign(tick_events)
        .groupBy(SLICE)
        .agg(F.max("_tick").alias("_tick"))
        .withColumn("_following", next_tick_slice)
        .filter(F.col(SLICE) < slices.last)
        .withColumn(SLICE, F.explode(F.sequence(F.col(SLICE) + 1, "_following")))
        .select(SLICE, *(f"_tick.{name}" for name in order), "_tick")
    )

    slice_window = Window.partitionBy(SLICE).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_fresh = F.col("_at") - F.col("_match._at") <= max_age_seconds * MICROS_PER_SECOND
    return (
        slices.assign(merged)
        .unionByName(carried_ticks, allowMissingColumns=True)
        .withColumn("_match", F.last("_tick", ignorenulls=True).over(running_window))
        .filter("_asks")
        .select(
            *quotes.columns,
            *(F.when(is_fresh, F.col("_match")[c]).alias(c) for c in value_cols),
        )
    )


def with_trailing_range(
    quotes: DataFrame,
    window_seconds: int,
    hot_names: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return each distinct quote with the `quotes`, `high` and `low` of its coin's trailing window.

    The window start is exclusive. Time is bucketed into periods of the window length, so a window
    holds the quotes that have entered it in the current period plus those that will exit it in the
    same period. Both are running aggregates, so the cost does not grow with the quotes per window.

    Non-skewed coins take a single shuffle. Those in `hot_names` are also split into slices, which
    only affects how work is distributed, never the result.
    """
    is_hot = F.col("name").isin(list(hot_names))
    period_keys = ["name", "_period"]
    partial_cols = ["_entered", "_staying"]

    # The shuffled data is small but expensive to process, so its partitions must not be coalesced.
    non_skewed = quotes.filter(~is_hot).repartition(
        get_shuffle_partitions(quotes.sparkSession), "name"
    )
    events = _build_window_events(
        non_skewed.distinct(), window_seconds, [_LEAVES, _ENTERS]
    )
    ranges = _with_running_ranges(events, period_keys).select(
        *quotes.columns, *_merge_ranges(*partial_cols)
    )
    if not hot_names:
        return ranges

    # A slice boundary may split equal timestamps, so hot quotes need a query event that sorts after
    # all entry events with the same timestamp.
    events = _build_window_events(
        quotes.filter(is_hot).distinct(), window_seconds, [_LEAVES, _ENTERS, _ASKS]
    )
    slices = Slices(
        events, ["name", "_at", "_role", "quote_id"], "quote_id", slice_rows
    )
    sliced = slices.assign(events)
    hot_ranges = _with_running_ranges(sliced, [*period_keys, SLICE]).filter(
        F.col("_role") == _ASKS
    )
    # Safe to broadcast: one row per slice and per hot coin's period, bounded by the shuffle
    # partition count and the date range.
    hot_ranges = hot_ranges.join(
        F.broadcast(_aggregate_other_slices(sliced, period_keys)), [*period_keys, SLICE]
    )
    merged_cols = _merge_ranges(*partial_cols, "_entered_earlier", "_staying_longer")
    return ranges.unionByName(hot_ranges.select(*quotes.columns, *merged_cols))


def _build_window_events(
    quotes: DataFrame, window_seconds: int, event_types: Sequence[int]
) -> DataFrame:
    """Emit one event per quote and type (`_role`). Exits occur one window length later (`_at`)."""
    is_exit = F.col("_role") == _LEAVES
    event_time = F.when(is_exit, add_seconds("timestamp", window_seconds)).otherwise(
        F.col("timestamp")
    )
    events = quotes.withColumn("_role", F.explode(F.lit(list(event_types))))
    return events.withColumns(
        {
            "_at": F.unix_micros(event_time),
            "_period": time_bucket_index(event_time, window_seconds),
        }
    )


def _aggregate_range(event_type: int, frame: WindowSpec | None = None) -> Column:
    """Compute the range metrics for one event type, over `frame` if given or else per group."""
    rate = F.when(F.col("_role") == event_type, F.col("rate"))
    metrics = {"quotes": F.count(rate), "high": F.max(rate), "low": F.min(rate)}
    return F.struct(
        *(
            (agg.over(frame) if frame else agg).alias(name)
            for name, agg in metrics.items()
        )
    )


def _with_running_ranges(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add metrics for entries so far (`_entered`) and pending exits (`_staying`); drop exits."""
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    following_window = group_window.orderBy(F.desc("_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return (
        events.withColumn("_staying", _aggregate_range(_LEAVES, following_window))
        .filter(F.col("_role") != _LEAVES)
        .withColumn("_entered", _aggregate_range(_ENTERS, running_window))
    )


def _aggregate_other_slices(events: DataFrame, period_keys: Sequence[str]) -> DataFrame:
    """For each slice of a period, aggregate entries in earlier slices and exits in later ones."""
    slice_aggs = events.groupBy(*period_keys, SLICE).agg(
        _aggregate_range(_ENTERS).alias("_entered"),
        _aggregate_range(_LEAVES).alias("_staying"),
    )

    def aggregate_preceding(column: str, order: Column) -> Column:
        window = Window.partitionBy(*period_keys).orderBy(order)
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.struct(
            *(
                agg_fn(F.col(column)[name]).over(frame).alias(name)
                for name, agg_fn in _RANGE_AGGREGATES.items()
            )
        )

    return slice_aggs.select(
        *period_keys,
        SLICE,
        aggregate_preceding("_entered", F.asc(SLICE)).alias("_entered_earlier"),
        aggregate_preceding("_staying", F.desc(SLICE)).alias("_staying_longer"),
    )


def _merge_ranges(*partial_cols: str) -> list[Column]:
    counts, highs, lows = (
        [F.col(c)[name] for c in partial_cols] for name in _RANGE_AGGREGATES
    )
    return [
        sum(F.coalesce(count, F.lit(0)) for count in counts).alias("quotes"),
        F.greatest(*highs).alias("high"),
        F.least(*lows).alias("low"),
    ]


def daily_time_weighted_mean(
    quotes: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Compute `quotes`, `covered_seconds` and the time-weighted mean rate per `name` and UTC `day`.

    `quotes` must be deduplicated. Each is valid until the coin's next quote or midnight. A quote
    superseded at the same timestamp has zero duration and is not counted.
    """
    day = utc_day("timestamp")
    midnight = add_seconds(day_start(day), DAY_SECONDS)
    reverse_order = {
        "_time_left": F.unix_micros(midnight) - F.unix_micros("timestamp"),
        "_newest_first": F.bitwise_not("quote_id"),
    }
    keyed = quotes.withColumns({"day": day, **reverse_order})
    lagged = with_previous(
        keyed, ["name", "day"], list(reverse_order), "quote_id", slice_rows
    )

    duration_micros = F.col("_time_left") - F.coalesce("previous._time_left", F.lit(0))
    covered_seconds = F.sum(duration_micros) / MICROS_PER_SECOND
    weighted_sum = F.sum(F.col("rate") * (duration_micros / MICROS_PER_SECOND))
    mean = F.when(F.count("*") == 1, F.max("rate")).otherwise(
        weighted_sum / covered_seconds
    )
    return (
        lagged.filter(duration_micros > 0)
        .groupBy("name", "day")
        .agg(
            F.count("*").alias("quotes"),
            covered_seconds.alias("covered_seconds"),
            mean.alias("weighted_rate"),
        )
    )


def with_previous_quote(quotes: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add `previous`, with `quote_id` and `rate` of the coin's preceding quote, if it has one."""
    keyed = quotes.withColumn("_at", F.unix_micros("timestamp"))
    lagged = with_previous(
        keyed, ["name"], ["_at", "quote_id", "rate"], "quote_id", slice_rows
    )
    return lagged.drop("_at")


def build_slot_sessions(quotes: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Compute `first_at`, `last_at` and `quotes` per `name` and time bucket of `max_gap_seconds`.

    No gap within a bucket can exceed the session gap, so a bucket never has to be split later.
    """
    return (
        quotes.groupBy(
            "name", time_bucket_index("timestamp", max_gap_seconds).alias("_slot")
        )
        .agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.count("*").alias("quotes"),
        )
        .drop("_slot")
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Merge each key's sessions that are at most `max_gap_seconds` apart. They must not overlap."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(window)
    )
    return (
        with_run_id(sessions, window, gap_micros <= max_gap_seconds * MICROS_PER_SECOND)
        .groupBy(*keys, "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("quotes").alias("quotes"),
        )
        .drop("run")
    )
