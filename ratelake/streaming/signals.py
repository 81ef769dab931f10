"""Live tables that depend on a coin's full quote history: candles, sessions, alerts and changes.

A late quote can change a candle, a session or an alert, so these jobs keep a deduplicated quote
log. Each micro-batch reads back only the hours it covers and appends its results. Only late data
widens the scan, and then only as far as the affected coin's neighbouring days.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.analytics import intraday
from ratelake.analytics.returns import priced
from ratelake.functions.utc import HOUR_SECONDS, time_bucket_index, utc_day
from ratelake.operators import timeline
from ratelake.operators.calendar import history_window
from ratelake.operators.ranking import latest_per_group
from ratelake.plans.lake import Lake
from ratelake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, extend, build_struct
from ratelake.session import create_scratch_folder
from ratelake.sources import files
from ratelake.sources.files import ScratchFolder
from ratelake.sources.tables import (
    Day,
    DayPartitionedTable,
    collect_distinct_days,
    group_files_by_day,
    build_day_filter,
)
from ratelake.streaming.boards import MAX_APPENDS, QUOTE_ORDER, append_closing_quotes
from ratelake.streaming.nearby import AHEAD, BACK, find_nearest_day_rows
from ratelake.streaming.runner import StreamJob

ALERT_MOVE = 0.1
SESSION_PAUSE_SECONDS = 1_800

TIMED_QUOTE = build_struct(
    quote_id=LONG, name=STRING, timestamp=TIMESTAMP, dt_partition=DATE
)
PRICED_QUOTE = extend(TIMED_QUOTE, rate=DOUBLE)

_COIN_DAY = ["name", "dt_partition"]


@dataclass(frozen=True)
class Reach:
    """Scan range of a micro-batch: its days and a `timestamp` predicate for each day's hour range.

    The days prune partitions, and the predicate lets Parquet skip files from earlier micro-batches.
    """

    days: list[Day]
    hours: Column

    @classmethod
    def of(cls, batch_df: DataFrame) -> "Reach":
        hour = time_bucket_index("timestamp", HOUR_SECONDS)
        timestamp = F.col("timestamp")
        hour_ranges = (
            batch_df.groupBy(utc_day("timestamp"))
            .agg(F.min(hour), F.max(hour) + 1)
            .collect()
        )

        def to_timestamp(hour_index: int) -> Column:
            return F.timestamp_seconds(F.lit(int(hour_index) * HOUR_SECONDS))

        predicates = [
            (timestamp >= to_timestamp(start)) & (timestamp < to_timestamp(end))
            for _, start, end in hour_ranges
        ]
        return cls(
            sorted(day for day, _, _ in hour_ranges), _combine_with_or(predicates)
        )


class QuoteLogJob(StreamJob):
    """A job that maintains its own deduplicated quote log, by default of priced quotes only."""

    log_schema = PRICED_QUOTE
    rereads_increment = True

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.log = lake.day_table("state", f"{self.name}_log", self.log_schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return intraday.select_priced_quotes(stream_df).withColumn(
            "dt_partition", utc_day("timestamp")
        )

    def remember(self, batch_df: DataFrame) -> Reach:
        """Append the micro-batch's new quotes to the log and return the batch's scan range."""
        scan_range = Reach.of(batch_df)
        self.log.append_new(
            batch_df.distinct(), "quote_id", scan_range.days, near=scan_range.hours
        )
        return scan_range


class TumblingWindowJob(QuoteLogJob):
    """Maintain an aggregate per coin and tumbling window (slot). Slots divide an hour evenly.

    Each micro-batch appends a new version of the slots it affects. The log is append-only, so the
    version with the highest `quotes` count is current, and duplicate appends are harmless.
    """

    slot_seconds: int
    slot_time: str
    versions: DayPartitionedTable

    @abstractmethod
    def summarise(self, quotes: DataFrame) -> DataFrame:
        """Return one row per coin and slot, with a `quotes` count and a `slot_time` in the slot."""

    def apply(self, batch_df: DataFrame) -> None:
        logged_days = set(self.log.days())
        scan_range = self.remember(batch_df)
        quotes_df = self.log.read(scan_range.days).filter(scan_range.hours)
        if not logged_days.isdisjoint(scan_range.days):
            slot = time_bucket_index("timestamp", self.slot_seconds).alias("slot")
            batch_keys_df = batch_df.select("name", slot).distinct()
            quotes_df = quotes_df.select("*", slot).join(
                batch_keys_df, ["name", "slot"], "left_semi"
            )
        summaries_df = self.summarise(quotes_df)
        self.versions.append(
            summaries_df.withColumn("dt_partition", utc_day(self.slot_time))
        )

    def current(self, days: Sequence[Day] | None = None) -> DataFrame:
        """Return the current version of each slot, optionally restricted to `days`."""
        slot = time_bucket_index(self.slot_time, self.slot_seconds).alias("slot")
        versions_df = self.versions.read(days).select("*", slot)
        return latest_per_group(versions_df, ["name", "slot"], ["quotes"]).drop("slot")

    def compact(self, days: Sequence[Day]) -> None:
        """Rewrite `days` without superseded versions. Call only while the job is stopped."""
        self.versions.finish_rewrite()
        self.versions.rewrite(self.current(days), days)


class HourlyCandles(TumblingWindowJob):
    """Maintain `live.candle_versions`: open, high, low and close per coin and UTC hour."""

    name = "hourly_candles"
    slot_seconds, slot_time = HOUR_SECONDS, "hour_start"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        ohlc_fields = dict.fromkeys(("open", "high", "low", "close"), DOUBLE)
        schema = build_struct(
            name=STRING,
            hour_start=TIMESTAMP,
            **ohlc_fields,
            quotes=LONG,
            dt_partition=DATE,
        )
        self.versions = lake.day_table("live", "candle_versions", schema)

    def summarise(self, quotes: DataFrame) -> DataFrame:
        return intraday.hourly_candles(quotes)

    def result(self) -> DataFrame:
        return self.current().drop("dt_partition")


class QuoteSessions(TumblingWindowJob):
    """Sessionize each coin's quotes, starting a new session after a gap of over 30 minutes.

    `live.session_slots` stores sessions split into 30-minute slots, so a late quote updates one slot
    even if it connects sessions that span weeks. Slots are merged on read.
    """

    name = "quote_sessions"
    log_schema = TIMED_QUOTE
    slot_seconds, slot_time = SESSION_PAUSE_SECONDS, "first_at"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = build_struct(
            name=STRING,
            first_at=TIMESTAMP,
            last_at=TIMESTAMP,
            quotes=LONG,
            dt_partition=DATE,
        )
        self.versions = lake.day_table("live", "session_slots", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = stream_df.select("quote_id", "name", "timestamp").dropna(
            subset=["timestamp"]
        )
        return timestamped_df.withColumn("dt_partition", utc_day("timestamp"))

    def summarise(self, quotes: DataFrame) -> DataFrame:
        return timeline.build_slot_sessions(quotes, SESSION_PAUSE_SECONDS)

    def result(self) -> DataFrame:
        return timeline.merge_sessions(self.current(), ["name"], SESSION_PAUSE_SECONDS)


class MoveAlerts(QuoteLogJob):
    """Maintain `live.move_alerts`: quotes that differ from the coin's previous quote by over 10%.

    In-order quotes need only their coin's last quote as state. A late quote can add, update or
    retract alerts on its own day and on the coin's next quoted day. The closing quotes written by
    each micro-batch identify that day and provide each day's baseline. They are partitioned by day,
    sorted by coin and periodically compacted, so handling a late quote reads few files.
    """

    name = "move_alerts"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = extend(
            PRICED_QUOTE, previous_quote_id=LONG, previous_rate=DOUBLE, move=DOUBLE
        )
        self.last = lake.table(
            "state", "last_quotes", extend(PRICED_QUOTE, first_day=DATE)
        )
        self.closes = lake.day_table("state", "closing_rates", PRICED_QUOTE, "name")
        self.alerts = lake.day_table("live", "move_alerts", schema)

    def apply(self, batch_df: DataFrame) -> None:
        # The last-quote state is overwritten in the final step. A micro-batch replayed after that
        # is treated as late data, and recomputing its alerts leaves them unchanged.
        state_df = self.last.stored()
        scan_range = self.remember(batch_df)
        with create_scratch_folder(self.lake.spark) as scratch:
            if state_df is None and (closes_df := self.closes.stored()) is not None:
                state_df = scratch.keep(
                    _get_latest_per_coin(closes_df, None, QUOTE_ORDER)
                )
            latest_df = scratch.keep(latest_per_group(batch_df, _COIN_DAY, QUOTE_ORDER))
            append_closing_quotes(self.closes, latest_df, MAX_APPENDS)
            quotes_df = batch_df.distinct()
            if state_df is not None:
                late_df = scratch.keep(self._late_coins(batch_df, state_df))
                if not late_df.isEmpty():
                    self._repair(
                        scratch.keep(
                            self._affected(latest_df.join(late_df, "name"), scratch)
                        )
                    )
                baseline_df = state_df.join(latest_df, "name", "left_semi").drop(
                    "first_day"
                )
                quotes_df = quotes_df.unionByName(baseline_df).join(
                    late_df, "name", "left_anti"
                )
            self.alerts.append_new(
                self._large_moves(quotes_df),
                "quote_id",
                scan_range.days,
                scan_range.hours,
            )
            self.last.rewrite(_get_latest_per_coin(latest_df, state_df, QUOTE_ORDER))

    @staticmethod
    def _late_coins(batch_df: DataFrame, last: DataFrame) -> DataFrame:
        """Return coins with late or replayed quotes, with their stored `first_day` and `last_day`."""
        sort_key = F.struct(*QUOTE_ORDER)
        earliest_df = batch_df.groupBy("name").agg(F.min(sort_key).alias("earliest"))
        late_df = earliest_df.join(last, "name").filter(F.col("earliest") <= sort_key)
        return late_df.select(
            "name", "first_day", F.col("dt_partition").alias("last_day")
        )

    @staticmethod
    def _large_moves(quotes: DataFrame) -> DataFrame:
        moves_df = timeline.with_previous_quote(quotes).withColumns(
            {
                "previous_quote_id": F.col("previous.quote_id"),
                "previous_rate": F.col("previous.rate"),
                "move": F.col("rate") / F.col("previous.rate") - 1,
            }
        )
        return moves_df.filter(F.abs("move") > ALERT_MOVE)

    def _affected(self, updated_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
        """Return the (coin, day) pairs to recompute. `start` is the close of the coin's preceding
        day, or null if that day is also being recomputed."""
        window = history_window(*_COIN_DAY)
        days = self.closes.days()
        day = F.col("dt_partition")
        closes_df = updated_df.select(PRICED_QUOTE.names)
        for direction, has_neighbour in (
            (BACK, day > F.col("first_day")),
            (AHEAD, day < F.col("last_day")),
        ):
            nearest_df = find_nearest_day_rows(
                updated_df.filter(has_neighbour),
                direction,
                self.closes.read,
                days,
                scratch,
            )
            closes_df = closes_df.unionByName(nearest_df)
        updated_df = updated_df.select(*_COIN_DAY, F.lit(True).alias("touched"))
        return (
            latest_per_group(closes_df, _COIN_DAY, QUOTE_ORDER)
            .join(updated_df, _COIN_DAY, "left")
            .withColumn(
                "affected", F.coalesce("touched", F.lag("touched").over(window))
            )
            .withColumn(
                "start",
                F.when(
                    F.lag("affected").over(window).isNull(),
                    F.lag(F.struct(*PRICED_QUOTE.names)).over(window),
                ),
            )
            .filter("affected")
            .select(*_COIN_DAY, "start")
        )

    def _repair(self, affected_df: DataFrame) -> None:
        days = collect_distinct_days(affected_df)
        keys_df = affected_df.select(_COIN_DAY)
        baseline_df = affected_df.filter(F.col("start").isNotNull()).select("start.*")
        quotes_df = (
            self.log.read(days)
            .join(keys_df, _COIN_DAY, "left_semi")
            .unionByName(baseline_df)
        )
        # Drop alerts on the baseline rows, whose true predecessors are not in this subset.
        alerts_df = self._large_moves(quotes_df).join(keys_df, _COIN_DAY, "left_semi")
        self.alerts.refresh_groups(alerts_df, keys_df, days)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("dt_partition")


class ChangeSinceClose(StreamJob):
    """Write each priced quote once to `live.quote_changes`, with its change since the coin's last
    close in `refined`, by default the lake's refined table.

    `state.newest_closes` has each coin's last close. New refined days are merged into it, and it is
    rebuilt if an old one changes. For a quote that is not newer than that close, the history is
    read backwards from the quote's day, and only until its coin has a close.
    """

    name = "change_since_close"
    rereads_increment = True

    def __init__(self, lake: Lake, refined: DataFrame | None = None):
        super().__init__(lake)
        self.refined = refined
        close_schema = build_struct(
            name=STRING, dt_partition=DATE, exchange_rate=DOUBLE, first_day=DATE
        )
        change_schema = extend(
            PRICED_QUOTE, close_date=DATE, close_rate=DOUBLE, perc_diff=DOUBLE
        )
        self.last_closes = lake.table("state", "newest_closes", close_schema)
        self.changes = lake.day_table("live", "quote_changes", change_schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return intraday.select_priced_quotes(stream_df)

    def apply(self, batch_df: DataFrame) -> None:
        scan_range = Reach.of(batch_df)
        refined_df = (
            self.lake.refined_rates.read() if self.refined is None else self.refined
        )
        files_by_day = group_files_by_day(refined_df, "dt_partition")
        state_df = self._last_closes(
            refined_df, files_by_day or {None: files.list_input_files(refined_df)}
        )
        batch_keys_df = batch_df.select(
            "name", utc_day("timestamp").alias("day")
        ).distinct()
        is_late = F.col("day").between(
            F.date_add("first_day", 1), F.col("dt_partition")
        )
        late_df = (
            batch_keys_df.join(state_df, "name")
            .filter(is_late)
            .withColumn("dt_partition", F.col("day"))
        )
        closes_df = state_df.join(batch_keys_df, "name", "left_semi").drop("first_day")
        with create_scratch_folder(self.lake.spark) as scratch:
            late_df = scratch.keep(late_df.select(*_COIN_DAY, "first_day"))
            start_day, end_day = late_df.agg(
                F.min("first_day"), F.max("dt_partition")
            ).first()
            if start_day and not files_by_day:
                # Without day partitions, every search iteration would be a full table scan.
                closes_df = closes_df.unionByName(
                    self._closes(refined_df).join(late_df, "name", "left_semi")
                )
            elif start_day:
                days = [
                    start_day + timedelta(offset)
                    for offset in range((end_day - start_day).days)
                ]
                earlier_df = find_nearest_day_rows(
                    late_df, BACK, partial(self._closes, refined_df), days, scratch
                )
                closes_df = closes_df.unionByName(earlier_df)
            closes_df = closes_df.withColumnsRenamed(
                {"name": "coin_name", "dt_partition": "date"}
            )
            changes_df = intraday.change_since_close(batch_df.distinct(), closes_df)
            self.changes.append_new(
                changes_df, "quote_id", scan_range.days, scan_range.hours
            )

    @staticmethod
    def _closes(refined: DataFrame, days: Sequence[Day] | None = None) -> DataFrame:
        df = (
            refined
            if days is None
            else refined.filter(build_day_filter("dt_partition", days))
        )
        df = priced(df).withColumnRenamed("coin_name", "name")
        return df.select(*_COIN_DAY, "exchange_rate")

    def _last_closes(
        self, refined: DataFrame, files_by_day: dict[Day, list[str]]
    ) -> DataFrame:
        spark = self.lake.spark
        metadata_path = f"{self.last_closes.path}_source.json"
        versions = {
            str(day): files.compute_version(paths)
            for day, paths in files_by_day.items()
            if paths
        }
        stored_versions = files.read_metadata(spark, metadata_path)
        if not stored_versions or not stored_versions.items() <= versions.items():
            files.write_note(spark, metadata_path, {})
            self.last_closes.replace(
                _get_latest_per_coin(self._closes(refined), None, ["dt_partition"])
            )
        elif new_days := [
            day for day in files_by_day if str(day) not in stored_versions
        ]:
            closes_df = self._closes(refined, new_days)
            state_df = self.last_closes.stored()
            self.last_closes.rewrite(
                _get_latest_per_coin(closes_df, state_df, ["dt_partition"])
            )
        if stored_versions != versions:
            files.write_note(spark, metadata_path, versions)
        return self.last_closes.read()

    def result(self) -> DataFrame:
        return self.changes.read().drop("dt_partition")


def _get_latest_per_coin(
    rows: DataFrame, last: DataFrame | None, order_by: Sequence[str]
) -> DataFrame:
    """Return each coin's latest row and `first_day` across new `rows` and the prior state `last`."""
    rows = rows.withColumn("first_day", F.col("dt_partition"))
    rows = rows if last is None else rows.unionByName(last)
    latest_row = F.max_by(
        F.struct(*rows.drop("first_day").columns), F.struct(*order_by)
    ).alias("newest")
    latest_df = rows.groupBy("name").agg(
        latest_row, F.min("first_day").alias("first_day")
    )
    return latest_df.select("newest.*", "first_day")


def _combine_with_or(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree, to limit expression depth for years of daily predicates."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return _combine_with_or(conditions[:mid]) | _combine_with_or(conditions[mid:])
