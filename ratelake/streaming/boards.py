"""Live tables that hold the latest state of each coin.

Selecting the latest quote is order-independent and idempotent, so these jobs need no
deduplication state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.analytics.exploration import TOP_N
from ratelake.analytics.intraday import is_priced
from ratelake.functions.measures import BILLION, scale_to_unit
from ratelake.functions.utc import utc_day
from ratelake.operators.ranking import (
    descending_order,
    latest_per_group,
    top_n_per_group,
)
from ratelake.plans.lake import Lake
from ratelake.schemas import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP, build_struct
from ratelake.session import create_scratch_folder
from ratelake.sources.files import ScratchFolder
from ratelake.sources.tables import (
    Day,
    DayPartitionedTable,
    collect_distinct_days,
    build_day_filter,
)
from ratelake.streaming.runner import StreamJob

QUOTE_ORDER = ("timestamp", "quote_id")
# A day partition of closing quotes is compacted once it exceeds this many appends.
MAX_APPENDS = 8
# Number of largest caps per day, including superseded ones, to check first for the top ten.
SHORTLIST = 500

_COIN_DAY = ["name", "day"]


def append_closing_quotes(
    table: DayPartitionedTable, newest: DataFrame, max_appends: int
) -> list[Day]:
    """Append a micro-batch's latest quote per coin and day, and return the days written.

    Superseded quotes remain until their partition exceeds `max_appends` writes and is compacted.
    """
    existing_days = set(table.days())
    days = table.append(newest)
    if days_to_compact := [
        day for day in days if day in existing_days and table.writes(day) > max_appends
    ]:
        table.rewrite(
            latest_per_group(
                table.stored(days_to_compact), ["name", table.day_column], QUOTE_ORDER
            ),
            days_to_compact,
        )
    return days


class LatestQuotes(StreamJob):
    """Upsert each coin's most recent priced quote into `live.latest_quotes`.

    Only coins in the micro-batch are compared. The write is skipped if none has a newer quote.
    """

    name = "latest_quotes"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        measures = dict.fromkeys(("rate", "vol", "cap"), DOUBLE)
        schema = build_struct(
            name=STRING, quote_id=LONG, timestamp=TIMESTAMP, **measures
        )
        self.board = lake.table("live", "latest_quotes", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        measures = ("rates.rate", "rates.vol", "rates.cap")
        return stream_df.filter(is_priced()).select(
            "name", "quote_id", "timestamp", *measures
        )

    def apply(self, batch_df: DataFrame) -> None:
        stored_df = self.board.stored()
        latest_df = latest_per_group(batch_df, ["name"], QUOTE_ORDER)
        if stored_df is None:
            self.board.replace(latest_df)
            return
        with create_scratch_folder(self.lake.spark) as scratch:
            # Once Spark knows the micro-batch is small, it joins without shuffling the target table.
            latest_df, sort_key, stored_key = (
                scratch.keep(latest_df),
                F.struct(*QUOTE_ORDER),
                F.col("shown"),
            )
            matched_df = stored_df.join(latest_df, "name", "left_semi").select(
                "name", sort_key.alias("shown")
            )
            updates_df = latest_df.join(matched_df, "name", "left").filter(
                stored_key.isNull() | (sort_key > stored_key)
            )
            updates_df = scratch.keep(updates_df.drop("shown"))
            if not updates_df.isEmpty():
                self.board.rewrite(
                    stored_df.join(updates_df, "name", "left_anti").unionByName(
                        updates_df
                    )
                )

    def result(self) -> DataFrame:
        return self.board.read()


class DailyTopTen(StreamJob):
    """Maintain `live.top_ten`: the top ten coins per UTC day by latest market cap.

    When a cap falls, any other coin can move up, so every coin's latest cap is stored as state.
    Each micro-batch appends its own caps, usually without rewriting or shuffling those of other coins.
    """

    name = "daily_top_ten"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        caps_schema = build_struct(
            name=STRING, quote_id=LONG, timestamp=TIMESTAMP, cap=DOUBLE, day=DATE
        )
        ranking_schema = build_struct(
            day=DATE, position=INT, coin_name=STRING, market_cap_billion=DOUBLE
        )
        self.caps = lake.day_table("state", "closing_caps", caps_schema, by="day")
        self.ranking = lake.day_table(
            "live", "top_ten", ranking_schema, "position", by="day"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        caps_df = stream_df.select(
            "name", "quote_id", "timestamp", "rates.cap"
        ).dropna()
        return caps_df.withColumn("day", utc_day("timestamp"))

    def apply(self, batch_df: DataFrame) -> None:
        days = append_closing_quotes(
            self.caps, latest_per_group(batch_df, _COIN_DAY, QUOTE_ORDER), MAX_APPENDS
        )
        uncompacted_days = [day for day in days if self.caps.writes(day) > 1]
        output_columns = {
            "coin_name": F.col("name"),
            "market_cap_billion": scale_to_unit("cap", BILLION),
        }
        with create_scratch_folder(self.lake.spark) as scratch:
            caps_df = self.caps.read(set(days).difference(uncompacted_days))
            if uncompacted_days:
                caps_df = caps_df.unionByName(
                    self._contenders(uncompacted_days, scratch)
                )
            self.ranking.replace(
                _get_daily_top_by_cap(caps_df, TOP_N).withColumns(output_columns)
            )

    def _contenders(self, days: list[Day], scratch: ScratchFolder) -> DataFrame:
        """Return a superset of the top ten current caps for days that also hold superseded rows.

        If at least ten rows on a day's shortlist are current, no cap below it can reach the top ten.
        """
        caps_df = self.caps.read(days)
        shortlist_df = F.broadcast(
            scratch.keep(_get_daily_top_by_cap(caps_df, SHORTLIST))
        )
        latest_df = latest_per_group(
            caps_df.join(shortlist_df, _COIN_DAY, "left_semi"), _COIN_DAY, QUOTE_ORDER
        )
        candidates_df = scratch.keep(
            latest_df.join(shortlist_df, [*_COIN_DAY, *QUOTE_ORDER], "left_semi")
        )
        resolved_days = collect_distinct_days(
            candidates_df.groupBy("day").count().filter(F.col("count") >= TOP_N), "day"
        )
        fallback_df = latest_per_group(
            self.caps.read(set(days).difference(resolved_days)), _COIN_DAY, QUOTE_ORDER
        )
        return candidates_df.filter(build_day_filter("day", resolved_days)).unionByName(
            fallback_df
        )

    def result(self) -> DataFrame:
        return self.ranking.read()


def _get_daily_top_by_cap(caps_df: DataFrame, n: int) -> DataFrame:
    return top_n_per_group(caps_df, ["day"], descending_order("cap", "name"), n)
