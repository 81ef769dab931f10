"""Daily top-N rankings over the full history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.analytics.exploration import TOP_N
from ratelake.analytics.returns import compute_daily_returns
from ratelake.operators.calendar import build_calendar
from ratelake.operators.ranking import descending_order, top_n_per_group
from ratelake.session import materialize

RANKED_MEASURES = ("market_cap", "supply_ammount", "volume_exchanged", "exchange_rate")


def compute_daily_rankings(
    refined: DataFrame, measures: Sequence[str] = RANKED_MEASURES, n: int = TOP_N
) -> DataFrame:
    """Return the top `n` coins per date and measure in a single scan."""
    unpivoted = refined.unpivot(
        ["date", "coin_name"], list(measures), "measure", "value"
    )
    ranked = top_n_per_group(
        unpivoted, ["date", "measure"], descending_order("value"), n
    )
    return ranked.select("date", "measure", "position", "coin_name", "value")


def find_daily_movers(refined: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each date's top `n` gainers and losers relative to the previous calendar day."""
    daily_return = F.col("daily_return")
    movers = (
        compute_daily_returns(refined)
        .filter(daily_return != 0)
        .select(
            "date",
            F.when(daily_return > 0, "gainer").otherwise("loser").alias("side"),
            "coin_name",
            daily_return,
            F.abs(daily_return).alias("size"),
        )
    )
    ranked = top_n_per_group(movers, ["date", "side"], descending_order("size"), n)
    return ranked.select("date", "side", "position", "coin_name", "daily_return")


def compute_top_n_turnover(refined: DataFrame, n: int = TOP_N) -> DataFrame:
    """Find coins that enter or leave the top `n` by market cap between consecutive loaded days.

    A coin's rank on its day outside the top `n` is computed by counting the coins ahead of it,
    avoiding a full sort. There are at most 2n entries and exits per day, few enough to broadcast.
    """
    caps = refined.filter(F.col("market_cap").isNotNull()).select(
        "date", "coin_name", "market_cap"
    )
    top_coins = top_n_per_group(caps, ["date"], descending_order("market_cap"), n)
    transitions = materialize(_find_entries_and_exits(top_coins, refined))

    is_entry = F.col("movement") == "entered"
    outside_day = F.when(is_entry, F.col("previous_date")).otherwise(F.col("date"))
    lookup_keys = transitions.select(outside_day.alias("date"), "coin_name")
    outside_caps = caps.join(
        F.broadcast(lookup_keys), ["date", "coin_name"], "left_semi"
    )
    outside_ranks = _compute_market_cap_ranks(caps, outside_caps).toDF(
        "outside_day", "coin_name", "outside_position"
    )

    inside_position = F.col("inside_position")
    outside_position = F.col("outside_position")
    return (
        transitions.withColumn("outside_day", outside_day)
        .join(F.broadcast(outside_ranks), ["outside_day", "coin_name"], "left")
        .select(
            "date",
            "coin_name",
            "previous_date",
            "movement",
            F.when(is_entry, inside_position)
            .otherwise(outside_position)
            .alias("position"),
            F.when(is_entry, outside_position)
            .otherwise(inside_position)
            .alias("previous_position"),
        )
    )


def _find_entries_and_exits(top_coins: DataFrame, refined: DataFrame) -> DataFrame:
    """Find top-N entries and exits. Each row yields a candidate entry on its date and a candidate
    exit on the next. A coin with both for the same date pair stayed in, so both are dropped.
    """

    def build_candidate(
        movement: str, previous_date_column: str, date_column: str
    ) -> Column:
        return F.struct(
            F.lit(movement).alias("movement"),
            F.col(previous_date_column).alias("previous_date"),
            F.col(date_column).alias("date"),
        )

    candidates = F.array(
        build_candidate("entered", "previous_day", "date"),
        build_candidate("left", "date", "next_day"),
    )
    return (
        top_coins.join(F.broadcast(build_calendar(refined, "date")), "date")
        .select("coin_name", "position", F.inline(candidates))
        .dropna(subset=["previous_date", "date"])
        .groupBy("date", "previous_date", "coin_name")
        .agg(
            F.count("*").alias("claims"),
            F.min("movement").alias("movement"),
            F.min("position").alias("inside_position"),
        )
        .filter(F.col("claims") == 1)
    )


def _compute_market_cap_ranks(caps: DataFrame, targets: DataFrame) -> DataFrame:
    """Rank each row of `targets` by market cap among the `caps` rows with the same date."""
    peers = caps.toDF("date", "rival", "rival_cap")
    cap = F.col("market_cap")
    peer_cap = F.col("rival_cap")
    ranks_at_or_above = (peer_cap > cap) | (
        (peer_cap == cap) & (F.col("rival") <= F.col("coin_name"))
    )
    return (
        peers.join(F.broadcast(targets), "date")
        .filter(ranks_at_or_above)
        .groupBy("date", "coin_name")
        .agg(F.count("*").cast("int"))
    )
