"""Find a coin's previous or next day in a day-partitioned table without a full scan."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.sources.files import ScratchFolder

BACK, AHEAD = -1, 1
_SEARCH_GROWTH_FACTOR = 4


def find_nearest_day_rows(
    keys_df: DataFrame,
    direction: int,
    read_partitions: Callable[[list[date]], DataFrame],
    days: Sequence[date],
    scratch: ScratchFolder,
) -> DataFrame:
    """For each `name` and `dt_partition` in `keys_df`, return the rows of that coin's nearest
    other day in `direction`. The result may contain additional rows.

    `read_partitions` loads a subset of the table's `days`. The search range grows exponentially
    (1, 4, 16, ... days) and only for keys that are still unmatched, so it reads at most four times
    a coin's gap. Callers should exclude coins that have no such day.
    """
    result_dfs, searched_gap, max_gap = [], 0, 1
    keys_df = keys_df.select(
        F.col("name").alias("coin"), F.col("dt_partition").alias("day")
    )
    while pending := keys_df.groupBy("day").agg(F.min("coin"), F.max("coin")).collect():
        pending_days, min_coins, max_coins = zip(*pending)
        gaps = [
            ((candidate - day).days * direction, candidate)
            for day in pending_days
            for candidate in days
        ]
        if not (
            gaps := [(gap, candidate) for gap, candidate in gaps if gap > searched_gap]
        ):
            break
        max_gap = max(max_gap, min(gaps)[0])
        df = read_partitions(
            sorted({candidate for gap, candidate in gaps if gap <= max_gap})
        )
        # When files are sorted by coin, the range predicate enables Parquet data skipping.
        df = df.filter(F.col("name").between(min(min_coins), max(max_coins)))
        same_coin = F.col("name") == F.col("coin")
        result_dfs.append(scratch.keep(df.join(keys_df, same_coin, "left_semi")))
        is_in_range = (F.datediff("dt_partition", "day") * direction).between(
            1, max_gap
        )
        keys_df = keys_df.join(result_dfs[-1], same_coin & is_in_range, "left_anti")
        searched_gap, max_gap = max_gap, _SEARCH_GROWTH_FACTOR * max_gap
    return reduce(DataFrame.unionByName, result_dfs or [read_partitions([])])
