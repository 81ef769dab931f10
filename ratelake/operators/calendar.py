"""Calendar and date-window operators.

A table with one row per day stays small regardless of the lake's size. Only such tables are
broadcast or used in unpartitioned windows here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def build_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return the distinct dates with `day_number`, `day_count`, `previous_day` and `next_day`."""
    date_window = Window.orderBy(date_col)
    dates_df = df.select(date_col).distinct()
    return dates_df.withColumns(
        {
            "day_number": F.row_number().over(date_window),
            "day_count": F.count("*").over(Window.partitionBy()).cast("int"),
            "previous_day": F.lag(date_col).over(date_window),
            "next_day": F.lead(date_col).over(date_window),
        }
    )


def with_calendar(
    df: DataFrame, date_col: str, days_of: DataFrame | None = None
) -> DataFrame:
    """Join `df` to a calendar built from the dates in `days_of`, which defaults to `df`."""
    return df.join(
        F.broadcast(build_calendar(df if days_of is None else days_of, date_col)),
        date_col,
    )


def filter_to_matching_days(
    df: DataFrame, other: DataFrame, date_col: str
) -> DataFrame:
    """Return the rows of `df` whose date also occurs in `other`."""
    return df.join(
        F.broadcast(other.select(date_col).distinct()), date_col, "left_semi"
    )


def last_day(df: DataFrame, date_col: str) -> Column:
    """Return the latest date in `df` as a scalar subquery."""
    return df.agg(F.max(date_col)).scalar()


def history_window(key_col: str = "coin_name", date_col: str = "date") -> WindowSpec:
    """Return a date-ordered window per key, for tables with at most a few rows per key and day."""
    return Window.partitionBy(key_col).orderBy(F.unix_date(date_col))


def trailing_days_window(
    days: int, key_col: str = "coin_name", date_col: str = "date"
) -> WindowSpec:
    """Return a per-key window of `days` calendar days ending on the current row's date."""
    return history_window(key_col, date_col).rangeBetween(1 - days, Window.currentRow)


def rolling_sum_and_count(
    value: Column, start_offset: int, end_offset: int
) -> tuple[Column, Column]:
    """Return the sum and count of a coin's non-null values between two day offsets, inclusive.

    Both are differences of running totals, so the cost is independent of window size. The sum is
    only as precise as those totals, which suits model features but not reported prices.
    """

    def get_running_totals(offset: int) -> tuple[Column, Column]:
        cumulative_window = history_window().rangeBetween(
            Window.unboundedPreceding, offset
        )
        return F.coalesce(F.sum(value).over(cumulative_window), F.lit(0.0)), F.count(
            value
        ).over(cumulative_window)

    total, count = get_running_totals(end_offset)
    if start_offset == Window.unboundedPreceding:
        return total, count
    preceding_total, preceding_count = get_running_totals(start_offset - 1)
    return total - preceding_total, count - preceding_count


def rolling_mean(value: Column, start_offset: int, end_offset: int) -> Column:
    """Compute the mean from `rolling_sum_and_count`; null if the window has no non-null values."""
    return F.try_divide(*rolling_sum_and_count(value, start_offset, end_offset))


def with_run_id(df: DataFrame, window: WindowSpec, continues_run: Column) -> DataFrame:
    """Add a `run` id that increments at each row where `continues_run` is false or null."""
    run_start_flag = (~F.coalesce(continues_run, F.lit(False))).cast("int")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("run", run_start_flag).withColumn(
        "run", F.sum("run").over(cumulative_window)
    )


def join_as_of_day(
    df: DataFrame,
    facts_df: DataFrame,
    key_col: str,
    date_col: str,
    value_cols: Sequence[str],
    *,
    same_day: bool = True,
) -> DataFrame:
    """As-of join `value_cols` from each key's latest fact up to the row's date, with no age limit.

    Both sides must have `key_col` and `date_col`, and `facts_df` must have one row per key and
    date. If `same_day` is false, only earlier dates match. The two sides are unioned and scanned
    in a single window pass, which avoids a many-to-many join.
    """
    fact_structs_df = facts_df.select(
        key_col, date_col, F.struct(*value_cols).alias("_fact")
    )
    is_left_row = F.col("_fact").isNull()
    as_of_window = (
        Window.partitionBy(key_col)
        .orderBy(date_col, is_left_row if same_day else ~is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(fact_structs_df, allowMissingColumns=True)
        .withColumn("_match", F.last("_fact", ignorenulls=True).over(as_of_window))
        .filter(is_left_row)
        .select(*df.columns, "_match.*")
    )
