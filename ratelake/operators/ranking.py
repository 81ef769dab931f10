"""Top-N operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def descending_order(
    measure: Column | str, tie_breaker: str = "coin_name"
) -> list[Column]:
    """Order by `measure` descending with nulls last, then by `tie_breaker` ascending."""
    return [F.desc_nulls_last(measure), F.asc(tie_breaker)]


def top_n(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top `n` rows. Each task keeps its local top `n`, and only those are merged."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `position`.

    Spark limits each group to `n` rows per task before the shuffle, so a hot key costs no more
    than any other. This applies for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`,
    1000 by default.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per group: the one with the greatest values in the `order` columns."""
    return top_n_per_group(df, keys, [F.desc(column) for column in order], 1).drop(
        "position"
    )
