"""Running totals over arbitrarily large groups, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.llm.frames import store
from ratelake.session import get_shuffle_partitions
from ratelake.sources.files import ScratchFolder


def with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
    folder: ScratchFolder | None = None,
) -> DataFrame:
    """Add `offset` (the sum of `weight`) and `rank` (the row count), both computed over the
    preceding rows in each group.

    Rows are range-partitioned and only per-partition totals are combined, so no task has to process
    a whole group. There is one total per shuffle partition and group, so `group_cols` must have low
    cardinality. They must also be non-null. `df` is read twice, first to sample the range bounds.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *group_cols, *order_cols
    )
    partitioned_df = store(
        partitioned_df.withColumns(
            {"_range": F.spark_partition_id(), "offset": weight}
        ),
        folder,
    )
    partitioned_df = partitioned_df.withColumn("rank", F.lit(1))
    key_cols = [*group_cols, "_range"]
    sum_cols = ("offset", "rank")

    def sum_preceding(
        name: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(name).over(preceding_window), F.lit(0))

    totals_df = (
        partitioned_df.groupBy(key_cols)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .coalesce(1)
    )
    base_offsets_df = totals_df.select(
        *key_cols,
        *(
            sum_preceding(name, group_cols, ["_range"]).alias(f"_{name}")
            for name in sum_cols
        ),
    )
    return (
        partitioned_df.join(F.broadcast(base_offsets_df), key_cols)
        .withColumns(
            {
                name: F.col(f"_{name}") + sum_preceding(name, key_cols, order_cols)
                for name in sum_cols
            }
        )
        .drop("_range", "_offset", "_rank")
    )
