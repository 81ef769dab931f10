"""Table maintenance jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.sources.tables import Day, DayPartitionedTable


class LostRowsError(RuntimeError):
    """Raised when a rewrite is aborted because it would lose existing rows."""


def compact(
    table: DayPartitionedTable, key: str = "quote_id", days: Sequence[Day] | None = None
) -> None:
    """Compact `days` (default: all) into a few evenly sized files, dropping exact duplicates.

    The output is staged first and published only if every partition retains all its keys.
    """
    existing_df = table.stored(days)
    if existing_df is None:
        return
    staged = table.stage(existing_df.distinct())
    if not _find_missing_keys(
        staged.rows, existing_df, [key, table.day_column]
    ).isEmpty():
        staged.folder.remove()
        raise LostRowsError(
            f"Compacting {table.name} would lose a {key}; nothing was replaced."
        )
    table.publish(staged)
    staged.folder.remove()


def _find_missing_keys(
    new_df: DataFrame, old_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return the keys only in `old_df`. Unlike an anti join, this is null-safe and deduplicates."""
    new_keys_df = new_df.select(*key_columns, F.lit(True).alias("kept"))
    all_keys_df = new_keys_df.unionByName(
        old_df.select(*key_columns, F.lit(False).alias("kept"))
    )
    return (
        all_keys_df.groupBy(key_columns)
        .agg(F.bool_or("kept").alias("kept"))
        .filter(~F.col("kept"))
    )
