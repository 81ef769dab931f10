"""Column expressions for arrays and maps."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def deduplicate_map_entries(map_col: Column) -> Column:
    """Return a map's (key, value) entries, keeping only the last entry for each key.

    Spark's JSON parser preserves duplicate keys. Duplicates are rare, so a map is only sorted
    when it contains any.
    """

    def deduplicate(entries: Column) -> Column:
        key_positions = F.transform(
            entries, lambda e, i: F.struct(e["key"].alias("key"), i.alias("at"))
        )

        def keep_last_per_key(sorted_positions: Column) -> Column:
            last_positions = F.filter(
                sorted_positions,
                lambda p, i: ~p["key"].eqNullSafe(
                    F.get(sorted_positions, i + 1)["key"]
                ),
            )
            return F.transform(last_positions, lambda p: F.get(entries, p["at"]))

        has_duplicates = F.size(F.array_distinct(entries["key"])) < F.size(entries)
        return F.when(
            has_duplicates, let(F.sort_array(key_positions), keep_last_per_key)
        ).otherwise(entries)

    return let(F.map_entries(map_col), deduplicate)


def array_median(values: Column) -> Column:
    """Return the exact median of a small array with no nulls, or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
