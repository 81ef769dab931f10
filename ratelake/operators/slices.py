"""Range partitioning into slices of similar size, regardless of the data distribution.

A window over a hot key runs in a single task. Slicing the key spreads it over many tasks, with
little state to carry across slice boundaries. Boundaries are rows sampled from the data by hash, so
they adapt to bursts and are deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ratelake.operators.ranking import top_n
from ratelake.session import get_shuffle_partitions

SLICE = "_slice"

# Approximate minimum number of rows per slice. Small tables get fewer slices.
SLICE_ROWS = 512

# Slices are hash-partitioned, so each task needs several for the load to be balanced.
_SLICES_PER_TASK = 8

# Oversampling factor: only every nth sampled row becomes a boundary, which evens out slice sizes.
_SAMPLES_PER_SLICE = 8


class Slices:
    """Range partitions of `rows` by the `order` columns, numbered from 0 to `last`.

    Every slice but the last ends with a boundary row (a cut). Rows that are equal in all `order`
    columns share a slice. Boundaries are serialized as JSON, which loses timestamp precision, so
    pass timestamps as microseconds.

    Rows are sampled by the hash of `sample_by`, a nearly unique column. The sample is collected to
    the driver, and its size is bounded in proportion to the number of shuffle partitions. It only
    affects how work is split, never the result.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        sample_by: str,
        slice_rows: int = SLICE_ROWS,
    ):
        self._key = F.struct(*order)
        max_samples = (
            _SAMPLES_PER_SLICE
            * _SLICES_PER_TASK
            * get_shuffle_partitions(rows.sparkSession)
        )
        uniform_hash = F.shiftrightunsigned(F.xxhash64(sample_by), 32) / 2**32
        candidates = rows.filter(uniform_hash < _SAMPLES_PER_SLICE / slice_rows).select(
            self._key.alias("k")
        )
        key_hash = F.xxhash64("k")
        sample = candidates.groupBy(F.pmod(key_hash, max_samples)).agg(
            F.min_by("k", key_hash).alias("k")
        )
        sorted_keys = top_n(sample, ["k"], max_samples).select(F.to_json("k")).collect()
        self._cuts = [
            row[0] for row in sorted_keys[_SAMPLES_PER_SLICE - 1 :: _SAMPLES_PER_SLICE]
        ]
        self._array_type = ArrayType(candidates.schema["k"].dataType)
        self.last = len(self._cuts)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE`, the number of boundaries below each row, using a bitwise binary search."""
        slice_id = F.col(SLICE)
        rows = rows.withColumns({SLICE: F.lit(0), "_key": self._key})
        for step in (2**bit for bit in reversed(range(self.last.bit_length()))):
            midpoint = F.get(self._array(self._cuts[step - 1 :: 2 * step]), slice_id)
            bit = F.when(midpoint < F.col("_key"), 1).otherwise(0)
            rows = rows.withColumn(SLICE, 2 * slice_id + bit)
        return rows.drop("_key")

    def previous_cut(self) -> Column:
        """Return the `order` columns of the previous slice's last row; null in the first slice."""
        return F.get(self._array(self._cuts), F.col(SLICE) - 1)

    def _array(self, boundaries: list[str]) -> Column:
        """Build an array from one JSON literal, so all boundaries reach the JVM in one call."""
        return F.from_json(F.lit(f"[{','.join(boundaries)}]"), self._array_type)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample_by: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add `previous`, the `order` columns of the preceding row in the group; null for the first.

    This is a skew-safe `lag` that takes one shuffle. Keys must not be null.
    """
    slices = Slices(rows, [*keys, *order], sample_by, slice_rows)
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    boundary = F.col("_cut")
    same_group = F.struct(*(boundary[name].alias(name) for name in keys)) == F.struct(
        *keys
    )
    return (
        slices.assign(rows)
        .withColumn("previous", F.lag(F.struct(*order)).over(slice_window))
        .withColumn("_cut", slices.previous_cut())
        .withColumn(
            "previous",
            F.coalesce("previous", F.when(same_group, boundary.dropFields(*keys))),
        )
        .drop(SLICE, "_cut")
    )


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample_by: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add each row's zero-based `position` in its group, and the `group_size`.

    This is a skew-safe `row_number`. One count per group and slice is broadcast, so `keys` must be
    low-cardinality (such as days) and non-null. `rows` is read three times.
    """
    sliced = Slices(rows, [*keys, *order], sample_by, slice_rows).assign(rows)
    group_window = Window.partitionBy(*keys)
    slice_size = F.col("count")
    offsets = (
        sliced.groupBy(*keys, SLICE)
        .count()
        .select(
            *keys,
            SLICE,
            (F.sum(slice_size).over(group_window.orderBy(SLICE)) - slice_size).alias(
                "position"
            ),
            F.sum(slice_size).over(group_window).alias("group_size"),
        )
    )
    local_position = (
        F.row_number().over(Window.partitionBy(*keys, SLICE).orderBy(*order)) - 1
    )
    joined = sliced.join(F.broadcast(offsets), [*keys, SLICE])
    return joined.withColumn("position", F.col("position") + local_position).drop(SLICE)
