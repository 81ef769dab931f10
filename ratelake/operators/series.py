"""Recurrences over each coin's history that window functions cannot express.

Spark packs each history into arrays, whose length is bounded by the number of calendar days. NumPy
then iterates over the time steps, vectorized across thousands of coins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ratelake.schemas import DOUBLE


def pack_histories(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `coin_name`, with `date` and each of `columns` as arrays in date order."""
    days = F.sort_array(F.collect_list(F.struct("date", *columns)))
    packed = df.groupBy("coin_name").agg(days.alias("days"))
    return packed.select("coin_name", *(f"days.{name}" for name in ("date", *columns)))


def unpack_histories(histories: DataFrame, *columns: str) -> DataFrame:
    """Explode the output of `pack_histories` back into one row per coin and date."""
    return histories.select("coin_name", F.inline(F.arrays_zip("date", *columns)))


def smooth_exponentially(
    values: Column | str, alpha: float, warm_up: int = 1
) -> Column:
    """Apply exponential smoothing to an array of non-null doubles.

    The first `warm_up` results are cumulative means. Each later result is
    `alpha * value + (1 - alpha) * previous_result`.
    """

    def smooth(series: pa.Array) -> pa.Array:
        offsets, flat = to_offsets_and_values(series)
        result = np.empty_like(flat)
        for step, (_, idx) in enumerate(steps(offsets)):
            weight = 1 / (step + 1) if step < warm_up else alpha
            result[idx] = (
                weight * flat[idx] + (1 - weight) * result[idx - 1]
                if step
                else flat[idx]
            )
        return pa.ListArray.from_arrays(offsets, result)

    return F.arrow_udf(smooth, ArrayType(DOUBLE))(values)


def to_offsets_and_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list column to zero-based offsets and flattened values."""
    lengths = pc.list_value_length(lists).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return offsets, pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def steps(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each step, yield the indices of the lists that reach it and of their flattened values."""
    lengths = np.diff(offsets)
    for step in range(lengths.max(initial=0)):
        active_lists = np.flatnonzero(lengths > step)
        yield active_lists, offsets[active_lists] + step
