"""Apply Python functions to Arrow batches in slices to keep task memory bounded."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratelake.llm.frames import BATCH_BYTES, ARROW_BATCH_BYTES_CONF

SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` on batches of `BATCH_BYTES`, releasing unused memory after each task.

    An executor holds several off-heap copies of each batch and reuses its Python workers across
    tasks. Spark reads the batch size limit only when the caller triggers an action, so it stays
    set on the session. An existing limit is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(ARROW_BATCH_BYTES_CONF, f"{BATCH_BYTES}b")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[str],
    output_schema: str | StructType,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to each row's `input_cols` and return the `keep` columns plus its outputs."""
    return map_slices(
        df,
        partial(map, func),
        input_cols,
        output_schema,
        keep,
        _text_sizes,
        SLICE_BYTES,
    )


def map_slices(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_schema: str | StructType,
    keep: Sequence[str],
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray],
    slice_bytes: int,
) -> DataFrame:
    """Like `map_rows`, but `func` takes one list per input column, covering a slice of about
    `slice_bytes` as measured by `get_row_sizes`."""
    output_struct = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_types = to_arrow_schema(output_struct).types
    schema = StructType([*(df.schema[name] for name in keep), *output_struct])
    column_names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch, get_row_sizes(batch), slice_bytes):
                results = func(*(batch_slice[name].to_pylist() for name in input_cols))
                output_arrays = map(pa.array, zip(*results), arrow_types)
                yield pa.record_batch(
                    [*(batch_slice[name] for name in keep), *output_arrays],
                    column_names,
                )

    return map_batches(
        df.select(*dict.fromkeys([*keep, *input_cols])), process_partition, schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Call `func` with batches of complete, sorted groups and their group boundary offsets.

    Unlike `applyInArrow`, this has no per-group overhead. The caller must bound the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            bounds = _group_bounds(batch, keys)
            if len(bounds) > 2:
                yield from func(batch.slice(0, bounds[-2]), bounds[:-1])
            pending = [batch.slice(bounds[-2])]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length lists with no nulls to a float64 matrix with one row per list."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(vectors), -1 if len(values) else 0)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - sizes.cumsum())[range_indices],
    )


def _group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.zeros(len(batch) - 1, bool)
    for key in keys:
        key_changed |= pc.not_equal(batch[key][:-1], batch[key][1:]).to_numpy(
            zero_copy_only=False
        )
    return np.r_[0, np.flatnonzero(key_changed) + 1, len(batch)]


def _text_sizes(batch: pa.RecordBatch) -> np.ndarray:
    row_sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if pa.types.is_binary(column.type) or pa.types.is_string(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return row_sizes


def _iter_slices(
    batch: pa.RecordBatch, row_sizes: np.ndarray, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    cumulative_bytes = np.cumsum(row_sizes + _ROW_OVERHEAD_BYTES, dtype=np.int64)
    starts = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)
