"""Distributed linear algebra on per-coin vectors with one entry per day.

Vector length is bounded by the number of calendar days; the number of vectors is unbounded. Each
task multiplies its local vectors with NumPy, and Spark combines the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.operators.calendar import history_window, with_calendar

TILE_SIZE = 256

_LANCZOS_BLOCK_SIZE = 16
_MAX_BASIS_SIZE = 128
_TOLERANCE = 1e-12


def build_daily_vectors(
    df: DataFrame, value_col: str, days_of: DataFrame, missing: float
) -> DataFrame:
    """Return each `coin_name` with its row count (`days`) and a dense `vector` holding one entry
    per date in `days_of`, in order: the coin's `value_col`, or `missing` if it has no row.
    """
    day_number = F.col("day_number")
    gap_days = (
        day_number - F.coalesce(F.lag(day_number).over(history_window()), F.lit(0)) - 1
    )
    segments = with_calendar(df, "date", days_of).select(
        "coin_name",
        day_number,
        "day_count",
        F.array_append(
            F.array_repeat(F.lit(missing), gap_days), F.col(value_col)
        ).alias("piece"),
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct(day_number, "piece")))[
        "piece"
    ]
    padding = F.array_repeat(F.lit(missing), F.max("day_count") - F.max(day_number))
    return segments.groupBy("coin_name").agg(
        F.count("*").alias("days"),
        F.concat(F.flatten(sorted_segments), padding).alias("vector"),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def dot(vector_col: str, weights: np.ndarray) -> Column:
    def multiply(vectors: pa.Array) -> pa.Array:
        return pa.array(as_matrix(vectors) @ weights)

    return F.arrow_udf(multiply, "double")(vector_col)


@dataclass(frozen=True)
class LeadingFactor:
    """A factor whose `weights` project a vector to its entry in the leading left singular vector."""

    weights: np.ndarray
    explained_share: float


def compute_leading_factor(vectors: DataFrame) -> LeadingFactor | None:
    """Compute the leading factor of all `vector`s, signed so their projections have a positive sum.

    Uses block Lanczos iteration. In each step Spark multiplies a small block by the matrix and its
    transpose, so the driver holds only a bounded number of vectors with one entry per day.
    `vectors` is read once per step. Returns None if there are no vectors.
    """
    first_row = vectors.select(F.size("vector")).first()
    if first_row is None:
        return None
    num_days = first_row[0]
    block = np.linalg.qr(
        np.random.default_rng(0).standard_normal((num_days, _LANCZOS_BLOCK_SIZE))
    )[0]
    basis = gram_basis = np.zeros((num_days, 0))
    while block.size:
        gram_block, day_sums, sum_of_squares = _multiply_gram_matrix(vectors, block)
        basis = np.hstack([basis, block])
        gram_basis = np.hstack([gram_basis, gram_block])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_basis)
        leading = eigenvectors[:, ::-1][:, :_MAX_BASIS_SIZE]
        basis = basis @ leading
        gram_basis = gram_basis @ leading
        eigenvalues = eigenvalues[::-1]
        residuals = (gram_basis - basis @ (basis.T @ gram_basis))[
            :, :_LANCZOS_BLOCK_SIZE
        ]
        if np.linalg.norm(residuals[:, 0]) <= _TOLERANCE * eigenvalues[0]:
            break
        block, singular_values, _ = np.linalg.svd(residuals, full_matrices=False)
        block = block[:, singular_values > _TOLERANCE * eigenvalues[0]]
        block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
    weights = basis[:, 0] / math.sqrt(eigenvalues[0])
    sign = -1.0 if day_sums @ weights < 0 else 1.0
    return LeadingFactor(sign * weights, float(eigenvalues[0] / sum_of_squares))


def _multiply_gram_matrix(
    vectors: DataFrame, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return M'M times `block`, M's column sums and M's sum of squares, where M is the matrix of
    all vectors."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(block), block.shape[1] + 2))
        for batch in batches:
            matrix = as_matrix(batch["vector"])
            total += np.column_stack(
                [
                    matrix.T @ (matrix @ block),
                    matrix.sum(axis=0),
                    (matrix**2).sum(axis=0),
                ]
            )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = vectors.select("vector").mapInArrow(
        multiply_partition, "cell long, value double"
    )
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    totals = cells["value"].to_numpy().reshape(len(block), -1)
    return totals[:, :-2], totals[:, -2], totals[:, -1].sum()


def find_correlated_pairs(
    vectors: DataFrame, max_coins: int, min_overlap: int, min_correlation: float
) -> DataFrame:
    """Return the pairs (`coin_a`, `coin_b`) highly correlated over their shared non-NaN entries.

    The result is exact. The coins, at most `max_coins`, are hashed into blocks; each task
    multiplies two blocks and emits only the pairs that meet both thresholds.
    """
    num_blocks = math.ceil(max_coins / TILE_SIZE)
    block = F.col("block")
    other_block = F.col("other")
    tiles = (
        vectors.withColumn("block", F.pmod(F.xxhash64("coin_name"), num_blocks))
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))
        )
        .withColumns(
            {
                "row": F.least(block, other_block),
                "column": F.greatest(block, other_block),
            }
        )
    )

    def correlate_tile(tile: tuple[pa.Scalar, pa.Scalar], table: pa.Table) -> pa.Table:
        left, right = (
            table.filter(pc.equal(table["block"], block_id)) for block_id in tile
        )
        is_match = np.zeros((len(left), len(right)), bool)
        if is_match.size:
            overlap, correlation = _pearson(
                as_matrix(left["vector"]), as_matrix(right["vector"])
            )
            is_match = (overlap >= min_overlap) & (correlation >= min_correlation)
        a, b = np.nonzero(np.triu(is_match, 1) if tile[0] == tile[1] else is_match)
        return pa.table(
            {"coin_a": left["coin_name"].take(a), "coin_b": right["coin_name"].take(b)}
        )

    return tiles.groupBy("row", "column").applyInArrow(
        correlate_tile, "coin_a string, coin_b string"
    )


def _pearson(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row pair's non-NaN overlap count and correlation over it (NaN if undefined)."""
    (x, has_x), (y, has_y) = (
        (
            np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True)),
            1.0 - np.isnan(side),
        )
        for side in (left, right)
    )
    overlap = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / overlap
        sq_dev_y = sum_sq_y - sum_y**2 / overlap
        # A constant series leaves only rounding error, far below this fraction of its sum of squares.
        is_defined = (sq_dev_x > 1e-13 * sum_sq_x) & (sq_dev_y > 1e-13 * sum_sq_y)
        correlation = (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(sq_dev_x * sq_dev_y)
    return overlap, np.where(is_defined, correlation, np.nan)
