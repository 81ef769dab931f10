"""PCA whitening of vectors, fitted on the distinct vectors and their counts.

Vectors are deduplicated before the shuffle and weighted either by count or uniformly. Each task
computes the weighted outer products of its centred vectors, and Spark sums the partial matrices by
row, so the driver receives a single matrix regardless of the number of tasks. Each distinct vector
is whitened once, and only vectors with duplicates are joined back to their rows.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.llm.batches import from_matrix, map_batches, to_matrix
from ratelake.llm.frames import digest, store
from ratelake.operators.skew import salted_lookup
from ratelake.session import create_scratch_folder

# Components with less than this fraction of the largest variance contain only rounding error.
_MIN_VARIANCE = 1e-11
# Summing the squares of larger entries could overflow a double.
_MAX_ABS_ENTRY = 1e140


@dataclass(frozen=True)
class WhiteningModel:
    """The `mean` of the fitted vectors, and their leading unit eigenvectors as columns of `axes`.

    `variances` are the corresponding eigenvalues in descending order, `trace` is the sum of all
    eigenvalues, and `weight` is the total weight, which is also the covariance denominator.
    """

    weight: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    trace: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.trace

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.axes / np.sqrt(self.variances))


@dataclass(frozen=True)
class WhiteningResult:
    """The output `rows` (`vec_id`, `vector`, `whitened`) and the fitted `model`.

    `identity_error` is the maximum absolute difference between the identity matrix and the output
    covariance, computed with the same weights as the fit.
    """

    rows: DataFrame
    model: WhiteningModel
    identity_error: float


def whiten(
    embeddings: DataFrame,
    components: int | None = None,
    weights: Literal["count", "one"] = "count",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> WhiteningResult:
    """Fit and apply PCA whitening to all vectors, keeping at most `components` dimensions.

    With `weights="one"`, all distinct vectors have equal weight regardless of duplicates.
    Zero-variance components cannot be scaled and are dropped, so a single distinct vector yields
    empty arrays. The basis for equal eigenvalues is arbitrary; each axis is oriented so that its
    largest-magnitude entry is positive.

    Rows are dropped if the vector is null or empty, has a null, non-finite or huge (1e140) entry,
    or does not have the most common length (ties go to the longest). Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input returns no rows. The driver holds one
    d x d matrix, where d is the vector length.
    """
    if weights not in ("count", "one") or (components is not None and components < 1):
        raise ValueError(
            "weights must be 'count' or 'one', and components must be positive"
        )
    vectors_df = _prepare_vectors(embeddings, id_col, vector_col)
    weight = F.col("copies") if weights == "count" else F.lit(1)
    with create_scratch_folder(vectors_df.sparkSession) as scratch_dir:
        distinct_df = store(_deduplicate_vectors(vectors_df), scratch_dir).withColumn(
            "weight", weight
        )
        model = _fit_whitening(distinct_df, components)
        whitened_df = store(_apply_whitening(distinct_df, model))
    num_components = len(model.variances)
    covariance = _weighted_covariance(whitened_df, "whitened", np.zeros(num_components))
    identity_error = np.abs(covariance - np.eye(num_components)).max(initial=0)
    return WhiteningResult(
        _join_whitened_vectors(vectors_df, whitened_df), model, float(identity_error)
    )


def transform(
    embeddings: DataFrame,
    model: WhiteningModel,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Apply a fitted `model` to new vectors, such as queries. Rows are handled as in `whiten`."""
    vectors_df = _prepare_vectors(embeddings, id_col, vector_col)
    return _join_whitened_vectors(
        vectors_df, store(_apply_whitening(_deduplicate_vectors(vectors_df), model))
    )


def quantize(vector: Column, scale: int, offset: int = 0) -> Column:
    """Quantize each entry to `floor(scale * entry) + offset`, or null if that cannot fit a long."""

    def quantize_entry(entry: Column) -> Column:
        scaled = entry.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**63, F.try_add(F.floor(scaled), F.lit(offset))
        )

    return F.transform(vector, quantize_entry)


def with_deviation(df: DataFrame, vector_col: str = "vector") -> DataFrame:
    """Add the exact `deviation` of equal-length integer vectors from their mean.

    For `n` rows with element-wise sums `S`, it is `sum((n * x - S)^2)`, or null on long overflow.
    """
    entries_df = df.select(F.posexplode(vector_col))
    totals = entries_df.groupBy("pos").agg(F.count("*"), F.try_sum("col")).collect()
    n = totals[0][1] if totals else 0
    sums = [total for *_, total in sorted(totals)]
    scaled_diffs = F.zip_with(
        vector_col,
        F.lit(sums).cast("array<long>"),
        lambda x, total: F.try_subtract(
            F.try_multiply(x.cast("long"), F.lit(n)), total
        ),
    )
    sum_of_squares = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    return df.withColumn("deviation", sum_of_squares)


def _prepare_vectors(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    def is_valid(vector: Column) -> Column:
        in_range = F.forall(vector, lambda x: F.abs(x.cast("double")) < _MAX_ABS_ENTRY)
        return (F.size(vector) > 0) & in_range

    # Filter inside a generator so Spark does not evaluate a derived vector column two more times.
    vector = F.explode(F.filter(F.array(vector_col), is_valid))
    return embeddings.select(F.col(id_col).alias("vec_id"), vector.alias("vector"))


def _deduplicate_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return each distinct `vector` with its row count (`copies`) and minimum id."""
    return vectors_df.groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")
    )


def _fit_whitening(distinct_df: DataFrame, components: int | None) -> WhiteningModel:
    lengths_df = distinct_df.groupBy(F.size("vector").alias("length")).agg(
        F.sum("copies").alias("rows"), F.sum("weight").alias("weight")
    )
    most_common = lengths_df.orderBy(F.desc("rows"), F.desc("length")).first()
    if most_common is None:
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    training_df = distinct_df.filter(F.size("vector") == most_common.length)
    mean = (
        _sum_batch_matrices(training_df.select("vector", "weight"), _weighted_sums)[0]
        / most_common.weight
    )
    covariance = _weighted_covariance(training_df, "vector", mean)

    variances, axes = np.linalg.eigh(covariance)
    # Centring adds rounding error to each entry, so even equal vectors can show this much variance.
    noise_floor = most_common.length * math.ulp(np.abs(mean).max()) ** 2
    top_indices = np.flatnonzero(
        variances > max(_MIN_VARIANCE * variances[-1], noise_floor)
    )[::-1]
    variances = variances[top_indices[:components]]
    axes = axes[:, top_indices[:components]]
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=0, keepdims=True), axis=0)
    )
    return WhiteningModel(
        most_common.weight, mean, axes * signs, variances, float(covariance.trace())
    )


def _weighted_covariance(
    distinct_df: DataFrame, vector_col: str, mean: np.ndarray
) -> np.ndarray:
    """Compute the weighted covariance of a vector column, correcting for small errors in `mean`."""
    if not len(mean):
        return np.zeros((0, 0))
    vectors = distinct_df.select(F.col(vector_col).alias("vector"), "weight")
    moments = _sum_batch_matrices(vectors, partial(_centred_outer_products, mean))
    moments /= moments[0, 0]
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def _weighted_sums(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights[None] @ vectors


def _centred_outer_products(
    mean: np.ndarray, vectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of the outer products of (1, vector - mean)."""
    centred = np.column_stack([np.ones(len(vectors)), vectors - mean])
    return (centred.T * weights) @ centred


def _sum_batch_matrices(
    vectors: DataFrame, matrix_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Sum the matrices returned by `matrix_fn(vectors, weights)` over all batches."""
    schema = "row long, sums array<double>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            matrix_fn(to_matrix(b["vector"]), b["weight"].to_numpy()) for b in batches
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"row": np.arange(len(total)), "sums": from_matrix(total)}
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for row_index, sums in zip(
                batch["row"].to_pylist(), to_matrix(batch["sums"])
            ):
                totals[row_index] = totals[row_index] + sums
        if totals:
            sums = from_matrix(np.stack(list(totals.values())))
            yield pa.record_batch({"row": list(totals), "sums": sums})

    partial_sums_df = map_batches(vectors, sum_partition, schema).repartition("row")
    total = (
        map_batches(partial_sums_df, merge_partial_sums, schema)
        .toArrow()
        .sort_by("row")
    )
    return to_matrix(total["sums"].combine_chunks())


def _apply_whitening(distinct_df: DataFrame, model: WhiteningModel) -> DataFrame:
    def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened = model.apply(to_matrix(batch["vector"]))
            yield batch.append_column("whitened", from_matrix(whitened))

    valid_df = distinct_df.filter(F.size("vector") == len(model.mean))
    schema = valid_df.withColumn("whitened", F.lit(None).cast("array<double>")).schema
    return map_batches(valid_df, whiten_batches, schema)


def _join_whitened_vectors(vectors_df: DataFrame, whitened_df: DataFrame) -> DataFrame:
    """Restore duplicate rows with a salted join. Unique vectors already have their original id."""
    columns = ["vec_id", "vector", "whitened"]
    duplicates_df = whitened_df.filter(F.col("copies") > 1)
    if duplicates_df.isEmpty():
        return whitened_df.select(columns)
    join_key = digest("vector").alias("key")
    duplicates_df = duplicates_df.select(join_key, "vector", "whitened")
    joined_df = salted_lookup(
        store(vectors_df.select("vec_id", join_key)),
        ["key"],
        "vec_id",
        lambda keys: keys.join(duplicates_df, "key"),
    )
    joined_df = joined_df.filter(F.col("vector").isNotNull())
    return (
        whitened_df.filter(F.col("copies") == 1)
        .select(columns)
        .union(joined_df.select(columns))
    )
