"""Approximate nearest neighbours by cosine similarity, without an all-pairs comparison.

Each pass sorts the vectors by their list of nearest pivots, which places similar vectors together,
and compares all pairs within each page of the sorted data (Esuli, "PP-Index", 2009). Every pass
uses different pivots, and each vector keeps its best candidates so far. Pages have a fixed size, so
the work per task is independent of the number of vectors.

The number of passes is adaptive. The search continues until the mean similarity loss plus three
standard errors is within the tolerance, measured on a random sample whose exact neighbours are
known.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.operators.ranking import descending_order, top_n, top_n_per_group
from ratelake.operators.vectors import as_matrix
from ratelake.session import materialize, create_scratch_folder

PAGE_SIZE = 512
SAMPLE_SIZE = 1_024

_PIVOTS = 128
_PIVOTS_IN_KEY = 8
_MOST_PASSES_AT_ONCE = 8
_PAGES_PER_TASK = 64
_ROWS_AT_ONCE = 1_024
_ROUNDING = 1e-12
_PAIRS = "coin_name string, neighbour string, similarity double"


def find_nearest_neighbours(
    vectors: DataFrame, k: int, tolerance: float, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return `k` neighbours (`position`, `neighbour`, `similarity`) for each `coin_name` with a
    unit `vector`. Their mean similarity is within `tolerance` of that of the exact neighbours.
    """
    spark = vectors.sparkSession
    with create_scratch_folder(spark) as folder:
        vectors = materialize(vectors.select("coin_name", "vector"), folder)
        count = vectors.count()
        top_k = spark.createDataFrame([], _PAIRS)
        if count < 2:
            return _top_k_neighbours(top_k, k)

        sample = top_n(vectors, [F.xxhash64("coin_name")], SAMPLE_SIZE).toArrow()
        exact = _top_k_neighbours(
            vectors.mapInArrow(partial(_search_sample_neighbours, sample, k), _PAIRS), k
        )
        exact_means = dict(
            exact.groupBy("coin_name").agg(F.avg("similarity")).collect()
        )
        passes_done = 0
        while not passes_done or not _is_within_tolerance(
            top_k, exact_means, count, k, tolerance
        ):
            passes = range(
                passes_done,
                passes_done + min(max(passes_done, 2), _MOST_PASSES_AT_ONCE),
            )
            candidates = _search(
                vectors, count, as_matrix(sample["vector"]), passes, k, page_size
            )
            top_k = materialize(
                _top_k_neighbours(candidates.unionByName(top_k.drop("position")), k),
                folder,
            )
            passes_done = passes.stop
        return materialize(top_k)


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = pairs.groupBy("coin_name", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    top_k = top_n_per_group(
        deduplicated, ["coin_name"], descending_order("similarity", "neighbour"), k
    )
    return top_k.select("coin_name", "position", "neighbour", "similarity")


def _is_within_tolerance(
    top_k: DataFrame,
    exact_means: dict[str, float],
    count: int,
    k: int,
    tolerance: float,
) -> bool:
    if top_k.count() < count * min(k, count - 1):
        return False
    sampled = top_k.filter(F.col("coin_name").isin(list(exact_means)))
    means = sampled.groupBy("coin_name").agg(F.avg("similarity")).collect()
    losses = np.array([exact_means[coin] - mean for coin, mean in means])
    standard_error = losses.std(ddof=1) * math.sqrt(1 / len(losses) - 1 / count)
    return losses.mean() + 3 * standard_error <= tolerance + _ROUNDING


def _search(
    vectors: DataFrame,
    count: int,
    sample: np.ndarray,
    passes: range,
    k: int,
    page_size: int,
) -> DataFrame:
    """Find each vector's top `k` candidates within its page, for each of the `passes`."""
    pivots = [
        np.random.default_rng(seed).permutation(sample)[:_PIVOTS] for seed in passes
    ]

    def compute_sort_keys(column: pa.Array) -> pa.Array:
        matrix = as_matrix(column)
        nearest_pivots = np.stack(
            [
                np.argsort(-matrix @ pass_pivots.T)[:, :_PIVOTS_IN_KEY]
                for pass_pivots in pivots
            ],
            axis=1,
        )
        keys = nearest_pivots @ _PIVOTS ** np.arange(nearest_pivots.shape[2])[::-1]
        return pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, len(pivots), np.int32), keys.ravel()
        )

    keys = F.arrow_udf(compute_sort_keys, "array<long>")("vector")
    keyed = vectors.select("*", F.posexplode(keys).alias("pass", "key"))
    # The hash breaks ties differently in each pass and lets equal keys span several partitions.
    order = ["pass", "key", F.xxhash64("coin_name", F.col("pass") + passes.start)]
    num_tasks = math.ceil(count * len(passes) / (page_size * _PAGES_PER_TASK))
    sorted_df = keyed.repartitionByRange(num_tasks, *order).sortWithinPartitions(*order)
    return sorted_df.mapInArrow(partial(_search_within_pages, k, page_size), _PAIRS)


def _search_within_pages(
    k: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search sorted rows page by page, merging a pass's short remainder into the previous page."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        while True:
            pass_ids = rows["pass"].to_numpy()[: size + size // 4]
            rows_in_pass = np.count_nonzero(pass_ids == pass_ids[0])
            if rows_in_pass == len(rows):
                break
            page = rows[: rows_in_pass if rows_in_pass < len(pass_ids) else size]
            yield _find_nearest_in_batch(page, page, k)
            rows = rows[len(page) :]
        buffered = [rows]
    for page in buffered:
        yield _find_nearest_in_batch(page, page, k)


def _search_sample_neighbours(
    sample: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    queries = sample.combine_chunks().to_batches()[0]
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            yield _find_nearest_in_batch(
                queries, batch[start : start + _ROWS_AT_ONCE], k
            )


def _find_nearest_in_batch(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return at least the `k` most similar candidates for each query, excluding self-matches."""
    similarity = as_matrix(queries["vector"]) @ as_matrix(candidates["vector"]).T
    num_nearest = min(k + 1, len(candidates))
    candidate_idx = np.argpartition(similarity, -num_nearest, axis=1)[
        :, -num_nearest:
    ].ravel()
    query_idx = np.repeat(np.arange(len(queries)), num_nearest)
    names = queries["coin_name"].take(query_idx), candidates["coin_name"].take(
        candidate_idx
    )
    pairs = pa.record_batch(
        [*names, pa.array(similarity[query_idx, candidate_idx])],
        ["coin_name", "neighbour", "similarity"],
    )
    return pairs.filter(pc.not_equal(*names))
