import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelake.llm import whitening
from tests.llm.corpus import make_df, to_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
RNG = np.random.default_rng(0)
# Correlated vectors with a large offset: without centring, the variance would be lost to rounding.
DISTINCT_VECTORS = RNG.standard_normal((200, 6)) @ RNG.standard_normal((6, 6)) + 1e7
VALID_ROWS = [
    *enumerate(DISTINCT_VECTORS.tolist()),
    *((1_000 + i, DISTINCT_VECTORS[0].tolist()) for i in range(100)),
    (1, DISTINCT_VECTORS[1].tolist()),
    (None, DISTINCT_VECTORS[2].tolist()),
]
INVALID_VECTORS = [
    None,
    [],
    [1.0, 2.0],
    *([0.0] * 5 + [x] for x in (None, math.nan, -math.inf, 1e200)),
]
ROWS = [*VALID_ROWS, *((2_000 + i, vector) for i, vector in enumerate(INVALID_VECTORS))]


def whiten_with_svd(train_vectors, vectors):
    """Return the whitened vectors and component variances from a dense SVD of the training set."""
    _, singular_values, axes = np.linalg.svd(
        train_vectors - train_vectors.mean(axis=0), full_matrices=False
    )
    axes *= np.sign(axes[range(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    variances = singular_values**2 / len(train_vectors)
    return (vectors - train_vectors.mean(axis=0)) @ axes.T / np.sqrt(
        variances
    ), variances


@pytest.mark.parametrize("weights, components", [("count", 4), ("one", None)])
def test_whitened_vectors_match_dense_svd(spark, weights, components):
    result = whitening.whiten(
        make_df(spark, ROWS, VECTORS_SCHEMA).repartition(5), components, weights
    )
    actual = result.rows.collect()
    assert to_sorted_tuples(row[:2] for row in actual) == to_sorted_tuples(VALID_ROWS)
    vectors = np.array([row.vector for row in actual])
    train_vectors = vectors if weights == "count" else DISTINCT_VECTORS
    expected, variances = whiten_with_svd(train_vectors, vectors)
    assert [row.whitened for row in actual] == pytest.approx(
        expected[:, :components], abs=1e-5
    )
    assert result.model.explained == pytest.approx(
        variances[:components] / variances.sum()
    )
    assert result.model.weight == len(train_vectors) and result.identity_error < 1e-9


def test_fitted_model_transforms_unseen_vectors(spark):
    model = whitening.whiten(
        make_df(spark, list(enumerate(DISTINCT_VECTORS.tolist())), VECTORS_SCHEMA)
    ).model
    unseen_vectors = DISTINCT_VECTORS[[0, 0, 1]] + 0.5
    rows = [*enumerate(unseen_vectors.tolist()), (3, [1.0]), (4, None)]
    actual = (
        whitening.transform(make_df(spark, rows, VECTORS_SCHEMA), model)
        .orderBy("vec_id")
        .collect()
    )
    expected = whiten_with_svd(DISTINCT_VECTORS, unseen_vectors)[0]
    assert [row.whitened for row in actual] == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(
    "vectors, size",
    [
        ([[0.1 * step, 0.2 * step, 7.0] for step in range(5)], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [-0.0, -1.0]], 2),
        ([[0.1, 0.0], [0.1, -0.0], [0.1, 0.0]], 0),
        ([], 0),
    ],
    ids=["on a line", "equal variances", "one distinct vector", "no rows"],
)
def test_drops_zero_variance_components(spark, vectors, size):
    result = whitening.whiten(
        make_df(spark, list(enumerate(vectors)), VECTORS_SCHEMA), components=32
    )
    assert [len(row.whitened) for row in result.rows.collect()] == [size] * len(vectors)
    assert len(result.model.explained) == size and result.identity_error < 1e-12


def test_quantize_rounds_down_and_returns_null_for_unrepresentable_values(spark):
    values = [-0.001, 0.0, 0.999, None, math.nan, math.inf, -1e30]
    quantized_col = whitening.quantize(F.col("embedding"), 64, 1_000)
    assert make_df(spark, [(1, values)], VECTORS_SCHEMA).select(quantized_col).first()[
        0
    ] == [
        *(999, 1_000, 1_063),
        *[None] * 4,
    ]


def test_deviations_are_exact_or_null_on_overflow(spark):
    def collect_deviations(*vectors):
        df = spark.createDataFrame([(v,) for v in vectors], "vector array<long>")
        return [row.deviation for row in whitening.with_deviation(df).collect()]

    large_value = 3_000_000_001
    assert collect_deviations([0, 1], [large_value, 2]) == [large_value**2 + 1] * 2
    assert collect_deviations([0], [2 * large_value]) == [None, None]
