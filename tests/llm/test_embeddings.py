import math

import numpy as np
import pyarrow as pa
import pytest

from ratelake.llm import embeddings, tiles
from ratelake.llm.batches import to_matrix
from ratelake.session import create_scratch_folder
from tests.llm.corpus import make_df, compute_component_ids, to_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_rows():
    """Build isolated vectors, tight and loose clusters, a chain, near-threshold pairs and edge cases."""
    rng = np.random.default_rng(0)
    tight_centroid, loose_centroid = rng.standard_normal((2, 24))
    axes = np.eye(24)

    def rotate_axis(axis, angle):
        return math.cos(angle) * axes[axis] + math.sin(angle) * axes[axis + 1]

    vectors = [
        *rng.standard_normal((250, 24)),
        *(tight_centroid + 0.03 * rng.standard_normal((90, 24))),
        *(loose_centroid + 0.2 * rng.standard_normal((90, 24))),
        *(rotate_axis(0, 0.3 * step) for step in range(8)),
        *(
            axes[2],
            rotate_axis(2, math.acos(0.9501)),
            axes[4],
            rotate_axis(4, math.acos(0.9499)),
        ),
        *(
            tight_centroid,
            tight_centroid,
            1e300 * tight_centroid,
            1e-300 * tight_centroid,
            -tight_centroid,
        ),
    ]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    invalid_vectors = [
        None,
        None,
        [],
        [0.0] * 24,
        [0.0] * 24,
        [1.0, None],
        [math.nan],
        [math.inf],
        [math.inf],
    ]
    return [
        *rows,
        rows[0],
        *((1_000 + i, vector) for i, vector in enumerate(invalid_vectors)),
        (2_000, [1.0, 2.0]),
        (2_001, [1.0, 2.1]),
        (2_002, [1.0, None, 2.0]),
        (None, rows[1][1]),
        (None, None),
    ]


def brute_force_components(rows):
    def normalize(vector):
        values = np.array([math.nan if x is None else x for x in vector or []])
        if np.isfinite(values).all() and values.any():
            return values / math.hypot(*values)

    ids = [i for i, _ in rows]
    unit_vectors = [normalize(vector) for _, vector in rows]

    def is_linked(i, j):
        a, b = unit_vectors[i], unit_vectors[j]
        return (
            i != j
            and a is not None
            and b is not None
            and len(a) == len(b)
            and a @ b >= 0.95
        )

    for i, component_id in enumerate(compute_component_ids(ids, is_linked)):
        n_links = sum(bool(is_linked(i, j)) for j in range(len(rows)))
        yield ids[i], n_links, component_id, ids[i] == component_id


@pytest.mark.parametrize("window, page_size, tile_size", [(64, 1024, 512), (8, 16, 10)])
def test_links_and_components_match_brute_force(
    spark, monkeypatch, window, page_size, tile_size
):
    monkeypatch.setattr(embeddings, "PAGE_SIZE", page_size)
    monkeypatch.setattr(tiles, "TILE_SIZE", tile_size)
    rows = make_clustered_rows()
    result_df = embeddings.find_near_duplicates(
        make_df(spark, rows, VECTORS_SCHEMA), window=window
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(brute_force_components(rows))


def test_lsh_passes_increase_with_vector_count():
    passes = [
        embeddings.num_lsh_passes(10**exponent, 0.95, 64, 0.999)
        for exponent in (0, 5, 7, 9)
    ]
    assert passes == sorted(set(passes))


def test_high_recall_for_isolated_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((12_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    anchors = vectors[:2_000]
    neighbors = vectors[2_000:4_000]
    neighbors -= (neighbors * anchors).sum(axis=1, keepdims=True) * anchors
    neighbors *= math.sqrt(1 - 0.9501**2) / np.linalg.norm(
        neighbors, axis=1, keepdims=True
    )
    neighbors += 0.9501 * anchors
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    result_df = embeddings.find_near_duplicates(spark.createDataFrame(table))
    duplicates = result_df.filter("NOT kept").collect()
    assert {(row.vec_id - row.component_id, row.n_links) for row in duplicates} == {
        (2_000, 1)
    }
    assert len(duplicates) >= 0.995 * 2_000


def make_vectors_at_cosine(rng, vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def compute_components(spark, vectors, window):
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    result_df = embeddings.find_near_duplicates(
        spark.createDataFrame(table), window=window
    )
    return result_df.toArrow().sort_by("vec_id")["component_id"].to_numpy()


@pytest.mark.parametrize("rows, window", [(30_000, 1024), (30_000, 64), (6_000, 8)])
def test_high_recall_for_pairs_in_large_loose_cluster(spark, rows, window):
    rng = np.random.default_rng(3)
    cluster = make_vectors_at_cosine(
        rng, np.tile(np.eye(64)[0], (rows // 3, 1)), math.sqrt(0.8)
    )
    neighbors = make_vectors_at_cosine(rng, cluster[:1_000], 0.951)
    noise = rng.standard_normal((rows - len(cluster) - len(neighbors), 64))
    components = compute_components(
        spark, np.vstack([neighbors, cluster, noise]), window
    )
    assert np.count_nonzero(components[:1_000] == components[1_000:2_000]) >= 995


def test_finds_link_to_single_member_of_dense_cluster(spark):
    rng = np.random.default_rng(4)
    centroid = np.tile(np.eye(64)[0], (3_000, 1))
    cluster = make_vectors_at_cosine(rng, centroid, math.cos(0.03))
    # Offset each outlier radially from one member so only that member meets the similarity threshold.
    directions = (cluster[:50] - math.cos(0.03) * centroid[:50]) / math.sin(0.03)
    angle = 0.03 + math.acos(0.951)
    outliers = math.cos(angle) * centroid[:50] + math.sin(angle) * directions
    assert set((outliers @ cluster.T >= 0.95).sum(axis=1)) == {1}
    assert set(compute_components(spark, np.vstack([cluster, outliers]), 8)) == {0}


def make_spiral_vectors(size):
    """Return a chain of vectors along a spiral, spaced about 0.01 radians apart."""
    angles = np.outer(np.arange(size), np.random.default_rng(5).normal(0, 0.01, 16))
    return np.hstack([np.cos(angles), np.sin(angles)]) / 4


def test_chain_link_count_is_exact_and_tile_pairs_scale_linearly(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SIZE", 40)

    def count_links(left, right):
        n_links = np.count_nonzero(
            to_matrix(left["vector"]) @ to_matrix(right["vector"]).T >= 0.95
        )
        return pa.record_batch({"n": [n_links * (1 if left is right else 2)]})

    pairs_per_tile = []
    for size in (1_000, 8_000):
        vectors = make_spiral_vectors(size)
        members_df = spark.createDataFrame(
            pa.table({"node": range(size), "vector": list(vectors)})
        )
        members_df = members_df.selectExpr(
            "*", "1 AS group", f"{size} AS size", "false AS in_core"
        )
        with create_scratch_folder(spark) as folder:
            counts = tiles.compare_within_groups(
                members_df, 0.95, count_links, "n long", folder
            ).collect()
        assert sum(row.n for row in counts) == np.count_nonzero(
            vectors @ vectors.T >= 0.95
        )
        pairs_per_tile.append(len(counts) / (size / 40))
    assert max(pairs_per_tile) < 5


def test_collinear_vectors_are_split_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SIZE", 4)
    members_df = spark.range(1, 101).selectExpr(
        "id AS node",
        "array(id, 0) AS vector",
        "1 AS group",
        "100 AS size",
        "false AS in_core",
    )

    def count_pairs(left, right):
        return pa.record_batch(
            {"n": [len(left) * len(right) * (1 if left is right else 2)]}
        )

    with create_scratch_folder(spark) as folder:
        counts = tiles.compare_within_groups(
            members_df, 0.95, count_pairs, "n long", folder
        ).collect()
    assert (
        sum(row.n for row in counts) == 100**2
        and max(row.n for row in counts) <= 2 * 4**2
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 100])
def test_candidates_require_similar_sketches_and_different_components(batch_rows):
    rng = np.random.default_rng(2)
    low, high = rng.integers(-(2**63), 2**63, (2, 60))
    components = np.arange(60)
    # Cases: across a page boundary, at the window limit, just past it, already linked, and final rows.
    for i, j in [(8, 11), (20, 24), (30, 35), (40, 41), (58, 59)]:
        low[j], high[j] = low[i] ^ 0b111, high[i]
    components[41] = components[40]
    columns = {"sketch_low": low, "sketch_high": high, "component": components}
    table = pa.table(
        {"bucket": [0] * 60, "length": [2] * 60, "node": range(60), **columns}
    )
    pages = embeddings._filter_window_candidates(10, 4, 3, table.to_batches(batch_rows))
    assert {tuple(page["node"].to_pylist()) for page in pages} == {
        (8, 11),
        (20, 24),
        (58, 59),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        embeddings.find_near_duplicates(make_df(spark, [], VECTORS_SCHEMA)).collect()
        == []
    )
