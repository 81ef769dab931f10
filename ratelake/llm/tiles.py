"""Exact pairwise comparison of the vectors in each group, using tiles of bounded size.

A small group is a single tile. A large group is partitioned by locality: Spark repeatedly assigns
vectors to the nearest of a few pivots until each cell fits in a task, which then recursively
bisects it along its longest extent. Each tile is covered by a few bounding balls, and two tiles are
compared only if their balls come within the maximum angle. The cost is therefore linear for vectors
along a curve or in separate clusters, but still quadratic for data that small balls cannot cover.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.batches import from_matrix, map_batches, map_groups, to_matrix
from ratelake.llm.frames import store
from ratelake.operators.skew import salted_lookup
from ratelake.sources.files import ScratchFolder

TILE_SIZE = 1024
_TILES_PER_CELL = 8
_PIVOTS = 64
_BALLS_PER_TILE = 32
# Tolerance in radians added to each ball's radius, since arccos loses precision near 1.
_ANGLE_ERROR = 1e-6

# Takes two tiles, which are the same object when a tile is compared with itself.
TileComparator = Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch]


def to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize non-zero vectors of equal dimension, avoiding overflow and underflow."""
    scaled = to_matrix(vectors)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def compare_within_groups(
    members: DataFrame,
    threshold: float,
    compare: TileComparator,
    schema: str,
    folder: ScratchFolder,
) -> DataFrame:
    """Apply `compare` to every pair of tiles within a group that may contain a pair of vectors
    with a cosine similarity of at least `threshold`.

    `members` has the columns `group`, `size` (of the group), `node` (unique within the group),
    `vector` and any others. When a group is split, its `in_core` members go into separate tiles,
    and no pair of core tiles is compared.
    """

    def compare_small_groups(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        groups = (batch[start:end] for start, end in pairwise(bounds))
        yield pa.concat_batches([compare(group, group) for group in groups])

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["members"], batch["partners"]):
                tiles = [
                    pa.RecordBatch.from_struct_array(t.values)
                    for t in pair
                    if t.is_valid
                ]
                yield compare(tiles[0], tiles[-1])

    small, large = (
        members.filter((F.col("size") > TILE_SIZE) == flag) for flag in (False, True)
    )
    results = map_groups(small, ["group"], [], compare_small_groups, schema)
    if large.isEmpty():
        return results
    tiles = store(
        _build_tiles(_assign_cells(large, folder), math.acos(threshold)), folder
    )
    packed = tiles.select("tile", "members")
    pairs = store(_find_candidate_tile_pairs(tiles, math.acos(threshold)), folder)
    pairs = pairs.join(packed, "tile").join(
        packed.toDF("partner", "partners"), "partner"
    )
    partners = F.when(F.col("tile") != F.col("partner"), F.col("partners")).alias(
        "partners"
    )
    return results.union(
        map_batches(pairs.select("members", partners), compare_tile_pairs, schema)
    )


def _assign_cells(members: DataFrame, folder: ScratchFolder) -> DataFrame:
    """Add a `cell` column that groups nearby vectors into partitions small enough for one task."""
    limit, finished = _TILES_PER_CELL * TILE_SIZE, []
    cells = members.withColumn("cell", F.xxhash64("group", "in_core"))
    for level in count():
        sizes = cells.groupBy("cell").count().filter(F.col("count") > limit)
        if (sizes := store(sizes, folder)).isEmpty():
            return reduce(DataFrame.unionByName, finished, cells)
        joined = salted_lookup(
            cells, ["cell"], "node", partial(DataFrame.join, other=sizes, on="cell")
        )
        finished.append(joined.filter(F.col("count").isNull()).drop("count"))
        oversized = joined.filter(F.col("count").isNotNull())
        n_parts = F.ceil(F.col("count") / limit)
        salt = F.xxhash64("node", F.lit(level))
        # Each cell is processed in parts, so replicate its pivots to every part.
        pivots = oversized.filter(
            F.pmod(salt, F.col("count")) < F.least(4 * n_parts, F.lit(_PIVOTS))
        )
        pivots = pivots.withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        salted = oversized.withColumns(
            {"part": F.pmod(salt, n_parts), "is_pivot": F.lit(False)}
        )
        salted = salted.unionByName(pivots.withColumn("is_pivot", F.lit(True)))
        assign = partial(_assign_to_pivots, cells.columns)
        subcells = map_groups(
            salted, ["cell", "part"], ["node"], assign, cells.schema.toNullable()
        )
        cells = store(subcells, folder)


def _assign_to_pivots(
    columns: list[str], batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(bounds):
        part = batch[start:end]
        is_pivot = part["is_pivot"].to_numpy(zero_copy_only=False)
        vectors = to_unit_vectors(part["vector"])
        members = part.filter(~is_pivot).select(columns)
        if is_pivot.any():
            cosines = vectors[~is_pivot] @ vectors[is_pivot].T
            # Break ties with jitter, since no pivot can separate vectors with the same direction.
            cosines += 1e-12 * np.random.default_rng(0).random(cosines.shape)
            cells = members["cell"].to_numpy() * 1_000_003 + cosines.argmax(axis=1)
            members = members.set_column(columns.index("cell"), "cell", pa.array(cells))
        yield members


def _build_tiles(cells: DataFrame, max_angle: float) -> DataFrame:
    """Return one row per `tile` with its `group`, `in_core`, `members` and bounding `balls`."""
    names = cells.drop("cell").columns
    ball = F.struct(F.array(F.lit(0.0)).alias("centre"), F.lit(0.0).alias("radius"))
    array_columns = F.array(ball).alias("balls"), F.array(F.struct(*names)).alias(
        "members"
    )
    schema = cells.select("group", "in_core", *array_columns).schema.toNullable()

    def as_list(rows: pa.RecordBatch) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(rows)], rows.to_struct_array())

    def pack_tiles(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, end in pairwise(bounds):
            vectors = to_unit_vectors(batch["vector"][start:end])
            for rows in _bisect_into_tiles(vectors, np.arange(len(vectors))):
                tile = batch.select(names).take(rows + start)
                balls = _build_covering_balls(vectors[rows], max_angle)
                columns = [
                    tile["group"][:1],
                    tile["in_core"][:1],
                    as_list(balls),
                    as_list(tile),
                ]
                yield pa.record_batch(columns, schema.names)

    tiles = map_groups(cells, ["cell"], ["node"], pack_tiles, schema)
    return tiles.withColumn("tile", F.monotonically_increasing_id())


def _build_covering_balls(vectors: np.ndarray, max_angle: float) -> pa.RecordBatch:
    """Cover unit vectors with balls whose centres are chosen by farthest-first traversal.

    Stops once every vector is within `max_angle` of a centre, or at `_BALLS_PER_TILE` balls.
    """
    centres = [0]
    nearest = np.zeros(len(vectors), int)
    cosines = vectors @ vectors[0]
    while len(centres) < _BALLS_PER_TILE and cosines.min() < math.cos(max_angle):
        centres.append(cosines.argmin())
        new_cosines = vectors @ vectors[centres[-1]]
        nearest[new_cosines > cosines] = len(centres) - 1
        cosines = np.maximum(cosines, new_cosines)
    radii = np.zeros(len(centres))
    np.maximum.at(radii, nearest, np.arccos(cosines.clip(-1, 1)) + _ANGLE_ERROR)
    return pa.record_batch({"centre": from_matrix(vectors[centres]), "radius": radii})


def _bisect_into_tiles(vectors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively split `rows` into balanced tiles along the axis between two distant vectors."""
    n_tiles = math.ceil(len(rows) / TILE_SIZE)
    if n_tiles == 1:
        yield rows
        return
    subset = vectors[rows]
    farthest = subset[(subset @ subset[0]).argmin()]
    projections = subset @ (farthest - subset[(subset @ farthest).argmin()])
    for half in np.split(
        rows[projections.argsort()], [len(rows) * (n_tiles // 2) // n_tiles]
    ):
        yield from _bisect_into_tiles(vectors, half)


def _find_candidate_tile_pairs(tiles: DataFrame, max_angle: float) -> DataFrame:
    """Return each candidate (`tile`, `partner`) pair once, comparing bounding balls in blocks."""
    balls = tiles.select("group", "tile", "in_core", F.inline("balls"))
    block_counts = balls.groupBy("group").agg(
        F.ceil(F.count("*") / TILE_SIZE).alias("blocks")
    )
    replicated = (
        balls.join(block_counts, "group")
        .withColumn("block", F.pmod(F.xxhash64("tile"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )

    def find_pairs(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        return (
            _pair_blocks(batch[start:end], max_angle) for start, end in pairwise(bounds)
        )

    return map_groups(
        replicated, ["group", "low", "high"], [], find_pairs, "tile long, partner long"
    )


def _pair_blocks(balls: pa.RecordBatch, max_angle: float) -> pa.RecordBatch:
    centres = to_matrix(balls["centre"])
    radii = balls["radius"].to_numpy()
    left, right = (
        np.flatnonzero(np.equal(balls["block"], balls[side]))
        for side in ("low", "high")
    )
    angles = np.arccos((centres[left] @ centres[right].T).clip(-1, 1))
    rows, columns = np.nonzero(angles <= max_angle + radii[left, None] + radii[right])

    tiles, first_idx, tile_idx = np.unique(
        balls["tile"], return_index=True, return_inverse=True
    )
    in_core = balls["in_core"].to_numpy(zero_copy_only=False)[first_idx]
    is_candidate = np.zeros((len(tiles), len(tiles)), bool)
    is_candidate[tile_idx[left[rows]], tile_idx[right[columns]]] = True
    low, high = np.nonzero(
        np.triu(is_candidate | is_candidate.T) & ~np.outer(in_core, in_core)
    )
    return pa.record_batch({"tile": tiles[low], "partner": tiles[high]})
