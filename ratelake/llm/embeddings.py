"""Near-duplicate detection for embeddings using random-projection LSH.

Each pass sorts the distinct vectors by a hash key made of the sign bits of random projections and
compares each vector with those following it in a sliding window (Charikar, "Similarity Estimation
Techniques from Rounding Algorithms", 2002). Pairs that meet the cosine similarity threshold are
merged across passes into connected components.

Vectors with the same key prefix form a bucket. After the initial passes, windows stop at bucket
boundaries, and buckets larger than the window are compared exhaustively in tiles. The probability
of finding a pair therefore depends only on its angle, not on local density. The prefix length is
chosen from a sample; it affects cost but not recall.

The passes sort separate 128-bit sketches rather than the vectors. A vector is fetched for the
cosine check only if its window contains a similar sketch from another component, so vectors linked
in earlier passes add no further cost. Passes run in small batches to bound disk usage.

A window cannot cover a whole dense cluster, so links are then counted exactly per component. Core
vectors, those within half the threshold angle of the centroid, are all linked by the triangle
inequality. Only pairs involving a non-core (fringe) vector are computed, and only in nearby tiles.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.llm import tiles
from ratelake.llm.batches import from_matrix, map_batches, map_groups, to_matrix
from ratelake.llm.frames import digest, store
from ratelake.llm.tiles import compare_within_groups, to_unit_vectors
from ratelake.operators.components import label_components, merge_roots
from ratelake.operators.skew import salted_lookup, with_group_aggregates
from ratelake.session import create_scratch_folder, scratch_scope
from ratelake.sources.files import ScratchFolder

# Number of sketches per page of a sorted pass.
PAGE_SIZE = 4096
PASSES_AT_ONCE = 16
SAMPLE_SIZE = 1024
# Extra initial passes link most of each dense cluster so that later passes can skip it.
_FIRST_PASSES, _FIRST_WINDOW = 2, 64
_LEAST_PASSES = 8
# Up to this component size, comparing all pairs is cheaper than finding the core.
_SMALL_COMPONENT = 64
_KEY_BITS = 64
_SKETCH = ("sketch_low", "sketch_high")
_SIGNS = "node long, length int, sketch_low long, sketch_high long, keys array<long>"
_SUSPECTS = "length int, node long, page long, place long"
_MEMBER = ["group", "node", "component", "in_core"]
_LINKS = "node long, parent long"
_ROWS_AT_ONCE = 128
# Cost of fetching a vector into a tile, relative to sorting its sketch once.
_FETCH_COST = 2


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    window: int = 1024,
    recall: float = 0.999,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and a `kept` flag for each input row.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`. The
    number of passes is chosen so that a pair exactly at the threshold is found with probability at
    least `recall`, regardless of local density; recall is higher for more similar pairs. The rare
    false negatives can vary between runs. `component_id` is the minimum id in the connected
    component, and rows with that id are kept.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked.
    Vectors of different dimensions are never linked to each other. Identical valid vectors,
    including duplicate rows, are always linked. `component_id` is null only if every id in the
    component is null. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    if not 0 < recall < 1 or window < 1:
        raise ValueError("recall must lie between 0 and 1, and window must be positive")
    rows = embeddings.select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")
    )
    # The digest skips nulls, so include the length to distinguish (1, null) from (1).
    key = digest(F.size("vector"), "vector")

    with create_scratch_folder(rows.sparkSession) as folder:
        nodes = (
            rows.filter(_is_valid_vector(F.col("vector")))
            .groupBy("vector")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("component_id"))
        )
        id_columns = {"key": key, "node": F.monotonically_increasing_id()}
        nodes = store(nodes.withColumns(id_columns), folder)
        links = _link_neighbours(nodes, threshold, window, recall, seed, folder)
        results = nodes.filter(F.col("copies") > 1)
        results = results.select(
            "node", (F.col("copies") - 1).alias("n_links"), "component_id"
        )
        if links is not None:
            endpoints = links.select(
                F.explode(F.array("node", "parent")).alias("node")
            ).distinct()
            members = label_components(
                nodes.join(endpoints, "node", "left_semi"), "node", links
            )
            link_counts = _count_links(
                store(members.drop("key"), folder), threshold, folder
            )
            results = results.join(endpoints, "node", "left_anti").unionByName(
                link_counts
            )
        results = store(results.join(nodes.select("node", "key"), "node").drop("node"))

    keyed = rows.select("vec_id", key.alias("key"))
    labelled = salted_lookup(
        keyed, ["key"], "vec_id", lambda keys: keys.join(results, "key")
    )
    component = F.coalesce("component_id", "vec_id")
    return labelled.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def num_lsh_passes(vectors: int, threshold: float, window: int, recall: float) -> int:
    """Return the passes needed for a pair to collide at least once in `vectors / window` buckets.

    10% of the allowed false-negative rate is reserved for the sketch filter.
    """
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    collision_prob = bit_match_prob ** math.log2(max(vectors / window, 2))
    return max(
        _LEAST_PASSES,
        math.ceil(math.log(0.9 * (1 - recall)) / math.log1p(-collision_prob)),
    )


def max_sketch_distance(threshold: float, recall: float) -> int:
    """Return the Hamming cutoff that misses at most `(1 - recall) / 10` of pairs at `threshold`."""
    bits = len(_SKETCH) * _KEY_BITS
    flip_prob = math.acos(threshold) / math.pi
    pmf = (
        math.comb(bits, n) * flip_prob**n * (1 - flip_prob) ** (bits - n)
        for n in range(bits)
    )
    return sum(cdf < 1 - (1 - recall) / 10 for cdf in accumulate(pmf))


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _link_neighbours(
    nodes: DataFrame,
    threshold: float,
    window: int,
    recall: float,
    seed: int,
    folder: ScratchFolder,
) -> DataFrame | None:
    """Return spanning forests of the verified pairs that share a bucket or window in any pass, or
    None if there are no such pairs."""
    vectors = nodes.select("node", "vector")
    bits = _choose_bucket_bits(vectors, threshold, window, recall)
    passes = _FIRST_PASSES + num_lsh_passes(window << bits, threshold, window, recall)
    budget = max_sketch_distance(threshold, recall)
    link_windows = partial(_link_windows, vectors, threshold, budget)
    link_dfs: list[DataFrame] = []
    for start, end in pairwise(
        [0, *range(_FIRST_PASSES, passes, PASSES_AT_ONCE), passes]
    ):
        with scratch_scope():
            signatures = map_batches(
                vectors, partial(_project, seed, range(start, end)), _SIGNS
            )
            if link_dfs:
                signatures = label_components(
                    signatures, "node", reduce(DataFrame.unionByName, link_dfs)
                )
            component = F.xxhash64("component" if link_dfs else "node")
            signatures = store(signatures.withColumn("component", component))
            if start:
                entries, links = _entries(signatures, bits).drop("key"), []
                large_buckets = store(
                    entries.groupBy("bucket")
                    .count()
                    .filter(F.col("count") > window + 1)
                )
                if not large_buckets.isEmpty():
                    large_bucket_entries = entries.join(
                        large_buckets, "bucket", "left_semi"
                    )
                    links += _link_large_buckets(
                        vectors, threshold, budget, large_bucket_entries
                    )
                    entries = entries.join(large_buckets, "bucket", "left_anti")
                ordered = entries.repartition("bucket").sortWithinPartitions("bucket")
                links += link_windows(ordered, window)
            else:
                # Range-partition on tiebreakers too, so a dense cluster is spread across tasks.
                sort_cols = ["bucket", "key", *_SKETCH, "node"]
                ordered = (
                    _entries(signatures, 0)
                    .repartitionByRange(*sort_cols)
                    .sortWithinPartitions(sort_cols)
                )
                links = link_windows(ordered.drop("key"), min(window, _FIRST_WINDOW))
            stored = (store(df, folder) for df in links)
            link_dfs += (df for df in stored if not df.isEmpty())
    return reduce(DataFrame.unionByName, link_dfs) if link_dfs else None


def _choose_bucket_bits(
    vectors: DataFrame, threshold: float, window: int, recall: float
) -> int:
    """Choose the cheapest key prefix length. More bits mean smaller buckets but more passes."""
    n_vectors = vectors.count()
    sample = vectors.filter(
        F.pmod(F.xxhash64("vector"), F.lit(max(n_vectors, 1))) < SAMPLE_SIZE
    )
    sample = sample.toArrow()["vector"].combine_chunks()
    dims = pc.list_value_length(sample).to_numpy()
    # Histogram the sampled pairs by angle. Skip linked pairs: they share a component and are cheap.
    pair_counts, angles = np.histogram([], 256, (0, math.pi))
    for dim in np.unique(dims):
        unit_vectors = to_unit_vectors(sample.filter(dims == dim))
        cosines = unit_vectors @ unit_vectors.T
        pair_counts += np.histogram(
            np.arccos(cosines[cosines < threshold].clip(-1)), angles
        )[0]
    pairs_per_vector = pair_counts * n_vectors / max(len(sample), 1) ** 2
    bit_match_prob = 1 - (angles[:-1] + angles[1:]) / 2 / math.pi

    def estimate_cost(bits: int) -> float:
        collisions = pairs_per_vector @ bit_match_prob**bits
        fetches = min(collisions / window, 1) ** 2 + collisions / tiles.TILE_SIZE / 2
        return num_lsh_passes(window << bits, threshold, window, recall) * (
            1 + _FETCH_COST * fetches
        )

    return min(range(1, _KEY_BITS + 1), key=estimate_cost)


def _entries(signatures: DataFrame, bits: int) -> DataFrame:
    """Explode to one row per node and pass, with its `key` and the `bucket` of the key prefix."""
    entries = signatures.select("*", F.posexplode("keys").alias("pass", "key"))
    prefix = F.shiftright("key", _KEY_BITS - bits) if bits else F.lit(0)
    return entries.withColumn("bucket", F.xxhash64("pass", "length", prefix)).drop(
        "keys", "pass"
    )


def _link_windows(
    vectors: DataFrame, threshold: float, budget: int, ordered: DataFrame, window: int
) -> list[DataFrame]:
    """Link same-bucket entries up to `window` rows apart. Return [] if there are no candidates."""
    prefilter = partial(_filter_window_candidates, PAGE_SIZE, window, budget)
    candidates = map_batches(ordered, prefilter, _SUSPECTS).withColumn(
        "task", F.spark_partition_id()
    )
    if (candidates := store(candidates)).isEmpty():
        return []
    with_vectors = candidates.join(vectors, "node")
    compare = partial(_compare_windows, threshold, window)
    return [
        map_groups(
            with_vectors, ["task", "page", "length"], ["place"], compare, _LINKS
        ).distinct()
    ]


def _link_large_buckets(
    vectors: DataFrame, threshold: float, budget: int, entries: DataFrame
) -> list[DataFrame]:
    """Link components that have a matching pair in a bucket. Return [] if there are no candidates.

    A bucket's largest component is its core, and pairs within it need no comparison. A large bucket
    is usually a core plus a few outliers that the sketches rule out without fetching any vectors.
    """
    entries = store(entries.withColumnRenamed("bucket", "group").drop("length"))
    bucket_stats = (
        entries.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max_by("component", "count").alias("core"),
            F.ceil(F.max("count") / PAGE_SIZE).alias("pages"),
            (F.sum("count") - F.max("count")).alias("strangers"),
        )
    )
    members = entries.join(store(bucket_stats.filter(F.col("strangers") > 0)), "group")
    members = members.withColumn("in_core", F.col("component") == F.col("core"))
    unfiltered = members.filter(F.col("strangers") > PAGE_SIZE).select(_MEMBER)
    core_page = F.when(
        F.col("in_core"), F.array(F.pmod(F.xxhash64("node"), F.col("pages")))
    )
    pages = F.explode(core_page.otherwise(F.sequence(F.lit(0), F.col("pages") - 1)))
    paged = members.filter(F.col("strangers") <= PAGE_SIZE).withColumn("page", pages)
    paged = map_groups(
        paged,
        ["group", "page"],
        [],
        partial(_filter_non_core_candidates, budget),
        unfiltered.schema,
    )
    if (candidates := store(unfiltered.union(paged.distinct()))).isEmpty():
        return []
    with_sizes = with_group_aggregates(
        candidates, ["group"], "node", size=(F.sum, F.lit(1))
    )
    members = store(with_sizes.join(vectors, "node"))
    folder = create_scratch_folder(vectors.sparkSession)
    link_tiles = partial(_link_tiles, threshold)
    return [compare_within_groups(members, threshold, link_tiles, _LINKS, folder)]


def _count_links(
    members: DataFrame, threshold: float, folder: ScratchFolder
) -> DataFrame:
    """Compute the exact `n_links` and the `component_id` of every linked node."""
    aggregates = {"size": (F.sum, F.lit(1)), "least_id": (F.min, "component_id")}
    with_sizes = with_group_aggregates(members, ["component"], "node", **aggregates)
    with_sizes = store(
        with_sizes.withColumnRenamed("component", "group").drop("component_id"), folder
    )
    flagged = to_compare = with_sizes.withColumns(
        {"in_core": F.lit(False), "core_copies": F.lit(0)}
    )
    is_large = F.col("size") > _SMALL_COMPONENT
    in_core = F.col("in_core")
    if not with_sizes.filter(is_large).isEmpty():
        large = store(_mark_core(with_sizes.filter(is_large), threshold), folder)
        aggregates = {
            "core_copies": (F.sum, in_core.cast("long") * F.col("copies")),
            "has_fringe": (F.max, ~in_core),
        }
        large = store(
            with_group_aggregates(large, ["group"], "node", **aggregates), folder
        )
        is_one_tile = F.col("has_fringe") & (F.col("size") <= tiles.TILE_SIZE)
        small = flagged.filter(~is_large)
        large = large.withColumn("in_core", in_core & ~is_one_tile)
        flagged = small.unionByName(large.drop("has_fringe"))
        to_compare = small.unionByName(large.filter("has_fringe").drop("has_fringe"))

    to_compare = to_compare.select(
        "group", "size", "node", "vector", "copies", "in_core"
    )
    count_tile_links = partial(_count_tile_links, threshold)
    tile_counts = compare_within_groups(
        to_compare, threshold, count_tile_links, "node long, n long", folder
    )
    # Core or not, a node's own copies are counted once, so subtract 1 to exclude the row itself.
    core_count = (in_core.cast("long") * F.col("core_copies") - 1).alias("n")
    counts = flagged.select("node", core_count, "least_id").unionByName(
        tile_counts, allowMissingColumns=True
    )
    return counts.groupBy("node").agg(
        F.sum("n").alias("n_links"), F.min("least_id").alias("component_id")
    )


def _mark_core(members: DataFrame, threshold: float) -> DataFrame:
    def add_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vectors in _group_by_dimension(batches):
            yield batch.append_column("unit", from_matrix(unit_vectors))

    schema = members.withColumn("unit", F.lit(None).cast("array<double>")).schema
    unit_vectors = map_batches(members, add_unit_vectors, schema)
    sums = (
        unit_vectors.select("group", F.posexplode("unit"))
        .groupBy("group", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("group").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
    )
    core_threshold = math.cos(math.acos(threshold) / 2) + 1e-9

    def add_core_flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vectors in _group_by_dimension(batches):
            centroids = to_matrix(batch["centre"])
            in_core = (
                np.vecdot(unit_vectors, centroids)
                > np.linalg.norm(centroids, axis=1) * core_threshold
            )
            yield batch.drop_columns("centre").append_column(
                "in_core", pa.array(in_core)
            )

    with_centroids = salted_lookup(
        members, ["group"], "node", lambda keys: keys.join(centroids, "group")
    )
    schema = (
        with_centroids.drop("centre")
        .withColumn("in_core", F.lit(None).cast("boolean"))
        .schema
    )
    return map_batches(with_centroids, add_core_flag, schema)


def _group_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by vector dimension and yield each sub-batch with its unit vectors."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims):
            sub_batch = batch.filter(dims == dim)
            yield sub_batch, to_unit_vectors(sub_batch["vector"])


def _project(
    seed: int, passes: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's dimension and projection sign bits: a sketch and one key per pass."""
    hash_ids = [*range(len(_SKETCH)), *(len(_SKETCH) + pass_id for pass_id in passes)]
    for batch, unit_vectors in _group_by_dimension(batches):
        dim = unit_vectors.shape[1]
        rngs = (np.random.default_rng([seed, hash_id]) for hash_id in hash_ids)
        signs = (
            unit_vectors @ rng.standard_normal((_KEY_BITS, dim)).T > 0 for rng in rngs
        )
        packed = np.hstack([np.packbits(bits, axis=1) for bits in signs]).view(np.int64)
        sketch, keys = np.hsplit(packed, [len(_SKETCH)])
        yield pa.record_batch(
            {
                "node": batch["node"],
                "length": np.full(len(batch), dim, np.int32),
                **dict(zip(_SKETCH, sketch.T)),
                "keys": from_matrix(keys),
            }
        )


def _paginate(
    batches: Iterator[pa.RecordBatch], size: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Yield pages of `size` rows, each extended by the next `overlap` rows."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        while len(batch) >= size + overlap:
            yield batch.slice(0, size + overlap)
            batch = batch.slice(size)
        remainder = [batch]
    yield from remainder


def _filter_window_candidates(
    page_size: int, window: int, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield rows that have a sketch from another component within `window` rows and Hamming
    distance `budget`. The window is truncated at bucket boundaries."""
    for page_id, page in enumerate(_paginate(batches, page_size, window)):
        # Compare each row with the rows after it, padding the end by repeating the last row.
        columns = *_SKETCH, "component"
        padded = (
            np.pad(page[name], (0, window), "edge").view(np.uint64) for name in columns
        )
        *sketches, components = (
            sliding_window_view(values, window + 1) for values in padded
        )
        positions = np.arange(len(page))
        bucket_ends = np.append(np.diff(page["bucket"]).nonzero(), len(page) - 1)
        lookahead = (bucket_ends[bucket_ends.searchsorted(positions)] - positions).clip(
            max=window
        )
        is_candidate = np.zeros(len(page), bool)
        is_last_page = len(page) < page_size + window
        for start in range(0, len(page) if is_last_page else page_size, _ROWS_AT_ONCE):
            rows = slice(start, start + _ROWS_AT_ONCE)
            width = lookahead[rows].max() + 1
            distances = sum(
                np.bitwise_count(w[rows, :width] ^ w[rows, :1]) for w in sketches
            )
            left_idx, offset = np.divmod(np.flatnonzero(distances <= budget), width)
            is_cross_component = (
                components[rows][left_idx, offset] != components[rows][left_idx, 0]
            )
            left_idx = start + left_idx[is_cross_component]
            offset = offset[is_cross_component]
            is_candidate[left_idx] = is_candidate[
                np.minimum(left_idx + offset, len(page) - 1)
            ] = True
        if is_candidate.any():
            candidates = page.select(["length", "node"]).filter(is_candidate)
            candidates = candidates.append_column(
                "page", pa.array(np.full(len(candidates), page_id))
            )
            yield candidates.append_column("place", pa.array(positions[is_candidate]))


def _filter_non_core_candidates(
    budget: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield non-core rows that have a similar sketch from another component on their page, along
    with the rows they match."""
    *sketches, components = (
        batch[n].to_numpy().view(np.uint64) for n in (*_SKETCH, "component")
    )
    in_core = batch["in_core"].to_numpy(zero_copy_only=False)
    is_candidate = np.zeros(len(batch), bool)
    for start, end in pairwise(bounds):
        non_core_rows = start + np.flatnonzero(~in_core[start:end])
        for rows in np.array_split(
            non_core_rows, len(non_core_rows) // _ROWS_AT_ONCE + 1
        ):
            distances = sum(
                np.bitwise_count(w[rows, None] ^ w[start:end]) for w in sketches
            )
            is_match = (distances <= budget) & (
                components[rows, None] != components[start:end]
            )
            is_candidate[rows] |= is_match.any(axis=1)
            is_candidate[start:end] |= is_match.any(axis=0)
    yield batch.select(_MEMBER).filter(is_candidate)


def _compare_windows(
    threshold: float, window: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for low, high in pairwise(bounds):
        unit_vectors = to_unit_vectors(batch["vector"][low:high])
        nodes = batch["node"][low:high]
        roots = np.arange(len(unit_vectors))
        for start in range(0, len(unit_vectors), _ROWS_AT_ONCE):
            block = unit_vectors[start : start + _ROWS_AT_ONCE + window]
            left_idx, right_idx = np.nonzero(
                block[:_ROWS_AT_ONCE] @ block.T >= threshold
            )
            in_window = (right_idx > left_idx) & (right_idx <= left_idx + window)
            roots = merge_roots(
                roots, left_idx[in_window] + start, right_idx[in_window] + start
            )
        children = np.flatnonzero(roots != np.arange(len(unit_vectors)))
        yield pa.record_batch(
            {"node": nodes.take(children), "parent": nodes.take(roots[children])}
        )


def _link_tiles(
    threshold: float, one: pa.RecordBatch, other: pa.RecordBatch
) -> pa.RecordBatch:
    """Return a spanning forest of the cross-component links between two tiles."""
    left_idx, right_idx = np.nonzero(_adjacency_matrix(threshold, one, other))
    combined = pa.concat_batches(
        [tile.select(["node", "component"]) for tile in (one, other)]
    )
    # Use the first node of each component as its representative.
    _, first_idx, labels = np.unique(
        combined["component"], return_index=True, return_inverse=True
    )
    roots = merge_roots(
        np.arange(len(first_idx)), labels[left_idx], labels[right_idx + len(one)]
    )
    children = np.flatnonzero(roots != np.arange(len(first_idx)))
    endpoints = (
        combined["node"].take(first_idx[side]) for side in (children, roots[children])
    )
    return pa.record_batch(list(endpoints), ["node", "parent"])


def _count_tile_links(
    threshold: float, one: pa.RecordBatch, other: pa.RecordBatch
) -> pa.RecordBatch:
    """Count each node's links into the opposite tile, weighted by the linked nodes' `copies`."""
    adjacency = _adjacency_matrix(threshold, one, other)
    counts = pa.record_batch(
        {"node": one["node"], "n": adjacency @ other["copies"].to_numpy()}
    )
    if one is other:
        return counts
    reverse_counts = pa.record_batch(
        {"node": other["node"], "n": one["copies"].to_numpy() @ adjacency}
    )
    return pa.concat_batches([counts, reverse_counts])


def _adjacency_matrix(
    threshold: float, one: pa.RecordBatch, other: pa.RecordBatch
) -> np.ndarray:
    unit_vectors = to_unit_vectors(one["vector"])
    return (
        unit_vectors
        @ (unit_vectors if one is other else to_unit_vectors(other["vector"])).T
        >= threshold
    )
