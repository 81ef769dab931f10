"""Find spelling variants at edit distance 1 using k-d trees over letter-count vectors.

A substitution removes one letter and adds another, and a deletion only removes one, so the count
vectors of two such words have an L1 distance of at most two. There is one tree per word length, and
each word queries the trees for its own length and for one less.

The top levels of each tree partition the words into cells in Spark. A word is indexed in one home
cell and queries every cell whose bounding box is within range. Split points come from a sample,
which affects load balance but never the results. Each task builds the subtree for its cell, runs
the range queries, verifies the letter order and emits one summary per word instead of the pairs.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.batches import map_batches, map_groups, expand_ranges
from ratelake.llm.count_tree import CountTree, to_code_points, encode_letter_counts
from ratelake.llm.frames import store
from ratelake.operators.skew import salted_lookup
from ratelake.session import create_scratch_folder, get_shuffle_partitions
from ratelake.sources.files import ScratchFolder

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"
# Target maximum number of letters per cell. A skewed cell with several times as many, for example
# from a very large set of anagrams, is split into tiles.
CELL_LETTERS = 250_000
# Maximum number of letters in the sample used to choose the cell boundaries.
SAMPLE_LETTERS = 2_000_000
_SAMPLE_WORDS_PER_CELL = 32
_LEAST_CELL_LETTERS = 2_000
_CELLS_PER_TILE = 8
_LEAF_SIZE = 8
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RESIDENT, _AT_HOME, _VISITOR = range(3)
_CELL = ["length", "cell"]
_ROUTED = "word string, n long, length long, cell long, role long"
_SUMMARIES = "word string, n long, n_near long, near string, near_n long"


def split_words(
    documents: DataFrame,
    min_length: int = 1,
    letter_pattern: str = LATIN_LETTER,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return a (`doc_id`, `word`) row for every maximal run of at least `min_length` letters.

    `letter_pattern` is a regex character class. Only A-Z are lowercased. Null and empty texts
    produce no rows, and long texts are not truncated. Duplicate rows and null ids are processed
    like any other row, and other columns are ignored.
    """
    matches = F.regexp_extract_all(
        text_col, F.lit(f"{letter_pattern}{{{min_length},}}"), 0
    )
    words = documents.select(
        F.col(id_col).alias("doc_id"), F.explode(matches).alias("word")
    )
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    lower = F.when(F.octet_length("word") == F.length("word"), F.lower("word"))
    has_uppercase = F.col("word").rlike("[A-Z]")
    lower = lower.when(has_uppercase, F.translate("word", _CAPITALS, _CAPITALS.lower()))
    return words.withColumn("word", lower.otherwise(F.col("word")))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    word_col: str = "word",
) -> DataFrame:
    """Count words, given one row per occurrence, and map rare spellings to their canonical forms.

    Returns `word`, `form`, `root`, the count `n`, `n_near` and `form_n` for each distinct word with
    at least `min_length` code points and `min_count` occurrences. Two such words are neighbours if
    they differ by one inserted, deleted or substituted code point. A word's `form` is its most
    frequent neighbour, with ties broken by code-point order, if that is at least `dominance` times
    as frequent; otherwise it is null. `root` is the result of following `form` transitively.

    Null and empty words are dropped, long words are not truncated, other columns are ignored, and
    empty input produces no rows.
    """
    if min_length < 1 or min_count < 1 or dominance <= 1:
        raise ValueError(
            "min_length and min_count must be positive, and dominance above 1"
        )
    words = occurrences.groupBy(F.col(word_col).alias("word")).agg(
        F.count("*").alias("n")
    )
    # A single predicate prevents pushdown, so the length is computed per word, not per occurrence.
    words = words.filter(
        F.when(F.col("n") >= min_count, F.length("word") >= min_length)
    )
    with create_scratch_folder(words.sparkSession) as folder:
        words = store(words, folder)
        forms = store(_with_canonical_forms(_search(words, folder), dominance), folder)
        # Each form is at least `dominance` times as frequent as its word, bounding the chain depth.
        max_count = words.agg(F.max("n")).first()[0] or min_count
        max_steps = math.log(max_count / min_count, dominance)
        with_roots = forms.join(
            _resolve_roots(forms, max_steps, folder), "word", "left"
        )
        root = F.coalesce("root", "word").alias("root")
        return store(with_roots.select("word", "form", root, "n", "n_near", "form_n"))


def _search(words: DataFrame, folder: ScratchFolder) -> DataFrame:
    """Return the neighbour count and the most frequent neighbour (`near`) per word and tile."""
    stats = words.agg(
        F.count("*"), F.sum(F.length("word")), F.min(F.length("word"))
    ).first()
    n_words, n_letters, min_length = (value or 1 for value in stats)
    letters_per_partition = n_letters / get_shuffle_partitions(words.sparkSession)
    cell_letters = min(
        CELL_LETTERS, max(letters_per_partition / 2, _LEAST_CELL_LETTERS)
    )
    target_fraction = _SAMPLE_WORDS_PER_CELL * n_letters / cell_letters / n_words
    fraction = min(1, target_fraction, SAMPLE_LETTERS / n_letters)
    sample = words.filter(
        F.pmod(F.xxhash64("word"), 1 << 40) < fraction * (1 << 40)
    ).toArrow()
    partition_trees = {
        length: CountTree(
            encode_letter_counts(letters),
            max(1, fraction * cell_letters / length),
            covering=True,
        )
        for length, _, letters in _group_by_length(sample)
    }
    routed = map_batches(words, partial(_route_to_cells, partition_trees), _ROUTED)
    routed = store(routed.filter(F.col("length") >= min_length), folder)
    tiles = _assign_tiles(routed, _CELLS_PER_TILE * cell_letters, folder)
    return map_groups(tiles, [*_CELL, "tile"], [], _search_tiles, _SUMMARIES)


def _group_by_length(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, row indices, code points) for each distinct length of `word`."""
    lengths = pc.utf8_length(rows["word"]).to_numpy()
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        yield length, indices, to_code_points(rows["word"].take(indices).to_pylist())


def _route_to_cells(
    tops: Mapping[int, CountTree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit an index row for each word's home cell and a query row for every cell it must search.

    `tops` maps each word length to its partitioning tree. The `role` is `_RESIDENT` for index rows,
    `_AT_HOME` for queries in the home cell and `_VISITOR` for queries in any other cell.
    """

    def find_cells(
        vectors: np.ndarray, length: int, n_removed: int, n_added: int
    ) -> np.ndarray:
        if length not in tops:
            return np.stack([np.arange(len(vectors)), np.zeros(len(vectors), np.int64)])
        return np.hstack(list(tops[length].leaves_near(vectors, n_removed, n_added)))

    for batch in batches:
        for length, indices, letters in _group_by_length(batch):
            vectors = encode_letter_counts(letters)
            home_routes = find_cells(vectors, length, 0, 0)
            home_cells = home_routes[1, home_routes[0].argsort()]
            # For two words of equal length, only the one in the lower cell queries for the other.
            same_length = find_cells(vectors, length, 1, 1)
            for (rows, cells), tree_length, role in (
                (home_routes, length, _RESIDENT),
                (home_routes, length, _AT_HOME),
                (
                    same_length[:, same_length[1] > home_cells[same_length[0]]],
                    length,
                    _VISITOR,
                ),
                (find_cells(vectors, length - 1, 1, 0), length - 1, _VISITOR),
            ):
                routing_columns = np.broadcast_arrays(tree_length, cells, role)
                columns = [
                    *batch.take(indices[rows]).columns,
                    *map(np.array, routing_columns),
                ]
                yield pa.record_batch(columns, ["word", "n", *_CELL, "role"])


def _assign_tiles(
    routed: DataFrame, tile_letters: float, folder: ScratchFolder
) -> DataFrame:
    """Add `tile`, salting large cells so that each index bucket pairs with each query bucket."""
    is_indexed = F.col("role") == _RESIDENT
    buckets = {
        name: F.floor(F.sum(F.length("word") * side.cast("long")) / tile_letters) + 1
        for name, side in (("homes", is_indexed), ("visits", ~is_indexed))
    }
    sizes = routed.groupBy(_CELL).agg(
        *(count.alias(name) for name, count in buckets.items())
    )
    skewed_cells = store(sizes.filter(F.col("homes") * F.col("visits") > 1), folder)
    if skewed_cells.isEmpty():
        return routed.withColumn("tile", F.lit(0))
    n_index, n_query = (F.coalesce(name, F.lit(1)) for name in buckets)
    salt, other = F.xxhash64("word"), F.col("other")
    other_buckets = F.sequence(
        F.lit(0), F.when(is_indexed, n_query).otherwise(n_index) - 1
    )
    tile = F.when(is_indexed, F.pmod(salt, n_index) * n_query + other)
    return (
        routed.join(skewed_cells, _CELL, "left")
        .withColumn("other", F.explode(other_buckets))
        .select(
            *routed.columns,
            tile.otherwise(other * n_query + F.pmod(salt, n_query)).alias("tile"),
        )
    )


def _search_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(bounds):
        # Sort so that the best neighbour is the one with the lowest row index.
        tile = batch[start:end].sort_by([("n", "descending"), ("word", "ascending")])
        counts = np.zeros(len(tile), np.int64)
        best_rows = np.full(len(tile), len(tile))
        for pairs in _find_one_edit_pairs(tile):
            np.add.at(counts, pairs.ravel(), 1)
            np.minimum.at(best_rows, pairs.ravel(), pairs[::-1].ravel())
        neighbours = tile.take(pa.array(best_rows, mask=counts == 0))
        columns = [tile["word"], tile["n"], counts, neighbours["word"], neighbours["n"]]
        summaries = pa.record_batch(columns, ["word", "n", "n_near", "near", "near_n"])
        yield summaries.filter((counts > 0) | (tile["role"].to_numpy() == _RESIDENT))


def _find_one_edit_pairs(tile: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield batches of row indices for (query word, indexed word) pairs at edit distance 1."""
    roles = tile["role"].to_numpy()
    index_rows = np.flatnonzero(roles == _RESIDENT)
    query_rows = np.flatnonzero(roles != _RESIDENT)
    if not len(index_rows):
        return
    index = _Spellings(to_code_points(tile["word"].take(index_rows).to_pylist()))
    tree = CountTree(index.vectors, _LEAF_SIZE)
    for length, indices, letters in _group_by_length(tile.take(query_rows)):
        query = _Spellings(letters)
        rows = query_rows[indices]
        for candidates in tree.points_near(
            query.vectors, 1, int(length == index.letters.shape[1])
        ):
            for left, right in query.edits_into(index, *candidates):
                left, right = rows[left], index_rows[right]
                # Words in the same cell match in both directions, so deduplicate those pairs.
                is_ordered = pc.less(tile["word"].take(left), tile["word"].take(right))
                keep_mask = (roles[left] != _AT_HOME) | is_ordered.to_numpy(
                    zero_copy_only=False
                )
                yield np.stack([left, right])[:, keep_mask]


class _Spellings:
    """Distinct words of equal length, with their distinct encoded letter counts in `vectors`."""

    _EDITS_AT_ONCE = 1 << 18

    def __init__(self, letters: np.ndarray):
        self.letters = letters
        vectors = encode_letter_counts(letters)
        as_bytes = vectors.view(f"V{vectors.strides[0]}").ravel()
        _, first_idx, vector_ids = np.unique(
            as_bytes, return_index=True, return_inverse=True
        )
        self.vectors = vectors[first_idx]
        self._sums, self._squares = (
            (letters[first_idx] ** power).sum(axis=1) for power in (1, 2)
        )
        # Index every position in every word by (vector id, letter).
        keys = (vector_ids[:, None] << 32 | letters).ravel()
        self._places = keys.argsort()
        self._keys = keys[self._places]

        self._weights = np.random.default_rng(0).integers(
            1 << 63, size=letters.shape[1]
        )
        terms = letters * self._weights
        self._hashes = terms.sum(axis=1)
        self._by_hash = self._hashes.argsort()
        shifted_sums = (letters * np.roll(self._weights, 1)).cumsum(axis=1)
        self._without = (
            terms.cumsum(axis=1) - terms + shifted_sums[:, -1:] - shifted_sums
        ).ravel()

    def edits_into(
        self, target: "_Spellings", own: np.ndarray, target_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (word, target word) index pairs at edit distance 1.

        `own` and `target_ids` list candidate pairs as indices into `self.vectors` and
        `target.vectors`. Each pair determines which letter is removed and which is added. That edit
        is tried at every position of the letter and looked up by hash, which avoids comparing two
        large sets of anagrams pairwise.
        """
        delta = self._sums[own] - target._sums[target_ids]
        own, target_ids, delta = (x[delta != 0] for x in (own, target_ids, delta))
        removed = (
            (self._squares[own] - target._squares[target_ids]) // delta + delta
        ) // 2
        starts, ends = (
            np.searchsorted(self._keys, (own << 32 | removed) + i) for i in (0, 1)
        )
        hashes = target._hashes[target._by_hash]
        length = self.letters.shape[1]
        batch_ids = (ends - starts).cumsum() // self._EDITS_AT_ONCE
        for low, high in pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(batch_ids)]
        ):
            pairs, positions = expand_ranges(starts[low:high], ends[low:high])
            positions = self._places[positions]
            word_ids, columns = np.divmod(positions, length)
            if target.letters.shape[1] < length:
                probes = self._without[positions]
            else:
                probes = (
                    self._hashes[word_ids]
                    - delta[low:high][pairs] * self._weights[columns]
                )
            offsets = np.searchsorted(hashes, probes)
            hits = np.flatnonzero(hashes[offsets.clip(max=len(hashes) - 1)] == probes)
            if target.letters.shape[1] < length:
                # Deleting any letter in a run of repeats gives the same word, so keep the first.
                letters = self.letters.ravel()
                is_repeat = letters[positions[hits]] == letters[positions[hits] - 1]
                hits = hits[(columns[hits] == 0) | ~is_repeat]
            hit_idx, matches = expand_ranges(
                offsets[hits], np.searchsorted(hashes, probes[hits], "right")
            )
            matches = np.stack([word_ids[hits[hit_idx]], target._by_hash[matches]])
            yield matches[
                :,
                _is_one_edit_apart(
                    self.letters[matches[0]], target.letters[matches[1]]
                ),
            ]


def _is_one_edit_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Check that the common prefix and suffix of unequal words cover all but one `left` letter."""
    width = right.shape[1]
    masks = left[:, :width] == right, (left[:, -width:] == right)[:, ::-1]
    n_matching = sum(
        np.logical_and.accumulate(mask, axis=1).sum(axis=1) for mask in masks
    )
    return n_matching >= left.shape[1] - 1


def _with_canonical_forms(summaries: DataFrame, dominance: float) -> DataFrame:
    rank = F.when(
        F.col("n_near") > 0, F.struct((-F.col("near_n")).alias("rarity"), "near")
    )
    words = summaries.groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"), F.min(rank).alias("best")
    )
    form_n = -F.col("best.rarity")
    is_dominant = form_n >= dominance * F.col("n")
    return words.withColumns(
        {
            "form": F.when(is_dominant, F.col("best.near")),
            "form_n": F.when(is_dominant, form_n),
        }
    ).drop("best")


def _resolve_roots(forms: DataFrame, steps: float, folder: ScratchFolder) -> DataFrame:
    """Use pointer jumping to find the `root`, at most `steps` away, of each word with a form."""
    roots = forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    for _ in range(max(math.ceil(steps) - 1, 0).bit_length()):
        join_ancestors = partial(
            DataFrame.join, other=roots.toDF("root", "further"), on="root"
        )
        joined = salted_lookup(roots, ["root"], "word", join_ancestors)
        roots = store(
            joined.select("word", F.coalesce("further", "root").alias("root")), folder
        )
    return roots
