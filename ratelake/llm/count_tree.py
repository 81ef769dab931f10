"""K-d trees over the letter-count vectors of words, with range queries pruned by bounding box.

Counts are unary-encoded: a word has the feature (letter, k) if the letter occurs more than k times.
A split on "count > k" is then a single bit test, the corners of a bounding box are the bitwise AND
and OR of its vectors, and an L1 distance is a popcount.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from ratelake.llm.batches import expand_ranges

_CELLS_PER_BATCH = 1 << 16


def to_code_points(words: Sequence[str]) -> np.ndarray:
    """Convert equal-length words to a matrix of code points, one row per word."""
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    return code_points.astype(np.int64).reshape(len(words), -1)


def encode_letter_counts(letters: np.ndarray) -> np.ndarray:
    """Encode each row of letters as sorted (letter, k) features. Anagrams encode identically."""
    sorted_letters = np.sort(letters, axis=1)
    positions = np.arange(letters.shape[1])
    run_starts = np.where(np.diff(sorted_letters, axis=1, prepend=-1) > 0, positions, 0)
    return sorted_letters << 32 | positions - np.maximum.accumulate(run_starts, axis=1)


class CountTree:
    """K-d tree over encoded letter counts that picks the most balanced split at each node.

    By default each node has the minimal bounding box of its vectors. With `covering`, boxes are
    bounded only by the splits, so every possible vector falls in exactly one leaf.
    """

    def __init__(self, features: np.ndarray, leaf_size: int, covering: bool = False):
        self._marks = np.unique(features)
        self._covering = covering
        self._points = self._pack(features)[0]
        self._order = np.arange(len(features))
        bits = np.searchsorted(self._marks, features)
        zero_mask = np.zeros(len(self._points), np.uint64)
        nodes, children = [(0, len(features), zero_mask, ~zero_mask)], []
        for node_id, (start, end, low, high) in enumerate(nodes):
            members = self._order[start:end]
            points = self._points[:, members]
            if not covering:
                low = np.bitwise_and.reduce(points, 1)
                high = np.bitwise_or.reduce(points, 1)
                nodes[node_id] = start, end, low, high
            split = (
                _find_best_split(bits[members], len(points))
                if len(members) > leaf_size
                else None
            )
            children.append(0 if split is None else len(nodes))
            if split is not None:
                has_split_bit = (points & split[:, None]).any(axis=0)
                members[:] = members[has_split_bit.argsort(kind="stable")]
                middle = end - np.count_nonzero(has_split_bit)
                nodes += (start, middle, low, high & ~split), (
                    middle,
                    end,
                    low | split,
                    high,
                )
        self._starts, self._ends, self._lows, self._highs = (
            np.ascontiguousarray(np.transpose(column)) for column in zip(*nodes)
        )
        self._children = np.array(children)

    def leaves_near(
        self, features: np.ndarray, max_deletes: int, max_inserts: int
    ) -> Iterator[np.ndarray]:
        """Yield batches of (query row, leaf) pairs where the leaf's box is within `max_deletes`
        letter deletions and `max_inserts` insertions of the query."""
        return self._descend(*self._pack(features), max_deletes, max_inserts)

    def points_near(
        self, features: np.ndarray, max_deletes: int, max_inserts: int
    ) -> Iterator[np.ndarray]:
        """Yield batches of (query row, indexed row) pairs within the same limits as `leaves_near`."""
        vectors, n_unknown = self._pack(features)
        for rows, leaves in self._descend(vectors, n_unknown, max_deletes, max_inserts):
            range_ids, positions = expand_ranges(
                self._starts[leaves], self._ends[leaves]
            )
            rows = rows[range_ids]
            point_ids = self._order[positions]
            points = self._points.take(point_ids, axis=1)
            deletes, inserts = _l1_box_distances(
                vectors.take(rows, axis=1), points, points
            )
            yield np.stack([rows, point_ids])[
                :, (deletes + n_unknown[rows] <= max_deletes) & (inserts <= max_inserts)
            ]

    def _descend(
        self,
        vectors: np.ndarray,
        n_unknown: np.ndarray,
        max_deletes: int,
        max_inserts: int,
    ) -> Iterator[np.ndarray]:
        stack = [(np.arange(len(n_unknown)), np.zeros(len(n_unknown), np.int64))]
        while stack:
            rows, nodes = stack.pop()
            if len(rows) > max(1, _CELLS_PER_BATCH // len(vectors)):
                stack += zip(np.array_split(rows, 2), np.array_split(nodes, 2))
                continue
            corners = self._lows.take(nodes, axis=1), self._highs.take(nodes, axis=1)
            deletes, inserts = _l1_box_distances(vectors.take(rows, axis=1), *corners)
            in_range = (deletes + n_unknown[rows] <= max_deletes) & (
                inserts <= max_inserts
            )
            rows, nodes = rows[in_range], nodes[in_range]
            children = self._children[nodes]
            is_leaf = children == 0
            if is_leaf.any():
                yield np.stack([rows[is_leaf], nodes[is_leaf]])
            rows = rows[~is_leaf]
            children = children[~is_leaf]
            if len(rows):
                stack.append(
                    (np.tile(rows, 2), np.concatenate([children, children + 1]))
                )

    def _pack(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pack each row into a bitset column and count its unknown features (0 if `covering`)."""
        bits = np.searchsorted(self._marks, features).clip(max=len(self._marks) - 1)
        is_known = self._marks[bits] == features
        rows = np.nonzero(is_known)[0]
        bits = bits[is_known]
        packed = np.zeros((-(-len(self._marks) // 64), len(features)), np.uint64)
        np.add.at(
            packed.ravel(),
            bits // 64 * len(features) + rows,
            1 << (bits % 64).astype("u8"),
        )
        return packed, np.count_nonzero(~is_known, axis=1) * (not self._covering)


def _find_best_split(bits: np.ndarray, width: int) -> np.ndarray | None:
    """Return a mask of the bit that splits the rows most evenly, or None if all rows are equal."""
    imbalance = np.abs(2 * np.bincount(bits.ravel()) - len(bits))
    best_bit = int(imbalance.argmin())
    if imbalance[best_bit] == len(bits):
        return None
    split = np.zeros(width, np.uint64)
    split[best_bit // 64] = 1 << best_bit % 64
    return split


def _l1_box_distances(
    vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the L1 distance to each box in two parts: excess over `highs`, deficit under `lows`."""
    for out_of_bounds in (vectors & ~highs, lows & ~vectors):
        yield np.bitwise_count(out_of_bounds).sum(axis=0, dtype=np.int32)
