"""An inverted index that uses block-max WAND to find all items that reach a score threshold.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011. The threshold is
fixed here instead of rising with the top-k results, so every item that reaches it is returned.
"""

from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

BLOCK_SIZE = 32


class TermFilter:
    """A prefilter on the high bits of term hashes that rejects most unknown terms in one lookup."""

    _BITS = 24

    def __init__(self, terms: np.ndarray):
        self._table = np.zeros(1 << self._BITS, bool)
        self._table[terms >> 64 - self._BITS] = True

    def select(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and values of all known terms, possibly with false positives."""
        positions = np.flatnonzero(self._table[terms >> 64 - self._BITS])
        return positions, terms[positions]


class InvertedIndex:
    """(term, item, weight) postings sorted by term and item, with per-term and per-block maxima.

    Blocks are fixed-size slices of the concatenated posting lists. If a block spans two terms, its
    maximum is still an upper bound for both.
    """

    def __init__(self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray):
        order = np.lexsort((items, terms))
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.term_maxima = np.maximum.reduceat(weights[order], starts)
        block_starts = np.arange(0, len(order), BLOCK_SIZE)
        self._block_maxima = memoryview(
            np.maximum.reduceat(weights[order], block_starts)
        )
        self._starts = memoryview(np.r_[starts, len(order)])
        self._items = memoryview(items[order])
        self._weights = memoryview(weights[order])

    def locate(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the indexed terms in `terms`, and their term ids."""
        term_ids = np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)
        positions = np.flatnonzero(self.terms[term_ids] == terms)
        return positions, term_ids[positions]

    def search(self, query: Iterable[int], threshold: float) -> dict[int, float]:
        """Return the item scores that reach `threshold` for the distinct term ids in `query`."""
        items, results = self._items, {}
        cursors = [
            _PostingCursor(self._starts[t], self._starts[t + 1], self.term_maxima[t])
            for t in query
        ]
        while cursors := sorted(
            (c for c in cursors if c.at < c.end), key=lambda c: items[c.at]
        ):
            # The pivot is the first item whose cumulative upper bound reaches the threshold.
            upper_bound = 0.0
            for cursor in cursors:
                upper_bound += cursor.most
                if upper_bound >= threshold:
                    break
            else:
                return results
            pivot = items[cursor.at]
            leading = [c for c in cursors if items[c.at] <= pivot]
            following = [items[c.at] for c in cursors[len(leading) : len(leading) + 1]]

            for cursor in leading:
                cursor.at = bisect_left(items, pivot, cursor.at, cursor.end)
            leading = [c for c in leading if c.at < c.end]
            if (
                sum(self._block_maxima[c.at // BLOCK_SIZE] for c in leading)
                >= threshold
            ):
                score = sum(
                    self._weights[c.at] for c in leading if items[c.at] == pivot
                )
                if score >= threshold:
                    results[pivot] = score
                skip_to = pivot + 1
            else:
                # No item can qualify until one of these blocks ends or the next cursor is reached.
                block_ends = (min(c.at | BLOCK_SIZE - 1, c.end - 1) for c in leading)
                skip_to = min(
                    [*(items[end] + 1 for end in block_ends), *following], default=pivot
                )
            for cursor in leading:
                cursor.at = bisect_left(items, skip_to, cursor.at, cursor.end)
        return results


@dataclass(slots=True)
class _PostingCursor:
    at: int
    end: int
    most: float
