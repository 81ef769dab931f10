"""Measure n-gram overlap between a test item and a passage to detect test set leakage."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from ratelake.llm.text import HASH_BASE, tokenize_words

TERM_WORDS = 3


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a test item as leaked.

    Text is scanned in sliding windows of twice the item's word count plus `slack_words`. A word of
    the item is matched if it is part of an n-gram of `run_words` words that also occurs in the
    window; a shorter question or answer must occur in full. The item is leaked if `item_share` of
    its words match, or `part_share` of the words in its question or answer. Both cases require at
    least `min_words` matches, to avoid flagging common phrases; a shorter item must match in full.
    """

    min_score: float = 0.15
    run_words: int = 5
    item_share: float = 0.5
    part_share: float = 0.8
    min_words: int = 13
    slack_words: int = 16

    @property
    def term_words(self) -> int:
        return min(TERM_WORDS, self.run_words)

    def reach(self, size: int) -> int:
        """Return the window size, in words, for an item of `size` words."""
        return 2 * size + self.slack_words

    def needed_of_item(self, size: int) -> float:
        return min(size, max(self.item_share * size, self.min_words))

    def needed_of_part(self, size: int) -> float:
        return max(self.part_share * size, self.min_words)

    def accepts(self, match_counts: Sequence[int], sizes: Sequence[int]) -> bool:
        """Return whether the matched word counts indicate a leak, given the question and answer
        sizes."""
        return sum(match_counts) >= self.needed_of_item(sum(sizes)) or any(
            n >= self.needed_of_part(size) for n, size in zip(match_counts, sizes)
        )


def hash_words(data: bytes | None) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokenize_words(data)), np.uint64
    ).view(np.int64)


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash for each n-gram of `size` consecutive word hashes."""
    num_ngrams = max(0, len(word_hashes) - size + 1)
    hashes = word_hashes[:num_ngrams]
    for shift in range(1, size):
        hashes = hashes * (HASH_BASE >> 1 | 1) + word_hashes[shift : shift + num_ngrams]
    return hashes


def find_best_overlap(
    parts: Sequence[np.ndarray], passage: np.ndarray, rule: LeakRule
) -> tuple[int, ...] | None:
    """Return per-part matched word counts for the highest-overlap window that satisfies `rule`,
    or None if no window does."""
    sizes = [len(part) for part in parts]
    counters = [_SlidingWindowCounter(part, passage, rule.run_words) for part in parts]
    window_size = rule.reach(sum(sizes))
    best = (0, None)
    # Advancing a window to its first matching n-gram loses no matches, so only try those starts.
    starts = sorted(pos for counter in counters for pos in counter.places)
    for start in starts:
        match_counts = tuple(
            counter.found_between(start, start + window_size) for counter in counters
        )
        if rule.accepts(match_counts, sizes):
            best = max(best, (sum(match_counts), match_counts))
        if starts[-1] + rule.run_words <= start + window_size:
            break
    return best[1]


class _SlidingWindowCounter:
    """Counts the words of a question or answer matched in a sliding window over a passage."""

    def __init__(self, word_hashes: np.ndarray, passage: np.ndarray, run_words: int):
        self._run = max(1, min(run_words, len(word_hashes)))
        self._words_of: dict[int, set[int]] = {}
        for pos, ngram in enumerate(hash_ngrams(word_hashes, self._run).tolist()):
            self._words_of.setdefault(ngram, set()).update(range(pos, pos + self._run))
        self._runs = hash_ngrams(passage, self._run).tolist()
        self.places = [
            pos for pos, ngram in enumerate(self._runs) if ngram in self._words_of
        ]
        self._copies = dict.fromkeys(self._words_of, 0)
        self._covers = [0] * len(word_hashes)
        self._entered = self._left = self._found = 0

    def found_between(self, start: int, end: int) -> int:
        """Count matched words in [start, end). The window must not move backward between calls."""
        positions = self.places
        while (
            self._entered < len(positions)
            and positions[self._entered] + self._run <= end
        ):
            self._count(self._runs[positions[self._entered]], 1)
            self._entered += 1
        while self._left < self._entered and positions[self._left] < start:
            self._count(self._runs[positions[self._left]], -1)
            self._left += 1
        return self._found

    def _count(self, ngram: int, delta: int) -> None:
        """Add or remove an n-gram. Coverage changes only when a count moves from or to zero."""
        transition_count = max(delta, 0)
        self._copies[ngram] += delta
        if self._copies[ngram] == transition_count:
            for word_idx in self._words_of[ngram]:
                self._covers[word_idx] += delta
                self._found += delta * (self._covers[word_idx] == transition_count)
