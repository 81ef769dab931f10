"""Vectorized BPE merges over batches of short words, for models with an end-of-word suffix."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

_NO_MERGE = np.iinfo(np.uint16).max


class MergeTable:
    """Lookup table of BPE merge rules.

    `model` is the BPE model of a tokenizer definition, with fewer than 65,536 tokens and merges.
    `byte_to_symbol` maps each byte that can occur in a word to its vocabulary symbol.
    """

    def __init__(self, model: Mapping, byte_to_symbol: Mapping[int, str]):
        vocabulary = model["vocab"]
        self._inner, self._final = np.zeros((2, 256), np.uint16)
        for byte, symbol in byte_to_symbol.items():
            self._inner[byte] = vocabulary[symbol]
            self._final[byte] = vocabulary[symbol + model["end_of_word_suffix"]]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.uint16
        )
        ranks = {
            vocabulary[a] << 16 | vocabulary[b]: rank
            for rank, (a, b) in enumerate(pairs)
        }
        ranks[(1 << 32) - 1] = _NO_MERGE
        self._pairs, self._ranks = np.array(sorted(ranks.items()), np.uint32).T.copy()

    def encode(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode each word as packed 16-bit token ids.

        Words with the same number of symbols are batched into a matrix. Each row merges its
        leftmost lowest-rank pair and then moves to the matrix that is one column narrower.
        """
        offsets = np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)[: offsets[-1]]
        lengths = np.diff(offsets)
        symbols = self._inner[data]
        word_ends = offsets[1:][lengths > 0] - 1
        symbols[word_ends] = self._final[data[word_ends]]

        max_width = max(1, lengths.max(initial=0))
        token_counts = lengths.copy()
        rows, ids, ranks = np.zeros(0, int), *(
            np.zeros((0, max_width - n), np.uint16) for n in (0, 1)
        )
        for width in range(max_width, 1, -1):
            columns = np.arange(width, dtype=np.int32)
            new_rows = np.flatnonzero(lengths == width)
            new_ids = symbols[offsets[new_rows, None] + columns]
            rows, ids = np.concatenate([rows, new_rows]), np.concatenate([ids, new_ids])
            ranks = np.concatenate([ranks, self._rank(new_ids[:, :-1], new_ids[:, 1:])])
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]

            done = min_ranks == _NO_MERGE
            symbols[offsets[rows[done], None] + columns], token_counts[rows[done]] = (
                ids[done],
                width,
            )
            rows, ids, ranks, merge_pos, min_ranks = (
                arr[~done] for arr in (rows, ids, ranks, merge_pos, min_ranks)
            )
            prefix_mask = columns[:-1] < merge_pos[:, None]
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
            ids[np.arange(len(merge_pos)), merge_pos] = self._merged[min_ranks]
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            for pair_pos in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                ranks[row, pair_pos[row]] = self._rank(
                    ids[row, pair_pos[row]], ids[row, pair_pos[row] + 1]
                )
        symbols[offsets[rows]], token_counts[rows] = ids[:, 0], 1

        packed = symbols[
            np.arange(len(symbols)) < np.repeat(offsets[:-1] + token_counts, lengths)
        ]
        output_offsets = np.r_[0, np.cumsum(2 * token_counts)].astype(np.int32)
        buffers = [None, pa.py_buffer(output_offsets), pa.py_buffer(packed)]
        return pa.BinaryArray.from_buffers(pa.binary(), len(words), buffers)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.uint32) << 16 | right
        indices = np.searchsorted(self._pairs, pairs)
        ranks = np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)
        return ranks.astype(np.uint16)
