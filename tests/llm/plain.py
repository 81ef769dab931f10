"""Pure Python reference implementations of the operators."""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby


def find_spelling_variants(
    counts: Mapping[str, int], min_length: int, min_count: int, dominance: int
) -> Iterator[tuple]:
    """Find spelling variants by enumerating every single-character edit of each word."""
    vocab = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    letters = ["", *set("".join(vocab))]
    neighbors = {}
    parents = {}
    for word, n in vocab.items():
        spans = [(i, i + width) for i in range(len(word) + 1) for width in (0, 1)]
        edits = {
            word[:start] + letter + word[end:]
            for start, end in spans
            for letter in letters
        }
        neighbors[word] = [edit for edit in edits if edit in vocab and edit != word]
        best = min(
            neighbors[word], key=lambda other: (-vocab[other], other), default=None
        )
        parents[word] = best if best and vocab[best] >= dominance * n else None
    for word, n in vocab.items():
        root = word
        while parents[root]:
            root = parents[root]
        yield word, parents[word], root, n, len(neighbors[word]), vocab.get(
            parents[word]
        )


def repeats(rows: list[tuple], length: int) -> Iterator[tuple]:
    """Find and remove repeated spans by counting every substring of `length` bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        runs = (
            list(run)
            for removed, run in groupby(range(len(text)), mask.__getitem__)
            if removed
        )
        deduplicated = bytes(byte for byte, removed in zip(text, mask) if not removed)
        yield doc_id, len(text), sum(mask), [
            (run[0], run[-1] + 1) for run in runs
        ], deduplicated


def shingle_similarity(text: str, other: str) -> float:
    """Return the Jaccard similarity of the two texts' five-word shingle sets."""
    shingles, other_shingles = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in (text.lower().split(), other.lower().split())
    )
    return len(shingles & other_shingles) / len(shingles | other_shingles)
