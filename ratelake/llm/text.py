"""Normalization, word tokenization and rolling hashes for a single text."""

import re
import string
from collections.abc import Iterator

import numpy as np

_ASCII_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# UTF-8 sequences for the symbols and spaces in Latin-1, General Punctuation and CJK Punctuation.
_UNICODE_PUNCTUATION = re.compile(
    rb"\xc2[\x80-\xbf]|\xe2[\x80\x81].|\xe3\x80.", re.DOTALL
)
# The Unicode blocks of scripts that are written without spaces: Thai, Lao, Tibetan and Myanmar;
# Khmer; Hiragana and Katakana; and the Han ideographs.
_UNSPACED_SCRIPTS = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
)
_FULL_WIDTH_TO_ASCII = {code + 0xFEE0: code for code in range(ord("!"), ord("~") + 1)}
_NARROW_BYTES = bytes(range(0xE0))

# Any odd number with well-mixed bits works; this is 2^64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15
_BLOCK_SIZE = 1 << 15


def normalize_text(data: bytes | None) -> bytes:
    """Lowercase the text and replace punctuation with spaces, so `split` returns its words."""
    lower = (
        (data or b"")
        .decode(errors="replace")
        .lower()
        .encode()
        .translate(_ASCII_PUNCTUATION_TO_SPACE)
    )
    if b"\xc2" in lower or b"\xe2" in lower or b"\xe3" in lower:
        return _UNICODE_PUNCTUATION.sub(b" ", lower)
    return lower


def tokenize_words(data: bytes | None) -> list[bytes]:
    """Normalize the text and split it into words, one per character in scripts without spaces."""
    if data and data.translate(None, _NARROW_BYTES):
        text = data.decode(errors="replace").translate(_FULL_WIDTH_TO_ASCII)
        data = _UNSPACED_SCRIPTS.sub(r" \g<0> ", text).encode()
    return normalize_text(data).split()


class RollingHash:
    """Polynomial rolling hash, modulo 2^64, over every window of `width` bytes in a text.

    The high bits are well mixed. Hashes select positions and buckets but never decide equality.
    """

    def __init__(self, width: int, overlap: int = 0):
        self.width = width
        self.overlap = overlap
        self._powers = self._inverses = None

    def blocks(self, data: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (start offset, hashes) per block. Consecutive blocks share `overlap` hashes."""
        span = _BLOCK_SIZE + self.overlap + self.width - 1
        if self._powers is None:
            self._powers = np.cumprod(
                np.full(span, pow(HASH_BASE, -1, 1 << 64), np.uint64)
            )
            self._inverses = np.cumprod(
                np.full(span + self.width, HASH_BASE, np.uint64)
            )
        for start in range(0, len(data) - self.width - self.overlap + 1, _BLOCK_SIZE):
            block = np.frombuffer(data[start : start + span], np.uint8)
            prefix_sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(block * self._powers[: len(block)], out=prefix_sums[1:])
            hashes = prefix_sums[self.width :] - prefix_sums[: -self.width]
            hashes *= self._inverses[self.width : self.width + len(hashes)]
            yield start, hashes
