"""Worker-side BPE tokenizer that encodes text to packed token ids and decodes ids to text."""

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ratelake.llm.merges import MergeTable

# A space after a non-whitespace character. No token crosses the boundary just before it.
WORD_START = re.compile(r" (?<=\S )")

_WORD_CACHE_SIZE = 50_000
_MAX_CACHED_WORD_LENGTH = 64

# Plain words are Latin letters plus any trailing punctuation; normalization only lowercases them.
_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", "".join(map(chr, range(256)))))
_PUNCTUATION = '.,;:!?)"#$%&*'
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]{{1,32}}[{_PUNCTUATION}]*$"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def make_worker_loader[T](
    spark: SparkSession, factory: Callable[[bytes], T], path: str
) -> Callable[[], T]:
    """Broadcast a vocabulary file and return a loader that calls `factory` on it once per
    Python worker."""
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_or_create() -> T:
        worker_cache = broadcast.value
        if "built" not in worker_cache:
            worker_cache["built"] = factory(worker_cache["file"])
        return worker_cache["built"]

    return get_or_create


class Codec:
    """Encoder and decoder that matches the `tokenizers` library, without adding special tokens.

    Token ids are packed as arrays of `id_type`. The tokenizer must split its input before spaces,
    as byte-level and end-of-word BPE do. The library spends most of its time tracking offsets, so
    for a lowercasing end-of-word BPE, the distinct plain words in a batch are encoded with a
    `MergeTable` instead.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if self._words("a b") != self._words("a") + self._words(" b") or any(
            token.lstrip or token.rstrip or re.search(r"\s", token.content)
            for token in added_tokens
        ):
            raise ValueError("The tokenizer must cut its input before every space.")

        vocab_size = tokenizer.get_vocab_size()
        self.id_type = "H" if vocab_size <= 1 << 16 else "I"
        self._spaced_tokens = pa.array(
            [f"{tokenizer.id_to_token(token_id)} " for token_id in range(vocab_size)]
        )
        self._remembered = lru_cache(_WORD_CACHE_SIZE)(self._by_library)
        self._merges = None
        if not any(
            re.match(_PLAIN_WORD_PATTERN, f"a{token.content}") for token in added_tokens
        ):
            self._merges = self._merge_table(json.loads(tokenizer_json)["model"])

    def encode(self, text: str) -> bytes:
        """Encode a single text to packed token ids, caching the result for short inputs."""
        is_cacheable = len(text) <= _MAX_CACHED_WORD_LENGTH
        return self._remembered(text) if is_cacheable else self._by_library(text)

    def encode_all(self, texts: Sequence[str]) -> list[bytes]:
        """Encode a batch of texts, returning the packed token ids for each."""
        if self._merges is None or not any(texts):
            return list(map(self.encode, texts))
        words_by_text = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = words_by_text.flatten().dictionary_encode()
        is_plain = pc.match_substring_regex(words.dictionary, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(is_plain, pc.ascii_rtrim(words.dictionary, _PUNCTUATION), "")
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(words.dictionary, _LETTERS), words.dictionary
        )
        stems = pc.utf8_lower(stems).dictionary_encode()
        remainders = remainders.dictionary_encode()
        stem_ids = self._merges.encode(stems.dictionary).take(stems.indices)
        remainder_ids = pa.array(
            map(self.encode, remainders.dictionary.to_pylist()), pa.binary()
        )
        ids = pc.binary_join_element_wise(
            stem_ids, remainder_ids.take(remainders.indices), b""
        )
        ids_by_text = pa.ListArray.from_arrays(
            words_by_text.offsets, ids.take(words.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode 32-bit token ids to UTF-8 bytes, including special tokens."""
        if self._tokenizer.decoder is not None or not len(ids):
            return self._tokenizer.decode(
                ids.tolist(), skip_special_tokens=False
            ).encode()
        # Without a decoder the library joins tokens with spaces, matching Arrow's data buffer here.
        indices = pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)])
        _, offsets, text = self._spaced_tokens.take(indices).buffers()
        return text[: np.frombuffer(offsets, np.int32)[len(ids)] - 1].to_pybytes()

    def _by_library(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array(self.id_type, ids).tobytes()

    def _merge_table(self, model: dict) -> MergeTable | None:
        """Build a `MergeTable`, or return None if the tokenizer is not supported.

        The tokenizer must drop whitespace, split punctuation from letters and lowercase letters.
        """
        letter_bytes = _LETTERS.lower().encode()
        letter_symbols, *remaining_words = self._words(
            f"{_LETTERS}{_PUNCTUATION} \t\n\v\f\ra"
        )
        is_plain_bpe = model.get("end_of_word_suffix") and not any(
            map(model.get, ("continuing_subword_prefix", "dropout", "ignore_merges"))
        )
        is_supported = (
            is_plain_bpe
            and max(len(model["vocab"]), len(model["merges"])) < (1 << 16) - 1
        )
        byte_to_symbol = dict(zip(letter_bytes, letter_symbols))
        if (
            is_supported
            and remaining_words == [_PUNCTUATION, "a"]
            and [*letter_symbols] == [*map(byte_to_symbol.get, letter_bytes)]
        ):
            return MergeTable(model, byte_to_symbol)
        return None

    def _words(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )
