"""Token counts by section or field, from a single encoding of the whole document.

Tokenizing sections separately gives the wrong total, because tokens differ at section boundaries.
Instead, each token keeps its character span, and the spans are joined to the section intervals.
Both lists are sorted and belong to one row, so this is a task-local merge join with no shuffle.
"""

import base64
import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.llm.batches import map_rows
from ratelake.llm.codec import make_worker_loader

# Pre-tokenization pattern that GPT-2-style byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ALLOCATION_RULES = ("first", "last", "largest")

# Very long runs of whitespace overflow the stack of tiktoken's regex engine.
_LONG_WHITESPACE_RUN = re.compile(r"\s{10000}")
_SECTIONS_SCHEMA = (
    "doc_tokens long, "
    "sections array<struct<section int, start int, end int, n_tokens long, n_crossing long>>"
)


def count_by_section(
    documents: DataFrame,
    ranks_path: str,
    separator: str = r"\n+",
    rule: str = "largest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count the tokens in each section, where a section ends with a match of the regex `separator`.

    Returns `doc_id`, the zero-based `section`, its `start` and `end` character offsets, `n_tokens`,
    `n_crossing` (how many of those cross a section boundary) and the document total `doc_tokens`.
    `rule` assigns a crossing token to the `first` or `last` section it overlaps, or to the one with
    the `largest` overlap (the earliest on a tie), so section counts sum to `doc_tokens`.

    `ranks_path` is a tiktoken rank file; special tokens are treated as ordinary text. A null or
    empty text has one empty section. Duplicate rows and null ids are preserved, and other columns
    are ignored.
    """
    pattern = re.compile(separator)

    def find_bounds(text: str) -> list[int]:
        ends = sorted(
            {match.end() for match in pattern.finditer(text)} - {0, len(text)}
        )
        return [0, *ends, len(text)]

    df = documents.select(
        F.col(id_col).alias("doc_id"), _sanitized_text_column(text_col).alias("text")
    )
    return _count(
        df, ["text"], lambda text: (text, find_bounds(text)), ranks_path, rule
    )


def count_by_field(
    records: DataFrame,
    ranks_path: str,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "largest",
    id_col: str = "doc_id",
) -> DataFrame:
    """Count the tokens in each field after concatenating `fields` with `separator`.

    Works like `count_by_section` and adds a `field` column. A separator counts towards the
    preceding field, and a null field is treated as empty.
    """

    def concat_fields(texts: list[str]) -> tuple[str, list[int]]:
        parts = [*(text + separator for text in texts[:-1]), texts[-1]]
        return "".join(parts), np.cumsum([0, *map(len, parts)]).tolist()

    df = records.select(
        F.col(id_col).alias("doc_id"),
        F.array(*map(_sanitized_text_column, fields)).alias("texts"),
    )
    counts = _count(df, ["texts"], concat_fields, ranks_path, rule)
    return counts.withColumn("field", F.lit(list(fields))[F.col("section")])


def allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and whether it crosses a section boundary in `bounds`."""
    first = np.searchsorted(bounds, starts, side="right") - 1
    last = np.searchsorted(bounds, ends, side="left") - 1
    is_crossing = first != last
    section_ids = (last if rule == "last" else first).copy()
    if rule == "largest":
        for token in np.flatnonzero(is_crossing):
            clipped = np.clip(
                bounds[first[token] : last[token] + 2], starts[token], ends[token]
            )
            section_ids[token] += np.diff(clipped).argmax()
    return section_ids, is_crossing


def _sanitized_text_column(name: str) -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def _count(
    df: DataFrame, input_cols: list[str], segment, ranks_path: str, rule: str
) -> DataFrame:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")
    get_encoder = make_worker_loader(df.sparkSession, _SpanEncoder, ranks_path)

    def count_tokens(*values: object) -> tuple[int, list[tuple]]:
        text, bounds = segment(*values)
        section_ids, is_crossing = allocate_tokens(
            *get_encoder().spans(text), np.array(bounds), rule
        )
        counts = (
            np.bincount(ids, minlength=len(bounds) - 1).tolist()
            for ids in (section_ids, section_ids[is_crossing])
        )
        sections = zip(pairwise(bounds), *counts)
        return len(section_ids), [
            (i, *span, n, k) for i, (span, n, k) in enumerate(sections)
        ]

    counts = map_rows(df, count_tokens, input_cols, _SECTIONS_SCHEMA, keep=["doc_id"])
    return counts.select("doc_id", F.inline("sections"), "doc_tokens")


class _SpanEncoder:
    """Encodes a text and maps each token to its character span."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, rank_file.splitlines())
        self._ranks = ranks = {
            base64.b64decode(token): int(rank) for token, rank in lines
        }
        self._encoding = self._build(SPLIT_PATTERN)
        self._unsplit = None
        # Per token: the number of characters that start in it, and whether it starts mid-character.
        self._begun, self._inside = np.zeros((2, max(ranks.values()) + 1), np.int64)
        for token, rank in ranks.items():
            self._begun[rank] = sum(byte & 0xC0 != 0x80 for byte in token)
            self._inside[rank] = token[0] & 0xC0 == 0x80

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of each token.

        A character that is split across tokens is included in all of their spans.
        """
        if len(text) < 10_000 or not _LONG_WHITESPACE_RUN.search(text):
            ids = self._encoding.encode_to_numpy(text, disallowed_special=())
        else:
            self._unsplit = self._unsplit or self._build(r"(?s).+")
            pieces = map(
                self._unsplit.encode_ordinary, regex.findall(SPLIT_PATTERN, text)
            )
            ids = np.array([token for piece in pieces for token in piece])
        char_counts = self._begun[ids]
        ends = np.cumsum(char_counts)
        return ends - char_counts - self._inside[ids], ends

    def _build(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
