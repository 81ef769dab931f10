"""Detect benchmark contamination in training text with BM25 retrieval and overlap verification.

Benchmark items are indexed by word trigram, with BM25 weights normalized so that an item's own text
scores 1. Items of similar length share an index. Each document is split into passages sized for
that length, and each passage is run as a query. Block-max WAND returns every item that meets its
threshold, and each candidate is verified by measuring how much of its question and answer appears
within one span of the passage. An item's threshold is `min_score`, lowered if a leak of that item
could score less. Retrieval therefore has no false negatives, and whether a text leaks an item
depends only on that text and item.

The index is broadcast in size-bounded partitions and the corpus is scanned once per partition, so
leak detection never shuffles the document text.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.batches import map_rows
from ratelake.llm.frames import digest, repack_documents, store, unpack_documents
from ratelake.llm.ordering import with_offsets
from ratelake.llm.overlap import LeakRule, find_best_overlap, hash_ngrams, hash_words
from ratelake.llm.wand import InvertedIndex, TermFilter
from ratelake.session import create_scratch_folder
from ratelake.sources.files import ScratchFolder

# Item words per broadcast index partition. The index uses about 40 bytes per word.
INDEX_WORDS = 1_000_000
K1, B = 1.2, 0.75
_LEAST_STRIDE = 128
_ROUNDING_MARGIN = 1 + 1e-9
_MATCH_LIST = "array<struct<item long, score double, question_overlap double, answer_overlap double>>"


def split_items(
    items: DataFrame, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Split each item's text into an `answer` (the last sentence) and a `question` (the rest).

    A single-sentence item becomes a question with an empty answer.
    """
    text = F.regexp_replace(F.col(text_col), r"\s+\z", "")
    leading_sentences = F.regexp_extract(
        text, r"(?s)\A.*([.?!\n](?=\s)|[。？！](?=.))", 0
    )
    question = F.coalesce(F.nullif(leading_sentences, F.lit("")), text)
    answer = F.substring(text, F.length(question) + 1, F.length(text))
    return items.select(
        F.col(id_col).alias("item_id"),
        question.alias("question"),
        answer.alias("answer"),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and `leaks` (sorted by item) for each input row.

    `items` must have the columns `item_id`, `question` and `answer`. Each leak contains the
    `item_id`, the `question_overlap` and `answer_overlap` of the span matching the most item words,
    and the BM25 `score` of the enclosing passage. Ties are broken by higher question overlap, then
    higher score. An overlap is null if the item lacks that part. Matching ignores case, punctuation
    and whitespace, and neither texts nor items are truncated.

    Null and empty texts are never contaminated. All items with at least one word are searched for,
    so an item that is a single common word will match almost every document. Duplicate items count
    once. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    rows = unpack_documents(documents, id_col, text_col)
    joined = rows.select("row_key", "doc_id").join(
        _find_leaks_by_row(rows, items, rule), "row_key", "left"
    )
    return joined.select(
        "doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, preserving all columns."""
    rows = unpack_documents(documents, id_col, text_col)
    return repack_documents(
        rows.join(_find_leaks_by_row(rows, items, rule), "row_key", "left_anti"),
        documents,
        text_col,
    )


def _find_leaks_by_row(rows: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the `leaks` for each contaminated `row_key`."""
    with create_scratch_folder(rows.sparkSession) as folder:
        items = _prepare_items(items, rule, folder)
        aggregates = F.count("*"), F.avg("length"), F.max("part") + 1
        n_items, mean_length, n_partitions = items.agg(*aggregates).first()
        postings = store(_postings(items, n_items, mean_length or 1), folder)

        match_dfs = [
            rows.select(
                "row_key", F.lit(None).cast(_MATCH_LIST).alias("matches")
            ).limit(0)
        ]
        for partition in range(n_partitions or 0):
            in_partition = F.col("part") == partition
            broadcast_index = rows.sparkSession.sparkContext.broadcast(
                {
                    "postings": postings.filter(in_partition).toArrow(),
                    "items": items.filter(in_partition)
                    .select("item", "question", "answer")
                    .toArrow(),
                }
            )
            scan = _make_scanner(broadcast_index, rule)
            matches = map_rows(
                rows, scan, ["data"], f"matches {_MATCH_LIST}", keep=["row_key"]
            )
            match_dfs.append(store(matches.filter(F.size("matches") > 0), folder))
            broadcast_index.destroy()

        matches = reduce(DataFrame.unionByName, match_dfs).select(
            "row_key", F.inline("matches")
        )
        with_item_ids = matches.join(items.select("item", "item_id"), "item")
        leak = F.struct("item_id", "score", "question_overlap", "answer_overlap")
        return store(
            with_item_ids.groupBy("row_key").agg(
                F.sort_array(F.collect_set(leak)).alias("leaks")
            )
        )


def _prepare_items(
    items: DataFrame, rule: LeakRule, folder: ScratchFolder
) -> DataFrame:
    """Deduplicate items, hash their words and terms, and assign an `item` number and a `part`."""

    def hash_item(question: bytes | None, answer: bytes | None) -> tuple:
        parts = hash_words(question), hash_words(answer)
        terms = [hash_ngrams(np.concatenate(parts), rule.term_words)]
        terms += (
            hash_ngrams(part, len(part)) for part in _get_short_leak_parts(parts, rule)
        )
        return *parts, *np.unique(np.concatenate(terms), return_counts=True)

    texts = items.select(
        "item_id", *(F.col(c).cast("binary").alias(c) for c in ("question", "answer"))
    )
    texts = texts.distinct().withColumn(
        "key", digest("item_id", "question", F.lit(0), "answer")
    )
    schema = (
        "question array<long>, answer array<long>, term array<long>, tf array<long>"
    )
    hashed = map_rows(
        texts, hash_item, ["question", "answer"], schema, keep=["item_id", "key"]
    )
    hashed = hashed.withColumn("length", F.size("question") + F.size("answer"))
    hashed = hashed.filter(F.col("length") > 0)
    ranked = with_offsets(store(hashed, folder), [], ["key"], F.col("length"), folder)
    partitioned = ranked.withColumns(
        {"item": F.col("rank"), "part": F.floor(F.col("offset") / INDEX_WORDS)}
    )
    return store(partitioned, folder)


def _postings(items: DataFrame, n_items: int, mean_length: float) -> DataFrame:
    """Compute the BM25 `weight` of each (item, term) pair."""
    term_freqs = items.select(
        "part", "item", "length", F.inline(F.arrays_zip("term", "tf"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log1p((n_items - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = K1 * (1 - B + B * F.col("length") / mean_length)
    saturation = F.col("tf") * (K1 + 1) / (F.col("tf") + length_norm)
    return term_freqs.join(doc_freqs, "term").select(
        "part", "term", "item", "tf", (idf * saturation).alias("weight")
    )


def _make_scanner(
    broadcast_index, rule: LeakRule
) -> Callable[[bytes | None], tuple[list[tuple]]]:
    def scan(data: bytes | None) -> tuple[list[tuple]]:
        cache = broadcast_index.value
        if "searcher" not in cache:
            cache["searcher"] = _IndexPartitionSearcher(
                cache["postings"], cache["items"], rule
            )
        return (cache["searcher"].leaks(hash_words(data)),)

    return scan


class _IndexPartitionSearcher:
    """Searches one index partition, with items grouped by stride.

    An item's stride is a power of two no smaller than the longest span a match may cover. Passages
    are two strides long and start one stride apart, so any such span fits entirely in one of them.
    """

    def __init__(self, postings: pa.Table, items: pa.Table, rule: LeakRule):
        self._rows = {item: row for row, item in enumerate(items["item"].to_pylist())}
        self._parts = (items["question"], items["answer"])
        self._rule = rule
        self._boosts = {}
        self._term_sizes = {rule.term_words}
        postings = postings.sort_by([("item", "ascending"), ("term", "ascending")])
        terms, item_numbers, term_freqs, weights = (
            postings[name].to_numpy() for name in ("term", "item", "tf", "weight")
        )
        # WAND uses a single threshold, so boost the weights of items that need a lower one.
        boosted = np.empty(len(weights))
        strides = np.empty(len(weights), np.int64)
        for start, end in pairwise(
            [*np.unique(item_numbers, return_index=True)[1], len(item_numbers)]
        ):
            item, normalized = (
                int(item_numbers[start]),
                weights[start:end] / weights[start:end].sum(),
            )
            parts = self._words(item)
            lower_bound = _min_leak_score(
                parts, terms[start:end], normalized / term_freqs[start:end], rule
            )
            self._boosts[item] = max(
                1.0, rule.min_score / float(lower_bound) * _ROUNDING_MARGIN
            )
            self._term_sizes.update(map(len, _get_short_leak_parts(parts, rule)))
            boosted[start:end] = normalized * self._boosts[item]
            min_stride = max(rule.reach(sum(map(len, parts))), _LEAST_STRIDE)
            strides[start:end] = 1 << (min_stride - 1).bit_length()
        self._terms = TermFilter(terms)
        self._indexes = {
            stride: InvertedIndex(
                *(x[strides == stride] for x in (terms, item_numbers, boosted))
            )
            for stride in np.unique(strides).tolist()
        }

    def leaks(self, words: np.ndarray) -> list[tuple]:
        """Return (item, score, question overlap, answer overlap) for each leaked item."""
        best: dict[int, tuple] = {}
        for item, score, passage in self._retrieve(words):
            if match_counts := find_best_overlap(
                self._words(item), passage, self._rule
            ):
                best[item] = max(
                    best.get(item, ()), (sum(match_counts), match_counts, score)
                )
        return [
            (item, score, *self._shares(item, n))
            for item, (_, n, score) in best.items()
        ]

    def _shares(self, item: int, match_counts: Sequence[int]) -> list[float | None]:
        return [
            n / len(part) if len(part) else None
            for n, part in zip(match_counts, self._words(item))
        ]

    def _retrieve(self, words: np.ndarray) -> Iterator[tuple[int, float, np.ndarray]]:
        """Yield (item, score, passage) for each candidate item retrieved by a passage."""
        candidates = np.hstack(
            [self._terms.select(hash_ngrams(words, size)) for size in self._term_sizes]
        )
        if not candidates.size:
            return
        candidate_positions, candidate_terms = candidates[:, candidates[0].argsort()]
        for stride, index in self._indexes.items():
            in_index, terms = index.locate(candidate_terms)
            positions = candidate_positions[in_index]
            # Vectorized WAND upper-bound check: skip passages that cannot reach the threshold.
            upper_bounds = np.bincount(positions // stride, index.term_maxima[terms])
            upper_bounds[:-1] += upper_bounds[1:]
            for start in np.flatnonzero(upper_bounds >= self._rule.min_score) * stride:
                end = start + 2 * stride
                query = set(
                    terms[slice(*np.searchsorted(positions, [start, end]))].tolist()
                )
                for item, score in index.search(query, self._rule.min_score).items():
                    yield item, round(score / self._boosts[item], 9), words[start:end]

    def _words(self, item: int) -> list[np.ndarray]:
        return [part[self._rows[item]].values.to_numpy() for part in self._parts]


def _get_short_leak_parts(
    parts: Sequence[np.ndarray], rule: LeakRule
) -> list[np.ndarray]:
    """Return the parts shorter than an n-gram term, if matching only those counts as a leak."""
    match_counts = [len(part) if len(part) < rule.term_words else 0 for part in parts]
    is_leak = rule.accepts(match_counts, [len(part) for part in parts])
    return [part for part, n in zip(parts, match_counts) if n and is_leak]


def _min_leak_score(
    parts: Sequence[np.ndarray], terms: np.ndarray, weights: np.ndarray, rule: LeakRule
) -> float:
    """Return a lower bound on the score of any leak of an item's question, answer or both.

    `weights` holds the per-occurrence weight of each of the sorted `terms`. Runs of matched words
    imply a minimum number of matched terms, which in the worst case have the lowest weights.
    """
    terms_per_word = (rule.run_words - rule.term_words + 1) / rule.run_words

    def compute_lower_bound(
        selected_parts: Sequence[np.ndarray], n_words: float
    ) -> float:
        long_parts = [part for part in selected_parts if len(part) >= rule.run_words]
        words_in_runs = n_words - sum(
            len(part) for part in selected_parts if len(part) < rule.run_words
        )
        if not long_parts or words_in_runs <= 0:
            return 0.0
        ngrams = np.concatenate(
            [hash_ngrams(part, rule.term_words) for part in long_parts]
        )
        return np.sort(weights[np.searchsorted(terms, ngrams)])[
            : int(words_in_runs * terms_per_word)
        ].sum()

    scores = [compute_lower_bound(parts, rule.needed_of_item(sum(map(len, parts))))]
    for part in parts:
        if len(part) >= rule.needed_of_part(len(part)):
            scores.append(compute_lower_bound([part], rule.needed_of_part(len(part))))
    return max(min(scores), weights.min())
