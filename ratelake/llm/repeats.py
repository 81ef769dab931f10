"""Exact substring deduplication using a bucketed suffix array built with Spark.

1. Split candidate texts into segments and partition the segments into buckets (`segments`).
2. In each bucket, sort the suffixes and scan their interval tree for maximal repeats
   (`interval_tree`).
3. Join the repeats back to every occurrence of their segments and remove them (`spans`).

Short hashes are used only for bucketing. Within a bucket, repeats are verified on the raw bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.llm import spans
from ratelake.llm.batches import map_rows
from ratelake.llm.frames import digest, repack_documents, store, unpack_documents
from ratelake.llm.interval_tree import RepeatLevel, maximal_repeats
from ratelake.llm.segments import (
    SegmentBuckets,
    RepeatSearchConfig,
    list_anchors,
    find_shared_anchors,
)
from ratelake.operators.skew import salted_join, salted_lookup, with_group_aggregates
from ratelake.session import create_scratch_folder
from ratelake.sources.files import ScratchFolder

# Text is dense if it averages fewer bytes per word, including the space. Prose averages about six.
WORD_BYTES = 4
# Compare a text with an earlier one if at least this fraction of its anchors first occur there.
_CANDIDATE_SHARE = 0.2


@dataclass(frozen=True)
class TrimRule:
    """Deduplication thresholds for `trim_passages`.

    A passage is a repeat of at least `min_words` words or `min_length` bytes. Two texts are near
    duplicates if their sets of `shingle_words`-word shingles have a Jaccard index of at least
    `similarity`. A text retains the passages that first occur in it if the fraction covered by
    repeats exceeds `keep_first_above`: 0 retains every first occurrence, and 1 retains none.
    """

    min_words: int = 51
    min_length: int = 400
    shingle_words: int = 5
    similarity: float = 0.8
    keep_first_above: float = 0.5


def cut_repeats(
    documents: DataFrame,
    min_length: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least `min_length` bytes.

    Each output row has `doc_id`, `n_bytes`, `n_removed`, the removed `spans` as half-open byte
    ranges, and the `kept` bytes. All occurrences are removed, including overlapping ones and those
    within a single text. Matches never cross document boundaries. Null text is treated as empty.
    Duplicate rows count as repeats of each other regardless of id. Texts are searched without
    truncation, and other columns are ignored.

    Setting `min_words` adds two columns: `passages`, the ranges that `drop_repeats` would remove,
    and `text`, which omits the words in those ranges and, unlike `kept`, is readable text.
    """
    rows = unpack_documents(documents, id_col, text_col)
    config = _search(min_length, min_words, exact=True)
    data = F.coalesce("data", F.lit(b""))
    covered = F.col("covered")
    with create_scratch_folder(rows.sparkSession) as scratch:
        exact_spans = F.when(F.col("min_length") == min_length, covered)
        merged_spans = store(
            _runs(
                _find_occurrences(rows, config, scratch),
                spans=exact_spans,
                passages=covered,
            )
        )
    rows = _with_runs(rows, merged_spans)
    columns = [
        "doc_id",
        F.length(data).cast("long").alias("n_bytes"),
        spans.total_length(F.col("spans")).cast("long").alias("n_removed"),
        "spans",
        spans.remove_bytes(data, F.col("spans")).alias("kept"),
    ]
    if min_words is None:
        return rows.select(columns)
    passages = spans.filter_by_min_length(
        data, F.col("passages"), min_length, min_words
    )
    text = spans.remove_words(data, F.col("passages")).cast("string")
    return rows.withColumn("passages", passages).select(
        *columns, "passages", text.alias("text")
    )


def drop_repeats(
    documents: DataFrame,
    min_length: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Remove the same bytes as `cut_repeats` and return the documents with all their columns.

    Setting `min_words` also removes every repeated passage of that many words, regardless of byte
    length. The search looks for repeats of `WORD_BYTES * min_words` bytes and, in denser text, for
    the shortest length that can contain that many words. A covered span is removed if it has at
    least `min_words` words or `min_length` bytes. Words are delimited by ASCII whitespace, and
    partial words count.

    Partially covered characters are removed entirely, and documents left blank by the removal are
    dropped. Texts without repeats are unchanged, including null and empty ones.
    """
    rows = unpack_documents(documents, id_col, text_col)
    config = _search(min_length, min_words)
    data = F.col("data")
    spans_to_remove = F.col("spans")
    with create_scratch_folder(rows.sparkSession) as scratch:
        merged_spans = store(
            _runs(_find_occurrences(rows, config, scratch), spans=F.col("covered"))
        )
    rows = _with_runs(rows, merged_spans)
    if min_words is not None:
        rows = rows.withColumn(
            "spans",
            spans.filter_by_min_length(data, spans_to_remove, min_length, min_words),
        )
    rows = rows.withColumn("data", spans.remove_characters(data, spans_to_remove))
    should_keep = (F.size(spans_to_remove) == 0) | data.cast("string").rlike(r"(?U)\S")
    return repack_documents(rows.filter(should_keep), documents, text_col)


def trim_passages(
    documents: DataFrame,
    rule: TrimRule = TrimRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove near duplicates and repeated passages, preserving originals and all columns.

    Removing every occurrence works for boilerplate, but would leave only fragments of two versions
    of the same text. Texts that share suffix array buckets are therefore compared first, and near
    duplicates of an earlier text are dropped. The passages that `drop_repeats` targets are then
    removed from the remaining texts, except those that `rule` retains. A text is also dropped if
    the fraction of bytes removed is at least `rule.similarity`. Passages are removed at word
    boundaries and replaced with a line break.

    Texts are ordered by ascending id with nulls last, using a hash of the text as a tiebreaker.
    Duplicate rows count as one document and are kept or dropped together. Null texts, empty texts
    and texts without repeats are unchanged. Texts are searched without truncation.
    """
    rows = unpack_documents(documents, id_col, text_col)
    config = _search(rule.min_length, rule.min_words)
    data = F.col("data")
    spans_to_remove = F.col("spans")

    def compute_coverage(spans_col: str) -> Column:
        return spans.total_length(F.col(spans_col)) / F.length(data)

    with create_scratch_folder(rows.sparkSession) as scratch:
        shared_anchors = find_shared_anchors(
            list_anchors(rows, config, scratch), scratch
        )
        candidates = rows.select("row_key", "data").join(
            _with_candidate_originals(shared_anchors, scratch), "row_key"
        )
        candidates = store(candidates.dropDuplicates(["row_key"]), scratch)
        candidates = _flag_near_duplicates(candidates, rule, scratch)
        covered_spans = _find_covered_spans(
            candidates.filter(~F.col("is_copy")), config, scratch
        )
        matches = _runs(covered_spans, every=F.col("covered"), later=F.col("later"))
        near_duplicates = candidates.filter("is_copy").select("row_key", "is_copy")
        matches = store(matches.unionByName(near_duplicates, allowMissingColumns=True))

    is_mostly_repeats = compute_coverage("every") > rule.keep_first_above
    selected_spans = F.when(is_mostly_repeats, F.col("later")).otherwise(F.col("every"))
    rows = (
        rows.join(matches, "row_key", "left")
        .filter(F.col("is_copy").isNull())
        .withColumn(
            "spans",
            spans.filter_by_min_length(
                data, selected_spans, rule.min_length, rule.min_words
            ),
        )
        .filter(F.coalesce(compute_coverage("spans"), F.lit(0)) < rule.similarity)
    )
    return repack_documents(
        rows.withColumn("data", spans.remove_words(data, spans_to_remove)),
        documents,
        text_col,
    )


def find_repeats(
    documents: DataFrame,
    min_length: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """List all occurrences of the maximal repeats that `cut_repeats` removes.

    The output columns are `repeat_id`, `length`, `n_occurrences`, `doc_id` and `start`, with
    lengths and offsets in bytes. Repeats are detected per segment, and overlapping pieces with the
    same occurrences are merged. As a result, if a long substring of a repeat has additional
    occurrences, the parts on either side of it are reported separately. Nulls and duplicate rows
    are handled as in `cut_repeats`.
    """
    rows = unpack_documents(documents, id_col, text_col)
    config = RepeatSearchConfig(min_length)
    with create_scratch_folder(rows.sparkSession) as scratch:
        shared_anchors = find_shared_anchors(
            list_anchors(rows, config, scratch), scratch
        )
        buckets = SegmentBuckets(rows.join(shared_anchors, "row_key"), config, scratch)
        pieces, split_pieces = buckets.scan(
            _list_repeats, "piece binary, offset int, length int"
        )
        if split_pieces is not None:
            split_pieces = split_pieces.withColumn(
                "offset", F.col("skip") + F.col("offset")
            )
            pieces = pieces.union(split_pieces.select(pieces.columns))
        segment_starts = buckets.places.select(
            "row_key", "key", F.explode("starts").alias("start")
        )
        occurrences = salted_join(segment_starts, pieces, "key", "row_key").select(
            "piece",
            "length",
            "row_key",
            (F.col("start") + F.col("offset")).alias("start"),
        )
        merged_repeats = store(
            _merge_overlapping_pieces(store(occurrences, scratch), scratch)
        )
    doc_ids = rows.select("row_key", "doc_id").distinct()
    return merged_repeats.join(doc_ids, "row_key").select(
        "repeat_id", "length", "n_occurrences", "doc_id", "start"
    )


def _search(
    min_length: int, min_words: int | None, exact: bool = False
) -> RepeatSearchConfig:
    """Build the repeat search config.

    With `exact`, repeats of `min_length` bytes are also distinguished from runs of shorter repeats.
    """
    if min_words is None:
        return RepeatSearchConfig(min_length)
    return RepeatSearchConfig(
        min(min_length, WORD_BYTES * min_words),
        min_words,
        min_length if exact else None,
    )


def _find_occurrences(
    rows: DataFrame, config: RepeatSearchConfig, scratch: ScratchFolder
) -> DataFrame:
    """Return `row_key`, `min_length` and the spans `covered` by repeats of at least that length.

    Exact duplicates count as full-text repeats. One copy is still searched, because other texts may
    contain parts of it.
    """
    doc_anchors = list_anchors(rows, config, scratch)
    text_counts = doc_anchors.groupBy("text_key").agg(
        F.count("*").alias("n"), F.min("number").alias("first")
    )
    duplicates = salted_join(
        doc_anchors,
        store(text_counts.filter(F.col("n") > 1), scratch),
        "text_key",
        "number",
    )
    duplicates = store(
        duplicates.select("number", "first", "row_key", "n_bytes"), scratch
    )
    deduplicated = doc_anchors.join(
        duplicates.filter(F.col("number") > F.col("first")), "number", "left_anti"
    )
    candidates = rows.join(
        find_shared_anchors(store(deduplicated, scratch), scratch), "row_key"
    )
    full_text_spans = duplicates.withColumn(
        "min_length", F.explode(F.lit(sorted(config.lengths)))
    )
    full_text_spans = full_text_spans.filter(
        F.col("n_bytes") >= F.col("min_length")
    ).select(
        "row_key",
        "min_length",
        F.array(spans.span(F.lit(0), F.col("n_bytes"))).alias("covered"),
    )
    return (
        _find_covered_spans(candidates, config, scratch)
        .drop("later")
        .unionByName(full_text_spans)
    )


def _find_covered_spans(
    candidates: DataFrame, config: RepeatSearchConfig, scratch: ScratchFolder
) -> DataFrame:
    """Find the spans covered by repeats among `candidates`.

    The result has the columns of `_find_occurrences` plus `later`, the spans whose content has an
    earlier occurrence.
    """
    buckets = SegmentBuckets(candidates, config, scratch)
    ranges, split_ranges = buckets.scan(
        _compute_covered_ranges, "low int, high int, first_low int, first_high int"
    )
    if split_ranges is not None:
        ranges = ranges.unionByName(_merge_split_ranges(split_ranges))

    def to_covered_span(offset: Column) -> Column:
        return spans.span(offset + F.col("low"), offset + F.col("high"))

    def to_later_span(offset: Column) -> Column:
        is_first = (F.col("row_key") == F.col("first.rank.row_key")) & (
            offset == F.col("first.start")
        )
        start = offset + F.col("first_low")
        end = offset + F.col("first_high")
        return F.when(~is_first, to_covered_span(offset)).when(
            start < end, spans.span(start, end)
        )

    return salted_join(buckets.places, ranges, "key", "row_key").select(
        "row_key",
        "min_length",
        F.transform("starts", to_covered_span).alias("covered"),
        F.array_compact(F.transform("starts", to_later_span)).alias("later"),
    )


def _merge_split_ranges(split_ranges: DataFrame) -> DataFrame:
    """Merge each split segment's ranges to match `_compute_covered_ranges` on the whole segment."""
    low, high, first_low, first_high = (
        F.col("skip") + F.col(bound_col)
        for bound_col in ("low", "high", "first_low", "first_high")
    )
    is_later = ~F.col("is_here")
    is_covered = first_low < first_high
    return split_ranges.groupBy("key", "first").agg(
        F.min(low).alias("low"),
        F.max(high).alias("high"),
        F.min(F.when(is_later, low).when(is_covered, first_low)).alias("first_low"),
        F.max(F.when(is_later, high).when(is_covered, first_high)).alias("first_high"),
    )


def _runs(covered_spans: DataFrame, **span_cols: Column) -> DataFrame:
    """Merge the spans in each of `span_cols` into maximal contiguous ranges per `row_key`."""
    agg_exprs = (
        spans.merge_spans(F.flatten(F.collect_set(span_cols[name]))).alias(name)
        for name in span_cols
    )
    return covered_spans.groupBy("row_key").agg(*agg_exprs)


def _with_runs(rows: DataFrame, merged_spans: DataFrame) -> DataFrame:
    span_cols = {
        name: F.coalesce(name, F.array())
        for name in merged_spans.drop("row_key").columns
    }
    return rows.join(merged_spans, "row_key", "left").withColumns(span_cols)


def _with_candidate_originals(
    shared_anchors: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Add the `originals` that each text may be a near duplicate of, and an `is_original` flag.

    Texts are paired only with the first text in each bucket, which avoids an all-pairs comparison.
    """
    anchors = shared_anchors.withColumn("anchors", F.explode("anchors"))
    first_per_anchor = anchors.groupBy("anchors").agg(
        F.min("rank")["row_key"].alias("original")
    )
    candidate_pairs = (
        salted_join(anchors, store(first_per_anchor, scratch), "anchors", "row_key")
        .filter(F.col("row_key") != F.col("original"))
        .groupBy("row_key", "original", "n_anchors")
        .count()
        .filter(F.col("count") >= _CANDIDATE_SHARE * F.col("n_anchors"))
    )
    pair_members = candidate_pairs.select(
        "original", F.explode(F.array("row_key", "original")).alias("row_key")
    )
    is_original = F.col("row_key") == F.col("original")
    originals_per_row = pair_members.groupBy("row_key").agg(
        F.collect_list(F.when(~is_original, F.col("original"))).alias("originals"),
        F.bool_or(is_original).alias("is_original"),
    )
    return shared_anchors.join(originals_per_row, "row_key", "left")


def _flag_near_duplicates(
    candidates: DataFrame, rule: TrimRule, scratch: ScratchFolder
) -> DataFrame:
    """Add an `is_copy` flag for texts that are near duplicates of one of their `originals`.

    Only texts in a candidate pair are shuffled.
    """

    def is_near_duplicate(data: bytes, originals: list[bytes]) -> tuple[bool]:
        shingles, *original_shingles = (
            _shingles(text, rule.shingle_words) for text in (data, *originals)
        )
        return (
            any(
                len(shingles & other) / len(shingles | other) >= rule.similarity
                for other in original_shingles
            ),
        )

    has_originals = F.coalesce(F.size("originals") > 0, F.lit(False))
    candidate_pairs = candidates.select(
        "row_key", F.explode("originals").alias("original")
    )
    original_texts = (
        candidates.filter("is_original")
        .select("row_key", "data")
        .toDF("original", "text")
    )
    matched_texts = salted_lookup(
        candidate_pairs,
        ["original"],
        "row_key",
        lambda keys: keys.join(original_texts, "original"),
    )
    matched_texts = matched_texts.groupBy("row_key").agg(
        F.collect_list("text").alias("texts")
    )
    columns = ["row_key", "rank", "anchors", "data"]
    rows_to_compare = candidates.filter(has_originals).join(matched_texts, "row_key")
    flagged = map_rows(
        rows_to_compare,
        is_near_duplicate,
        ["data", "texts"],
        "is_copy boolean",
        columns,
    )
    return store(flagged, scratch).union(
        candidates.filter(~has_originals).select(*columns, F.lit(False))
    )


def _shingles(data: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased shingles of `size` words. A shorter text yields one shingle."""
    words = data.lower().split()
    return set(zip(*(islice(words, offset, None) for offset in range(size)))) or {
        tuple(words)
    }


def _merge_overlapping_pieces(
    occurrences: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Merge overlapping pieces that occur in the same texts at the same relative offsets."""
    position = F.struct("row_key", "start")
    occurrences = with_group_aggregates(
        occurrences, ["piece"], "row_key", first=(F.min, position)
    )
    occurrences = store(
        occurrences.withColumn("shift", F.col("start") - F.col("first.start")), scratch
    )
    pieces = occurrences.groupBy("piece", "length", "first").agg(
        F.count("*").alias("n_occurrences"),
        F.sum(F.xxhash64("row_key", "shift").cast("decimal(20)")).alias("layout"),
    )
    partition_cols = [F.col("first.row_key"), F.col("layout")]
    start = F.col("first.start")
    end = F.col("first.start") + F.col("length")
    window = Window.partitionBy(*partition_cols).orderBy(start, "piece")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = F.when(prev_max_end.isNull() | (start > prev_max_end), start)
    grouped_pieces = pieces.withColumn("opens", group_start).withColumn(
        "origin", F.max("opens").over(window)
    )
    merged_length = F.max(end).over(
        Window.partitionBy(*partition_cols, "origin")
    ) - F.col("origin")
    first_pieces = grouped_pieces.withColumn("whole", merged_length).filter(
        F.col("opens").isNotNull()
    )
    return (
        occurrences.select("piece", "row_key", "start")
        .join(first_pieces, "piece")
        .select(
            F.lower(F.hex(digest("first", "layout"))).alias("repeat_id"),
            F.col("whole").alias("length"),
            "n_occurrences",
            "row_key",
            "start",
        )
    )


def _iter_repeat_levels(
    batch: pa.RecordBatch, bounds: np.ndarray, counts: Sequence[int]
) -> Iterator[tuple[int, RepeatLevel]]:
    segments, anchor_offsets, min_lengths = (
        batch[name].to_pylist() for name in ("bytes", "lead", "min_length")
    )
    for start, end in pairwise(bounds.tolist()):
        for level in maximal_repeats(
            segments[start:end],
            anchor_offsets[start:end],
            counts[start:end],
            min_lengths[start],
        ):
            yield start, level


def _compute_covered_ranges(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges covered by repeats in each segment.

    `low` and `high` bound all repeats. `first_low` and `first_high` bound the part of the segment's
    first occurrence that repeats earlier segments. Each range is contiguous because every repeat
    contains the anchor.
    """
    left_extent, right_extent = np.zeros((2, 2, len(batch)), np.int32)
    for bucket_start, (depth, suffixes, repeats) in _iter_repeat_levels(
        batch, bounds, [1] * len(batch)
    ):
        row_indices = np.add(suffixes, bucket_start)
        max_lengths = np.zeros((2, len(suffixes)), np.int32)
        for length, start, end in reversed(repeats):
            earliest_index = start + row_indices[start:end].argmin()
            previous_length = max_lengths[1, earliest_index]
            max_lengths[:, start:end] = length
            max_lengths[1, earliest_index] = previous_length
        left_extent[:, row_indices] = np.maximum(
            left_extent[:, row_indices], depth * (max_lengths > 0)
        )
        right_extent[:, row_indices] = np.maximum(
            right_extent[:, row_indices], max_lengths - depth
        )
    anchor_offsets = batch["lead"].to_numpy()
    lows = anchor_offsets - left_extent
    highs = anchor_offsets + right_extent
    has_duplicates = batch["n"].to_numpy() > 1
    lows[0, has_duplicates] = 0
    highs[0, has_duplicates] = pc.binary_length(batch["bytes"]).to_numpy()[
        has_duplicates
    ]
    columns = {
        "key": batch["key"],
        "first": batch["first"],
        "low": lows[0],
        "high": highs[0],
        "first_low": lows[1],
        "first_high": highs[1],
    }
    yield pa.record_batch(columns).filter(lows[0] < highs[0])


def _list_repeats(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one row per repeat and segment, keying each repeat by its span in its first segment."""
    keys, anchor_offsets, counts = (
        batch[name].to_pylist() for name in ("key", "lead", "n")
    )
    for bucket_start, (depth, suffixes, repeats) in _iter_repeat_levels(
        batch, bounds, counts
    ):
        records = []
        for length, start, end in repeats:
            piece_id = keys[bucket_start + suffixes[start]] + b"%d:%d" % (depth, length)
            segment_indices = (
                bucket_start + suffix_index for suffix_index in suffixes[start:end]
            )
            records += (
                (index, piece_id, anchor_offsets[index] - depth, length)
                for index in segment_indices
            )
        row_indices, piece_ids, *offsets_and_lengths = zip(*records)
        segments = batch.select(["key", "first"]).take(np.array(row_indices))
        columns = [
            *segments.columns,
            pa.array(piece_ids),
            *np.array(offsets_and_lengths, np.int32),
        ]
        yield pa.record_batch(columns, ["key", "first", "piece", "offset", "length"])
