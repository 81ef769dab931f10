"""Split texts into aligned segments so that a suffix array can be built in small buckets.

Every window of `min_length` bytes has an anchor (a minimizer): its substring of a quarter of that
length with the smallest hash. Identical windows have the same anchor at the same offset. Adjacent
windows usually share an anchor and form a segment, so the suffix array can be partitioned into one
bucket per anchor. Text whose anchor occurs only once contains no repeat and is never extracted.

Buckets are capped at half the average number of segments per task. An oversized bucket is first
deduplicated and, if it is still too large, split by longer anchors. All other segments are shuffled
once, directly to the task that scans their bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratelake.llm.batches import map_groups, map_rows
from ratelake.llm.frames import digest, row_sort_key, store
from ratelake.llm.text import RollingHash
from ratelake.operators.skew import salted_join
from ratelake.session import get_shuffle_partitions
from ratelake.sources.files import ScratchFolder

# Maximum number of segments per bucket, regardless of the average number per task.
BUCKET_SIZE = 10_000
_SMALL_BUCKET = 64
_BANDS = 8
_PLACE_BITS = np.uint64(24)
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_SEGMENTS = "segments array<struct<min_length int, bucket long, lead int, bytes binary, starts array<int>>>"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Length thresholds for the repeat search. All of them share the same passes over the texts.

    Repeats of `min_length` bytes are searched for everywhere. Where `min_words` words fit in fewer
    bytes, the search also covers the shortest length that can contain that many words. Repeats of
    `long_length` bytes are also searched for separately.
    """

    min_length: int
    min_words: int | None = None
    long_length: int | None = None

    def __post_init__(self):
        if not all(1 <= length <= 1 << 20 for length in self.lengths):
            raise ValueError("the length of a repeat must lie between 1 and 1,048,576")

    @property
    def dense_length(self) -> int:
        return min(self.min_length, 2 * (self.min_words or self.min_length) - 1)

    @property
    def lengths(self) -> set[int]:
        return {self.dense_length, self.min_length, self.long_length or self.min_length}

    def count_anchors(self, data: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's distinct anchors and their occurrence counts."""
        buckets = [bounds[0] for _, bounds in self._counted_segments(data or b"")]
        return np.unique(np.concatenate(buckets), return_counts=True)

    def cut(self, data: bytes, anchors: list[int]) -> tuple[list[tuple]]:
        """Return the distinct segments matching the sorted `anchors`, with their start offsets."""
        target_anchors = np.array(anchors, np.int64)
        matches = []
        for length, bounds in self._counted_segments(data):
            is_match = (
                target_anchors.take(target_anchors.searchsorted(bounds[0]), mode="clip")
                == bounds[0]
            )
            matches.append((length, bounds[:, is_match]))
            if length == self.min_length < (long_length := self.long_length or 0):
                # A longer repeat lies within a run of segments whose anchors are all repeated.
                edges = np.flatnonzero(np.diff(is_match, prepend=False, append=False))
                runs = zip(bounds[2, edges[::2]], bounds[3, edges[1::2] - 1])
                long_runs = (
                    (low, high) for low, high in runs if high - low >= long_length
                )
                matches += (
                    self._segments(long_length, data, *run) for run in long_runs
                )
        segments: dict[tuple, list[int]] = {}
        for length, bounds in matches:
            for bucket, lead, start, end in zip(*bounds.tolist()):
                segments.setdefault((length, bucket, lead, data[start:end]), []).append(
                    start
                )
        return ([(*segment, starts) for segment, starts in segments.items()],)

    def _counted_segments(self, data: bytes) -> Iterator[tuple[int, np.ndarray]]:
        yield self._segments(self.min_length, data, 0, len(data))
        if self.dense_length < self.min_length:
            for low, high in _find_word_dense_spans(
                self.min_length - 1, self.min_words, data
            ):
                yield self._segments(self.dense_length, data, low, high)

    def _segments(
        self, length: int, data: bytes, low: int, high: int
    ) -> tuple[int, np.ndarray]:
        """Return `length` and each segment's bucket, anchor offset (`lead`), start and end."""
        starts, anchors, hashes = _segment_bounds(self._hashers[length], data[low:high])
        ends = np.append(low + starts[1:] + length - 1, high)[: len(starts)]
        return length, np.array([hashes ^ length, anchors - starts, low + starts, ends])

    @cached_property
    def _hashers(self) -> dict[int, RollingHash]:
        widths = {length: max(1, length // 4) for length in self.lengths}
        return {
            length: RollingHash(width, length - width)
            for length, width in widths.items()
        }


def list_anchors(
    rows: DataFrame, config: RepeatSearchConfig, folder: ScratchFolder
) -> DataFrame:
    """Return each unpacked row's surrogate id (`number`), `row_key` and `doc_id`, its text's
    `text_key` and `n_bytes`, and its distinct `anchors` with their `counts`."""
    rows = rows.withColumns({"text_key": digest("data"), "n_bytes": F.length("data")})
    keep_cols = ["row_key", "doc_id", "text_key", "n_bytes"]
    output_ddl = "anchors array<long>, counts array<long>"
    listed = map_rows(rows, config.count_anchors, ["data"], output_ddl, keep_cols)
    # Each row has dozens of anchors, and a numeric id is cheaper to shuffle with them than a key.
    return store(listed.withColumn("number", F.monotonically_increasing_id()), folder)


def find_shared_anchors(listed: DataFrame, folder: ScratchFolder) -> DataFrame:
    """Return the `listed` rows that may contain a repeat, with their `row_key`, `rank`, sorted
    repeated `anchors` and total anchor count `n_anchors`. Duplicate rows appear once.
    """
    anchors = listed.select("number", F.inline(F.arrays_zip("anchors", "counts")))
    repeated = (
        anchors.groupBy("anchors")
        .agg(F.sum("counts").alias("n"))
        .filter(F.col("n") > 1)
    )
    shared_anchors = (
        salted_join(
            anchors, store(repeated.drop("n"), folder), "anchors", "number", "left_semi"
        )
        .groupBy("number")
        .agg(F.sort_array(F.collect_list("anchors")).alias("anchors"))
    )
    row_metadata = listed.select(
        "number",
        "row_key",
        row_sort_key().alias("rank"),
        F.size("counts").alias("n_anchors"),
    )
    return store(
        row_metadata.join(shared_anchors, "number").drop("number").distinct(), folder
    )


class SegmentBuckets:
    """Bucketed segments of `candidates`: rows from `find_shared_anchors` with their text as `data`.

    `places` holds the segment locations: one row per `row_key` and distinct segment, with the
    segment's `key`, the `min_length` it was extracted for, and its `starts` in the text.
    """

    def __init__(
        self, candidates: DataFrame, config: RepeatSearchConfig, folder: ScratchFolder
    ):
        segmented = map_rows(
            candidates, config.cut, ["data", "anchors"], _SEGMENTS, keep=["rank"]
        )
        segments = store(
            _with_segment_key(segmented.select("rank", F.inline("segments"))), folder
        )
        segments_per_task = segments.count() / get_shuffle_partitions(
            candidates.sparkSession
        )
        limit = min(BUCKET_SIZE, max(_SMALL_BUCKET, segments_per_task / 2))

        self.places = segments.select("rank.row_key", "key", "min_length", "starts")
        first = F.struct("rank", F.col("starts")[0].alias("start"))
        entries = segments.withColumns(
            {"n": F.size("starts").cast("long"), "first": first}
        )
        self._entries = entries.drop("rank", "starts")
        self._parts = None
        self._folder = folder

        hot_buckets = segments.groupBy("bucket").count().filter(F.col("count") > limit)
        hot_buckets = store(hot_buckets.select("bucket"), folder)
        if not hot_buckets.isEmpty():
            skewed = _merged(self._entries.join(hot_buckets, "bucket", "left_semi"))
            skewed = store(
                skewed.withColumns({"whole": F.col("key"), "skip": F.lit(0)}), folder
            )
            skewed = _split_oversized_buckets(skewed, config, limit, folder)
            self._parts = skewed.filter(F.col("whole") != F.col("key"))
            non_skewed = self._entries.join(hot_buckets, "bucket", "left_anti")
            self._entries = non_skewed.unionByName(_merged(skewed))

    def scan(
        self, func: Callable, output_ddl: str
    ) -> tuple[DataFrame, DataFrame | None]:
        """Run `map_groups` on each bucket's distinct segments, ordered by first occurrence.

        Each segment has a `key`, `min_length`, `bytes`, anchor offset `lead`, count `n`, and the
        `rank` and `start` of its `first` occurrence. `func` returns `key`, `first` and the columns
        in `output_ddl`. Its output is the first DataFrame returned.

        If buckets were split, some scanned segments are only parts of those in `places`. The second
        DataFrame then maps their results to the `key` and `first` of each original segment. It adds
        the part's byte offset (`skip`) and whether this is the part's first occurrence (`is_here`).
        """
        distinct = _merged(self._entries.repartition("bucket"))
        sort_keys = ["first.rank", F.col("first.start") + F.col("lead")]
        schema = StructType(
            [*distinct.select("key", "first").schema, *StructType.fromDDL(output_ddl)]
        )
        results = store(
            map_groups(distinct, ["bucket"], sort_keys, func, schema), self._folder
        )
        if self._parts is None:
            return results, None
        parts = self._parts.select("key", "whole", "skip", F.col("first").alias("here"))
        parent_cols = {
            "key": F.col("whole"),
            "first": F.col("here").withField(
                "start", F.col("here.start") - F.col("skip")
            ),
            "is_here": F.col("first") == F.col("here"),
        }
        return results, parts.join(results, "key").withColumns(parent_cols).drop(
            "whole", "here"
        )


def _with_segment_key(segments: DataFrame) -> DataFrame:
    return segments.withColumn("key", digest("bucket", "lead", "bytes"))


def _merged(entries: DataFrame) -> DataFrame:
    grouped = entries.groupBy("bucket", "key", "min_length", "lead", "bytes")
    return grouped.agg(F.sum("n").alias("n"), F.min("first").alias("first"))


def _split_oversized_buckets(
    segments: DataFrame, config: RepeatSearchConfig, limit: float, folder: ScratchFolder
) -> DataFrame:
    """Split buckets until none has more than `limit` distinct segments.

    Windows whose anchor offsets fall in the same band share a longer substring, which becomes their
    new anchor. Once a band is a single offset, the anchor is the whole window and each bucket holds
    one segment.
    """
    completed, num_bands = [], 1
    while num_bands < max(config.lengths):
        sizes = segments.groupBy("bucket").agg(F.count_distinct("key").alias("size"))
        oversized = store(sizes.filter(F.col("size") > limit).select("bucket"), folder)
        if oversized.isEmpty():
            break
        completed.append(segments.join(oversized, "bucket", "left_anti"))
        num_bands *= _BANDS
        segments = store(
            _assign_bands(segments.join(oversized, "bucket", "left_semi"), num_bands),
            folder,
        )
    return reduce(DataFrame.unionByName, completed, segments)


def _assign_bands(segments: DataFrame, num_bands: int) -> DataFrame:
    lead = F.col("lead")
    min_length = F.col("min_length")
    band_width = F.ceil(min_length / num_bands).cast("int")
    min_lead = lead - (F.length("bytes") - min_length)
    band_ids = F.sequence(
        (min_lead / band_width).cast("int"), (lead / band_width).cast("int")
    )
    band_start = F.col("band") * band_width
    first_lead = F.least(lead, band_start + band_width - 1)
    last_lead = F.greatest(min_lead, band_start)
    anchor = F.substring("bytes", lead - band_start + 1, min_length - band_width + 1)
    offset = lead - first_lead
    banded = segments.withColumn("band", F.explode(band_ids)).select(
        "whole",
        "min_length",
        "n",
        F.xxhash64("bucket", "band", anchor).alias("bucket"),
        (first_lead - band_start).alias("lead"),
        F.substring("bytes", offset + 1, first_lead - last_lead + min_length).alias(
            "bytes"
        ),
        (F.col("skip") + offset).alias("skip"),
        F.col("first").withField("start", F.col("first.start") + offset).alias("first"),
    )
    return _with_segment_key(banded)


def _find_word_dense_spans(
    width: int, min_words: int, data: bytes
) -> Iterator[tuple[int, int]]:
    """Yield the bounds of each span covered by `width`-byte windows with `min_words` words."""
    in_word = np.frombuffer(b"\0%b\0" % data.translate(_IS_WORD_BYTE), bool)
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
    # The shortest spans run from the last byte of one word to the first byte of another.
    ends = word_bounds[::2][min_words - 1 :] + 1
    starts = word_bounds[1::2][: len(ends)] - 1
    fits = ends - starts <= width
    if fits.any():
        lows = (ends[fits] - width).clip(0)
        highs = (starts[fits] + width).clip(max=len(data))
        has_gap = lows[1:] > highs[:-1]
        yield from zip(
            lows[np.r_[True, has_gap]].tolist(), highs[np.r_[has_gap, True]].tolist()
        )


def _segment_bounds(hasher: RollingHash, data: bytes) -> np.ndarray:
    """Return the first window offset, anchor position and anchor hash of each segment of a text."""
    blocks = [np.zeros((3, 0), np.int64)]
    prev_anchor = -1
    for start, hashes in hasher.blocks(data):
        minima = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        window_size = 1
        while window_size <= hasher.overlap:
            step = min(window_size, hasher.overlap + 1 - window_size)
            minima = np.minimum(minima[:-step], minima[step:])
            window_size += step
        windows = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
        anchors = minima[windows].view(np.int64) & (1 << int(_PLACE_BITS)) - 1
        block = np.array(
            [windows + start, anchors + start, hashes[anchors].view(np.int64)]
        )
        blocks.append(block[:, 1:] if block[1, 0] == prev_anchor else block)
        prev_anchor = block[1, -1]
    return np.concatenate(blocks, axis=1)
