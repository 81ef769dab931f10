"""Column expressions for half-open byte ranges of a text, stored as arrays of (start, end)."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum bytes a span boundary may move to reach whitespace. Needed for scripts without spaces.
MAX_WORD_LENGTH = 64


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, given in any order, and return them sorted.

    Starts and ends are sorted independently. A merged span closes wherever the next start is
    greater than the current end.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        last_index = F.size(ends) - 1
        merged_ends = F.filter(
            ends, lambda end, i: (i == last_index) | (F.get(starts, i + 1) > end)
        )
        return F.zip_with(merged_starts, merged_ends, span)

    bounds = (
        F.sort_array(spans[field]).alias(f"{field}s") for field in ("start", "end")
    )
    return _evaluate_once(F.struct(*bounds), merge_sorted)


def total_length(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0), lambda acc, x: acc + x["end"] - x["start"])


def filter_by_min_length(
    data: Column, spans: Column, min_length: int, min_words: int
) -> Column:
    """Keep spans with at least `min_length` bytes or `min_words` words, counting partial words."""

    def filter_spans(data: Column) -> Column:
        def is_long_enough(interval: Column) -> Column:
            length = interval["end"] - interval["start"]
            word_count = F.regexp_count(
                _byte_substring(data, interval["start"], length), F.lit(r"\S+")
            )
            return (length >= min_length) | (word_count >= min_words)

        return F.filter(spans, is_long_enough)

    return F.when(F.size(spans) > 0, _evaluate_once(data, filter_spans)).otherwise(
        spans
    )


def remove_bytes(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by the spans."""
    return _without(data, spans, lambda _, interval: interval, "")


def remove_characters(data: Column, spans: Column) -> Column:
    """Remove every character that is fully or partially covered by a span."""

    def expand_to_char_boundaries(data: Column, interval: Column) -> Column:
        start, end = interval["start"], interval["end"]
        return span(
            _find_char_boundary(data, start, -1), _find_char_boundary(data, end, 1)
        )

    return _without(data, spans, expand_to_char_boundaries, "")


def remove_words(data: Column, spans: Column) -> Column:
    """Remove the words fully covered by a span, leaving a newline in each gap.

    Words are never truncated or joined together. If there is no whitespace within `MAX_WORD_LENGTH`
    bytes, a character boundary is used instead.
    """

    def snap_to_word_boundaries(data: Column, interval: Column) -> Column:
        start = interval["start"]
        end = interval["end"]
        whitespace = F.lit(r"\s")
        lookback = F.least(end, F.lit(MAX_WORD_LENGTH))
        next_space = F.regexp_instr(
            _byte_substring(data, start - 1, F.lit(MAX_WORD_LENGTH + 1)), whitespace
        )
        prev_space = F.regexp_instr(
            F.reverse(_byte_substring(data, end - lookback, lookback + 1)), whitespace
        )
        return span(
            F.when((start > 0) & (next_space > 0), start + next_space - 2).otherwise(
                _find_char_boundary(data, start, -1)
            ),
            F.when(
                (end < F.length(data)) & (prev_space > 0), end - prev_space + 2
            ).otherwise(_find_char_boundary(data, end, 1)),
        )

    return _without(data, spans, snap_to_word_boundaries, "\n")


def _without(
    data: Column,
    spans: Column,
    adjust_span: Callable[[Column, Column], Column],
    separator: str,
) -> Column:
    def remove_spans(data: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.when(
                end > start, F.substring(data, start + 1, end - start).cast("string")
            )

        def concat_remaining(removed_spans: Column) -> Column:
            starts = F.concat(F.array(F.lit(0)), removed_spans["end"])
            ends = F.concat(removed_spans["start"], F.array(F.length(data)))
            return F.array_join(F.zip_with(starts, ends, slice_text), separator).cast(
                "binary"
            )

        adjusted = F.transform(spans, lambda interval: adjust_span(data, interval))
        return _evaluate_once(
            F.filter(adjusted, lambda x: x["start"] < x["end"]), concat_remaining
        )

    return F.when(F.size(spans) > 0, _evaluate_once(data, remove_spans)).otherwise(data)


def _byte_substring(data: Column, start: Column, length: Column) -> Column:
    """Decode a byte range as one character per byte, so that positions match byte offsets."""
    return F.decode(F.substring(data, start + 1, length), "ISO-8859-1")


def _find_char_boundary(data: Column, offset: Column, step: int) -> Column:
    """Return the first UTF-8 character boundary from `offset` in the direction of `step`."""
    positions = [offset + step * distance for distance in range(4)]
    boundaries = (
        F.when(
            ~F.substring(data, pos + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf")), pos
        )
        for pos in positions
    )
    return F.coalesce(*boundaries, offset)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, bound as a lambda variable to avoid recomputing or copying it."""
    return F.transform(F.array(value), func)[0]
