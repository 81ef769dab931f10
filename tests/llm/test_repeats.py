import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelake.llm import repeats, segments
from ratelake.llm.frames import unpack_documents
from ratelake.llm.interval_tree import maximal_repeats
from ratelake.session import create_scratch_folder
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_df,
    make_edge_case_rows,
    to_sorted_tuples,
    generate_prose,
)


def assert_matches_reference(spark, rows, min_length):
    actual = repeats.cut_repeats(make_df(spark, rows), min_length).collect()
    actual_tuples = (
        (doc_id, n_bytes, n_removed, list(map(tuple, spans)), bytes(retained_bytes))
        for doc_id, n_bytes, n_removed, spans, retained_bytes in actual
    )
    assert to_sorted_tuples(actual_tuples) == to_sorted_tuples(
        plain.repeats(rows, min_length)
    )


def test_removal_matches_brute_force_at_default_length(spark):
    passage = generate_prose("passage", 200).replace("é", "e")
    long_text = generate_prose("long", 25_000)
    rows = [
        (1, f"A{passage[:400]}B"),
        (2, f"C{passage[:400]}D"),
        (3, f"E{passage[500:899]}F"),
        (4, f"G{passage[500:899]}H"),
        (5, "x" * 400),
        (6, "y" * 401),
        (7, "ab" * 40_000),
        (8, generate_prose("self", 90) + "|" + generate_prose("self", 90)),
        (9, long_text[31_000:35_000]),
        (10, generate_prose("halves", 100)[:300]),
        (11, generate_prose("halves", 100)[300:600]),
        (12, generate_prose("halves", 100)),
        *((doc_id, passage[::-1][:400]) for doc_id in (13, 14)),
        *((doc_id, passage[::-1][500:899]) for doc_id in (15, 16)),
        *((doc_id, generate_prose("copied", 200)) for doc_id in (17, 18, 19)),
        (20, generate_prose("copied", 200)[300:800]),
        *make_edge_case_rows(),
    ]
    assert_matches_reference(spark, rows, 400)


@pytest.mark.parametrize("length, bucket_size", [(1, 10_000), (12, 10_000), (24, 3)])
def test_removal_matches_brute_force_across_bucket_sizes(
    spark, monkeypatch, length, bucket_size
):
    monkeypatch.setattr(segments, "BUCKET_SIZE", bucket_size)
    rng = random.Random(length)
    shared_text = "".join(rng.choices("abé", k=40))

    def generate_noise():
        return "".join(rng.choices("abé", k=rng.randint(0, 30)))

    rows = [
        (
            n,
            generate_noise()
            + shared_text[rng.randint(0, 20) : rng.randint(20, 40)]
            + generate_noise(),
        )
        for n in range(80)
    ]
    assert_matches_reference(spark, [*rows, (99, "z")], length)


@settings(max_examples=300, deadline=None)
@given(
    st.sets(st.tuples(*[st.text("ab", max_size=4)] * 2), min_size=1, max_size=7),
    st.integers(1, 6),
)
def test_interval_tree_finds_all_maximal_repeats_and_occurrences(parts, min_length):
    heads, tails = zip(*sorted(parts))
    segments = [f"{head}#{tail}".encode() for head, tail in zip(heads, tails)]
    levels = maximal_repeats(
        segments, list(map(len, heads)), [1] * len(parts), min_length
    )
    actual = [
        (depth, length, sorted(suffixes[start:end]))
        for depth, suffixes, ranges in levels
        for length, start, end in ranges
    ]

    def find_matches(left, right):
        return [
            n
            for n in range(len(parts))
            if heads[n].endswith(left) and tails[n].startswith(right)
        ]

    candidates = {
        (h[i:], t[:j])
        for h, t in parts
        for i in range(len(h) + 1)
        for j in range(len(t) + 1)
    }
    expected = [
        (len(left), len(left + right) + 1, find_matches(left, right))
        for left, right in candidates
        if len(find_matches(left, right)) > 1 and len(left + right) + 1 >= min_length
        if all(
            find_matches(left, right)
            not in (find_matches(c + left, right), find_matches(left, right + c))
            for c in "ab"
        )
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("bucket_size", [10_000, 2])
def test_long_repeat_is_reported_once_with_all_occurrences(
    spark, monkeypatch, bucket_size
):
    monkeypatch.setattr(segments, "BUCKET_SIZE", bucket_size)
    passage = generate_prose("shared", 400)
    size = len(passage.encode())
    rows = [
        (1, f"A{passage}B"),
        (2, f"CC{passage}D"),
        (3, passage),
        (4, generate_prose(4, 200)),
    ]
    actual = repeats.find_repeats(make_df(spark, rows)).collect()
    assert to_sorted_tuples(row[1:] for row in actual) == [
        (size, 3, 1, 1),
        (size, 3, 2, 2),
        (size, 3, 3, 0),
    ]
    assert len({row.repeat_id for row in actual}) == 1


def test_drop_repeats_preserves_columns_and_character_boundaries(spark):
    passage = generate_prose("shared", 100)
    # The two accented letters share their first UTF-8 byte, so that byte is part of the repeat.
    rows = [
        (1, f"one {passage}é"),
        (2, f"two:{passage}è!"),
        (3, passage),
        (4, None),
        (None, ""),
    ]
    documents = make_df(spark, rows)
    deduplicated_df = repeats.drop_repeats(documents)
    assert deduplicated_df.columns == documents.columns
    expected = [(1, "one "), (2, "two:!"), (4, None), (None, "")]
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_drops_partial_multibyte_characters_and_documents_left_blank(spark):
    passage = generate_prose("shared", 100)
    # The repeat includes the last byte of the preceding emoji and three bytes of the next one.
    rows = [
        (1, f"é😀{passage}😀漢"),
        (2, f"è🙀{passage}😁字"),
        (3, f"\u3000\n{passage}\t"),
    ]
    deduplicated_df = repeats.drop_repeats(make_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert to_sorted_tuples(deduplicated_df) == [(1, "é漢"), (2, "è字")]


def test_removes_passages_meeting_word_or_byte_threshold(spark):
    def generate_words(prefix, count):
        return " ".join(f"{prefix}{i:03}" for i in range(count))

    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 140)))
    passages = [
        generate_words("a", 51),
        generate_words("b", 50),
        cjk_text,
        cjk_text[::-1][:130],
    ]
    pairs = [
        (10 * passage_index + copy_index, f"{delimiter}{passage}{delimiter}")
        for passage_index, passage in enumerate(passages)
        for copy_index, delimiter in enumerate("<>")
    ]
    mixed_row = (40, f"({passages[1]}) [{passages[0]}]")
    edge_case_rows = [row for row in make_edge_case_rows() if row[0] != 905]
    deduplicated_df = repeats.drop_repeats(
        make_df(spark, [*pairs, mixed_row, *edge_case_rows]), min_words=51
    )
    trimmed_rows = [
        (0, "<<"),
        (1, ">>"),
        (20, "<<"),
        (21, ">>"),
        (40, f"({passages[1]}) []"),
    ]
    expected = [*trimmed_rows, *pairs[2:4], *pairs[6:], *edge_case_rows]
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_word_threshold_applies_regardless_of_word_length(spark):
    rng = random.Random(0)
    # 51 words in 101 bytes, 51 words in 203 bytes, and 50 words in 149 bytes.
    digits, hundreds, tens = (
        " ".join(
            str(rng.randrange(10 ** (n_digits - 1), 10**n_digits)) for _ in range(count)
        )
        for n_digits, count in [(1, 51), (3, 51), (2, 50)]
    )
    before = generate_prose("before", 90)
    between = generate_prose("between", 90)
    # Two adjacent short repeats must not count as one long passage.
    repeat_a, repeat_b = (
        " ".join(f"{prefix}{n:04}" for n in range(30)) for prefix in "ab"
    )
    unchanged_rows = [(4, f"<{tens}<"), (5, f">{tens}>"), (6, f"{repeat_a} {repeat_b}")]
    unchanged_rows += [(7, f"{repeat_a} 7"), (8, f"8 {repeat_b}")]
    rows = [
        (1, f"{before}<{digits}<{between}({hundreds})"),
        (2, f">{digits}>"),
        (3, hundreds),
    ]
    deduplicated_df = repeats.drop_repeats(
        make_df(spark, [*rows, *unchanged_rows]), min_words=51
    )
    expected = [(1, f"{before}<<{between}()"), (2, ">>"), *unchanged_rows]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == to_sorted_tuples(expected)


def test_removal_matches_brute_force_with_thousands_of_spans(spark):
    passage = generate_prose("shared", 10)
    assert_matches_reference(
        spark, [(1, "".join(f"{passage}{n}|{-n}" for n in range(3_000)))], len(passage)
    )


@pytest.mark.parametrize("bucket_size", [10_000, 3])
def test_min_words_does_not_affect_long_repeat_removal(spark, monkeypatch, bucket_size):
    monkeypatch.setattr(segments, "BUCKET_SIZE", bucket_size)
    rng = random.Random(1)
    shared_words = generate_prose("common", 60).split()
    rows = [
        (
            n,
            " ".join(
                w if rng.random() < 0.9 else rng.choice("a b c")
                for w in shared_words[n % 9 :]
            ),
        )
        for n in range(40)
    ]
    actual = repeats.cut_repeats(make_df(spark, rows), 70, min_words=6).collect()
    assert to_sorted_tuples(
        (*row[:3], bytes(row.kept)) for row in actual
    ) == to_sorted_tuples((*row[:3], row[4]) for row in plain.repeats(rows, 70))
    assert all(
        sum(end - start for start, end in row.passages) >= row.n_removed
        for row in actual
    )


def test_removes_frequent_passage_from_all_documents_and_duplicates(spark):
    passage = generate_prose("everywhere", 90)
    rows = [(doc_id, f"{max(doc_id, 200):03}{passage}") for doc_id in range(500)]
    result_df = repeats.cut_repeats(
        make_df(spark, [*rows, (500, generate_prose("own", 90))])
    )
    retained_by_id = dict(result_df.select("doc_id", "kept").collect())
    # Each two-digit suffix precedes the passage in several texts, so it is part of the repeat.
    expected = {doc_id: text[: doc_id > 200].encode() for doc_id, text in rows}
    assert retained_by_id == expected | {500: generate_prose("own", 90).encode()}


def test_bucket_size_is_bounded_on_skewed_input(spark):
    # A third of the texts share a line that is slightly longer than the minimum repeat length.
    line = generate_prose("line", 8)
    texts = [
        f"{generate_prose(n, 6)} {n if n % 3 else line} {generate_prose(n + 0.5, 6)}"
        for n in range(3_000)
    ]
    documents = unpack_documents(
        make_df(spark, list(enumerate(texts))), "doc_id", "text"
    )
    config = segments.RepeatSearchConfig(40)

    def compute_bucket_sizes(batch, bounds):
        first_rows = batch.select(["key", "first"]).take(bounds[:-1])
        yield first_rows.append_column("size", pa.array(np.diff(bounds)))

    with create_scratch_folder(spark) as scratch_dir:
        shared_anchors = segments.find_shared_anchors(
            segments.list_anchors(documents, config, scratch_dir), scratch_dir
        )
        candidates_df = documents.join(shared_anchors, "row_key")
        buckets = segments.SegmentBuckets(candidates_df, config, scratch_dir)
        bucket_sizes = [
            row.size
            for row in buckets.scan(compute_bucket_sizes, "size long")[0].collect()
        ]
        assert max(bucket_sizes) <= buckets.places.count() / 8 / 2 < 1_000
    assert_matches_reference(spark, list(enumerate(texts)), 40)


def replace_words(text, *positions):
    return " ".join(
        "edit" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def collect_trimmed_texts(spark, rows, **rule_kwargs):
    trimmed_df = repeats.trim_passages(
        make_df(spark, rows), repeats.TrimRule(**rule_kwargs)
    )
    assert trimmed_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    return to_sorted_tuples(trimmed_df.select("doc_id", "text"))


def test_keeps_first_near_duplicate_intact_and_drops_the_rest(spark):
    text_a = generate_prose("original", 400)
    text_b = generate_prose("other", 400)
    # The second pair meets the similarity threshold without sharing 51 consecutive words.
    rows = [
        (7, text_a),
        (8, replace_words(text_a, 20, 100, 180, 260, 340)),
        (None, replace_words(text_a, 5)),
    ]
    rows += [(1, replace_words(text_b, *range(40, 400, 48))), (2, text_b)]
    assert collect_trimmed_texts(spark, rows) == [rows[3], rows[0]]


def test_detects_near_duplicates_down_to_similarity_threshold(spark):
    rng, rows, duplicate_ids = random.Random(2), [], set()
    for doc_id in range(0, 400, 2):
        n_words = rng.randint(60, 600)
        text = generate_prose(doc_id, n_words)
        edited_text = replace_words(
            text, *rng.sample(range(n_words), rng.randint(1, n_words // 30))
        )
        rows += [(doc_id, text), (doc_id + 1, edited_text)]
        if plain.shingle_similarity(text, edited_text) >= 0.8:
            duplicate_ids.add(doc_id + 1)
    retained_by_id = dict(collect_trimmed_texts(spark, rows))
    assert len(duplicate_ids) > 100 and not duplicate_ids & retained_by_id.keys()
    assert all(
        retained_by_id[doc_id - 1] == rows[doc_id - 1][1] for doc_id in duplicate_ids
    )
    assert all(
        len(retained_by_id[doc_id]) > 0.45 * len(text) for doc_id, text in rows[::2]
    )


def test_removes_all_boilerplate_but_keeps_first_occurrence_of_quoted_text(spark):
    footer = generate_prose("footer", 60)
    article = generate_prose("article", 300)
    unique_texts = [f"{n}{generate_prose(n, 150)}{n}" for n in range(5)]
    rows = [(n, f"{unique_texts[n]} {footer}") for n in (0, 1)]
    rows += [
        (2, f"{article} {unique_texts[2]}"),
        (3, f"{unique_texts[3]} {article} {unique_texts[4]}"),
        (4, article[:-300]),
    ]
    assert collect_trimmed_texts(spark, rows) == [
        (0, unique_texts[0]),
        (1, unique_texts[1]),
        rows[2],
        (3, f"{unique_texts[3]}\n{unique_texts[4]}"),
    ]
    assert collect_trimmed_texts(spark, rows, keep_first_above=0)[:2] == [
        rows[0],
        (1, unique_texts[1]),
    ]


@pytest.mark.parametrize("bucket_size", [10_000, 3])
def test_previously_seen_spans_match_brute_force(spark, monkeypatch, bucket_size):
    monkeypatch.setattr(segments, "BUCKET_SIZE", bucket_size)
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    seen, expected = set(), set()
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - 11):
            if text[start : start + 12] in seen:
                expected.update((doc_id, offset) for offset in range(start, start + 12))
            seen.add(text[start : start + 12])
    documents = unpack_documents(
        make_df(spark, list(enumerate(texts))), "doc_id", "text"
    )
    config = segments.RepeatSearchConfig(12)
    with create_scratch_folder(spark) as scratch_dir:
        shared_anchors = segments.find_shared_anchors(
            segments.list_anchors(documents, config, scratch_dir), scratch_dir
        )
        candidates_df = documents.join(shared_anchors, "row_key")
        spans_df = repeats._find_covered_spans(candidates_df, config, scratch_dir).join(
            documents, "row_key"
        )
        actual = spans_df.selectExpr("doc_id", "inline(later)").collect()
    assert {
        (doc_id, offset)
        for doc_id, start, end in actual
        for offset in range(start, end)
    } == expected


def test_trimming_preserves_word_boundaries(spark):
    passage = generate_prose("shared", 80)
    first_word, *_, last_word = passage.split()
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 140)))
    text_a = generate_prose(1, 100)
    text_b = generate_prose(2, 100)
    rows = [(1, f"{text_a} re{passage}é {text_a[::-1]}"), (2, f"{text_b} de{passage}è")]
    rows += [
        (3, f"{generate_prose(3, 90)}前{cjk_text}後"),
        (4, f"{generate_prose(4, 90)}上{cjk_text}下"),
    ]
    assert collect_trimmed_texts(spark, rows) == [
        (1, f"{text_a} re{first_word}\n{last_word}é {text_a[::-1]}"),
        (2, f"{text_b} de{first_word}\n{last_word}è"),
        (3, f"{generate_prose(3, 90)}前\n後"),
        (4, f"{generate_prose(4, 90)}上\n下"),
    ]


def test_trimming_leaves_edge_case_rows_unchanged(spark):
    assert collect_trimmed_texts(spark, make_edge_case_rows()) == to_sorted_tuples(
        make_edge_case_rows()
    )
    assert collect_trimmed_texts(spark, []) == []


@pytest.mark.parametrize(
    "operator", [repeats.cut_repeats, repeats.drop_repeats, repeats.trim_passages]
)
def test_final_query_plan_has_no_arrow_udfs(spark, capsys, operator):
    operator(make_df(spark, [(1, "ab" * 500)])).explain()
    assert "Arrow" not in capsys.readouterr().out


def test_empty_input_returns_no_repeats(spark):
    assert repeats.cut_repeats(make_df(spark, [])).collect() == []
