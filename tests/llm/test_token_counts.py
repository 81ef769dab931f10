import re
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from ratelake.llm import token_counts
from ratelake.llm.codec import resolve_tokenizer_path
from ratelake.llm.queries import BYTE_BPE
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    to_sorted_tuples,
    generate_prose,
)


def brute_force_token_counts(rows, rule):
    """Yield token counts per section, splitting after `, ` or `a` so many tokens span sections."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        sections = [
            section for section in re.split(r"(?<=, )|(?<=a)", text or "") if section
        ] or [""]
        section_by_offset = [
            index for index, section in enumerate(sections) for _ in section
        ]
        spans = tokenizer.encode(text or "", add_special_tokens=False).offsets
        counts = [0] * len(sections)
        crossing_counts = [0] * len(sections)
        for start, end in spans:
            section_ids = section_by_offset[start:end]
            section_by_rule = {
                "first": section_ids[0],
                "last": section_ids[-1],
                "largest": max(section_ids, key=section_ids.count),
            }
            counts[section_by_rule[rule]] += 1
            crossing_counts[section_by_rule[rule]] += section_ids[0] != section_ids[-1]
        for index, end in enumerate(accumulate(map(len, sections))):
            yield doc_id, index, end - len(sections[index]), end, counts[
                index
            ], crossing_counts[index], len(spans)


@pytest.mark.parametrize("rule", token_counts.ALLOCATION_RULES)
def test_section_counts_match_huggingface_offsets(spark, rule):
    rows = [
        (1, "One, two, banana 🙂a漢字<|endoftext|>"),
        (2, generate_prose(2, 300)),
        (3, "a" + " " * 12_000 + "b"),
        *make_edge_case_rows(),
    ]
    counts_df = token_counts.count_by_section(
        make_df(spark, rows), resolve_tokenizer_path(BYTE_BPE), ", |a", rule
    )
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(
        brute_force_token_counts(rows, rule)
    )


def test_assigns_boundary_token_to_field_with_largest_overlap(spark):
    records = make_df(
        spark,
        [(1, "Hello", None, "wide world")],
        "doc_id long, title string, note string, body string",
    )
    counts_df = token_counts.count_by_field(
        records, resolve_tokenizer_path(BYTE_BPE), ["title", "note", "body"], " "
    )
    actual = counts_df.select("field", "n_tokens", "n_crossing", "doc_tokens")
    assert to_sorted_tuples(actual) == [
        ("body", 2, 1, 4),
        ("note", 0, 0, 4),
        ("title", 2, 0, 4),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, "one two"), (1, "one two"), (None, "one two")]]
)
def test_returns_field_counts_for_every_input_row(spark, rows):
    counts_df = token_counts.count_by_field(
        make_df(spark, rows), resolve_tokenizer_path(BYTE_BPE), ["text"]
    )
    assert to_sorted_tuples(counts_df.select("doc_id", "n_tokens")) == [
        (doc_id, 2) for doc_id, _ in rows
    ]


def test_counts_tokens_in_long_whitespace_run(spark):
    documents = make_df(spark, [(1, " " * 2_000_000 + "a")])
    assert (
        token_counts.count_by_section(documents, resolve_tokenizer_path(BYTE_BPE))
        .first()
        .n_tokens
        == 2_000_000
    )


def test_empty_input_returns_no_sections(spark):
    assert (
        token_counts.count_by_section(
            make_df(spark, []), resolve_tokenizer_path(BYTE_BPE)
        ).collect()
        == []
    )
