import json
from array import array
from functools import cache
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratelake.llm import bpe
from ratelake.llm.codec import Codec, resolve_tokenizer_path
from ratelake.llm.text import RollingHash
from ratelake.session import setting
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    to_sorted_tuples,
    generate_prose,
)

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = (
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\x1c",
        "\x85",
        "e\u0301",
        "İ",
        "Σ",
        "ß",
        "漢",
        "🙂",
    ),
    *(
        "'s",
        "'LL",
        "Word",
        "É",
        "ÿ",
        "42",
        ".",
        ",",
        "!?",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
)


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def codec(name):
    return Codec(Path(resolve_tokenizer_path(name)).read_bytes())


def encode_with_reference(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name, chunk_bytes",
    [(TOKENIZER_FILES[0], 1024), (TOKENIZER_FILES[0], 8), (TOKENIZER_FILES[1], 16)],
)
def test_token_ids_and_decoded_text_match_reference(spark, name, chunk_bytes):
    passage = generate_prose("shared", 900)
    rows = [
        (1, passage),
        (2, f"Before{passage}after"),
        (3, f"{passage[1000:]} <|endoftext|>{passage[:3000]}"),
        (4, "".join(EDGE_CASE_FRAGMENTS) * 30),
        (5, "漢字" * 3_000),
        *make_edge_case_rows(),
    ]
    encoded_df = bpe.encode(
        make_df(spark, rows),
        resolve_tokenizer_path(name),
        chunk_bytes,
        with_decoded=True,
    )
    ids = [encode_with_reference(name, text) for _, text in rows]
    texts = [
        library(name).decode(token_ids, skip_special_tokens=False) for token_ids in ids
    ]
    assert to_sorted_tuples(encoded_df) == to_sorted_tuples(
        zip((i for i, _ in rows), map(len, ids), ids, texts)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join),
    st.sets(st.integers(0, 60)),
)
def test_merged_chunks_match_reference_for_any_split(name, text, split_offsets):
    bpe_codec = codec(name)
    chunks = [
        text[start:end] for start, end in pairwise([0, *sorted(split_offsets), None])
    ]
    merged = bpe.merge_encoded_pieces(
        bpe_codec, zip(chunks, bpe_codec.encode_all(chunks))
    )
    assert array(bpe_codec.id_type, merged).tolist() == encode_with_reference(
        name, text
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aabeelnrsstAEÉéßÿ" * 2 + " .!", max_size=50), max_size=8))
def test_batched_bpe_merges_match_reference(texts):
    bpe_codec = codec(TOKENIZER_FILES[0])
    assert bpe_codec._merges is not None
    encoded = [
        array(bpe_codec.id_type, ids).tolist() for ids in bpe_codec.encode_all(texts)
    ]
    assert encoded == [
        encode_with_reference(TOKENIZER_FILES[0], text) for text in texts
    ]


def test_encoding_heavily_duplicated_text_reuses_shuffle(spark, tmp_path, capsys):
    text = generate_prose("copied", 40)
    rows = [(i % 250, text) for i in range(300)] + [(300, generate_prose("own", 40))]
    make_df(spark, rows).write.parquet(path := str(tmp_path / "documents"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        encoded_df = bpe.encode(
            spark.read.parquet(path),
            resolve_tokenizer_path(TOKENIZER_FILES[0]),
            chunk_bytes=256,
        )
        actual = [(row.doc_id, row.token_ids) for row in encoded_df.collect()]
    assert sorted(actual) == sorted(
        (doc_id, encode_with_reference(TOKENIZER_FILES[0], doc_text))
        for doc_id, doc_text in rows
    )
    encoded_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "ReusedExchange" in final_plan and final_plan.count("text:string") == 1


def test_merge_reuses_interior_ids_unless_boundary_tokens_differ():
    bpe_codec = codec(TOKENIZER_FILES[0])
    assert bpe.merge_encoded_pieces(
        bpe_codec, [("a b c", bpe_codec.encode("a z c"))]
    ) == bpe_codec.encode("a z c")
    assert bpe.merge_encoded_pieces(
        bpe_codec, [("a b c", bpe_codec.encode("z b c"))]
    ) == bpe_codec.encode("a b c")


def test_content_defined_chunking_is_shift_resistant():
    passage = generate_prose("shared", 4_000).encode()
    original_chunks, shifted_chunks = (
        {
            chunk
            for chunk, _, _ in bpe._content_defined_chunks(RollingHash(32), 1024, data)[
                0
            ]
        }
        for data in (
            passage,
            generate_prose("before", 333).encode() + passage + b"after",
        )
    )
    assert len(original_chunks) > 10 and len(original_chunks - shifted_chunks) <= 3


def test_byte_level_ids_decode_to_original_text(spark):
    rows = [(1, "".join(EDGE_CASE_FRAGMENTS)), (2, ""), (None, generate_prose(1, 50))]
    path = resolve_tokenizer_path(TOKENIZER_FILES[1])
    encoded_rows = [
        *((i, encode_with_reference(TOKENIZER_FILES[1], text)) for i, text in rows),
        (3, None),
    ]
    encoded_df = make_df(spark, encoded_rows, "doc_id long, token_ids array<int>")
    assert to_sorted_tuples(bpe.decode(encoded_df, path)) == to_sorted_tuples(
        [*rows, (3, None)]
    )


def test_rejects_tokenizer_that_merges_across_spaces():
    config = json.loads(Path(resolve_tokenizer_path(TOKENIZER_FILES[1])).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError, match="before every space"):
        Codec(json.dumps(config).encode())


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.encode(
            make_df(spark, []), resolve_tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )
