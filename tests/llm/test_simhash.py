import random

import pytest
from pyspark.sql import functions as F

from ratelake.llm import simhash
from ratelake.operators.components import label_components
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_df,
    compute_component_ids,
    make_edge_case_rows,
    to_sorted_tuples,
    generate_prose,
)

BASE = generate_prose("base", 3_000)
ROWS = [
    *((doc_id, generate_prose(doc_id, 60)) for doc_id in range(10)),
    (20, BASE),
    (21, BASE.replace(" ", "\t ").replace("k", "K")),
    (22, BASE + " one more"),
    (23, "Two\x0bWORDS"),
    (24, "É é"),
    *make_edge_case_rows(),
]


def compute_reference_fingerprints(spark, texts):
    """Compute reference SimHash fingerprints using Spark built-ins (xxhash64 uses seed 42)."""
    ascii_uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowercase_text = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_uppercase.lower()
    )
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    words = texts_df.select(
        F.regexp_extract_all(lowercase_text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    ).collect()
    shingles = [
        (doc_index, " ".join(w[start : start + 4]))
        for doc_index, (w,) in enumerate(words)
        for start in range(max(len(w) - 3, min(len(w), 1)))
    ]
    hashes = [[] for _ in texts]
    shingles_df = spark.createDataFrame(shingles, "number int, shingle string")
    for doc_index, shingle_hash in shingles_df.select(
        "number", F.xxhash64("shingle")
    ).collect():
        hashes[doc_index].append(shingle_hash)
    return [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in doc_hashes) > len(doc_hashes)
        )
        for doc_hashes in hashes
    ]


def test_fingerprints_and_components_match_brute_force(spark):
    ids, texts = zip(*ROWS)
    fingerprints = compute_reference_fingerprints(spark, texts)
    components = compute_component_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    actual = simhash.find_near_duplicates(make_df(spark, ROWS)).collect()
    assert to_sorted_tuples(
        (i, f % 2**64, c) for i, f, c in actual
    ) == to_sorted_tuples(zip(ids, fingerprints, components))
    assert {c for i, _, c in actual if i in (20, 21, 22)} == {20}
    assert {(f, c) for i, f, c in actual if i in (900, 901, 902)} == {(0, 900)}


@pytest.mark.parametrize("max_distance, trie_size", [(4, 50_000), (4, 40), (0, 40)])
def test_trie_join_components_match_brute_force_across_trie_sizes(
    spark, monkeypatch, max_distance, trie_size
):
    monkeypatch.setattr(simhash, "TRIE_SIZE", trie_size)
    rng = random.Random(1)
    keys = {-(2**63), -1, 0, 2**63 - 1}
    for base_key in (0, -1, rng.getrandbits(63)):
        for _ in range(150):
            flipped_bits = rng.sample(range(64), rng.randint(1, 6))
            keys.add(
                (base_key ^ sum(1 << bit for bit in flipped_bits) ^ 2**63) % 2**64
                - 2**63
            )
    keys = sorted(keys)

    def is_linked(i, j):
        return ((keys[i] ^ keys[j]) % 2**64).bit_count() <= max_distance

    nodes_df = spark.createDataFrame([(key,) for key in keys], "fingerprint long")
    edges_df = simhash.link_fingerprints(nodes_df, max_distance)
    actual = label_components(nodes_df, "fingerprint", edges_df)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        zip(keys, compute_component_ids(keys, is_linked))
    )


@pytest.mark.parametrize("count, tables", [(10**6, 15), (10**10, 35), (10**11, 70)])
def test_key_masks_scale_with_corpus_size_without_false_negatives(count, tables):
    masks = simhash.key_masks(count, 4)
    rng = random.Random(0)
    assert (
        len(masks) == tables and count >> min(mask.bit_count() for mask in masks) < 200
    )
    for _ in range(5_000):
        diff_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & diff_mask for mask in masks)


def test_labels_every_row_of_large_duplicate_group(spark):
    rows = [(doc_id, generate_prose(max(doc_id, 350), 30)) for doc_id in range(400)]
    actual = simhash.find_near_duplicates(make_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert sorted(actual.collect()) == [(n, n if n > 350 else 0) for n in range(400)]


def test_deduplication_keeps_one_row_per_group(spark):
    documents = make_df(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    dropped_rows = [ROWS[11], ROWS[12], (901, ""), (902, " \t\n "), (None, None)]
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        {(*row, *CONFLICTING_COLUMNS) for row in ROWS if row not in dropped_rows}
    )


def test_empty_input_returns_no_duplicates(spark):
    assert simhash.find_near_duplicates(make_df(spark, [])).collect() == []
