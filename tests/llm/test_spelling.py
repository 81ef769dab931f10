import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratelake.llm import spelling
from ratelake.llm.count_tree import CountTree, to_code_points, encode_letter_counts
from tests.llm.corpus import make_df, make_edge_case_rows, to_sorted_tuples
from tests.llm.plain import find_spelling_variants


def make_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(
        pa.table({"word": list(counts), "n": list(counts.values())})
    )
    return counts_df.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("n"))


def word_list_strategy(length):
    return st.lists(
        st.text("abcé漢", min_size=length, max_size=length), min_size=1, max_size=30
    )


@settings(max_examples=200, deadline=None)
@given(
    word_list_strategy(4),
    word_list_strategy(4) | word_list_strategy(5),
    st.integers(1, 4),
    st.integers(0, 2),
    st.booleans(),
)
def test_range_search_matches_brute_force(
    indexed_words, query_words, leaf_size, max_deletions, max_insertions
):
    tree = CountTree(encode_letter_counts(to_code_points(indexed_words)), leaf_size)
    batches = tree.points_near(
        encode_letter_counts(to_code_points(query_words)), max_deletions, max_insertions
    )
    assert sorted(tuple(pair) for batch in batches for pair in batch.T.tolist()) == [
        (i, j)
        for i, query in enumerate(map(Counter, query_words))
        for j, candidate in enumerate(map(Counter, indexed_words))
        if (query - candidate).total() <= max_deletions
        and (candidate - query).total() <= max_insertions
    ]


@settings(max_examples=100, deadline=None)
@given(word_list_strategy(4), word_list_strategy(4))
def test_covering_tree_maps_each_vector_to_one_leaf(sample, words):
    tree = CountTree(encode_letter_counts(to_code_points(sample)), 2, covering=True)
    row_indices = np.hstack(
        list(tree.leaves_near(encode_letter_counts(to_code_points(words)), 0, 0))
    )[0]
    assert sorted(row_indices) == list(range(len(words)))


def test_bounding_boxes_prune_most_leaves():
    code_points = np.random.default_rng(0).integers(97, 123, (20_000, 8))
    tree = CountTree(encode_letter_counts(code_points), 8)
    n_visited_leaves = sum(
        batch.shape[1]
        for batch in tree.leaves_near(encode_letter_counts(code_points[:100]), 1, 1)
    )
    assert n_visited_leaves / 100 < 0.02 * len(code_points) / 8


@pytest.mark.parametrize(
    "cell_letters, sample_letters",
    [(250_000, 2_000_000), (150, 2_000_000), (150, 0)],
    ids=["large cells", "small cells", "tiles only"],
)
def test_variants_match_brute_force_regardless_of_partitioning(
    spark, monkeypatch, cell_letters, sample_letters
):
    monkeypatch.setattr(spelling, "CELL_LETTERS", cell_letters)
    monkeypatch.setattr(spelling, "SAMPLE_LETTERS", sample_letters)
    rng = random.Random(0)
    words = ["".join(rng.choices("abcé🙂", k=rng.randint(1, 7))) for _ in range(3_000)]
    # A third of the distinct words are anagrams, which no tree split can separate.
    words += map("".join, permutations("abcdeé"))
    counts = {word: rng.choice([1, 2, 2, 3, 4, 4, 8, 16, 33]) for word in words}
    actual = spelling.group_variants(
        make_occurrences_df(spark, counts), 1, min_count=2, dominance=2
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        find_spelling_variants(counts, 1, 2, 2)
    )


def test_preferred_forms_require_5x_frequency_and_resolve_to_root(spark):
    chain = {"colourss": 5, "colours": 25, "colour": 125, "dolour": 625, "dolours": 124}
    tied = {"grazed": 5, "grazéd": 25, "grazes": 25}
    unmatched = {
        "listen": 5,
        "silent": 99,
        "litsen": 99,
        "liste": 99,
        "listed": 4,
        "": 9,
    }
    actual = spelling.group_variants(
        make_occurrences_df(spark, chain | tied | unmatched)
    )
    assert actual.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert to_sorted_tuples(actual) == [
        ("colour", "dolour", "dolour", 125, 2, 625),
        ("colours", "colour", "dolour", 25, 3, 125),
        ("colourss", "colours", "dolour", 5, 1, 25),
        ("dolour", None, "dolour", 625, 2, None),
        ("dolours", "dolour", "dolour", 124, 2, 625),
        ("grazed", "grazes", "grazes", 5, 2, 25),
        ("grazes", None, "grazes", 25, 1, None),
        ("grazéd", None, "grazéd", 25, 1, None),
        ("listen", None, "listen", 5, 0, None),
        ("litsen", None, "litsen", 99, 0, None),
        ("silent", None, "silent", 99, 0, None),
    ]


@pytest.mark.parametrize("steps", [1, 2, 3, 5, 9])
def test_longest_possible_chain_resolves_to_root(spark, steps):
    counts = {"a" * (step + 1): 2**step for step in range(steps + 1)}
    actual = spelling.group_variants(
        make_occurrences_df(spark, counts), 1, min_count=1, dominance=2
    )
    assert {row.root for row in actual.collect()} == {"a" * (steps + 1)}


def test_compares_long_words_without_truncation(spark):
    long_word = "ab" * 30_000
    counts = {
        long_word: 50,
        long_word[:-1]: 5,
        f"{long_word[:-1]}c": 5,
        f"c{long_word[1:-1]}d": 5,
        "a" * 60_000: 5,
    }
    actual = spelling.group_variants(
        make_occurrences_df(spark, counts | {"a" * 59_999: 5})
    ).collect()
    assert {row.word: (row.n_near, row.root == long_word) for row in actual} == {
        **dict.fromkeys(list(counts)[:3], (2, True)),
        f"c{long_word[1:-1]}d": (0, False),
        "a" * 60_000: (1, False),
        "a" * 59_999: (1, False),
    }


def test_split_words_extracts_latin_words_and_lowercases_only_ascii(spark):
    rows = [(1, "ÉCOLE d'été x×y 漢Straße_2ŒUF"), (None, "Ab"), (2, None), (3, "")]
    assert spelling.split_words(make_df(spark, rows)).collect() == [
        *((1, word) for word in ("École", "d", "été", "x×y", "straße", "uf")),
        (None, "ab"),
    ]


def test_variants_match_brute_force_on_edge_case_rows(spark):
    words = spelling.split_words(make_df(spark, make_edge_case_rows()))
    expected = find_spelling_variants(
        Counter(row.word for row in words.collect()), 6, 5, 5
    )
    assert (
        to_sorted_tuples(spelling.group_variants(words))
        == to_sorted_tuples(expected)
        != []
    )


def test_empty_input_and_null_words_return_no_variants(spark):
    assert (
        spelling.group_variants(spelling.split_words(make_df(spark, []))).collect()
        == []
    )
    assert (
        spelling.group_variants(make_df(spark, [(None,)] * 5, "word string")).collect()
        == []
    )
