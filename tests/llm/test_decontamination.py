import random

import numpy as np
import pytest

from ratelake.llm import decontamination
from ratelake.llm.overlap import LeakRule
from ratelake.llm.wand import InvertedIndex
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_df,
    make_edge_case_rows,
    to_sorted_tuples,
    generate_prose,
)

BENCHMARK_SCHEMA = "item_id long, question string, answer string"

# Synthetic benchmark items and documents contaminated with them.
QUESTIONS = [generate_prose(f"question {n}", 30) for n in range(6)]
ANSWERS = [generate_prose(f"answer {n}", 10) for n in range(6)]
BENCHMARK = [
    *zip(range(6), QUESTIONS, ANSWERS),
    (0, QUESTIONS[0], ANSWERS[0]),
    (None, "Which moon is the very largest?", None),
    (7, None, None),
    (8, "one", ""),
]
EDITED_QUESTION = " ".join(
    "changed" if n == 15 else word for n, word in enumerate(QUESTIONS[2].split())
)
ROWS = [
    (1, f"{generate_prose(1, 77)} {QUESTIONS[0]} {ANSWERS[0]} {generate_prose(2, 50)}"),
    (1, f"{generate_prose(1, 77)} {QUESTIONS[0]} {ANSWERS[0]} {generate_prose(2, 50)}"),
    (2, f"{QUESTIONS[1]}\n{ANSWERS[1]}".upper().replace(" ", " \u2014 ")),
    (3, f"{generate_prose('far', 20_000)} {EDITED_QUESTION} {ANSWERS[2]}"),
    (4, f"{QUESTIONS[3]} {generate_prose(4, 200)} which moon is the very largest"),
    (5, f"{generate_prose(5, 40)} {ANSWERS[4]} {generate_prose(6, 40)}"),
    (6, " ".join(reversed(QUESTIONS[5].split()))),
    (None, QUESTIONS[5]),
    *make_edge_case_rows(),
]


@pytest.mark.parametrize("threshold", [0.05, 0.6, 1.5])
def test_wand_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    weights = rng.random((40, 900)) ** 6 * (
        rng.random((40, 900)) < rng.random((40, 1)) ** 2
    )
    terms, items = np.nonzero(weights)
    index = InvertedIndex(terms * 3, items, weights[terms, items])
    for _ in range(30):
        query = rng.choice(40, rng.integers(1, 20), replace=False)
        scores = weights[query].sum(axis=0)
        actual = index.search(
            index.locate(np.r_[query * 3, 1, 999])[1].tolist(), threshold
        )
        assert actual == pytest.approx(
            {item: s for item, s in enumerate(scores) if s >= threshold}
        )


@pytest.mark.parametrize("index_words", [1_000_000, 100])
def test_detects_injected_items_regardless_of_index_sharding(
    spark, monkeypatch, index_words
):
    monkeypatch.setattr(decontamination, "INDEX_WORDS", index_words)
    results = decontamination.find_leaks(
        make_df(spark, ROWS), make_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    ).collect()
    assert len(results) == len(ROWS) and all(
        row.contaminated == bool(row.leaks) for row in results
    )
    leaks = [(row.doc_id, *leak) for row in results for leak in row.leaks]
    assert to_sorted_tuples(
        (doc_id, item_id, *overlaps) for doc_id, item_id, _, *overlaps in leaks
    ) == to_sorted_tuples(
        [
            (1, 0, 1.0, 1.0),
            (1, 0, 1.0, 1.0),
            (2, 1, 1.0, 1.0),
            (3, 2, 29 / 30, 1.0),
            (4, 3, 1.0, 0.0),
            (4, None, 1.0, None),
            (903, 8, 1.0, None),
            (None, 5, 1.0, 0.0),
        ]
    )
    assert {score for doc_id, _, score, *_ in leaks if doc_id in (1, 2)} == {1.0}


def test_retrieves_low_scoring_passages_that_satisfy_leak_rule(spark):
    # Synthetic items: one long, many sharing a low-weight prefix, and one very short.
    answer = generate_prose("short answer", 13)
    prefix = generate_prose("opening", 24)
    items = [
        (0, generate_prose("long question", 200), answer),
        *(
            (
                n,
                f"{prefix} {generate_prose(f'rest {n}', 6)}",
                generate_prose(f"end {n}", 30),
            )
            for n in range(1, 41)
        ),
        (41, "Largest moon?", "Big Ganymede"),
    ]
    rows = [
        (1, f"{generate_prose(1, 50)} {answer}"),
        (2, prefix),
        (3, "big Ganymede, the largest moon"),
    ]
    rows += [(4, answer.rsplit(maxsplit=1)[0]), (5, prefix.rsplit(maxsplit=1)[0])]
    results = decontamination.find_leaks(
        make_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    leaks = {row.doc_id: [leak.item_id for leak in row.leaks] for row in results}
    assert leaks == {1: [0], 2: list(range(1, 41)), 3: [41], 4: [], 5: []}
    assert all(
        leak.score < 0.15 for row in results if row.doc_id < 3 for leak in row.leaks
    )


def find_leaked_items(spark, texts, items):
    """Return the indices of the benchmark items leaked in each text."""
    benchmark_df = make_df(
        spark, [(i, *item) for i, item in enumerate(items)], BENCHMARK_SCHEMA
    )
    result_df = decontamination.find_leaks(
        make_df(spark, list(enumerate(texts))), benchmark_df
    )
    return [
        [leak.item_id for leak in row.leaks]
        for row in result_df.orderBy("doc_id").collect()
    ]


def brute_force_leak_scores(words, parts, rule):
    """Return the question and answer overlap ratios of the best leaking window, if any."""

    def count_matched_words(part, window):
        ngram_size = min(rule.run_words, len(part))
        ngrams = {tuple(window[i : i + ngram_size]) for i in range(len(window))}
        starts = (
            i
            for i in range(len(part) - ngram_size + 1)
            if tuple(part[i : i + ngram_size]) in ngrams
        )
        return len({i + offset for i in starts for offset in range(ngram_size)})

    def is_leak(counts):
        return sum(counts) >= min(
            item_length, max(rule.item_share * item_length, rule.min_words)
        ) or any(
            n >= max(rule.part_share * len(part), rule.min_words)
            for n, part in zip(counts, parts)
        )

    item_length = sum(map(len, parts))
    windows = (
        words[i : i + 2 * item_length + rule.slack_words] for i in range(len(words))
    )
    leaks = filter(
        is_leak,
        ([count_matched_words(part, window) for part in parts] for window in windows),
    )
    best = max(leaks, key=lambda counts: (sum(counts), counts), default=None)
    return (
        item_length
        and best
        and [n / len(part) if part else None for n, part in zip(best, parts)]
    )


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(run_words=2, min_words=4, slack_words=0)]
)
def test_leaks_match_brute_force(spark, rule):
    rng = random.Random(0)

    def sample_words(*sizes):
        return [f"w{rng.randrange(400)}" for _ in range(rng.choice(sizes))]

    def mix_fragments_with_noise(item):
        words = []
        for part in rng.choices(item, k=4):
            start, end = sorted(
                rng.choice([bound, rng.randint(0, len(part))]) for bound in (0, 99)
            )
            words += [*sample_words(0, 1, 3, 20, 70), *part[start:end]]
        return words

    items = [
        (sample_words(0, 2, 4, 7, 16, 30, 70), sample_words(0, 1, 2, 4, 15))
        for _ in range(25)
    ]
    texts = [
        mix_fragments_with_noise(rng.choice(items))
        + mix_fragments_with_noise(rng.choice(items))
        for _ in range(30)
    ]
    result_df = decontamination.find_leaks(
        make_df(spark, [(i, " ".join(text)) for i, text in enumerate(texts)]),
        make_df(
            spark,
            [(i, *map(" ".join, item)) for i, item in enumerate(items)],
            BENCHMARK_SCHEMA,
        ),
        rule,
    )
    expected = [
        (doc_id, item_id, *overlaps)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (overlaps := brute_force_leak_scores(text, item, rule))
    ]
    leaks = [
        (row.doc_id, leak[0], *leak[2:])
        for row in result_df.collect()
        for leak in row.leaks
    ]
    assert to_sorted_tuples(leaks) == to_sorted_tuples(expected) and len(expected) > 25


def test_long_item_does_not_affect_detection_of_other_items(spark):
    words = generate_prose("question", 24).split()
    texts = [
        f" {generate_prose('between', gap)} ".join(
            " ".join(words[i : i + 8]) for i in (0, 8, 16)
        )
        for gap in (150, 5)
    ]
    items = [(" ".join(words), None), (generate_prose("unrelated", 1_000), None)]
    assert (
        find_leaked_items(spark, texts, items)
        == find_leaked_items(spark, texts, items[:1])
        == [[], [0]]
    )


def test_detects_leaks_in_cjk_text_without_spaces(spark):
    items = [
        ("太阳系中最大的卫星是哪一颗？", "木卫三"),
        ("日本でいちばん高い山は何ですか。", "富士山"),
    ]
    texts = [
        "今天的问题是太阳系中最大的卫星是哪一颗?答案是木卫三。",
        "クイズ：日本でいちばん高い山は何ですか",
        "木卫三是一颗卫星，富士山是一座山。",
    ]
    assert find_leaked_items(spark, texts, items) == [[0], [1], []]


def test_short_item_requires_full_match(spark):
    items = [
        ("Which of the following is a mammal?", "Whale"),
        ("Largest moon?", "It is"),
    ]
    texts = [
        "Please say which of the following is your home address",
        "the weather today it is fine",
        "Q: Which of the following is a mammal? (a) shark (b) whale",
        f"Which of the following is a mammal? {generate_prose('far', 100)} A whale.",
        "It is the largest moon.",
    ]
    assert find_leaked_items(spark, texts, items) == [[], [], [0], [], [1]]


def test_window_ties_are_broken_by_question_overlap(spark):
    question = generate_prose("q", 20)
    answer = generate_prose("a", 20)
    gap = generate_prose("gap", 400)
    rows = [(1, f"{answer} {gap} {question}"), (2, f"{question} {gap} {answer}")]
    benchmark_df = make_df(spark, [(1, question, answer)], BENCHMARK_SCHEMA)
    results = decontamination.find_leaks(make_df(spark, rows), benchmark_df).collect()
    assert [leak[2:] for row in results for leak in row.leaks] == [(1.0, 0.0)] * 2


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    clean_df = decontamination.drop_contaminated(
        make_df(spark, ROWS), make_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    expected = [*ROWS[5:7], *(row for row in make_edge_case_rows() if row[1] != "one")]
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_split_items_uses_last_sentence_as_answer(spark):
    rows = [
        (1, "Two and two. How many?\nFour.\n"),
        (2, "Just one sentence."),
        (3, None),
    ]
    rows.append((4, "几个？四个。"))
    split_df = decontamination.split_items(
        make_df(spark, rows, "item_id long, text string")
    )
    assert to_sorted_tuples(split_df) == [
        (1, "Two and two. How many?", "\nFour."),
        (2, "Just one sentence.", ""),
        (3, None, None),
        (4, "几个？", "四个。"),
    ]


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert (
        decontamination.find_leaks(
            make_df(spark, []), make_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert decontamination.drop_contaminated(
        make_df(spark, ROWS), make_df(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(ROWS)
