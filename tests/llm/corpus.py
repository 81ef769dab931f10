"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names of the operators' intermediate and output columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row_key",
        "data",
        "others",
        "c0",
        "score",
        "fingerprint",
        "spans",
        "leaks",
        "size",
    ),
    *("shard", "start", "known", "node", "vector", "host", "_salt", "a.b", "a`b"),
)

_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "so", "ti", "va", "zé", "qu", "an", "or")


def generate_prose(seed: object, num_words: int) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    parts = []
    for index in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = ".\n" if index % 60 == 59 else ". " if index % 12 == 11 else " "
        parts.append((word.capitalize() if index % 12 == 0 else word) + separator)
    return "".join(parts).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty, blank and very long texts, and duplicate rows and ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n "),
        (903, "one"),
        (904, generate_prose("long", 25_000)),
        (905, generate_prose("twice", 120)),
        (905, generate_prose("twice", 120)),
        (906, generate_prose("first", 90)),
        (906, generate_prose("second", 90)),
        (907, "Ünïcödé ΟΔΟΣ 漢字 🙂\u00a0e\u0301\x00\x1c end"),
        (None, generate_prose("unnamed", 80)),
        (None, None),
    ]


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame from `rows` with an extra column for each name in `CONFLICTING_COLUMNS`."""
    rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    extra_schema = ", ".join(
        f"`{name.replace('`', '``')}` string" for name in CONFLICTING_COLUMNS
    )
    return spark.createDataFrame(rows, f"{schema}, {extra_schema}").coalesce(2)


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows or a DataFrame to a list of tuples in deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def compute_component_ids(ids: list, is_linked) -> list:
    """Return the minimum non-null id in each row's connected component, or None if there is none.

    `is_linked(i, j)` reports whether an edge connects rows `i` and `j`.
    """
    labels = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and is_linked(i, j):
                old_label = labels[i]
                labels = [
                    labels[j] if label == old_label else label for label in labels
                ]
    ids_by_label = {
        label: [row_id for row_id, row_label in zip(ids, labels) if row_label == label]
        for label in set(labels)
    }
    return [
        min(
            (row_id for row_id in ids_by_label[label] if row_id is not None),
            default=None,
        )
        for label in labels
    ]
