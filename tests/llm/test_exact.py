import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratelake.llm import exact
from ratelake.llm.frames import store
from ratelake.session import setting
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_df,
    make_edge_case_rows,
    to_sorted_tuples,
    generate_prose,
)

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
DUPLICATED_TEXT = generate_prose("copied", 50)
ROWS = [
    *((i, generate_prose(i % 17, 20)) for i in range(60)),
    *((100 + i, DUPLICATED_TEXT) for i in range(40)),
    (200, DUPLICATED_TEXT.replace(" ", "\t\x0b\x0c\r\n")),
    (201, DUPLICATED_TEXT.replace(" ", "")),
    (202, DUPLICATED_TEXT.upper()),
    # Only ASCII whitespace is ignored, and length is counted in code points.
    (210, "a\u00a0b"),
    (211, "a\x1cb"),
    (212, "a\x85b"),
    (214, "a b"),
    (213, "ab "),
    (None, " ab"),
    (220, "🙂é"),
    (221, "🙂 é"),
    (230, generate_prose("long", 25_000) + "."),
    *make_edge_case_rows(),
]


def brute_force_deduplicate(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((doc_id, text))
    for content, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        sha256 = hashlib.sha256(content.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, sha256


@pytest.mark.parametrize("tasks", [1, 9])
def test_duplicate_groups_match_brute_force_regardless_of_partitioning(spark, tasks):
    result_df = exact.find_duplicates(make_df(spark, ROWS).repartition(tasks))
    assert result_df.columns == [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_deduplicate(ROWS)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact, "_digest", lambda content: F.length(content) % 2)
    result_df = exact.find_duplicates(make_df(spark, ROWS).repartition(9))
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_deduplicate(ROWS)
    )


def test_hot_key_row_count_decreases_at_each_stage(spark, monkeypatch):
    hot_key_counts = []

    def store_and_count(df, folder=None):
        stored_df = store(df, folder)
        if "content" in stored_df.columns:
            hot_key_counts.append(
                stored_df.filter(F.col("content") == F.lit(b"hot")).count()
            )
        return stored_df

    monkeypatch.setattr(exact, "store", store_and_count)
    text = F.when(F.col("id") % 3 == 0, "h o t").otherwise(F.col("id").cast("string"))
    docs_df = spark.range(30_000, numPartitions=30).select("id", text.alias("body"))
    result_df = exact.find_duplicates(docs_df, id_col="id", text_col="body")
    assert hot_key_counts[0] == 30 and 1 < hot_key_counts[1] <= 8
    assert to_sorted_tuples(
        result_df.groupBy("group_size", "kept").count()
    ) == to_sorted_tuples(
        [(1, True, 20_000), (10_000, True, 1), (10_000, False, 9_999)]
    )


def test_drop_duplicates_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (1, "a b"),
        (2, "a  b"),
        (3, "c"),
        (3, "c"),
        (None, "c"),
        (4, None),
        (5, ""),
    ]
    docs_df = make_df(spark, rows)
    with setting(spark, ARROW_BATCH_SIZE_KEY, "2"):
        deduplicated_df = exact.drop_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        (*row, *CONFLICTING_COLUMNS) for row in [rows[1], rows[2], rows[5]]
    )


def test_supports_custom_ignored_characters_and_string_ids(spark):
    rows = [("b", "x-y"), ("a", "xy-"), ("c", "x y")]
    docs_df = make_df(spark, rows, "doc_id string, text string")
    result_df = exact.find_duplicates(docs_df, ignored=b"-").select("doc_id", "keep_id")
    assert to_sorted_tuples(result_df) == [("a", "a"), ("b", "a"), ("c", "c")]
    with pytest.raises(ValueError):
        exact.find_duplicates(docs_df, ignored="é".encode())


def test_empty_input_returns_no_rows(spark):
    assert exact.find_duplicates(make_df(spark, [])).collect() == []
    assert exact.drop_duplicates(make_df(spark, [])).collect() == []
