import random
import zlib
from collections import defaultdict
from itertools import combinations

from ratelake.llm import sharding
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    to_sorted_tuples,
    generate_prose,
)

EDGES_SCHEMA = "a long, b long"


def validate_and_get_shards(assignments_df, rows, n_shards, slack=0):
    """Validate sizes, checksums, slots and balance, then return the shard for each document ID."""
    assignments = assignments_df.collect()
    texts = [(i, (text or "").encode()) for i, text in rows]
    assert to_sorted_tuples(row[:3] for row in assignments) == to_sorted_tuples(
        (i, len(t) + 1, zlib.crc32(t)) for i, t in texts
    )
    assert {row.shard for row in assignments} <= set(range(n_shards))
    sizes = [row.size for row in assignments]
    for shard in range(n_shards):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        target_size = sum(sizes) / n_shards
        assert abs(sum(row.size for row in shard_rows) - target_size) <= max(
            *sizes, slack * target_size
        )
    return {row.doc_id: row.shard for row in assignments}


def test_colocates_duplicates_unless_they_exceed_shard_capacity(spark):
    rows = [
        *((i, generate_prose(i, 20)) for i in range(300)),
        *((1_000 + i, generate_prose(-1 - i % 10, 20)) for i in range(40)),
        *((2_000 + i, generate_prose("hot", 20)) for i in range(170)),
    ]
    documents = make_df(spark, rows)
    assignments_df = sharding.assign_shards(
        documents, sharding.link_exact_duplicates(documents), shards=4
    )
    shard_by_id = validate_and_get_shards(assignments_df, rows, 4)
    groups = defaultdict(list)
    for doc_id, text in rows[300:]:
        groups[text].append(shard_by_id[doc_id])
    hot_key_shards = groups.pop(generate_prose("hot", 20))
    assert max(map(hot_key_shards.count, range(4))) >= 100
    assert sum(len(set(group)) == 1 for group in groups.values()) >= 7
    plan = assignments_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_groups_within_slack_are_not_split_when_all_texts_are_duplicated(spark):
    rows = [(doc_id, generate_prose(doc_id % 101, 20)) for doc_id in range(303)]
    documents = make_df(spark, rows)
    assignments_df = sharding.assign_shards(
        documents, sharding.link_exact_duplicates(documents), 4, slack=0.06
    )
    shard_by_id = validate_and_get_shards(assignments_df, rows, 4, slack=0.06)
    assert all(
        shard_by_id[doc_id] == shard_by_id[doc_id % 101] for doc_id in range(303)
    )


def test_finds_minimum_bisection_of_small_graph(spark):
    rows = [(doc_id, "x" * 9) for doc_id in range(14)]
    edges = [(a, b) for a, b in combinations(range(14), 2) if a % 2 == b % 2] + [
        (0, 1),
        (4, 9),
    ]
    assignments_df = sharding.assign_shards(
        make_df(spark, rows), spark.createDataFrame(edges, EDGES_SCHEMA), 2
    )
    shard_by_id = validate_and_get_shards(assignments_df, rows, 2)
    halves = combinations(range(14), 7)
    cut_sizes = (sum((a in half) != (b in half) for a, b in edges) for half in halves)
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) == min(cut_sizes)


def test_propagation_cuts_few_edges_when_every_document_is_linked(spark):
    rng = random.Random(0)
    rows = [(doc_id, "x" * 9) for doc_id in range(240)]
    edges = [
        (a, b)
        for a in range(240)
        for b in range(a)
        if a // 10 == b // 10 and rng.random() < 0.7
    ]
    assignments_df = sharding.assign_shards(
        make_df(spark, rows), spark.createDataFrame(edges, EDGES_SCHEMA), 4, 4
    )
    shard_by_id = validate_and_get_shards(assignments_df, rows, 4)
    # Random shard assignment would cut about 75% of the edges.
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) < 0.3 * len(edges)


def test_assigns_all_edge_case_rows_despite_invalid_edges(spark):
    edges_df = spark.createDataFrame(
        [(900, 901), (901, 900), (903, 903), (905, 5), (None, 906)], EDGES_SCHEMA
    )
    validate_and_get_shards(
        sharding.assign_shards(make_df(spark, make_edge_case_rows()), edges_df, 3),
        make_edge_case_rows(),
        3,
    )


def test_empty_input_returns_no_shard_assignments(spark):
    documents = make_df(spark, [])
    assert (
        sharding.assign_shards(
            documents, sharding.link_exact_duplicates(documents)
        ).collect()
        == []
    )
