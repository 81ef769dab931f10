"""Check the output columns of every built-in query on a small corpus with added edge cases."""

import hashlib
import math
import re
import zlib
from collections import defaultdict
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ratelake.llm import queries, queries_sql
from ratelake.llm.codec import resolve_tokenizer_path
from ratelake.llm.quality import UnfittedModelWarning
from ratelake.llm.simhash import fingerprint
from tests.llm import plain
from tests.llm.corpus import (
    compute_component_ids,
    make_edge_case_rows,
    to_sorted_tuples,
    generate_prose,
)
from tests.support import assert_tables_equal, run_concurrently, get_shared_dataset_path

QUERIES = [
    queries.embedding_duplicates,
    queries.simhash_duplicates,
    queries.benchmark_leaks,
    queries.repeated_passages,
    queries.balanced_shards,
    queries.token_digests,
    queries.quality_scores,
    queries.url_verdicts,
    queries.paragraph_tokens,
    queries.spelling_variants,
    queries.exact_duplicates,
    queries.whitened_embeddings,
]
SHORT_PASSAGE = generate_prose("short", 51)


@pytest.fixture(scope="module")
def tables():
    names = ("documents", "labels", "benchmark", "embeddings", "pages")
    inputs = {
        name: pq.read_table(f"{get_shared_dataset_path('sf0.001')}/{name}.parquet")
        for name in names
    }
    vector = inputs["embeddings"]["embedding"][0].as_py()
    benchmark_text = inputs["benchmark"]["text"][0].as_py()
    injected_texts = [
        f"a {SHORT_PASSAGE} b",
        f"c {SHORT_PASSAGE} d",
        f"{generate_prose('leak', 30)} {benchmark_text}",
    ]
    vectors = [vector, vector, [2 * x for x in vector], [0.0] * 64, None, [None] * 64]
    extra_rows = {
        "documents": [
            *(row for row in make_edge_case_rows() if row[0] != 904),
            *enumerate(injected_texts, 950),
        ],
        "embeddings": list(enumerate([*vectors, [math.inf, *vector[1:]]], 9_000)),
        "pages": [(9_000, None), (9_001, "no address")],
    }
    for name, rows in extra_rows.items():
        schema = inputs[name].schema
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        inputs[name] = pa.concat_tables([inputs[name], rows])
    return inputs


def run_all(spark, tables, data_dir):
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")

    def run_query(query):
        return query(spark, str(data_dir)).toArrow()

    results = run_concurrently({query: partial(run_query, query) for query in QUERIES})
    return lambda query: results[query].result()


@pytest.fixture(scope="module")
def result_of(spark, tables, tmp_path_factory):
    return run_all(spark, tables, tmp_path_factory.mktemp("corpus"))


def columns(table, *names):
    return list(zip(*(table[name].to_pylist() for name in names)))


def sha256(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


@pytest.fixture(scope="module")
def documents(tables):
    return [
        (i, text or "") for i, text in columns(tables["documents"], "doc_id", "text")
    ]


@pytest.fixture(scope="module")
def vectors(tables):
    """Return the IDs and matrix of the embeddings whose values are all finite."""
    rows = columns(tables["embeddings"], "vec_id", "embedding")
    finite_rows = [
        (i, v) for i, v in rows if v and np.isfinite(np.array(v, float)).all()
    ]
    return [i for i, _ in finite_rows], np.array([v for _, v in finite_rows])


def test_embedding_duplicates(result_of, tables, vectors):
    ids, matrix = vectors
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-300)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    expected = {i: (0, i) for i in tables["embeddings"]["vec_id"].to_pylist()}
    expected |= zip(
        ids,
        zip(adjacency.sum(axis=1).tolist(), compute_component_ids(ids, adjacency.item)),
    )
    actual = result_of(queries.embedding_duplicates)
    assert to_sorted_tuples(
        columns(actual, "vec_id", "n_links", "component_id", "kept")
    ) == to_sorted_tuples(
        (i, n_links, component_id, i == component_id)
        for i, (n_links, component_id) in expected.items()
    )


def test_simhash_duplicates(result_of, documents):
    ids, fingerprints = zip(
        *((i, fingerprint(text.encode(), 4)) for i, text in documents)
    )
    components = compute_component_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    actual = columns(
        result_of(queries.simhash_duplicates), "doc_id", "fingerprint", "component_id"
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        zip(ids, map("{:016x}".format, fingerprints), components)
    )


def test_benchmark_leaks(result_of, tables, documents):
    benchmark_texts = tables["benchmark"]["text"].to_pylist()
    actual = columns(result_of(queries.benchmark_leaks), "doc_id", "contaminated")
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (i, any(x in text for x in benchmark_texts)) for i, text in documents
    )


def test_repeated_passages(result_of, documents):
    actual = result_of(queries.repeated_passages)
    assert actual.column_names[:5] == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert to_sorted_tuples(
        columns(actual, *actual.column_names[:5])
    ) == to_sorted_tuples(
        (*counts, len(spans), sha256(retained_bytes))
        for *counts, spans, retained_bytes in plain.repeats(documents, 400)
    )
    text_rows = columns(actual, "doc_id", "text", "repeated", "n_removed")
    assert {(950, "a\nb", True, 0), (951, "c\nd", True, 0)} <= set(text_rows)
    assert all(
        repeated != ((i, text) in documents) for i, text, repeated, _ in text_rows
    )


def test_balanced_shards(result_of, documents):
    actual = result_of(queries.balanced_shards)
    sizes = defaultdict(dict)
    assert to_sorted_tuples(
        columns(actual, "doc_id", "size", "text_crc32", "law", "grown_shard")
    ) == to_sorted_tuples(
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for i, text in documents
    )
    for shard, slot, size in columns(actual, "shard", "slot", "size"):
        sizes[shard][slot] = size
    target_size = np.sum(actual["size"]) / 16
    max_doc_size = np.max(actual["size"])
    assert set(sizes) <= set(range(16)) and sum(map(len, sizes.values())) == len(
        documents
    )
    for slot_sizes in sizes.values():
        assert (
            set(slot_sizes) == set(range(len(slot_sizes)))
            and abs(sum(slot_sizes.values()) - target_size) <= max_doc_size
        )
    # Edges connect document IDs, so rows with null or identical IDs do not form a group.
    groups = actual.filter(actual["doc_id"].is_valid()).group_by("text_crc32")
    groups = groups.aggregate(
        [("doc_id", "count_distinct"), ("shard", "count_distinct")]
    )
    distinct_counts = columns(groups, "doc_id_count_distinct", "shard_count_distinct")
    assert {n_shards for n_ids, n_shards in distinct_counts if n_ids > 1} == {1}


def test_token_digests(result_of, documents):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_BPE))
    expected = []
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for doc_id, text in documents:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    actual = result_of(queries.token_digests)
    names = "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    assert to_sorted_tuples(columns(actual, *names)) == to_sorted_tuples(expected)


def test_quality_scores(result_of, documents):
    actual = result_of(queries.quality_scores)
    assert to_sorted_tuples(
        columns(actual, "doc_id", "held_out", "fitted")
    ) == to_sorted_tuples(
        (i, i is not None and zlib.crc32(b"%d" % i) % 4 == 2, True)
        for i, _ in documents
    )
    scores = columns(actual, "score", "predicted")
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for score, predicted in scores
    )


def test_url_verdicts(result_of, tables):
    actual = result_of(queries.url_verdicts).sort_by("page_id").to_pylist()
    pages = sorted(columns(tables["pages"], "page_id", "url"))
    for row, (page_id, url) in zip(actual, pages, strict=True):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        verdicts = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        }
        rule = max(verdicts, key=len, default=None)
        assert list(row.values())[:4] == [page_id, host.lower(), path, rule]
        assert row["verdict"] in ([verdicts[rule]] if rule else ["allow", "block"])


def test_paragraph_tokens(result_of, documents):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    totals = defaultdict(int)
    for doc_id, n_tokens in columns(
        result_of(queries.paragraph_tokens), "doc_id", "n_tokens"
    ):
        totals[doc_id] += n_tokens
    for doc_id, text in documents:
        totals[doc_id] -= len(tokenizer.encode(text, add_special_tokens=False))
    assert set(totals.values()) == {0}


def test_spelling_variants(result_of, documents):
    counts = defaultdict(int)
    for _, text in documents:
        for word in re.findall("[a-zÀ-ÿ]+", text.encode().lower().decode()):
            counts[word] += 1
    names = "word", "form", "root", "n", "n_near", "form_n"
    actual = columns(result_of(queries.spelling_variants), *names)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        plain.find_spelling_variants(counts, 6, 5, 5)
    )


def test_exact_duplicates(result_of, tables):
    with duckdb.connect() as connection:
        connection.register("documents", tables["documents"])
        expected = connection.sql(queries_sql.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_tables_equal(result_of(queries.exact_duplicates), expected)


def test_whitened_embeddings(result_of, vectors):
    ids, matrix = vectors
    x = np.floor(64 * matrix).astype(np.int64) + 1_000_000
    n = len(ids)
    centered = x - x.sum(axis=0) / n
    variances, axes = (a[..., ::-1] for a in np.linalg.eigh(centered.T @ centered / n))
    actual = (
        result_of(queries.whitened_embeddings).sort_by("component").sort_by("vec_id")
    )
    assert actual.schema.types == ["int64", "int32", "int64", "int64", *["double"] * 3]
    arrays = {
        name: actual[name].to_numpy().reshape(n, 32) for name in actual.column_names
    }
    assert (arrays["vec_id"].T == ids).all() and (
        arrays["component"] == np.arange(1, 33)
    ).all()
    assert (arrays["n"] == n).all() and 0 <= arrays["identity_error"].max() < 1e-9
    assert (arrays["deviation"].T == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert np.allclose(arrays["explained"], variances[:32] / variances.sum(), rtol=1e-9)
    whitened = centered @ axes[:, :32] / np.sqrt(variances[:32])
    signs = np.sign((whitened * arrays["whitened"]).sum(axis=0))
    assert np.allclose(arrays["whitened"], whitened * signs, rtol=0, atol=1e-8)


def test_empty_input_returns_no_rows_with_same_columns(
    spark, tables, result_of, tmp_path
):
    with pytest.warns(UnfittedModelWarning):
        get_empty_result = run_all(
            spark, {name: table[:0] for name, table in tables.items()}, tmp_path
        )
    for query in QUERIES:
        assert get_empty_result(query).to_pydict() == dict.fromkeys(
            result_of(query).column_names, []
        )
