"""Test each query against its reference SQL on typical, edge-case and empty datasets."""

from functools import partial

import pytest

from ratelake.queries import all_queries
from tests.support import (
    assert_tables_equal,
    resolve_dataset_path,
    run_sql,
    run_concurrently,
    get_reference_sql,
)

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


def run_queries(spark, data_dir, names):
    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    return run_concurrently({name: partial(run_query, name) for name in names})


@pytest.fixture(scope="module", params=["sf0.01", "awkward_dataset", "empty_dataset"])
def run(request, spark):
    data_dir = resolve_dataset_path(request)
    return data_dir, run_queries(spark, data_dir, WITH_SQL)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(run, name):
    data_dir, futures = run
    assert_tables_equal(
        futures[name].result(), run_sql(data_dir, get_reference_sql(QUERIES[name]))
    )


@pytest.fixture(scope="module")
def open_results_on_nothing(spark, empty_dataset):
    return run_queries(spark, empty_dataset, WITHOUT_SQL)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_reference_sql_handles_empty_tables(
    open_results_on_nothing, name
):
    rows = open_results_on_nothing[name].result().to_pylist()
    totals_row = {"day": "all", "total_rows": 0, "approx_coins": 0, "approx_quotes": 0}
    assert rows == ([totals_row] if name == "approx_raw_profile" else [])


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
