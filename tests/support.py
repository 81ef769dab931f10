"""Shared test helpers."""

import importlib.util
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from ratelake.queries import Query
from ratelake.sources.dataset import TABLES


def get_shared_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def resolve_dataset_path(request: pytest.FixtureRequest) -> str:
    """Resolve a fixture parameter, naming a shared dataset or another fixture, to a directory."""
    name = request.param
    return (
        get_shared_dataset_path(name)
        if name.startswith("sf")
        else request.getfixturevalue(name)
    )


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL from its sibling `_sql` module, or None."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_concurrently(tasks: Mapping[str, Callable[[], object]]) -> dict[str, Future]:
    """Run small Spark jobs concurrently and return futures holding their results or exceptions."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}


class Stop(Exception):
    """Raised to simulate a job failing partway through."""


@contextmanager
def stop_at(
    monkeypatch: pytest.MonkeyPatch, owner: object, name: str, call: int = 1
) -> Iterator[None]:
    """Inject a failure just before the given call of `owner.name` and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = count(1)

    def wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise Stop("stopped for the test")
        return original(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, name, wrapper)
        yield


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return a table's rows as sorted tuples, with timezone-aware timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = (
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in table.columns
    )
    return in_order(zip(*columns, strict=True))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | None)
        ]
        return exact_values, [
            -math.inf if v is None else v for v in row if isinstance(v, float | None)
        ]

    return sorted(rows, key=sort_key)


def assert_rows_equal(actual: pa.Table | DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring row order and floating-point rounding differences."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = in_order(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_alike, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that two tables have the same column names, types and rows."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(f.name, _normalize_type(f.type)) for f in table.schema] for table in tables
    )
    assert actual_schema == expected_schema
    assert_rows_equal(tables[0], to_sorted_tuples(tables[1]))


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    return (
        pa.timestamp("us", "UTC")
        if pa.types.is_timestamp(dtype) and dtype.tz
        else dtype
    )


def _alike(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-15)
    return one == other
