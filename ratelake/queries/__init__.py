"""Predefined queries. Each takes a session and a dataset or lake path and returns a DataFrame.

A query that runs a job does so in a scratch lake under `spark.checkpoint.dir`, leaves the dataset
untouched, and returns the output it reads back. Most modules have a companion `*_sql` module with
equivalent DuckDB SQL under the query's uppercase name; the tests compare the two results.
"""

import importlib
import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Default date for rankings, cohorts and single-day loads.
DEFAULT_DAY = date(2023, 1, 11)

AREAS = (
    "loads",
    "stages",
    "quality",
    "exploration",
    "market",
    "indicators",
    "coins",
    "intraday",
    "streams",
    "estimates",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
