"""Predefined queries. Each takes a SparkSession and the input directory, and returns a DataFrame.

Queries that write use a new directory under `spark.checkpoint.dir` and never modify their input.
The `*_sql` modules define equivalent DuckDB SQL queries, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from papertrends.queries import (
    estimates,
    keywords,
    loads,
    models,
    networks,
    pages,
    reports,
    store,
    streams,
    works,
)

_MODULES = (
    pages,
    works,
    loads,
    store,
    keywords,
    reports,
    networks,
    estimates,
    models,
    streams,
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
