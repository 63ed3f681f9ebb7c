"""Every query with a DuckDB reference statement must return exactly the same rows as that SQL."""

import importlib
import importlib.util
from functools import partial

import pytest

from papertrends.queries import catalogue
from papertrends.session import run_concurrently
from tests.support import assert_same_rows, run_sql


def statements():
    for name, query in catalogue().items():
        module = f"{query.__module__}_sql"
        if importlib.util.find_spec(module):
            if sql := getattr(importlib.import_module(module), name.upper(), None):
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(statements()))
def test_query_matches_reference_sql(
    spark, sample_dir, awkward_dir, empty_dir, query, sql
):
    def assert_matches_sql(data_dir):
        columns, expected = run_sql(data_dir, sql)
        result = query(spark.newSession(), data_dir)
        assert result.columns == columns
        assert_same_rows(result.collect(), expected, f"on {data_dir}")

    # Check the three datasets concurrently, each in its own session to isolate temp views.
    data_dirs = (sample_dir, awkward_dir, empty_dir)
    run_concurrently(
        spark, [partial(assert_matches_sql, data_dir) for data_dir in data_dirs]
    )
