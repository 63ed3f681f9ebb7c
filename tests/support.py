"""Helpers for building test input and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from papertrends.schemas import INPUT_TABLES


def _make_arrow_table(rows, ddl):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, rows, ddl):
    """Build a DataFrame from tuples or dicts, filling omitted values with null."""
    return spark.createDataFrame(_make_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def write_tables(data_dir, tables):
    """Write every input table to a directory as Parquet; omitted tables are written empty."""
    for name, ddl in INPUT_TABLES.items():
        pq.write_table(
            _make_arrow_table(tables.get(name, []), ddl), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_tuples(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(actual, expected, context=""):
    """Assert that rows match as multisets, tolerating float error caused by summation order."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))

    def sort_rows(row_counts):
        def sort_key(row):
            return [
                f"{value:.6g}" if isinstance(value, float) else repr(value)
                for value in row
            ]

        return sorted(row_counts.elements(), key=sort_key)

    extra = sort_rows(actual - expected)
    missing = sort_rows(expected - actual)
    rows_match = len(extra) == len(missing) and all(
        all(map(_is_close, actual_row, expected_row))
        for actual_row, expected_row in zip(extra, missing)
    )
    difference = (
        f"{len(extra)} unexpected: {extra[:5]}\n{len(missing)} missing: {missing[:5]}"
    )
    assert rows_match, f"{context}\n{difference}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
