"""Helpers for populating test stores and inspecting them without going through the library."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from papertrends import schemas
from papertrends.plans import loading
from papertrends.queries.loads import StoppingStore
from papertrends.sources.store import PUBLICATION_TABLES, Store
from tests.support import make_df


class NoRollbackStore(StoppingStore):
    """A store that simulates a writer crashing before it can roll back its partial write."""

    def roll_back(self, version):
        pass


def make_store_from_inputs(inputs, location, tables=PUBLICATION_TABLES):
    store = Store(inputs.spark, location, tables).open()
    loading.import_tables(store, inputs.stored())
    return store


def make_store_from_rows(spark, location, *extra, **tables):
    """Create a store populated with the given rows for each table."""
    store = Store(spark, location, [*PUBLICATION_TABLES, *extra]).open()
    table_dfs = {
        name: make_df(spark, tables[name], store.tables[name].schema) for name in tables
    }
    loading.import_tables(store, table_dfs)
    return store


def make_works_df(spark, *works):
    """Build a DataFrame of staged works from (id, title, published) tuples, in the order given."""
    rows = [
        (seq, "core", key, title, None, published)
        for seq, (key, title, published) in enumerate(works)
    ]
    return make_df(spark, rows, schemas.WORK_SCHEMA)


def collect_store_contents(store):
    return {
        name: Counter(map(repr, df.collect())) for name, df in store.snapshot().items()
    }


def list_data_files(location, pattern=""):
    directory = Path(str(location).removeprefix("file:"))
    return {path for path in directory.rglob("*.parquet") if pattern in str(path)}


def rows_on_disk(store, table):
    return sum(
        pq.read_metadata(path).num_rows for path in list_data_files(store.folder(table))
    )
