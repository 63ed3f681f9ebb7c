"""Working copies of the store for queries that write. The input tables are never modified."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrends.operators.unions import union_by_name
from papertrends.plans.loading import import_tables
from papertrends.schemas import PAPER_KEY
from papertrends.sources.store import PUBLICATION_TABLES, Store, Table
from papertrends.sources.tables import InputTables
from papertrends.workspace import generate_unique_path

# A copy's first commit is the import, so any later version was written by the job.
IS_NEW_ROW = "version > 1"


def new_store(
    spark: SparkSession, tables: Sequence[Table] = PUBLICATION_TABLES
) -> Store:
    """Create an empty store in a new directory under the session's shared root."""
    return Store(spark, generate_unique_path(spark, "store"), tables).open()


def copy_of_store(
    inputs: InputTables, *table_names: str, extra: Sequence[Table] = ()
) -> Store:
    """Copy the named tables (default: all four) into a new store, with empty `extra` tables."""
    rows_by_table = inputs.stored(*table_names)
    store = new_store(
        inputs.spark,
        [*(t for t in PUBLICATION_TABLES if t.name in rows_by_table), *extra],
    )
    import_tables(store, rows_by_table)
    return store


def rows_per_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per paper key found in any table, with one `<table>_rows` column per table."""
    tagged = union_by_name(
        tables[name].selectExpr(*PAPER_KEY, f"'{name}' AS tag") for name in tables
    )
    count_exprs = (
        F.expr(f"count_if(tag = '{name}') AS {name}_rows") for name in tables
    )
    return tagged.groupBy(*PAPER_KEY).agg(*count_exprs)


def papers_with_child_counts(store: Store, condition: str = "true") -> DataFrame:
    """Return papers with `author_rows` and `journal_rows`, filtering each table by `condition`."""
    child_counts = rows_per_key(
        {t: store.read(t).where(condition) for t in ("author", "journal")}
    )
    papers_with_counts = (
        store.read("paper").where(condition).join(child_counts, PAPER_KEY, "left")
    )
    return papers_with_counts.fillna(0, ["author_rows", "journal_rows"])
