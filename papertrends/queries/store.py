"""Queries that create, update, inspect and publish the store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrends.operators import inspection
from papertrends.operators.unions import union_by_name
from papertrends.plans import keyword_upkeep, maintenance, merging, space, standings
from papertrends.plans.charts import Charts
from papertrends.plans.maintenance import PAPER_TABLES
from papertrends.plans.merging import PAPER_ALIAS
from papertrends.plans.paper_index import PAPER_INDEX
from papertrends.plans.report import register_views
from papertrends.queries.copies import (
    IS_NEW_ROW,
    copy_of_store,
    papers_with_child_counts,
    rows_per_key,
)
from papertrends.schemas import PAPER_KEY
from papertrends.sources.database import Database, embedded_database
from papertrends.sources.inventory import traces
from papertrends.sources.store import AUTHOR, JOURNAL, KEYWORD, PAPER, Store
from papertrends.sources.tables import InputTables
from papertrends.workspace import save_result


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store from the legacy tables, reopen it, and describe its columns."""
    store = copy_of_store(InputTables(spark, data_dir))
    return inspection.describe_columns(store.open().snapshot())


def reset_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a store, drop it twice and recreate it, to show that no tables or rows remain."""
    store = copy_of_store(InputTables(spark, data_dir))
    counts_before = dict(inspection.row_counts(store.snapshot()).collect())
    store.drop()
    exists_after_drop = {table: store.has_table(table) for table in store.tables}
    store.drop()
    return union_by_name(
        df.agg(
            F.lit(table).alias("table_name"),
            F.lit(drop_order).alias("drop_order"),
            F.lit(counts_before[table]).cast("bigint").alias("rows_before"),
            F.lit(exists_after_drop[table]).alias("exists_after_reset"),
            F.count("*").alias("rows_after_create"),
        )
        for drop_order, (table, df) in enumerate(store.open().snapshot().items(), 1)
    )


def append_new_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all weekly counts, append keywords not yet stored, and return the keyword table."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, "keyword")
    keyword_upkeep.append_keywords(store, inputs.papers_to_tokenize, inputs.stop_words)
    return store.read("keyword").selectExpr(*KEYWORD.columns, f"{IS_NEW_ROW} AS is_new")


def replace_week_keywords(
    spark: SparkSession,
    data_dir: str,
    first: date | str = "2024-01-01",
    last: date | str = "2024-12-31",
) -> DataFrame:
    """Overwrite the keywords for weeks starting in a date range, and return the keyword table."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, "keyword")
    papers_df = inputs.papers_to_tokenize
    keyword_upkeep.replace_keywords(store, papers_df, inputs.stop_words, first, last)
    store.clean_up()
    return store.read("keyword").selectExpr(*KEYWORD.columns, f"{IS_NEW_ROW} AS is_new")


def backfill_missing_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the weeks and n-gram sizes left empty by failed runs, and return the new rows."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, "keyword")
    keyword_upkeep.backfill_keywords(store, inputs.papers, inputs.stop_words)
    return store.read("keyword").where(IS_NEW_ROW).select(KEYWORD.columns)


def cascade_delete_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested papers and their child rows, and count the remaining rows per key."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, *PAPER_TABLES)
    maintenance.delete_papers(store, inputs.removals)
    store.clean_up()
    return rows_per_key({table: store.read(table) for table in PAPER_TABLES})


def reclaim_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested papers, purge them from disk, and count the rows left in data files."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs)

    def count_table_rows(suffix: str) -> DataFrame:
        return inspection.row_counts(store.snapshot()).toDF(
            "table_name", f"rows_{suffix}"
        )

    before_df = save_result(count_table_rows("before"), "sizes")
    maintenance.delete_papers(store, inputs.removals)
    on_disk_df = space.reclaim(spark, store.location)
    return (
        before_df.join(count_table_rows("after"), "table_name")
        .withColumn("rows_reclaimed", F.expr("rows_before - rows_after"))
        .join(on_disk_df.select("table_name", "rows_on_disk"), "table_name")
    )


def preview_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested keys in the index, and count the rows that would be deleted."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, *PAPER_TABLES, extra=[PAPER_INDEX])
    return rows_per_key(maintenance.find_rows_to_delete(store, inputs.removals))


def erasure_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the requested papers, and return each key's on-disk row counts before and after."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, *PAPER_TABLES)

    def count_rows_on_disk(suffix: str) -> DataFrame:
        grouped_by_key = traces(store, inputs.removals).groupBy(*PAPER_KEY)
        return save_result(
            grouped_by_key.agg(F.sum("rows").alias(f"rows_{suffix}")), "traces"
        )

    before_df = count_rows_on_disk("before")
    maintenance.delete_papers(store, inputs.removals)
    store.clean_up()
    return (
        inputs.removals.groupBy(*PAPER_KEY)
        .agg(F.count("*").alias("requests"))
        .join(before_df, PAPER_KEY, "left")
        .join(count_rows_on_disk("after"), PAPER_KEY, "left")
        .fillna(0)
    )


def leaderboards_after_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all monthly leaderboards, delete the requested papers, and re-rank affected months."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, *PAPER_TABLES, extra=[standings.MONTHLY_LEADER])
    standings.refresh_leaderboards(store)
    maintenance.delete_papers(store, inputs.removals)
    store.clean_up()
    return standings.leaders(store)


def _create_merged_store(spark: SparkSession, data_dir: str) -> Store:
    store = copy_of_store(
        InputTables(spark, data_dir), *PAPER_TABLES, extra=[PAPER_ALIAS]
    )
    merging.merge_duplicates(store)
    store.clean_up()
    return store


def merge_duplicate_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate papers, and return each paper with its source record and child row counts."""
    store = _create_merged_store(spark, data_dir)
    canonical_keys_df = (
        store.read(PAPER_ALIAS.name)
        .select("lead_api_name", "lead_api_id")
        .toDF(*PAPER_KEY)
    )
    return (
        papers_with_child_counts(store)
        .join(rows_per_key({"alias": canonical_keys_df}), PAPER_KEY, "left")
        .withColumn("merged_papers", F.expr("1 + coalesce(alias_rows, 0)"))
        .select(*PAPER.columns, "merged_papers", "author_rows", "journal_rows")
    )


def merged_paper_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate papers, and return the mapping from removed keys to canonical keys."""
    return (
        _create_merged_store(spark, data_dir)
        .read(PAPER_ALIAS.name)
        .select(PAPER_ALIAS.columns)
    )


def merged_monthly_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly author and journal leaderboards after merging duplicate papers."""
    return Charts(_create_merged_store(spark, data_dir).views()).leaders_by_month()


def upsert_paper_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert re-fetched works, and return each paper marked as inserted, updated or unchanged."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, "paper", extra=[AUTHOR, JOURNAL])
    maintenance.upsert_papers(store, inputs.works)
    store.clean_up()
    before_df = inputs.papers.selectExpr(*PAPER_KEY, "array(doi, publisher) AS before")
    action_expr = """
        CASE WHEN before IS NULL THEN 'inserted'
             WHEN before = array(doi, publisher) THEN 'unchanged'
             ELSE 'updated' END AS action
    """
    return (
        store.read("paper")
        .join(before_df, PAPER_KEY, "left")
        .selectExpr(*PAPER.columns, action_expr)
    )


def repair_legacy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix the legacy loader's 'NaN' strings and source tags; return papers with child row counts."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, *PAPER_TABLES)
    maintenance.repair_legacy(store)
    store.clean_up()
    tables_to_count = {
        "author": store.read("author").where("name IS NOT NULL"),
        "journal": store.read("journal").where("name IS NOT NULL"),
        "issn": store.read("journal").where("issn IS NOT NULL"),
        "old": inputs.papers,
    }
    return (
        store.read("paper")
        .join(rows_per_key(tables_to_count), PAPER_KEY, "left")
        .fillna(0)
        .selectExpr(
            *PAPER_KEY,
            "doi",
            "publisher",
            "old_rows = 0 AS retagged",
            "author_rows AS named_authors",
            "journal_rows AS named_journals",
            "issn_rows",
        )
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations and known data quality issues, since no database checks them."""
    return inspection.audit(InputTables(spark, data_dir).stored())


def database_report_views(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    replace: bool = False,
) -> DataFrame:
    """Publish the four tables to a database, register views on it, and profile their columns.

    Defaults to an embedded database, which is only accessible from a local session. Fails if a
    table already exists, unless `replace` is set.
    """
    database = database or embedded_database(spark)
    tables = InputTables(spark, data_dir).stored()
    database.publish(spark, tables, replace)
    register_views({name: database.read(spark, name) for name in tables})
    return inspection.fingerprint_columns({name: spark.table(name) for name in tables})
