"""Queries that load a batch into a copy of the store and return the result."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from papertrends.functions.dates import as_date, distinct_dates
from papertrends.operators.screening import PAGE_ORDER
from papertrends.plans import loading, schedule, weekly
from papertrends.plans.maintenance import PAPER_TABLES
from papertrends.queries.copies import (
    IS_NEW_ROW,
    copy_of_store,
    papers_with_child_counts,
)
from papertrends.sources.responses import save_responses
from papertrends.sources.store import AUTHOR, JOURNAL, KEYWORD, PAPER, Store
from papertrends.sources.tables import InputTables
from papertrends.workspace import Staging, generate_unique_path, save_result


def ingest_json_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load English works published in their run week from JSON pages; return inserted papers."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, *PAPER_TABLES)
    loading.load_pages(store, inputs.json_pages, inputs.stop_words, PAGE_ORDER)
    inserted_papers = papers_with_child_counts(store, IS_NEW_ROW)
    return inserted_papers.select(*PAPER.columns, "author_rows", "journal_rows")


def ingest_atom_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load English entries published in their run week from Atom pages; return inserted papers."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, "paper", "author", extra=[JOURNAL])
    loading.load_pages(store, inputs.atom_pages, inputs.stop_words, PAGE_ORDER)
    return papers_with_child_counts(store, IS_NEW_ROW).select(
        *PAPER.columns, "author_rows"
    )


def load_staged_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid, English staged works; return all stored papers after the load.

    The load also writes a report with the reason for each rejected work.
    """
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, *PAPER_TABLES)
    loading.load_english_works(store, inputs.stop_words.vote(inputs.works_to_tokenize))
    return papers_with_child_counts(store).selectExpr(
        *PAPER.columns, f"{IS_NEW_ROW} AS is_new", "author_rows", "journal_rows"
    )


def rejected_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged works; return each rejected work with its reason and any conflicting work."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, "paper", extra=[AUTHOR, JOURNAL])
    report = loading.load_english_works(
        store, inputs.stop_words.vote(inputs.works_to_tokenize)
    )
    rejected = report.where("NOT accepted")
    return rejected.selectExpr(
        "seq", "api_name", "api_id AS id", "title", "reason", "blocked_by"
    )


def load_with_learned_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged works that a trained detector classifies as English; return per-work status."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, *PAPER_TABLES, extra=[loading.LANGUAGE_PROFILE])
    report = loading.load_with_detector(
        store, inputs.works_to_tokenize, inputs.labelled_titles
    )
    return report.selectExpr(
        "seq", "api_name", "api_id AS id", "is_english", "accepted"
    )


def weekly_chain_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the weekly pipeline for every week with landed pages; return the keyword table."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs)
    weekly.catch_up(store, inputs.pages, inputs.stop_words)
    return store.read("keyword").selectExpr(*KEYWORD.columns, f"{IS_NEW_ROW} AS is_new")


def weekly_chain_learned(
    spark: SparkSession,
    data_dir: str,
    responses: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Run the weekly pipeline on response files with a trained detector; return per-record status.

    If no `responses` directory is given, the page tables are first exported as files. If no store
    `location` is given, the pipeline runs on a new copy of the stored tables.
    """
    inputs = InputTables(spark, data_dir)
    if responses is None:
        responses = generate_unique_path(spark, "responses")
        save_responses(inputs.pages, responses)
    location = location or copy_of_store(inputs).location
    stop_words = inputs.stop_words
    labelled_titles = inputs.labelled_titles
    return weekly.run_saved_responses(
        spark, responses, location, stop_words, labelled_titles
    )


def plan_catchup_runs(
    spark: SparkSession,
    data_dir: str,
    start: date | str = "2023-09-01",
    today: date | str = "2025-03-16",
) -> DataFrame:
    """Write a backfill plan with the existing data and pending steps per week due since `start`."""
    inputs = InputTables(spark, data_dir)
    runs = schedule.due_runs(spark, start, today)
    with Staging(spark) as staging:
        stored_tables = inputs.papers, inputs.keywords
        plan = schedule.plan_runs(
            runs, inputs.pages, *stored_tables, inputs.stop_words, staging
        )
        return save_result(plan, "run-plan")


def run_one_week(
    spark: SparkSession,
    data_dir: str,
    logical_date: date | str = "2025-01-12",
    location: str | None = None,
) -> DataFrame:
    """Run the weekly pipeline for the week of `logical_date`; report the inserts per table.

    Uses the store at `location`, or a new copy of the stored tables by default.
    """
    run_date = as_date(logical_date)
    inputs = InputTables(spark, data_dir)
    location = location or copy_of_store(inputs).location
    return weekly.run_week(run_date, location, inputs.pages, inputs.stop_words)


class JobStopped(Exception):
    """Raised to simulate a job failure when testing recovery."""


class StoppingStore(Store):
    """A store that fails at `fatal_version`, with child tables written but not the paper table."""

    def __init__(self, store: Store, fatal_version: int):
        super().__init__(store.spark, store.location, list(store.tables.values()))
        self._fatal_version = fatal_version

    def write_version(self, table: str, df: DataFrame, version: int) -> None:
        if table == "paper" and version == self._fatal_version:
            raise JobStopped
        super().write_version(table, df, version)


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure and restart; return each daily batch's size and inserted row counts.

    The first run commits one batch per day and fails between the table writes of the middle batch.
    The second run resumes using only the state persisted in the store.
    """
    inputs = InputTables(spark, data_dir)
    works = loading.with_batch_date(inputs.works)
    num_batches = len(distinct_dates(works, "batch_date"))

    store = copy_of_store(inputs, *PAPER_TABLES)
    with suppress(JobStopped):
        failing_store = StoppingStore(
            store, fatal_version=store.version + num_batches // 2 + 1
        ).open()
        loading.load_daily_batches(failing_store, works)
    loading.load_daily_batches(store.open(), works)

    metric_cols = ["works", "paper_rows", "author_rows", "journal_rows"]
    inserted_papers = papers_with_child_counts(store, IS_NEW_ROW).selectExpr(
        "*", "1 AS paper_rows"
    )
    counts_per_work = works.selectExpr("batch_date", "seq", "1 AS works").join(
        inserted_papers, "seq", "left"
    )
    return (
        counts_per_work.groupBy("batch_date")
        .sum(*metric_cols)
        .toDF("batch_date", *metric_cols)
        .fillna(0)
    )
