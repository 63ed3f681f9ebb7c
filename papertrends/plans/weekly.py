"""The weekly pipeline: load the JSON source, then the Atom source, then count the week's keywords.

Loading and counting are both idempotent, so an interrupted run can simply be restarted.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrends.functions.dates import (
    distinct_dates,
    months_overlapping_weeks,
    week_bounds,
    week_start,
)
from papertrends.operators.stop_words import StopWords
from papertrends.operators.unions import union_by_name
from papertrends.plans.keyword_upkeep import append_keywords
from papertrends.plans.loading import (
    LANGUAGE_PROFILE,
    load_pages,
    load_pages_with_detector,
)
from papertrends.schemas import MONTH_COLUMN, PAPER_KEY, WEEK_COLUMN
from papertrends.sources.responses import read_responses, list_run_dates
from papertrends.sources.store import PUBLICATION_TABLES, Store
from papertrends.workspace import Staging, save_result


def _append_weekly_keywords(
    store: Store, stop_words: StopWords, weeks: Collection[date]
) -> None:
    append_keywords(
        store, store.read("paper", months_overlapping_weeks(weeks)), stop_words, weeks
    )


def catch_up(
    store: Store,
    pages: DataFrame,
    stop_words: StopWords,
    labelled: DataFrame | None = None,
) -> None:
    """Backfill every week that has a page, with the same result as running them chronologically.

    All weeks are processed in one pass. Ordering records by run week resolves conflicts as weekly
    runs would, and a run only adds papers from its own week, so later runs never change an earlier
    week's keywords. If `labelled` titles are given, a language detector trained on them replaces
    the stop-word heuristic.
    """
    weeks = distinct_dates(pages, week_start("run_date"))
    if labelled is None:
        load_pages(store, pages, stop_words)
    else:
        with Staging(store.spark) as staging:
            load_pages_with_detector(store, pages, labelled, staging)
    _append_weekly_keywords(store, stop_words, weeks)


def _get_record_outcomes(
    store: Store, records: DataFrame, weeks: Collection[date]
) -> DataFrame:
    """Return each record's load outcome and its week's keyword metrics from the store.

    Only months overlapping `weeks` are read. Child rows that arrived before their paper are in the
    null partition, so they aren't counted.
    """
    months = months_overlapping_weeks(weeks)
    metrics = ["author_rows", "journal_rows"]
    papers = store.read("paper", months).where("seq IS NOT NULL")
    papers = papers.selectExpr(*PAPER_KEY, MONTH_COLUMN, "seq", "true AS accepted")
    for table, metric in zip(("author", "journal"), metrics):
        counts = store.read(table, months).groupBy(*PAPER_KEY, MONTH_COLUMN).count()
        papers = papers.join(
            counts.withColumnRenamed("count", metric),
            [*PAPER_KEY, MONTH_COLUMN],
            "left",
        )
    weekly_keyword_stats = (
        store.read("keyword", weeks)
        .groupBy(WEEK_COLUMN)
        .agg(
            F.count("*").alias("week_keywords"),
            F.sum("count").alias("week_occurrences"),
        )
    )
    metrics += ["week_keywords", "week_occurrences"]
    return (
        records.select(*PAPER_KEY, "seq", "title", "is_english", "arrival.*")
        .join(papers, [*PAPER_KEY, "seq"], "left")
        .join(F.broadcast(weekly_keyword_stats), WEEK_COLUMN, "left")
        .fillna({"accepted": False, **dict.fromkeys(metrics, 0)})
        .selectExpr(
            "api_name",
            "page_id",
            "position",
            WEEK_COLUMN,
            "api_id AS id",
            "title",
            "is_english",
            "accepted",
            *metrics,
        )
    )


def run_saved_responses(
    spark: SparkSession,
    responses: str,
    location: str,
    stop_words: StopWords,
    labelled: DataFrame,
) -> DataFrame:
    """Backfill a store from a folder of response files, like `catch_up` with a trained detector.

    Creates the store if it is missing. Returns a persisted report with one row per record requested
    by its run: whether it `is_english`, whether that exact record was `accepted`, how many child
    rows it added, and the number and total count of its week's keywords. Outcomes are read from the
    store, so a resumed run produces the same report as an uninterrupted one.
    """
    store = Store(spark, location, [*PUBLICATION_TABLES, LANGUAGE_PROFILE]).open()
    weeks = sorted(
        {week_bounds(run_date)[0] for run_date in list_run_dates(spark, responses)}
    )
    pages = read_responses(spark, responses)
    with Staging(spark) as staging:
        records = load_pages_with_detector(store, pages, labelled, staging)
        _append_weekly_keywords(store, stop_words, weeks)
        return save_result(_get_record_outcomes(store, records, weeks), "record-fates")


def resume_catch_up(
    store: Store,
    checkpoint_name: str,
    pages: DataFrame,
    stop_words: StopWords,
    labelled: DataFrame | None = None,
) -> None:
    """Run `catch_up` on pages that landed since the last call with the same `checkpoint_name`.

    Page ids increase in arrival order, so the store only records a high-water mark per source.
    """
    max_page_ids = dict(pages.groupBy("api_name").max("page_id").collect())
    is_new, progress = F.lit(False), {}
    for source, max_page_id in max_page_ids.items():
        job = f"{checkpoint_name}/{source}"
        is_unprocessed = (
            F.col("page_id") > int(last_offset)
            if (last_offset := store.progress(job))
            else F.lit(True)
        )
        is_new |= (
            (F.col("api_name") == source)
            & is_unprocessed
            & (F.col("page_id") <= max_page_id)
        )
        progress[job] = str(max_page_id)
    if any(store.progress(job) != offset for job, offset in progress.items()):
        catch_up(store, pages.where(is_new), stop_words, labelled)
        store.commit({}, progress=progress)


def run_week(
    logical_date: date | str, location: str, pages: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Run the pipeline for the week of `logical_date` and return each table's row count changes.

    Creates the store if it is missing. An invalid date raises ValueError before it is created.
    """
    monday, sunday = week_bounds(logical_date)
    store = Store(pages.sparkSession, location).open()
    start_version = store.version
    load_pages(
        store, pages.where(F.col("run_date").between(monday, sunday)), stop_words
    )
    _append_weekly_keywords(store, stop_words, [monday])
    return union_by_name(
        store.read(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            f"DATE'{monday}' AS week_start_date",
            f"DATE'{sunday}' AS week_end_date",
            f"count_if(version <= {start_version}) AS rows_before",
            f"count_if(version > {start_version}) AS rows_added",
            "count(*) AS rows_after",
        )
        for table in PUBLICATION_TABLES
    )
