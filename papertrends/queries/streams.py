"""Queries that replay entire tables through the streaming jobs and return the results.

The input is split into batches (`deliveries`), and the job is stopped and resumed between them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrends.operators.flatten import union_child_rows
from papertrends.plans.maintenance import PAPER_TABLES
from papertrends.plans.paper_index import PAPER_INDEX
from papertrends.plans.running_counts import COUNT_TABLES, read_gram_counts
from papertrends.queries.copies import (
    IS_NEW_ROW,
    copy_of_store,
    new_store,
    papers_with_child_counts,
    rows_per_key,
)
from papertrends.schemas import PAPER_KEY
from papertrends.sources.store import KEYWORD, Store
from papertrends.sources.tables import InputTables
from papertrends.streaming import boards, lateness, loads
from papertrends.streaming.runner import DEFAULT_DELIVERY_COUNT, replay


def _create_refreshed_store(
    spark: SparkSession, data_dir: str, deliveries: int
) -> Store:
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, extra=[PAPER_INDEX, *COUNT_TABLES])
    fetch_epoch_seconds = F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01', fetched_at)"
    )
    job = partial(loads.refresh_weeks, store, inputs.stop_words)
    replay(inputs.pages, job, fetch_epoch_seconds, deliveries)
    return store


def stream_weekly_refresh(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Ingest a stream of pages, refresh the affected weeks, and return the keyword table."""
    store = _create_refreshed_store(spark, data_dir, deliveries)
    return store.read("keyword").selectExpr(
        *KEYWORD.columns, f"{IS_NEW_ROW} AS refreshed"
    )


def stream_ngram_counts(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Ingest a stream of pages, and return the running weekly n-gram counts with no top-k limit."""
    return read_gram_counts(_create_refreshed_store(spark, data_dir, deliveries))


def stream_load_works(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Stream in works, deduplicating by key and title against all history; return the new papers."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, *PAPER_TABLES, extra=[PAPER_INDEX])
    replay(inputs.works, partial(loads.load_works, store), F.col("seq"), deliveries)
    return papers_with_child_counts(store, IS_NEW_ROW).select(
        *PAPER_KEY, "seq", "title", "published_date", "author_rows", "journal_rows"
    )


def stream_weekly_keywords(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Maintain each week's top keywords from a stream of papers that may arrive out of order."""
    inputs = InputTables(spark, data_dir)
    store = new_store(spark, [KEYWORD])
    job = partial(boards.track_weekly_keywords, store, inputs.stop_words)
    replay(
        inputs.papers_to_tokenize.select("title", "published_date"),
        job,
        deliveries=deliveries,
    )
    return store.snapshot()[KEYWORD.name]


def stream_sliding_keywords(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Track the top bigrams in a stream of papers over a four-week window with a one-week slide."""
    inputs = InputTables(spark, data_dir)
    store = new_store(spark, [boards.SLIDING_KEYWORD])
    job = partial(boards.track_sliding_bigrams, store, inputs.stop_words)
    replay(
        inputs.papers_to_tokenize.select("title", "published_date"),
        job,
        deliveries=deliveries,
    )
    return store.snapshot()[boards.SLIDING_KEYWORD.name]


def stream_monthly_leaderboards(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Maintain the monthly leaderboards from a stream of author and journal rows."""
    inputs = InputTables(spark, data_dir)
    store = new_store(spark, [boards.LEADERBOARD, boards.MENTION_COUNT])
    job = partial(boards.track_monthly_leaders, store, inputs.papers)
    replay(
        union_child_rows(inputs.authors, inputs.journals), job, deliveries=deliveries
    )
    return store.snapshot()[boards.LEADERBOARD.name]


def stream_late_arrivals(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Count the works that arrive after their week's run, to identify weeks to reprocess."""
    works_df = InputTables(spark, data_dir).works.select(
        "api_name", "published", "staged_at"
    )
    store = new_store(spark, [lateness.LATE_ARRIVAL])
    replay(
        works_df, partial(lateness.track_late_arrivals, store), deliveries=deliveries
    )
    return store.snapshot()[lateness.LATE_ARRIVAL.name]


def stream_paper_removals(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Apply deletion requests as they arrive, and return the deleted row counts per key."""
    inputs = InputTables(spark, data_dir)
    store = copy_of_store(inputs, *PAPER_TABLES)
    replay(inputs.removals, partial(loads.remove_papers, store), deliveries=deliveries)
    store.clean_up()

    first_requested = F.min("requested_at").cast("date").alias("first_requested")
    requests_df = inputs.removals.groupBy(*PAPER_KEY).agg(first_requested)
    tables_before = {
        f"old_{table}": df for table, df in inputs.stored(*PAPER_TABLES).items()
    }
    counts_df = rows_per_key({**tables_before, **store.snapshot()})
    deleted_count_exprs = [
        f"old_{table}_rows - {table}_rows AS {table}s_deleted" for table in PAPER_TABLES
    ]
    return (
        requests_df.join(counts_df, PAPER_KEY)
        .selectExpr(*PAPER_KEY, "first_requested", *deleted_count_exprs)
        .where("papers_deleted + authors_deleted + journals_deleted > 0")
    )
