"""Keyword table maintenance: append, replace and backfill weeks."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.functions.dates import (
    as_date,
    distinct_dates,
    is_in_dates,
    months_overlapping_weeks,
    week_bounds,
    week_start,
)
from papertrends.operators.keywords import WEEKLY_TOP_K, keyword_rows, published_between
from papertrends.operators.ngrams import GRAM_SIZES
from papertrends.operators.stop_words import StopWords
from papertrends.schemas import KEYWORD_KEY, MONTH_COLUMN, WEEK_COLUMN
from papertrends.sources.store import Store


def filter_papers_by_weeks(papers: DataFrame, weeks: Collection[date]) -> DataFrame:
    """Filter papers to the weeks starting on the given Mondays, using partition pruning."""
    if not weeks:
        return papers.where("false")
    if MONTH_COLUMN in papers.columns:
        papers = papers.where(
            is_in_dates(MONTH_COLUMN, sorted(months_overlapping_weeks(weeks)))
        )
    _, last_sunday = week_bounds(max(weeks))
    papers_in_range = published_between(papers, min(weeks), last_sunday)
    return papers_in_range.where(is_in_dates("trunc(published_date, 'week')", weeks))


def append_keywords(
    store: Store,
    papers: DataFrame,
    stop_words: StopWords,
    weeks: Collection[date] | None = None,
    k: int = WEEKLY_TOP_K,
) -> None:
    """Compute and append new keywords for the given weeks (default: all). Existing rows never change."""
    keywords = keyword_rows(
        papers if weeks is None else filter_papers_by_weeks(papers, weeks),
        stop_words,
        k,
    )
    store.commit(
        {
            "keyword": keywords.join(
                store.read("keyword", weeks), KEYWORD_KEY, "left_anti"
            )
        }
    )


def replace_keywords(
    store: Store,
    papers: DataFrame,
    stop_words: StopWords,
    start: date | str,
    end: date | str,
    k: int = WEEKLY_TOP_K,
) -> None:
    """Recompute weeks starting from `start` to `end` inclusive. Weeks without papers are cleared."""
    start, end = as_date(start), as_date(end)
    days = (start + timedelta(days=offset) for offset in range((end - start).days + 1))
    mondays = [day for day in days if day.weekday() == 0]
    existing_weeks = {
        week for _, week in store.partitions("keyword") if start <= week <= end
    }
    keywords = keyword_rows(filter_papers_by_weeks(papers, mondays), stop_words, k)
    store.commit({"keyword": keywords}, replaced={"keyword": existing_weeks})


def backfill_keywords(
    store: Store, papers: DataFrame, stop_words: StopWords, k: int = WEEKLY_TOP_K
) -> None:
    """Backfill each week and n-gram size with papers but no keywords. Other weeks' titles aren't read."""
    populated = (
        store.read("keyword")
        .select(WEEK_COLUMN, "n")
        .where(F.col("n").isin(*GRAM_SIZES))
        .distinct()
    )
    complete_weeks = (
        populated.groupBy(WEEK_COLUMN).count().where(f"count = {len(GRAM_SIZES)}")
    )
    paper_weeks = (
        papers.select(week_start("published_date").alias(WEEK_COLUMN))
        .dropna()
        .distinct()
    )
    weeks = distinct_dates(
        paper_weeks.join(complete_weeks, WEEK_COLUMN, "left_anti"), WEEK_COLUMN
    )
    missing_keywords = (
        keyword_rows(filter_papers_by_weeks(papers, weeks), stop_words, k)
        .join(
            populated.where(is_in_dates(WEEK_COLUMN, weeks)),
            [WEEK_COLUMN, "n"],
            "left_anti",
        )
        .join(store.read("keyword", weeks), KEYWORD_KEY, "left_anti")
    )
    store.commit({"keyword": missing_keywords})
