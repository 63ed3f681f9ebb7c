"""Find outstanding weekly runs by reconciling the schedule with the landed pages and the store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrends.functions.dates import RUN_DUE_DAYS, as_date, week_bounds, week_start
from papertrends.operators.admission import CLAIM, admit_candidates
from papertrends.operators.ngrams import GRAM_SIZES
from papertrends.operators.screening import (
    RUN_WEEK_ORDER,
    page_candidates,
    page_verdicts,
)
from papertrends.operators.stop_words import StopWords
from papertrends.schemas import ATOM_SOURCE, JSON_SOURCE, WEEK_COLUMN
from papertrends.sources.pages import parse_pages
from papertrends.workspace import Staging

_RUN_KEY = ["api_name", WEEK_COLUMN]


def due_runs(spark: SparkSession, start: date | str, today: date | str) -> DataFrame:
    """Return each source's weeks and `due_date`, from the week of `start` to the last week due."""
    first_monday, _ = week_bounds(start)
    num_weeks = ((as_date(today) - first_monday).days - RUN_DUE_DAYS) // 7 + 1
    return spark.range(max(num_weeks, 0), numPartitions=1).selectExpr(
        f"explode(array('{JSON_SOURCE}', '{ATOM_SOURCE}')) AS api_name",
        f"date_add(DATE'{first_monday}', int(7 * id)) AS {WEEK_COLUMN}",
        f"date_add(DATE'{first_monday}', int(7 * id) + {RUN_DUE_DAYS}) AS due_date",
    )


def _count_papers_per_run(papers: DataFrame, count_column: str) -> DataFrame:
    week = week_start("published_date").alias(WEEK_COLUMN)
    return papers.groupBy("api_name", week).agg(F.count("*").alias(count_column))


def _count_pages_per_run(pages: DataFrame) -> DataFrame:
    return (
        page_verdicts(pages)
        .groupBy("api_name", week_start("run_date").alias(WEEK_COLUMN))
        .agg(
            F.expr("count_if(NOT fetch_again) AS good_pages"),
            F.expr("count_if(fetch_again) AS bad_pages"),
            F.expr("max_by(fetch_again, struct(fetched_at, page_id)) AS ended_badly"),
        )
    )


def plan_runs(
    runs: DataFrame,
    pages: DataFrame,
    papers: DataFrame,
    keywords: DataFrame,
    stop_words: StopWords,
    staging: Staging,
) -> DataFrame:
    """Add landed and stored counts and pending-work flags to `due_runs`, without loading anything.

    `pending_papers` counts the papers that a backfill of all pages would add. A run `needs_fetch`
    if its last page is unusable, or if it has neither pages nor papers. A week `needs_keywords` if
    either source has pending papers, or if it has papers but no keywords for some n-gram size.
    """
    parsed = staging.pin(parse_pages(pages).withColumn("body", F.lit("")))
    candidates = page_candidates(parsed, stop_words, RUN_WEEK_ORDER).select(
        *CLAIM, "published_date"
    )
    pending = admit_candidates(staging.pin(candidates), papers, staging).accepted
    gram_size_counts = (
        keywords.where(F.col("n").isin(*GRAM_SIZES))
        .groupBy(WEEK_COLUMN)
        .agg(F.expr("int(count(DISTINCT n)) AS keyword_sizes"))
    )
    positive_in_week = f"OVER (PARTITION BY {WEEK_COLUMN}) > 0"
    return (
        runs.join(_count_pages_per_run(parsed), _RUN_KEY, "left")
        .join(_count_papers_per_run(papers, "papers"), _RUN_KEY, "left")
        .join(_count_papers_per_run(pending, "pending_papers"), _RUN_KEY, "left")
        .join(gram_size_counts, WEEK_COLUMN, "left")
        .fillna(0)
        .selectExpr(
            *runs.columns,
            "good_pages",
            "bad_pages",
            "papers",
            "pending_papers",
            "keyword_sizes",
            "coalesce(ended_badly, papers = 0) AS needs_fetch",
            f"""sum(pending_papers) {positive_in_week}
                OR sum(papers) {positive_in_week} AND keyword_sizes < {len(GRAM_SIZES)} AS needs_keywords""",
        )
    )
