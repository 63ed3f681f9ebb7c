"""Filters applied to fetched records before loading, and reports on what they remove."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrends.functions.dates import published_date, week_start
from papertrends.functions.missing import length_or_zero
from papertrends.operators.admission import prepare_candidates, check_against_store
from papertrends.operators.flatten import with_paper_columns
from papertrends.operators.skew import salted_join
from papertrends.operators.stop_words import ENGLISH, StopWords
from papertrends.schemas import JSON_SOURCE
from papertrends.sources.pages import HTTP_OK, explode_page_records, parse_pages
from papertrends.workspace import Staging

# Sort orders for deduplicating by key or title. The JSON source takes precedence over Atom.
PAGE_ORDER = ("source_rank", "page_id", "position")
RUN_WEEK_ORDER = ("week_start_date", *PAGE_ORDER)
FETCH_TIME_ORDER = ("fetched_at", *PAGE_ORDER)

_DECLARED_ENGLISH = f"language IS NULL OR language.code <=> '{ENGLISH}'"
_IN_RUN_WEEK = "trunc(published_date, 'week') <=> week_start_date"

# Filter conditions for fetched records, in the order the funnel reports them.
_FUNNEL_FILTERS = {
    "declared_english": _DECLARED_ENGLISH,
    "in_week": _IN_RUN_WEEK,
    "detected_english": "is_english",
    "with_id": "api_id IS NOT NULL",
}


def fetched_records(pages: DataFrame) -> DataFrame:
    """Explode pages into records and add the run week, source rank and publication date."""
    return explode_page_records(pages).withColumns(
        {
            "week_start_date": week_start("run_date"),
            "source_rank": F.expr(f"if(api_name = '{JSON_SOURCE}', 0, 1)"),
            "published_date": published_date("published"),
        }
    )


def requested_works(pages: DataFrame) -> DataFrame:
    """Return records published in their run week whose declared language is English or absent."""
    return fetched_records(pages).where(_DECLARED_ENGLISH).where(_IN_RUN_WEEK)


def page_candidates(
    pages: DataFrame, stop_words: StopWords | None, order_by: Sequence[str]
) -> DataFrame:
    """Return the requested works that have an ID as load candidates.

    If `stop_words` is provided, keep only works detected as English.
    """
    works = requested_works(pages).where("id IS NOT NULL")
    if stop_words:
        works = stop_words.vote(works).where("is_english")
    return prepare_candidates(
        works.withColumn("seq", F.lit(None).cast("bigint")), F.struct(*order_by)
    )


def with_sequence(works: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `seq`, which increases in sort order, with gaps. Write the result to keep it stable.

    After a range sort, the ID's upper bits hold the partition index and its lower bits the row
    number within the partition, so no task has to process all rows.
    """
    return works.orderBy(*order_by).withColumn("seq", F.monotonically_increasing_id())


def defect() -> Column:
    """Return a work's rejection reason, or null if it is valid. Requires an `is_english` column."""
    return (
        F.when(F.col("id").isNull(), "no_id")
        .when(published_date("published").isNull(), "bad_date")
        .when(~F.col("is_english"), "not_english")
    )


def funnel(
    pages: DataFrame, stop_words: StopWords, papers: DataFrame, staging: Staging
) -> DataFrame:
    """Count the records `fetched` and remaining after each filter, per source and run week."""
    records = stop_words.vote(with_paper_columns(fetched_records(pages)))
    when_clauses = " ".join(
        f"WHEN NOT ({condition}) THEN {i}"
        for i, condition in enumerate(_FUNNEL_FILTERS.values())
    )
    evaluated = staging.pin(
        records.select(
            F.struct(*RUN_WEEK_ORDER).alias("arrival"),
            F.expr(f"CASE {when_clauses} ELSE {len(_FUNNEL_FILTERS)} END AS passed"),
            "api_name",
            "api_id",
            "title",
            "week_start_date",
        )
    )
    passed_all = F.col("passed") == len(_FUNNEL_FILTERS)
    checked = check_against_store(evaluated.where(passed_all), papers)
    return (
        checked.unionByName(evaluated.where(~passed_all), allowMissingColumns=True)
        .groupBy("api_name", "week_start_date")
        .agg(
            F.count("*").alias("fetched"),
            *(
                F.expr(f"count_if(passed > {i}) AS {name}")
                for i, name in enumerate(_FUNNEL_FILTERS)
            ),
            F.expr("count_if(verdict = 'new') AS not_stored"),
        )
    )


def language_agreement(pages: DataFrame, stop_words: StopWords) -> DataFrame:
    """Count the titles detected as English by stop words, per source-declared language."""
    declared_sql = "if(language IS NULL, '(none)', coalesce(language.code, '(no code)')) AS declared"
    return (
        stop_words.vote(explode_page_records(pages))
        .groupBy(F.expr(declared_sql))
        .agg(
            F.count("*").alias("hits"), F.count_if("is_english").alias("english_titles")
        )
        .selectExpr(
            "*",
            "english_titles / hits AS english_share",
            f"declared IN ('(none)', '{ENGLISH}') AS passes_declared_filter",
        )
    )


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Add each page's status (`verdict`: failed, unreadable, empty or ok) and `records` count.

    The body is retained only for failed and unreadable pages. Pages with status ok store its
    SHA-256 `digest` instead.
    """
    status = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "failed")
        .when(F.col("records").isNull(), "unreadable")
        .when(F.array_size("records") == 0, "empty")
        .otherwise("ok")
    )
    return (
        parse_pages(pages)
        .withColumns({"verdict": status, "records": length_or_zero("records")})
        .withColumn("fetch_again", F.col("verdict").isin("failed", "unreadable"))
        .withColumn(
            "digest", F.expr("if(verdict = 'ok', unhex(sha2(body, 256)), NULL)")
        )
        .withColumn("body", F.expr("if(fetch_again, body, NULL)"))
    )


def with_first_copy(page_statuses: DataFrame) -> DataFrame:
    """Flag duplicate pages in stored `page_verdicts` output.

    `copy_of` is the ID of the source's first page with the same body, or null for non-duplicates.
    """
    content_key = ["api_name", "digest"]
    duplicates = (
        page_statuses.where("digest IS NOT NULL")
        .groupBy(*content_key)
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = salted_join(page_statuses, duplicates, content_key, ["page_id"], "left")
    return joined.select(
        *page_statuses.columns, F.nullif("first_page", "page_id").alias("copy_of")
    )
