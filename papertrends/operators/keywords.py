"""Count title n-grams and select the top keywords for each period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertrends import schemas
from papertrends.functions.dates import as_date, month_start, week_start
from papertrends.functions.measures import percentage
from papertrends.operators.ngrams import (
    GRAM_SIZES,
    count_grams_per_title,
    extract_title_grams,
)
from papertrends.operators.ranking import top_k_by_count
from papertrends.operators.stop_words import StopWords
from papertrends.schemas import MONTH_COLUMN, WEEK_COLUMN

WEEKLY_TOP_K = 200
KEYWORD_COLUMNS = schemas.column_names(schemas.KEYWORD_SCHEMA)


def select_dated_titles(papers: DataFrame) -> DataFrame:
    """Filter to papers with a title and a publication date, and add week and month columns."""
    period_columns = {
        WEEK_COLUMN: week_start("published_date"),
        MONTH_COLUMN: month_start("published_date"),
    }
    return papers.where("title IS NOT NULL AND published_date IS NOT NULL").withColumns(
        period_columns
    )


def published_between(
    papers: DataFrame, start: date | str, end: date | str
) -> DataFrame:
    """Return the papers published between `start` and `end`, inclusive."""
    return papers.where(
        f"published_date BETWEEN DATE'{as_date(start)}' AND DATE'{as_date(end)}'"
    )


def gram_counts(
    df: DataFrame,
    stop_words: StopWords,
    groups: Sequence[str],
    sizes: Sequence[int] = GRAM_SIZES,
) -> DataFrame:
    """Count n-gram occurrences per group, `n` and `word`, including repeats within a title."""
    return (
        extract_title_grams(df, stop_words, groups, sizes)
        .groupBy(*groups, "n", "word")
        .count()
    )


def count_grams_with_totals(grams: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count n-grams and add a total row, marked by a null `word`, for each group and n.

    Computing the totals in the same aggregation avoids a second pass and a join.
    """
    stacked = grams.selectExpr(*groups, "n", "stack(2, word, NULL) AS word")
    return stacked.groupBy(*groups, "n", "word").count()


def leaders_and_totals(counts: DataFrame, groups: Sequence[str], k: int) -> DataFrame:
    """Select the top k words from `count_grams_with_totals` output, with `rank` and `total`."""
    partition_columns = [*groups, "n"]
    # The total row ranks first in its partition: no count exceeds it and nulls sort first on ties.
    return (
        top_k_by_count(counts, partition_columns, ["word"], k + 1)
        .withColumn(
            "total", F.max("count").over(Window.partitionBy(*partition_columns))
        )
        .where("word IS NOT NULL")
        .withColumn("rank", F.expr("rank - 1"))
    )


def get_top_grams(
    df: DataFrame,
    stop_words: StopWords,
    groups: Sequence[str],
    k: int,
    sizes: Sequence[int] = GRAM_SIZES,
) -> DataFrame:
    """Return the k most frequent n-grams per group and n, with the `total` before truncation."""
    grams = extract_title_grams(df, stop_words, groups, sizes)
    return leaders_and_totals(count_grams_with_totals(grams, groups), groups, k)


def keyword_rows(
    papers: DataFrame,
    stop_words: StopWords,
    k: int = WEEKLY_TOP_K,
    sizes: Sequence[int] = GRAM_SIZES,
) -> DataFrame:
    """Build keyword table rows for every week covered by the given papers."""
    return to_keyword_rows(
        get_top_grams(select_dated_titles(papers), stop_words, [WEEK_COLUMN], k, sizes)
    )


def to_keyword_rows(top_grams: DataFrame) -> DataFrame:
    """Convert weekly `leaders_and_totals` output to the keyword table schema."""
    with_percentage = top_grams.withColumn(
        "week_percentage", percentage("count", "total")
    )
    return with_percentage.select(KEYWORD_COLUMNS)


def build_word_count_maps(top_grams: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Aggregate each group's top words into `top_words_dict`, a word-to-count map in rank order."""
    ranked_sql = "sort_array(collect_list(struct(rank, struct(word, count) AS entry)))"
    return top_grams.groupBy(*groups).agg(
        F.expr(f"map_from_entries({ranked_sql}.entry) AS top_words_dict")
    )


def weekly_summaries(papers: DataFrame, stop_words: StopWords, k: int) -> DataFrame:
    """Return a map of the top k n-grams and the total n-gram count for each week and n."""
    top_grams = get_top_grams(select_dated_titles(papers), stop_words, [WEEK_COLUMN], k)
    return build_word_count_maps(
        top_grams, [WEEK_COLUMN, "n", "total"]
    ).withColumnRenamed("total", "total_week_count")


def weekly_coverage(
    papers: DataFrame, stop_words: StopWords, k: int = WEEKLY_TOP_K
) -> DataFrame:
    """Compute the paper count, n-gram total, vocabulary size and top-k coverage per week and n."""
    titles = select_dated_titles(papers)
    # Derive the sum of the top k counts from a histogram of the counts. A week with T occurrences
    # has fewer than sqrt(2T) distinct counts, regardless of vocabulary size.
    count_desc_window = Window.partitionBy(WEEK_COLUMN, "n").orderBy(F.desc("count"))
    totals = (
        gram_counts(titles, stop_words, [WEEK_COLUMN])
        .groupBy(WEEK_COLUMN, "n", "count")
        .agg(F.count("*").alias("grams"))
        .withColumn("ahead", F.sum("grams").over(count_desc_window) - F.col("grams"))
        .groupBy(WEEK_COLUMN, "n")
        .agg(
            F.expr("sum(count * grams) AS total_week_count"),
            F.expr("sum(grams) AS distinct_grams"),
            F.expr(f"sum(count * least(grams, greatest({k} - ahead, 0))) AS top_count"),
        )
    )
    papers_per_week = titles.groupBy(WEEK_COLUMN).agg(F.count("*").alias("papers"))
    return (
        papers_per_week.withColumn("n", F.explode(F.lit(list(GRAM_SIZES))))
        .join(totals, [WEEK_COLUMN, "n"], "left")
        .fillna(0)
        .withColumn("coverage", F.try_divide("top_count", "total_week_count"))
    )


def monthly_top_grams_by_source(
    papers: DataFrame, stop_words: StopWords, k: int
) -> DataFrame:
    """Return the top k n-grams per source, month and n, with `other_count` from other sources."""
    groups = ["api_name", MONTH_COLUMN]
    counts = count_grams_with_totals(
        extract_title_grams(select_dated_titles(papers), stop_words, groups), groups
    )
    all_sources_count = F.sum("count").over(
        Window.partitionBy(MONTH_COLUMN, "n", "word")
    )
    with_other_count = counts.withColumn(
        "other_count", all_sources_count - F.col("count")
    )
    return leaders_and_totals(with_other_count, groups, k)


def all_time_top_grams(
    papers: DataFrame, stop_words: StopWords, k: int, weekly_top_k: int = WEEKLY_TOP_K
) -> DataFrame:
    """Return the all-time top k n-grams per n, with the counts retained by the weekly top lists."""
    weekly_counts = gram_counts(select_dated_titles(papers), stop_words, [WEEK_COLUMN])
    overall_counts = weekly_counts.groupBy("n", "word").agg(
        F.sum("count").alias("total_count"), F.count("*").alias("weeks_seen")
    )
    retained_counts = (
        top_k_by_count(weekly_counts, [WEEK_COLUMN, "n"], ["word"], weekly_top_k)
        .groupBy("n", "word")
        .agg(F.count("*").alias("weeks_in_cut"), F.sum("count").alias("cut_count"))
    )
    top_grams = top_k_by_count(overall_counts, ["n"], ["word"], k, count="total_count")
    return top_grams.join(retained_counts, ["n", "word"], "left").fillna(0)


def paper_index(papers: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return one row per paper and distinct title n-gram, with its `occurrences` in that title."""
    titles = papers.withColumn(WEEK_COLUMN, week_start("published_date"))
    return count_grams_per_title(titles, stop_words, [*schemas.PAPER_KEY, WEEK_COLUMN])
