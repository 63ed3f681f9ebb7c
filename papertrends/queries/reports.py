"""Queries for the report charts: top words, trends, leaderboards and table summaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrends.operators import inspection, leaderboards, trends
from papertrends.operators.keywords import build_word_count_maps
from papertrends.operators.leaderboards import AUTHOR_LABEL, JOURNAL_LABEL
from papertrends.plans.charts import LEADERS, TOP_WORDS, TREND_LINES, Charts
from papertrends.plans.report import write_report
from papertrends.schemas import MONTH_COLUMN, STORE_TO_INPUT_TABLE, WEEK_COLUMN
from papertrends.sources.tables import InputTables
from papertrends.workspace import generate_unique_path

LARGEST_INTERACTIVE_LIMIT = 20


def _load_charts(spark: SparkSession, data_dir: str, *tables: str) -> Charts:
    return Charts(InputTables(spark, data_dir).stored(*tables))


def _read_stored_tables(inputs: InputTables) -> dict[str, DataFrame]:
    return {table: inputs.read(table) for table in STORE_TO_INPUT_TABLE.values()}


def static_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the static weekly report, one dataset per section, and return all chart data points."""
    return write_report(
        spark,
        InputTables(spark, data_dir).stored(),
        generate_unique_path(spark, "report"),
    )


def top_words_latest_week(
    spark: SparkSession, data_dir: str, k: int = TOP_WORDS
) -> DataFrame:
    """Return the latest week's top k words per n-gram size, with colour buckets for bar charts."""
    return _load_charts(spark, data_dir, "keyword").top_words(k=k)


def top_words_of_week(
    spark: SparkSession,
    data_dir: str,
    week: date | str = "2024-12-09",
    n: int = 2,
    k: int = LARGEST_INTERACTIVE_LIMIT,
) -> DataFrame:
    """Return the top k n-grams, with colour buckets, for the week starting on the given Monday."""
    return _load_charts(spark, data_dir, "keyword").top_words(week, k, [n])


def top_words_every_week(
    spark: SparkSession, data_dir: str, k: int = LARGEST_INTERACTIVE_LIMIT
) -> DataFrame:
    """Return the top k words per week and n-gram size. Filter on `rank` for a smaller limit."""
    top_df = trends.weekly_top_words(InputTables(spark, data_dir).keywords, k)
    return top_df.select(WEEK_COLUMN, "n", "rank", "word", "count")


def word_frequency_map(
    spark: SparkSession, data_dir: str, k: int = TOP_WORDS
) -> DataFrame:
    """Return word cloud data per week and n-gram size: a JSON map of the top k words to counts."""
    maps_df = build_word_count_maps(
        trends.weekly_top_words(InputTables(spark, data_dir).keywords, k),
        [WEEK_COLUMN, "n"],
    )
    return maps_df.select(
        WEEK_COLUMN, "n", F.to_json("top_words_dict").alias("frequencies")
    )


def all_time_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count of each stored word across all weeks."""
    return trends.word_totals(InputTables(spark, data_dir).keywords)


def top_words_all_time(
    spark: SparkSession, data_dir: str, k: int = TOP_WORDS
) -> DataFrame:
    """Return the top k words per n-gram size across all stored weeks, with colour buckets."""
    return _load_charts(spark, data_dir, "keyword").all_time_words(k)


def trend_of_week_top(
    spark: SparkSession,
    data_dir: str,
    k: int = TREND_LINES,
    week: date | str | None = None,
) -> DataFrame:
    """Return the full time series of a week's top k words, defaulting to the latest week."""
    return _load_charts(spark, data_dir, "keyword").trend(week, k)


def trend_of_every_week_top(
    spark: SparkSession, data_dir: str, k: int = LARGEST_INTERACTIVE_LIMIT
) -> DataFrame:
    """Return the full time series of the top k words for each selectable week."""
    return trends.top_word_trends_by_week(InputTables(spark, data_dir).keywords, k)


def trend_of_all_time_top(
    spark: SparkSession, data_dir: str, k: int = TREND_LINES
) -> DataFrame:
    """Return the weekly time series of the all-time top k words."""
    return _load_charts(spark, data_dir, "keyword").all_time_trend(k)


def rising_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top k words by week-over-week gain in share, per week and n-gram size."""
    return trends.find_rising_keywords(InputTables(spark, data_dir).keywords, k).select(
        WEEK_COLUMN,
        "n",
        "rank",
        "word",
        "week_percentage",
        "previous_percentage",
        "gain",
    )


def keyword_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's consecutive-week streaks, to separate sustained and short-lived topics."""
    return trends.find_keyword_streaks(InputTables(spark, data_dir).keywords)


def top_journals_last_month(
    spark: SparkSession, data_dir: str, k: int = LEADERS
) -> DataFrame:
    """Return the top k journals by publications in the month before the latest keyword week."""
    return _load_charts(spark, data_dir, "journal", "paper", "keyword").top_journals(
        k=k
    )


def top_authors_last_month(
    spark: SparkSession, data_dir: str, k: int = LEADERS
) -> DataFrame:
    """Return the top k authors by publications in the month before the latest keyword week."""
    return _load_charts(spark, data_dir, "author", "paper", "keyword").top_authors(k=k)


def top_journals(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    month: int = 11,
    k: int = LEADERS,
) -> DataFrame:
    """Return the top k journals by publications in the given month, with colour buckets."""
    return _load_charts(spark, data_dir, "journal", "paper").top_journals(
        date(year, month, 1), k
    )


def top_authors(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    month: int = 11,
    k: int = LEADERS,
) -> DataFrame:
    """Return the top k authors by publications in the given month, with colour buckets."""
    return _load_charts(spark, data_dir, "author", "paper").top_authors(
        date(year, month, 1), k
    )


def _build_monthly_leaderboard(
    inputs: InputTables, child_df: DataFrame, label: tuple[str, ...], k: int
) -> DataFrame:
    top_df = leaderboards.monthly_leaders(child_df, inputs.papers, label, k)
    year = F.year(MONTH_COLUMN).alias("year")
    month = F.month(MONTH_COLUMN).alias("month")
    return top_df.select(year, month, "rank", *label, "count")


def top_journals_by_month(
    spark: SparkSession, data_dir: str, k: int = LEADERS
) -> DataFrame:
    """Return the top k journals for each year and month."""
    inputs = InputTables(spark, data_dir)
    return _build_monthly_leaderboard(inputs, inputs.journals, JOURNAL_LABEL, k)


def top_authors_by_month(
    spark: SparkSession, data_dir: str, k: int = LEADERS
) -> DataFrame:
    """Return the top k authors for each year and month."""
    inputs = InputTables(spark, data_dir)
    return _build_monthly_leaderboard(inputs, inputs.authors, AUTHOR_LABEL, k)


def journal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly publication counts per journal, without the leaderboard's top-k limit."""
    inputs = InputTables(spark, data_dir)
    return leaderboards.monthly_counts(inputs.journals, inputs.papers, JOURNAL_LABEL)


def author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly publication counts per author name, without the leaderboard's top-k limit."""
    inputs = InputTables(spark, data_dir)
    return leaderboards.monthly_counts(inputs.authors, inputs.papers, AUTHOR_LABEL)


def journal_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each journal's top k bigrams, ranked by the number of paper titles containing them."""
    inputs = InputTables(spark, data_dir)
    top_df = leaderboards.top_bigrams_by_journal(
        inputs.journals, inputs.papers, inputs.stop_words, k
    )
    return top_df.select("name", "rank", "word", "papers", "journal_papers")


def keyword_top_authors(
    spark: SparkSession, data_dir: str, words: int = TREND_LINES, k: int = 10
) -> DataFrame:
    """Return the top k authors by paper count for each of the latest week's top words."""
    inputs = InputTables(spark, data_dir)
    papers_df = inputs.papers_to_tokenize
    top_df = leaderboards.top_authors_by_keyword(
        inputs.keywords, papers_df, inputs.authors, words, k
    )
    return top_df.select("n", "word", "rank", "name", "papers")


def publisher_output_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paper counts and metadata coverage per publisher and month, with subtotals."""
    inputs = InputTables(spark, data_dir)
    return leaderboards.publisher_rollup(inputs.papers, inputs.authors, inputs.journals)


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks and years available for reporting, newest first."""
    inputs = InputTables(spark, data_dir)
    return inspection.periods(inputs.keywords, inputs.papers)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored table."""
    return inspection.row_counts(_read_stored_tables(InputTables(spark, data_dir)))


def table_preview(spark: SparkSession, data_dir: str, nrows: int = 20) -> DataFrame:
    """Return each stored table's row count and up to `nrows` of its rows as JSON."""
    return inspection.previews(_read_stored_tables(InputTables(spark, data_dir)), nrows)
