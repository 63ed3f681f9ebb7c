"""Queries that count n-grams in stored paper titles."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrends.functions.measures import percentage
from papertrends.operators import bursts, keywords, pairs, phrases, stop_word_effects
from papertrends.operators.keywords import WEEKLY_TOP_K
from papertrends.plans.keyword_upkeep import append_keywords
from papertrends.queries.copies import new_store
from papertrends.schemas import MONTH_COLUMN, PAPER_KEY, WEEK_COLUMN
from papertrends.session import run_concurrently
from papertrends.sources import files
from papertrends.sources.store import KEYWORD
from papertrends.sources.tables import InputTables
from papertrends.workspace import Staging, generate_unique_path, save_result


def weekly_keywords(
    spark: SparkSession, data_dir: str, k: int = WEEKLY_TOP_K
) -> DataFrame:
    """Build the keyword table: each week's k most frequent 1-, 2- and 3-grams with their share."""
    inputs = InputTables(spark, data_dir)
    store = new_store(spark, [KEYWORD])
    append_keywords(store, inputs.papers_to_tokenize, inputs.stop_words, k=k)
    return store.read("keyword").select(KEYWORD.columns)


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored title normalized for keyword counting, with token and stop word counts."""
    inputs = InputTables(spark, data_dir)
    return stop_word_effects.token_summary(inputs.papers_to_tokenize, inputs.stop_words)


def titles_in_range(
    spark: SparkSession,
    data_dir: str,
    start: date | str = "2024-02-14",
    end: date | str = "2024-11-05",
) -> DataFrame:
    """Return the titles of papers published between `start` and `end`, inclusive."""
    papers = keywords.published_between(InputTables(spark, data_dir).papers, start, end)
    return papers.select(*PAPER_KEY, "published_date", "title")


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of every n-gram per week, without a top-k cutoff."""
    inputs = InputTables(spark, data_dir)
    titles = keywords.select_dated_titles(inputs.papers_to_tokenize)
    return keywords.gram_counts(titles, inputs.stop_words, [WEEK_COLUMN])


def keyword_paper_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from n-grams to papers, for drilling down into a trend."""
    inputs = InputTables(spark, data_dir)
    index = keywords.paper_index(inputs.papers_to_tokenize, inputs.stop_words)
    return index.select(*PAPER_KEY, "word", "n", "occurrences", WEEK_COLUMN)


def weekly_ngram_totals(
    spark: SparkSession, data_dir: str, k: int = WEEKLY_TOP_K
) -> DataFrame:
    """Return each week's total n-gram count, vocabulary size and top-k coverage."""
    inputs = InputTables(spark, data_dir)
    return keywords.weekly_coverage(inputs.papers_to_tokenize, inputs.stop_words, k)


def interval_keywords(
    spark: SparkSession,
    data_dir: str,
    start: date | str = "2024-02-14",
    end: date | str = "2024-11-05",
    k: int = 100,
) -> DataFrame:
    """Return the top k n-grams in a date range, counted from titles, not weekly top-k lists."""
    inputs = InputTables(spark, data_dir)
    papers = keywords.published_between(inputs.papers_to_tokenize, start, end)
    percentage_col = percentage("count", "total").alias("percentage")
    top_ngrams = keywords.get_top_grams(papers, inputs.stop_words, [], k)
    return top_ngrams.select("n", "rank", "word", "count", percentage_col)


def monthly_keywords_by_source(
    spark: SparkSession, data_dir: str, k: int = 30
) -> DataFrame:
    """Return the top k n-grams per source and month, with their counts in the other sources."""
    inputs = InputTables(spark, data_dir)
    top_ngrams = keywords.monthly_top_grams_by_source(
        inputs.papers_to_tokenize, inputs.stop_words, k
    )
    return top_ngrams.selectExpr(
        "api_name",
        MONTH_COLUMN,
        "n",
        "rank",
        "word",
        "count",
        "100D * count / total AS percentage",
        "other_count",
    )


def all_time_keywords_uncut(
    spark: SparkSession, data_dir: str, k: int = 30
) -> DataFrame:
    """Return the all-time top k n-grams, comparing exact counts with sums of weekly top-k lists."""
    inputs = InputTables(spark, data_dir)
    return keywords.all_time_top_grams(
        inputs.papers_to_tokenize, inputs.stop_words, k
    ).select(
        "n", "rank", "word", "total_count", "weeks_seen", "weeks_in_cut", "cut_count"
    )


def keyword_summary_files(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Export weekly titles and word count summaries as JSON, then read the summaries back."""
    inputs = InputTables(spark, data_dir)
    output_dir = generate_unique_path(spark, "keyword-summaries")
    titles = keywords.select_dated_titles(inputs.papers).select(WEEK_COLUMN, "title")
    summaries = keywords.weekly_summaries(
        inputs.papers_to_tokenize, inputs.stop_words, k
    )
    write_tasks = [
        partial(files.write_weekly_titles, titles, f"{output_dir}/titles"),
        partial(files.write_keyword_summaries, summaries, f"{output_dir}/summaries"),
    ]
    run_concurrently(spark, write_tasks)
    return files.read_keyword_summaries(spark, f"{output_dir}/summaries").select(
        WEEK_COLUMN,
        "n",
        F.explode("top_words_dict").alias("word", "count"),
        "total_week_count",
    )


def stopword_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens and papers affected by each word in the merged stop word list."""
    inputs = InputTables(spark, data_dir)
    impact = stop_word_effects.count_stop_word_removals(
        inputs.papers_to_tokenize, inputs.stop_words
    )
    return impact.withColumn("languages", F.array_join("languages", ","))


def keywords_lost_to_foreign_lists(
    spark: SparkSession, data_dir: str, k: int = 30
) -> DataFrame:
    """Frequent grams such as 'generative ai' that only another language's stop list removes."""
    inputs = InputTables(spark, data_dir)
    removed_ngrams = stop_word_effects.top_grams_removed_by_foreign_lists(
        inputs.papers_to_tokenize, inputs.stop_words, k
    )
    return removed_ngrams.select("n", "rank", "word", "count", "blocked_by")


def keyword_bursts(
    spark: SparkSession,
    data_dir: str,
    prior_weeks: int = 8,
    min_count: int = 3,
    min_lift: int = 3,
) -> DataFrame:
    """Detect emerging topics: bigrams whose weekly count far exceeds their trailing baseline."""
    inputs = InputTables(spark, data_dir)
    papers = inputs.papers_to_tokenize
    return bursts.detect_bigram_bursts(
        papers, inputs.stop_words, prior_weeks, min_count, min_lift
    )


def keyword_cooccurrence(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the k keyword pairs that co-occur in the most titles each month."""
    inputs = InputTables(spark, data_dir)
    with Staging(spark) as staging:
        top_pairs = pairs.keyword_pairs(
            inputs.papers_to_tokenize, inputs.stop_words, k, staging
        )
        return save_result(top_pairs, "keyword-pairs")


def key_phrases(
    spark: SparkSession, data_dir: str, min_papers: int = 5, fragment_percent: int = 80
) -> DataFrame:
    """Extract frequent title phrases and their peak weeks, excluding redundant subphrases."""
    inputs = InputTables(spark, data_dir)
    with Staging(spark) as staging:
        thresholds = min_papers, fragment_percent
        frequent_phrases = phrases.key_phrases(
            inputs.papers, inputs.stop_words, staging, *thresholds
        )
        return save_result(frequent_phrases, "key-phrases")
