"""Approximate queries that shuffle sketches instead of raw values, with a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession

from papertrends.operators import sketches
from papertrends.sources.tables import InputTables


def approx_weekly_top_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's n-grams with a share of at least 0.2%, without counting every rare one."""
    inputs = InputTables(spark, data_dir)
    return sketches.estimate_frequent_grams(
        inputs.papers_to_tokenize, inputs.stop_words
    )


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active authors per month, per year and overall."""
    inputs = InputTables(spark, data_dir)
    return sketches.estimate_active_authors(inputs.authors, inputs.papers)


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly and cumulative number of distinct n-grams."""
    inputs = InputTables(spark, data_dir)
    return sketches.estimate_vocabulary_growth(
        inputs.papers_to_tokenize, inputs.stop_words
    )


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate publication-to-arrival lag quantiles to decide how long a week accepts late data."""
    return sketches.arrival_lag_quantiles(InputTables(spark, data_dir).works)
