"""Top words and their trends over time, computed from the keyword table.

The table holds only each week's top words. A word below the cutoff has no row for that week, so its
share is unknown rather than zero. With at most one row per word and date, window partitions are small.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrends.functions.dates import as_date
from papertrends.functions.missing import is_finite
from papertrends.operators.ngrams import GRAM_SIZES
from papertrends.operators.ranking import top_k_by_count, top_k
from papertrends.schemas import WEEK_COLUMN


def latest_week(keywords: DataFrame) -> Column:
    """Return the latest stored week as a scalar subquery."""
    return keywords.agg(F.max(WEEK_COLUMN)).scalar()


def filter_by_gram_sizes(
    keywords: DataFrame, sizes: Sequence[int] = GRAM_SIZES
) -> DataFrame:
    """Filter keywords to the given n-gram sizes."""
    return keywords.where(F.col("n").isin(*sizes))


def filter_by_week(keywords: DataFrame, week: date | str | None = None) -> DataFrame:
    """Filter keywords to the given week, defaulting to the latest."""
    return keywords.where(
        F.col(WEEK_COLUMN) == (as_date(week) if week else latest_week(keywords))
    )


def weekly_top_words(
    keywords: DataFrame, k: int, sizes: Sequence[int] = GRAM_SIZES
) -> DataFrame:
    """Return the k most frequent words per week and n, with their `rank`."""
    return top_k_by_count(
        filter_by_gram_sizes(keywords, sizes), [WEEK_COLUMN, "n"], ["word"], k
    )


def word_totals(keywords: DataFrame) -> DataFrame:
    """Return `total_count` per n and word, summed over the weeks in which the word has a row."""
    return keywords.groupBy("n", "word").agg(F.sum("count").alias("total_count"))


def all_time_top(
    keywords: DataFrame, k: int, sizes: Sequence[int] = GRAM_SIZES
) -> DataFrame:
    """Return the top k words per n by `total_count`, with their `rank`."""
    return top_k_by_count(
        word_totals(filter_by_gram_sizes(keywords, sizes)),
        ["n"],
        ["word"],
        k,
        "total_count",
    )


def _join_share_history(keywords: DataFrame, top_words: DataFrame) -> DataFrame:
    shares = keywords.select("word", WEEK_COLUMN, "week_percentage")
    return shares.join(top_words, "word").select(
        *top_words.columns, WEEK_COLUMN, "week_percentage"
    )


def top_word_trends_for_week(
    keywords: DataFrame,
    k: int,
    week: date | str | None = None,
    sizes: Sequence[int] = GRAM_SIZES,
) -> DataFrame:
    """Return the weekly share history of one week's top k words per n."""
    top_words = weekly_top_words(filter_by_week(keywords, week), k, sizes)
    return _join_share_history(
        keywords, F.broadcast(top_words.select("n", "rank", "word"))
    )


def all_time_top_word_trends(
    keywords: DataFrame, k: int, sizes: Sequence[int] = GRAM_SIZES
) -> DataFrame:
    """Return the weekly share history of the all-time top k words per n."""
    top_words = all_time_top(keywords, k, sizes)
    return _join_share_history(
        keywords, F.broadcast(top_words.select("n", "rank", "word"))
    )


def top_word_trends_by_week(keywords: DataFrame, k: int) -> DataFrame:
    """Return the weekly share history of the top k words per `selected_week` and n."""
    top_words = weekly_top_words(keywords, k).selectExpr(
        f"{WEEK_COLUMN} AS selected_week", "n", "rank", "word"
    )
    return _join_share_history(keywords, top_words)


def find_rising_keywords(keywords: DataFrame, k: int) -> DataFrame:
    """Return the top k words per week and n by gain in share from exactly seven days earlier."""
    prev_week_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date(WEEK_COLUMN))
        .rangeBetween(-7, -7)
    )
    gains = (
        keywords.where(is_finite("week_percentage"))
        .withColumn(
            "previous_percentage", F.max("week_percentage").over(prev_week_window)
        )
        .withColumn("gain", F.expr("round(week_percentage - previous_percentage, 5)"))
        .where("gain > 0")
    )
    return top_k(gains, [WEEK_COLUMN, "n"], [F.desc("gain"), "word"], k)


def find_keyword_streaks(keywords: DataFrame) -> DataFrame:
    """Return one row per run of consecutive weeks in which a word was a keyword."""
    word_window = Window.partitionBy("n", "word").orderBy(WEEK_COLUMN)
    starts_streak = ~F.datediff(
        WEEK_COLUMN, F.lag(WEEK_COLUMN).over(word_window)
    ).eqNullSafe(7)
    return (
        keywords.withColumn("starts_streak", starts_streak)
        .withColumn("streak", F.count_if("starts_streak").over(word_window))
        .groupBy("n", "word", "streak")
        .agg(
            F.min(WEEK_COLUMN).alias("first_week"),
            F.max(WEEK_COLUMN).alias("last_week"),
            F.count("*").alias("weeks"),
            F.sum("count").alias("total_count"),
            F.expr(
                f"max_by({WEEK_COLUMN}, struct(count, -unix_date({WEEK_COLUMN}))) AS peak_week"
            ),
        )
        .withColumn("is_current", F.col("last_week") == latest_week(keywords))
        .drop("streak")
    )
