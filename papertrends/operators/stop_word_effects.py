"""Metrics on the effect of stop word removal on titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.functions.missing import length_or_zero
from papertrends.functions.text import tokens
from papertrends.operators.ngrams import (
    GRAM_SIZES,
    windows_to_grams,
    sliding_windows,
    window_columns,
)
from papertrends.operators.ranking import top_k_by_count
from papertrends.operators.stop_words import ENGLISH, StopWords
from papertrends.schemas import PAPER_KEY


def token_summary(papers: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return each paper's normalised title, token count and stop word count."""
    return stop_words.tokenize(papers).select(
        *PAPER_KEY,
        F.array_join("tokens", " ").alias("normalized"),
        length_or_zero("tokens").alias("n_tokens"),
        length_or_zero("stop_tokens").alias("n_stop_tokens"),
    )


def count_stop_word_removals(papers: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return each stop word's languages, `occurrences` in titles and count of `papers` using it."""
    # Emit two rows per title: one with all its stop words and one with them deduplicated.
    stack_expr = "stack(2, false, stop_tokens, true, array_distinct(stop_tokens)) AS (once, hits)"
    usage_counts = (
        stop_words.tokenize(papers)
        .selectExpr(stack_expr)
        .selectExpr("once", "explode(hits) AS word")
        .groupBy("word")
        .agg(
            F.expr("count_if(NOT once) AS occurrences"),
            F.expr("count_if(once) AS papers"),
        )
    )
    return stop_words.merged().join(usage_counts, "word", "left").fillna(0)


def top_grams_removed_by_foreign_lists(
    papers: DataFrame, stop_words: StopWords, k: int
) -> DataFrame:
    """Return the k most frequent n-grams per n that only non-English stop word lists remove.

    `blocked_by` is the n-gram's first token that appears in such a list.
    """
    token_cols = window_columns(max(GRAM_SIZES))
    token_copies = {f"unlisted_{name}": F.col(name) for name in token_cols}
    windows = sliding_windows(papers, [], tokens("title"), len(token_cols))
    windows = stop_words.blank(windows, token_cols, ENGLISH).withColumns(token_copies)
    foreign_stop_tokens = F.array(
        *(F.nullif(name, f"unlisted_{name}") for name in token_cols)
    )
    windows = stop_words.blank(windows, list(token_copies)).withColumn(
        "listed", foreign_stop_tokens
    )

    coalesce_args = ", ".join(
        f"if(n > {i}, listed[{i}], NULL)" for i in range(len(token_cols))
    )
    counts = (
        windows_to_grams(windows, ["listed"], GRAM_SIZES)
        .selectExpr("n", "word", f"coalesce({coalesce_args}) AS blocked_by")
        .where("blocked_by IS NOT NULL")
        .groupBy("n", "word", "blocked_by")
        .count()
    )
    return top_k_by_count(counts, ["n"], ["word"], k)
