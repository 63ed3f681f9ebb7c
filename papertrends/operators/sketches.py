"""Estimates from mergeable sketches. Tasks shuffle fixed-size summaries instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrends.functions.dates import month_start, published_date
from papertrends.functions.missing import is_present
from papertrends.operators.keywords import select_dated_titles
from papertrends.operators.leaderboards import UNKNOWN_PUBLISHER
from papertrends.operators.ngrams import extract_title_grams
from papertrends.operators.skew import join_children
from papertrends.operators.stop_words import StopWords
from papertrends.schemas import MONTH_COLUMN, PAPER_KEY, WEEK_COLUMN

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14

# Tracking 4,096 items overestimates any count by at most 0.05% of the total, so fewer than 1,000
# items can reach the minimum support of 1/500.
TRACKED_GRAMS = 4_096
REPORTED_GRAMS = 1_000
INVERSE_MIN_SUPPORT = 500

LAG_PERCENTILES = (50, 90, 99)

_MERGE_BUCKETS = 64


def _aggregate_sketches(
    df: DataFrame, group_by: Sequence[str], build: Column, merge: Column
) -> DataFrame:
    """Return a `sketch` and the exact row count (`total`) for each group.

    Sketches are merged in two stages so that no task receives all partial sketches of a large group.
    """
    bucket = (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane")
    partial = df.groupBy(*group_by, bucket).agg(
        build.alias("sketch"), F.count("*").alias("total")
    )
    return partial.groupBy(*group_by).agg(
        merge.alias("sketch"), F.sum("total").alias("total")
    )


def _build_hll_sketches(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    # Hash the values first because the sketch would otherwise ignore empty strings.
    build = F.hll_sketch_agg(F.xxhash64(value_column), HLL_BITS)
    return _aggregate_sketches(df, group_by, build, F.hll_union_agg("sketch"))


def estimate_frequent_grams(papers: DataFrame, stop_words: StopWords) -> DataFrame:
    """Estimate the frequent n-grams for each week and n.

    The result includes every n-gram with a share of at least 0.2%, and none below 0.15%.
    """
    sketches = _aggregate_sketches(
        extract_title_grams(select_dated_titles(papers), stop_words, [WEEK_COLUMN]),
        [WEEK_COLUMN, "n"],
        build=F.expr(f"approx_top_k_accumulate(word, {TRACKED_GRAMS})"),
        merge=F.expr(f"approx_top_k_combine(sketch, {TRACKED_GRAMS})"),
    )
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {REPORTED_GRAMS})) AS (word, estimated_count)"
    estimates = sketches.selectExpr(
        WEEK_COLUMN, "n", top_k_sql, "total AS total_week_count"
    )
    return estimates.where(
        f"estimated_count * {INVERSE_MIN_SUPPORT} >= total_week_count"
    )


def estimate_vocabulary_growth(papers: DataFrame, stop_words: StopWords) -> DataFrame:
    """Estimate the weekly and cumulative distinct n-gram counts for each week and n."""
    grams = extract_title_grams(select_dated_titles(papers), stop_words, [WEEK_COLUMN])
    cumulative_window = Window.partitionBy("n").orderBy(WEEK_COLUMN)
    return _build_hll_sketches(grams, [WEEK_COLUMN, "n"], "word").select(
        WEEK_COLUMN,
        "n",
        F.col("total").alias("occurrences"),
        F.hll_sketch_estimate("sketch").alias("week_grams"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "grams_so_far"
        ),
    )


def estimate_active_authors(authors: DataFrame, papers: DataFrame) -> DataFrame:
    """Count author rows and estimate distinct names per month, per year and overall."""
    dated = papers.where("published_date IS NOT NULL")
    months = dated.select(*PAPER_KEY, month_start("published_date").alias(MONTH_COLUMN))
    mentions = join_children(authors.where(is_present("name")), months)
    periods = F.array(
        F.date_format(MONTH_COLUMN, "yyyy-MM"),
        F.date_format(MONTH_COLUMN, "yyyy"),
        F.lit("all"),
    )
    return (
        _build_hll_sketches(mentions, [MONTH_COLUMN], "name")
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("total").alias("author_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimated_authors"),
        )
    )


def arrival_lag_quantiles(works: DataFrame) -> DataFrame:
    """Compute quantiles of the days from publication to staging, per source and publisher.

    Lags are whole days, so their histogram is a small, mergeable and exact summary.
    """
    group_by = ["api_name", "publisher"]
    lags = works.select(
        "api_name",
        F.expr(f"coalesce(nullif(publisher, ''), '{UNKNOWN_PUBLISHER}') AS publisher"),
        F.datediff(F.col("staged_at").cast("date"), published_date("published")).alias(
            "days"
        ),
    )
    group_window = Window.partitionBy(*group_by)
    quantiles = [
        F.expr(
            f"min(days) FILTER (WHERE 100 * up_to >= {percent} * works) AS p{percent}_days"
        )
        for percent in LAG_PERCENTILES
    ]
    return (
        lags.where("days IS NOT NULL")
        .groupBy(*group_by, "days")
        .count()
        .withColumn("works", F.sum("count").over(group_window))
        .withColumn("up_to", F.sum("count").over(group_window.orderBy("days")))
        .groupBy(*group_by, "works")
        .agg(*quantiles, F.max("days").alias("max_days"))
    )
