"""Detect emerging topics: bigrams whose weekly frequency far exceeds their trailing baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertrends.functions.measures import exact
from papertrends.operators.keywords import select_dated_titles, gram_counts
from papertrends.operators.stop_words import StopWords
from papertrends.schemas import WEEK_COLUMN


def detect_bigram_bursts(
    papers: DataFrame,
    stop_words: StopWords,
    prior_weeks: int,
    min_count: int,
    min_lift: int,
) -> DataFrame:
    """Return the (week, bigram) rows whose `count` is at least `min_lift` times `expected`.

    The expected count is based on the bigram's share of the prior weeks. Add-one smoothing of the
    prior count and total keeps `lift` finite for new bigrams. Weeks with no prior data are omitted.
    """
    counts = gram_counts(
        select_dated_titles(papers), stop_words, [WEEK_COLUMN], sizes=[2]
    )
    # Safe to broadcast: one row per calendar week, regardless of the number of papers.
    weekly_totals = (
        counts.groupBy(WEEK_COLUMN)
        .agg(F.sum("count").alias("total"))
        .selectExpr("*", f"explode(sequence(0, {prior_weeks})) AS weeks_later")
        .groupBy(F.expr(f"date_add({WEEK_COLUMN}, 7 * weeks_later) AS {WEEK_COLUMN}"))
        .agg(
            F.expr("sum(total) FILTER (WHERE weeks_later = 0) AS total"),
            F.expr("sum(total) FILTER (WHERE weeks_later > 0) AS prior_total"),
        )
        .where("prior_total > 0")
    )
    prior_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date(WEEK_COLUMN))
        .rangeBetween(-7 * prior_weeks, -1)
    )
    return (
        counts.withColumn(
            "prior_count", F.zeroifnull(F.sum("count").over(prior_window))
        )
        .where(f"count >= {min_count}")
        .join(F.broadcast(weekly_totals), WEEK_COLUMN)
        .selectExpr("*", "prior_count + 1 AS seen", "prior_total + 1 AS out_of")
        .where(
            exact("count") * exact("out_of")
            >= min_lift * exact("total") * exact("seen")
        )
        .withColumn("expected", F.expr("double(total) * seen / out_of"))
        .selectExpr(
            WEEK_COLUMN,
            "word",
            "count",
            "prior_count",
            "expected",
            "count / expected AS lift",
        )
    )
