"""Forecast a keyword's next weekly share."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertrends.functions.missing import is_finite
from papertrends.operators.ngrams import GRAM_SIZES
from papertrends.schemas import WEEK_COLUMN

LOOKBACK_WINDOW = 7

# Candidate weights for the last observed share; the rolling median gets the remaining weight.
LAST_SHARE_WEIGHTS = (1.0, 0.8, 0.6, 0.4, 0.2, 0.0)


def _weighted_forecast_sql(weight: float | str) -> str:
    return f"greatest({weight} * previous + (1 - {weight}) * usual, 0)"


def _with_history(keywords: DataFrame) -> DataFrame:
    """Add each word's `previous` share and rolling median (`usual`). Drop rows with no history."""
    prior_window = (
        Window.partitionBy("word")
        .orderBy(WEEK_COLUMN)
        .rowsBetween(-LOOKBACK_WINDOW, -1)
    )
    return (
        keywords.withColumn("recent", F.collect_list("actual").over(prior_window))
        .where("size(recent) > 0")
        .withColumn("ordered", F.sort_array("recent"))
        .selectExpr(
            *keywords.columns,
            f"least(greatest(n, 1), {max(GRAM_SIZES)}) AS gram_size",
            "element_at(recent, -1) AS previous",
            "ordered[(size(recent) - 1) div 2] / 2 + ordered[size(recent) div 2] / 2 AS usual",
        )
    )


def _fit_weights(history: DataFrame) -> DataFrame:
    """Select the weight with the lowest absolute error in prior weeks, per week and n-gram size."""
    # Decimal sums are order-independent, which makes the selected weight deterministic.
    errors = [
        F.expr(
            f"sum(try_cast(abs(actual - {_weighted_forecast_sql(weight)}) AS decimal(20, 8))) AS error_{i}"
        )
        for i, weight in enumerate(LAST_SHARE_WEIGHTS)
    ]
    weekly_window = Window.partitionBy("gram_size").orderBy(WEEK_COLUMN)
    prior_window = weekly_window.rowsBetween(Window.unboundedPreceding, -1)
    candidates = [
        F.struct(
            F.sum(f"error_{i}").over(prior_window).alias("error"),
            F.lit(i).alias("preference"),
            F.lit(weight).alias("weight"),
        )
        for i, weight in enumerate(LAST_SHARE_WEIGHTS)
    ]
    best_weight = F.array_min(F.array(*candidates))["weight"]
    weekly_errors = history.groupBy(WEEK_COLUMN, "gram_size").agg(*errors)
    return weekly_errors.select(WEEK_COLUMN, "gram_size", best_weight.alias("weight"))


def backtest(keywords: DataFrame, test_weeks: int) -> DataFrame:
    """Return each word's `actual`, `previous` and `forecast` share for the latest `test_weeks`.

    The forecast is a weighted average of the last observed share and the rolling median, which is
    robust to short bursts. Each week's weight is fitted on prior weeks only. Weeks in which a word
    has no row are skipped rather than treated as zero.
    """
    shares = keywords.where(is_finite("week_percentage")).selectExpr(
        WEEK_COLUMN, "word", "n", "week_percentage AS actual"
    )
    latest_weeks = (
        shares.select(WEEK_COLUMN)
        .distinct()
        .orderBy(F.desc(WEEK_COLUMN))
        .limit(test_weeks)
    )
    history = _with_history(shares)
    return (
        history.where(
            F.col(WEEK_COLUMN) >= latest_weeks.agg(F.min(WEEK_COLUMN)).scalar()
        )
        .join(F.broadcast(_fit_weights(history)), [WEEK_COLUMN, "gram_size"])
        .selectExpr(
            WEEK_COLUMN,
            "word",
            "n",
            "actual",
            "previous",
            f"{_weighted_forecast_sql('weight')} AS forecast",
        )
    )
