"""Streaming jobs that maintain top-k rankings. All late data is accepted, so there is no watermark.

Counts never decrease, so an entry can enter a ranking only in a batch that updates its count. The
new top k can therefore be computed from the previous top k and the updated entries, and a batch's
cost scales with its updates rather than the full history. Each job must be its table's only writer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from papertrends.functions.dates import distinct_dates
from papertrends.functions.measures import percentage
from papertrends.operators.keywords import (
    WEEKLY_TOP_K,
    count_grams_with_totals,
    select_dated_titles,
    leaders_and_totals,
)
from papertrends.operators.leaderboards import JOURNAL_LABEL, monthly_counts
from papertrends.operators.ngrams import extract_title_grams
from papertrends.operators.ranking import top_k_by_count
from papertrends.operators.stop_words import StopWords
from papertrends.schemas import MONTH_COLUMN, WEEK_COLUMN
from papertrends.sources.store import Store, Table
from papertrends.streaming.runner import start
from papertrends.workspace import Staging

SLIDING_KEYWORD = Table(
    "sliding_keyword",
    "window_start date, window_end date, rank int, word string, count bigint",
    "window_start",
)
LEADERBOARD = Table(
    "leaderboard",
    "kind string, month_start date, rank int, name string, issn string, count bigint",
    MONTH_COLUMN,
)
MENTION_COUNT = Table(
    "mention_count",
    "kind string, month_start date, name string, issn string, count bigint",
    MONTH_COLUMN,
)

LIST_LENGTH = 20


def _merge_top_k(
    current_top_k: DataFrame,
    changed: DataFrame,
    groups: Sequence[str],
    labels: Sequence[str],
    k: int,
) -> DataFrame:
    """Merge updated counts into the top k. Taking each entry's max count makes this idempotent."""
    grouped = current_top_k.unionByName(changed, allowMissingColumns=True).groupBy(
        *groups, *labels
    )
    return top_k_by_count(grouped.agg(F.max("count").alias("count")), groups, labels, k)


def track_weekly_keywords(
    store: Store,
    stop_words: StopWords,
    papers: DataFrame,
    checkpoint: str,
    interval: str | None = None,
    k: int = WEEKLY_TOP_K,
) -> StreamingQuery:
    """Incrementally update the keyword table to reflect all papers streamed so far."""

    def process_batch(counts: DataFrame, _: int) -> None:
        with Staging(store.spark) as staging:
            changed = staging.pin(leaders_and_totals(counts, [WEEK_COLUMN], k))
            weeks = distinct_dates(changed, WEEK_COLUMN)
            candidates = store.read("keyword", weeks).unionByName(
                changed, allowMissingColumns=True
            )
            merged_counts = (
                candidates.withColumn(
                    "total", F.max("total").over(Window.partitionBy(WEEK_COLUMN, "n"))
                )
                .groupBy(WEEK_COLUMN, "n", "total", "word")
                .agg(
                    F.max("count").alias("count"),
                    F.max("week_percentage").alias("old_share"),
                )
            )
            # An n-gram size absent from the batch has no new total, so keep its old percentages.
            week_percentage = F.coalesce(percentage("count", "total"), "old_share")
            top_keywords = top_k_by_count(
                merged_counts, [WEEK_COLUMN, "n"], ["word"], k
            )
            keyword_rows = top_keywords.withColumn("week_percentage", week_percentage)
            store.commit({"keyword": keyword_rows}, replaced={"keyword": weeks})

    ngrams = extract_title_grams(select_dated_titles(papers), stop_words, [WEEK_COLUMN])
    return start(
        count_grams_with_totals(ngrams, [WEEK_COLUMN]),
        checkpoint,
        process_batch,
        interval,
    )


def track_sliding_bigrams(
    store: Store,
    stop_words: StopWords,
    papers: DataFrame,
    checkpoint: str,
    interval: str | None = None,
    weeks: int = 4,
    k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Maintain `SLIDING_KEYWORD`: the top bigrams in multi-week windows starting every Monday."""
    table = SLIDING_KEYWORD.name
    window_columns = ["window_start", "window_end"]

    def process_batch(counts: DataFrame, _: int) -> None:
        with Staging(store.spark) as staging:
            changed = staging.pin(top_k_by_count(counts, window_columns, ["word"], k))
            window_starts = distinct_dates(changed, "window_start")
            top_bigrams = _merge_top_k(
                store.read(table, window_starts), changed, window_columns, ["word"], k
            )
            store.commit({table: top_bigrams}, replaced={table: window_starts})

    bigrams = (
        extract_title_grams(
            select_dated_titles(papers), stop_words, [WEEK_COLUMN], sizes=[2]
        )
        .selectExpr("*", f"explode(sequence(0, {weeks - 1})) AS weeks_back")
        .selectExpr("word", f"date_sub({WEEK_COLUMN}, 7 * weeks_back) AS window_start")
        .withColumn("window_end", F.date_add("window_start", 7 * weeks - 1))
    )
    return start(
        bigrams.groupBy(*window_columns, "word").count(),
        checkpoint,
        process_batch,
        interval,
    )


def track_monthly_leaders(
    store: Store,
    papers: DataFrame,
    children: DataFrame,
    checkpoint: str,
    interval: str | None = None,
    k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Maintain `LEADERBOARD` from a `union_child_rows` stream, joining static `papers` for dates.

    A stateful query can't split a skewed key in the join with the papers, so each micro-batch is
    joined and aggregated as a batch query. Its counts are appended to `MENTION_COUNT` in the same
    commit as its batch ID, which is used to detect replays.
    """
    group_columns = ["kind", MONTH_COLUMN]
    key_columns = ["kind", MONTH_COLUMN, *JOURNAL_LABEL]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if store.progress(checkpoint) == str(batch_id):
            return
        with Staging(store.spark) as staging:
            batch_counts = staging.pin(
                monthly_counts(batch, papers, ["kind", *JOURNAL_LABEL])
            )
            months = distinct_dates(batch_counts, MONTH_COLUMN)
            stored_counts = store.read(MENTION_COUNT.name, months)
            join_condition = [
                stored_counts[column].eqNullSafe(batch_counts[column])
                for column in key_columns
            ]
            prior_counts = stored_counts.join(
                batch_counts, join_condition, "left_semi"
            ).select(batch_counts.columns)
            changed = (
                prior_counts.union(batch_counts)
                .groupBy(key_columns)
                .agg(F.sum("count").alias("count"))
            )
            leaderboard = _merge_top_k(
                store.read(LEADERBOARD.name, months),
                changed,
                group_columns,
                JOURNAL_LABEL,
                k,
            )
            store.commit(
                {MENTION_COUNT.name: batch_counts, LEADERBOARD.name: leaderboard},
                replaced={LEADERBOARD.name: months},
                progress={checkpoint: str(batch_id)},
            )

    return start(children, checkpoint, process_batch, interval)
