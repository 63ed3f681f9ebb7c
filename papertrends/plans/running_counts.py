"""Materialized weekly n-gram counts, used to update keywords incrementally as papers are loaded.

`gram_count` holds every n-gram for every week, with no top-k cutoff. A load appends the counts for
its own titles, and compaction sums those rows. `gram_leader` holds each week's top n-grams and the
total. Counts only increase during a load, so the new top k come from the previous top k and the
load's n-grams, and only those are looked up and ranked. For large loads, most n-grams are pruned
first.

Counts are stored as returned by `count_grams_with_totals`, with totals under a null word, so that
recomputed weeks can be ranked directly from the store. `read_gram_counts` excludes those rows.

Weeks whose papers were changed by any other job are recomputed before the next use. Changing the
stop words or k triggers a full recompute.
"""

from collections import Counter
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.functions.dates import (
    months_overlapping_weeks,
    weeks_overlapping_months,
)
from papertrends.operators.keywords import (
    WEEKLY_TOP_K,
    count_grams_with_totals,
    select_dated_titles,
    leaders_and_totals,
)
from papertrends.operators.ngrams import extract_title_grams
from papertrends.operators.skew import LookupTable
from papertrends.operators.stop_words import StopWords
from papertrends.operators.unions import union_by_name
from papertrends.plans.keyword_upkeep import filter_papers_by_weeks
from papertrends.schemas import WEEK_COLUMN
from papertrends.sources.store import Store, Table
from papertrends.workspace import Staging

SMALL_LOAD_GRAMS = 400_000

_COUNT = "week_start_date date, n int, word string, count bigint"
_GRAM = [WEEK_COLUMN, "n", "word"]
_UNFINISHED = "counted but not ranked"

GRAM_COUNT = Table(
    "gram_count", _COUNT, WEEK_COLUMN, sorted_by=("n", "word"), summed="count"
)
GRAM_LEADER = Table("gram_leader", f"{_COUNT}, total bigint", WEEK_COLUMN)
COUNT_TABLES = (GRAM_COUNT, GRAM_LEADER)


def read_gram_counts(store: Store, weeks: Collection[date] | None = None) -> DataFrame:
    """Read n-gram counts for the given weeks (default: all), as of the last `RunningCounts` update.

    N-grams are unique within a partition, so only weeks with multiple partitions are shuffled for
    aggregation.
    """
    partition_counts = _count_partitions_per_week(store, weeks)
    fragmented_weeks = {week for week, count in partition_counts.items() if count > 1}
    complete_counts = store.read(
        GRAM_COUNT.name, partition_counts.keys() - fragmented_weeks
    ).select(GRAM_COUNT.columns)
    partial_counts = store.read(GRAM_COUNT.name, fragmented_weeks)
    summed_counts = partial_counts.groupBy(*_GRAM).agg(F.sum("count").alias("count"))
    return complete_counts.union(summed_counts).where("word IS NOT NULL")


def _count_partitions_per_week(
    store: Store, weeks: Collection[date] | None
) -> Counter[date]:
    return Counter(week for _, week in store.partitions(GRAM_COUNT.name, weeks))


class RunningCounts:
    """Incrementally maintained n-gram counts for a store that has the `COUNT_TABLES`."""

    def __init__(self, store: Store, stop_words: StopWords, k: int = WEEKLY_TOP_K):
        self._store = store
        self._stop_words = stop_words
        self._k = k
        self.progress = {GRAM_COUNT.name: f"top {k} without {stop_words.fingerprint()}"}

    def catch_up(self) -> None:
        """Recompute stale weeks. Usually there are none, and no data is read."""
        store = self._store
        weeks = weeks_overlapping_months(store.changed_since("paper", GRAM_COUNT.name))
        has_new_settings = (
            store.progress(GRAM_COUNT.name) != self.progress[GRAM_COUNT.name]
        )
        if has_new_settings:
            weeks |= weeks_overlapping_months(store.periods("paper")) | store.periods(
                GRAM_COUNT.name
            )
            weeks |= store.periods(GRAM_LEADER.name)
        if not weeks:
            return
        papers = filter_papers_by_weeks(
            store.read("paper", months_overlapping_weeks(weeks)), weeks
        )
        # The weeks remain stale until their top k are committed. If the job fails between the two
        # commits, the new counts must not be mistaken for counts under the previous settings.
        store.commit(
            {GRAM_COUNT.name: self._counts_and_totals(papers)},
            replaced={GRAM_COUNT.name: weeks},
            progress={GRAM_COUNT.name: _UNFINISHED} if has_new_settings else None,
        )
        leaders = leaders_and_totals(
            store.read(GRAM_COUNT.name, weeks), [WEEK_COLUMN], self._k
        )
        store.commit(
            {GRAM_LEADER.name: leaders}, {GRAM_LEADER.name: weeks}, self.progress
        )

    def additions(
        self, papers: DataFrame, weeks: Collection[date], staging: Staging
    ) -> dict[str, DataFrame]:
        """Return the rows to commit with `progress` and the new papers, which fall in `weeks`.

        The `GRAM_LEADER` rows replace the existing rows for those weeks.
        """
        self.catch_up()
        batch_counts, batch_size = staging.pin_and_measure(
            self._counts_and_totals(papers), F.count("*")
        )
        stored_counts = self._store.read(GRAM_COUNT.name, weeks)
        old_leaders = self._store.read(GRAM_LEADER.name, weeks)
        if batch_size <= SMALL_LOAD_GRAMS:
            deltas = batch_counts
            gram_lookup = LookupTable(batch_counts.select(_GRAM), _GRAM)
        else:
            counts = union_by_name(
                [batch_counts, stored_counts.where("word IS NOT NULL")]
            )
            candidates = staging.pin(self._hopeful(counts, old_leaders, weeks))
            gram_lookup = LookupTable(candidates.select(_GRAM), _GRAM)
            deltas = union_by_name(
                [
                    candidates.where("word IS NULL"),
                    gram_lookup.join_unsalted(batch_counts, "left_semi"),
                ]
            )
        prior_counts = gram_lookup.join_unsalted(stored_counts, "left_semi")
        leader_counts = old_leaders.selectExpr(
            WEEK_COLUMN, "n", "stack(2, word, count, NULL, total) AS (word, old)"
        )
        # A previous top-k n-gram absent from the batch keeps its count; otherwise its sum is higher.
        count_expr = """
            CASE WHEN word IS NOT NULL THEN greatest(sum(count), max(old))
                 ELSE coalesce(sum(count), 0) + coalesce(max(old), 0) END AS count
        """
        merged_counts = (
            union_by_name([deltas, prior_counts, leader_counts])
            .groupBy(*_GRAM)
            .agg(F.expr(count_expr))
        )
        return self._rows(
            batch_counts,
            staging.pin(leaders_and_totals(merged_counts, [WEEK_COLUMN], self._k)),
        )

    def _hopeful(
        self, counts: DataFrame, leaders: DataFrame, weeks: Collection[date]
    ) -> DataFrame:
        """Return the n-grams whose `counts` could reach the top-k threshold, without summing them.

        An n-gram has at most one row in the batch and one in each partition of its week. A sum of m
        rows can only reach the threshold if one row reaches threshold / m. The batch's totals are
        passed through with their `count`.
        """
        max_rows_per_gram = (
            max(_count_partitions_per_week(self._store, weeks).values(), default=0) + 1
        )
        threshold_expr = F.expr(f"if(count(*) < {self._k}, 0, min(count)) AS bar")
        thresholds = leaders.groupBy(WEEK_COLUMN, "n").agg(threshold_expr)
        return (
            counts.join(F.broadcast(thresholds), [WEEK_COLUMN, "n"], "left")
            .where(f"word IS NULL OR count * {max_rows_per_gram} >= coalesce(bar, 0)")
            .selectExpr(*_GRAM, "if(word IS NULL, count, NULL) AS count")
            .distinct()
        )

    def _counts_and_totals(self, papers: DataFrame) -> DataFrame:
        grams = extract_title_grams(
            select_dated_titles(papers), self._stop_words, [WEEK_COLUMN]
        )
        return count_grams_with_totals(grams, [WEEK_COLUMN])

    @staticmethod
    def _rows(counts: DataFrame, leaders: DataFrame) -> dict[str, DataFrame]:
        return {GRAM_COUNT.name: counts, GRAM_LEADER.name: leaders}
