"""Chart queries for notebooks and dashboards, with UI control values passed as arguments."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrends.functions.dates import as_date
from papertrends.operators import leaderboards, trends
from papertrends.operators.flatten import union_child_rows
from papertrends.operators.ngrams import GRAM_SIZES
from papertrends.operators.ranking import with_colour_buckets
from papertrends.schemas import MONTH_COLUMN, WEEK_COLUMN

TOP_WORDS = 30
TREND_LINES = 10
LEADERS = 20


class Charts:
    """Chart queries over the paper, author, journal and keyword tables, such as a store's views.

    `week` defaults to the latest week, and `month` to the month before the latest week's month.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = tables

    def top_words(
        self,
        week: date | str | None = None,
        k: int = TOP_WORDS,
        sizes: Sequence[int] = GRAM_SIZES,
    ) -> DataFrame:
        """Return a week's k most frequent words per n-gram size, for a bar chart or word cloud."""
        ranked = trends.weekly_top_words(
            trends.filter_by_week(self._tables["keyword"], week), k, sizes
        )
        return with_colour_buckets(
            ranked.select(WEEK_COLUMN, "n", "rank", "word", "count"), [WEEK_COLUMN, "n"]
        )

    def all_time_words(
        self, k: int = TOP_WORDS, sizes: Sequence[int] = GRAM_SIZES
    ) -> DataFrame:
        """Return the k most frequent words per n-gram size across all stored weeks."""
        ranked = trends.all_time_top(self._tables["keyword"], k, sizes)
        chart_data = ranked.select("n", "rank", "word", "total_count")
        return with_colour_buckets(chart_data, ["n"], "total_count")

    def trend(
        self,
        week: date | str | None = None,
        k: int = TREND_LINES,
        sizes: Sequence[int] = GRAM_SIZES,
    ) -> DataFrame:
        """Return the weekly shares of a week's top k words, including earlier and later weeks."""
        return trends.top_word_trends_for_week(self._tables["keyword"], k, week, sizes)

    def all_time_trend(
        self, k: int = TREND_LINES, sizes: Sequence[int] = GRAM_SIZES
    ) -> DataFrame:
        """Return the weekly shares of the all-time top k words."""
        return trends.all_time_top_word_trends(self._tables["keyword"], k, sizes)

    def top_journals(
        self, month: date | str | None = None, k: int = LEADERS
    ) -> DataFrame:
        """Return the top k journals by publication count in the month containing the given date."""
        return self._leaders("journal", leaderboards.JOURNAL_LABEL, month, k)

    def top_authors(
        self, month: date | str | None = None, k: int = LEADERS
    ) -> DataFrame:
        """Return the top k authors by publication count in the month containing the given date."""
        return self._leaders("author", leaderboards.AUTHOR_LABEL, month, k)

    def leaders_by_month(self, k: int = LEADERS) -> DataFrame:
        """Return the top k authors and journals for each month, distinguished by `kind`."""
        label_cols_by_table = {
            "author": leaderboards.AUTHOR_LABEL,
            "journal": leaderboards.JOURNAL_LABEL,
        }
        rankings = (
            leaderboards.monthly_leaders(
                self._tables[table], self._tables["paper"], label_cols, k
            )
            for table, label_cols in label_cols_by_table.items()
        )
        return union_child_rows(*rankings).select(
            "kind", MONTH_COLUMN, "rank", "name", "issn", "count"
        )

    def _leaders(
        self, table: str, label_cols: Sequence[str], month: date | str | None, k: int
    ) -> DataFrame:
        if month:
            month_start = F.lit(as_date(month).replace(day=1))
        else:
            month_start = leaderboards.last_month(self._tables["keyword"])
        papers = leaderboards.previous_month_start(
            self._pruned("paper", month_start), month_start
        )
        ranked = leaderboards.monthly_leaders(
            self._pruned(table, month_start), papers, label_cols, k
        )
        return with_colour_buckets(
            ranked.select(MONTH_COLUMN, "rank", *label_cols, "count"), [MONTH_COLUMN]
        )

    def _pruned(self, table: str, month_start: Column) -> DataFrame:
        """Prune other months' partitions. Keep null months, for child rows that predate their paper."""
        df = self._tables[table]
        if MONTH_COLUMN not in df.columns:
            return df
        return df.where((F.col(MONTH_COLUMN) == month_start) | F.isnull(MONTH_COLUMN))
