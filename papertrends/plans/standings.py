"""Monthly author and journal leaderboards, materialized as a store table.

Charts query them far more often than past months change. Reading them needs no join or shuffle,
and after a load, delete or merge only the changed months are re-ranked.
"""

from datetime import date

from pyspark.sql import DataFrame

from papertrends.functions.dates import as_date, distinct_dates
from papertrends.operators.skew import LookupTable
from papertrends.operators.unions import union_by_name
from papertrends.plans.charts import LEADERS, Charts
from papertrends.schemas import MONTH_COLUMN, PAPER_KEY
from papertrends.sources.store import Store, Table

MONTHLY_LEADER = Table(
    "monthly_leader",
    "kind string, month_start date, rank int, name string, issn string, count bigint",
    MONTH_COLUMN,
    sorted_by=("kind", "rank"),
)

_CHILD_TABLES = ("author", "journal")


def _months_with_undated_children(store: Store) -> set[date]:
    """Return the months of papers whose child rows arrived first and so have a null month."""
    if not any(store.partitions(table, [None]) for table in _CHILD_TABLES):
        return set()
    undated_keys = union_by_name(
        store.read(table, [None]).select(PAPER_KEY) for table in _CHILD_TABLES
    )
    parents = LookupTable(undated_keys.distinct(), PAPER_KEY).join(
        store.read("paper"), PAPER_KEY
    )
    return set(distinct_dates(parents, MONTH_COLUMN)) - {None}


def refresh_leaderboards(store: Store, k: int = LEADERS) -> set[date]:
    """Re-rank stale months in one commit and return those months.

    The table keeps the largest k requested so far; a larger k re-ranks all months. If nothing has
    changed, no data is read or written. A change to child rows in the null partition costs one scan
    of the paper keys. Requires the `MONTHLY_LEADER` table.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    job = MONTHLY_LEADER.name
    max_k = int(store.progress(job) or 0)
    months = {
        month for table in _CHILD_TABLES for month in store.changed_since(table, job)
    }
    if k > max_k:
        months = store.periods("paper") | store.periods(job)
    elif None in months:
        months |= _months_with_undated_children(store)
    months.update(store.changed_since("paper", job))
    if not months:
        return set()
    months.discard(None)
    max_k = max(max_k, k)
    tables = {table: store.read(table, [*months, None]) for table in _CHILD_TABLES}
    leaderboards = Charts(
        {**tables, "paper": store.read("paper", months)}
    ).leaders_by_month(max_k)
    store.commit(
        {job: leaderboards}, replaced={job: months}, progress={job: str(max_k)}
    )
    return months


def leaders(
    store: Store, month: date | str | None = None, k: int = LEADERS
) -> DataFrame:
    """Refresh and return the top k authors and journals for a date's month, or for every month."""
    refresh_leaderboards(store, k)
    months = [as_date(month).replace(day=1)] if month else None
    leaderboards = store.read(MONTHLY_LEADER.name, months)
    return leaderboards.where(f"rank <= {k}").select(MONTHLY_LEADER.columns)
