"""An index of stored keys and titles, used to check a batch without scanning the paper table.

The index is a regular store table with a 128-bit SHA-256 prefix for each key and each title,
hash-partitioned by that digest. A batch reads only the partitions its keys and titles hash to.

Each entry also records its paper's month, which allows partition pruning for key lookups.

Loads, upserts and deletes update the index in the same commit as their papers. Jobs that merge or
retag papers don't need to maintain it: the months they changed are reindexed before its next use.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.functions.dates import distinct_dates, is_in_dates, month_start
from papertrends.operators.skew import LookupTable
from papertrends.schemas import MONTH_COLUMN, PAPER_KEY
from papertrends.sources.store import Periods, Store, Table
from papertrends.workspace import Staging

PAPER_INDEX = Table(
    "paper_index", "digest binary, month_start date", "part", "part int"
)

PAPERS_PER_PART = 1_000_000
MIN_PARTS = 16
MAX_PARTS = 65_536


class _IndexSize(NamedTuple):
    papers: int
    parts: int

    @classmethod
    def fitting(cls, papers: int) -> Self:
        """Size the index for a paper count, doubling partitions when full to limit rehashing."""
        parts = 1 << (papers // PAPERS_PER_PART).bit_length()
        return cls(papers, min(max(parts, MIN_PARTS), MAX_PARTS))


def _build_index_entries(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per key (with a null title) and one row per title (with a null key)."""
    unpivot_expr = "stack(2, api_name, api_id, NULL, NULL, NULL, title) AS (api_name, api_id, title)"
    hash_input = (
        "coalesce('title:' || title, length(api_name) || ':' || api_name || api_id)"
    )
    return (
        df.selectExpr(*keep, unpivot_expr)
        .where("api_id IS NOT NULL OR title IS NOT NULL")
        .withColumn(
            "digest", F.expr(f"substring(unhex(sha2({hash_input}, 256)), 1, 16)")
        )
    )


def _assign_hash_partitions(entries: DataFrame, parts: int) -> DataFrame:
    return entries.withColumn("part", F.pmod(F.hash("digest"), F.lit(parts)))


def _collect_partition_ids(entries: DataFrame) -> list[int]:
    return [
        partition_id for (partition_id,) in entries.select("part").distinct().collect()
    ]


class PaperIndex:
    """The index of a store with a `PAPER_INDEX` table, valid until the store's next commit.

    Instantiating this class builds, refreshes or repartitions the index as needed.
    """

    def __init__(self, store: Store):
        self._store = store
        saved_size = store.progress(PAPER_INDEX.name)
        self._size = (
            _IndexSize(*json.loads(saved_size)) if saved_size else _IndexSize.fitting(0)
        )
        stale_months = store.changed_since("paper", PAPER_INDEX.name)
        if (
            stale_months
            or self._size.parts < _IndexSize.fitting(self._size.papers).parts
        ):
            self._size = _IndexSize.fitting(store.read("paper").count())
            retained = store.read(PAPER_INDEX.name).where(
                ~is_in_dates(MONTH_COLUMN, stale_months)
            )
            rebuilt = _build_index_entries(
                store.read("paper", stale_months), [MONTH_COLUMN]
            ).select(PAPER_INDEX.columns)
            entries = retained.select(PAPER_INDEX.columns).union(rebuilt.distinct())
            store.commit(
                {PAPER_INDEX.name: _assign_hash_partitions(entries, self._size.parts)},
                replaced={PAPER_INDEX.name: store.periods(PAPER_INDEX.name)},
                progress={PAPER_INDEX.name: json.dumps(self._size)},
            )

    def taken(self, candidates: DataFrame, staging: Staging) -> DataFrame:
        """Return the candidate keys and titles that already exist, each in a separate row.

        For these candidates, `admission` can use the result instead of the paper table.
        """
        return staging.pin(self._found(candidates, staging).select(*PAPER_KEY, "title"))

    def months_of(self, keys: DataFrame, staging: Staging) -> Periods:
        """Return the months that may contain a paper, author or journal row for the given keys.

        Child rows are stored in their paper's month, or in the null partition if they arrived
        without it.
        """
        lookup_keys = keys.selectExpr(*PAPER_KEY, "string(NULL) AS title")
        return {None, *distinct_dates(self._found(lookup_keys, staging), MONTH_COLUMN)}

    def additions(self, papers: DataFrame) -> tuple[DataFrame, str]:
        """Return the index rows and progress value to commit together with new papers."""
        entries = _build_index_entries(
            papers.withColumn(MONTH_COLUMN, month_start("published_date")),
            [MONTH_COLUMN],
        )
        new_size = self._size._replace(papers=self._size.papers + papers.count())
        return _assign_hash_partitions(entries, new_size.parts), json.dumps(new_size)

    def removals(
        self, deleted: DataFrame, remaining: DataFrame, staging: Staging
    ) -> tuple[DataFrame, Periods, str]:
        """Return the replacement rows, affected partition ids and index progress for a delete.

        `remaining` holds the other papers in the deleted papers' months. A title stays indexed if
        one of them shares it, which can happen with imported papers.
        """
        deleted_entries = staging.pin(
            _build_index_entries(deleted, [MONTH_COLUMN]).distinct()
        )
        title_lookup = LookupTable(
            deleted_entries.select("title").dropna().distinct(), ["title"]
        )
        shared = _build_index_entries(
            title_lookup.join(remaining, PAPER_KEY, "left_semi"), [MONTH_COLUMN]
        )
        still_referenced = shared.select(PAPER_INDEX.columns).distinct()
        obsolete = deleted_entries.select(PAPER_INDEX.columns).subtract(
            still_referenced
        )
        obsolete = staging.pin(_assign_hash_partitions(obsolete, self._size.parts))
        partition_ids = _collect_partition_ids(obsolete)
        retained = (
            self._store.read(PAPER_INDEX.name, partition_ids)
            .select(obsolete.columns)
            .subtract(obsolete)
        )
        new_size = self._size._replace(papers=self._size.papers - deleted.count())
        return retained, partition_ids, json.dumps(new_size)

    def _found(self, candidates: DataFrame, staging: Staging) -> DataFrame:
        requested = staging.pin(
            _assign_hash_partitions(
                _build_index_entries(candidates).distinct(), self._size.parts
            )
        )
        stored = self._store.read(
            PAPER_INDEX.name, _collect_partition_ids(requested)
        ).select("digest", MONTH_COLUMN)
        # No hot keys to salt: a title has one entry per month, however many papers share it.
        return LookupTable(requested, ["digest"]).join_unsalted(stored)
