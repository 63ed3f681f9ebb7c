"""Deduplicate the store so that a work with multiple records is counted once.

The `paper_alias` table maps every key removed by a merge to its surviving paper. Aliases always
resolve in a single lookup, even after repeated merges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.functions.dates import month_start
from papertrends.operators import survivors
from papertrends.operators.skew import LookupTable, spread_by_row_position
from papertrends.operators.survivors import LEAD_KEY
from papertrends.operators.unions import union_by_name
from papertrends.schemas import MONTH_COLUMN, PAPER_KEY
from papertrends.sources.store import Periods, Store, Table
from papertrends.workspace import Staging

# An alias is stored in the month partition of the paper it replaces.
PAPER_ALIAS = Table(
    "paper_alias",
    "api_name string, api_id string, lead_api_name string, lead_api_id string",
    MONTH_COLUMN,
    "month_start date",
)

# The months to overwrite in a table, and the rows to write to it.
_Rewrite = tuple[Periods, DataFrame]


def _get_affected_months(store: Store, table: str, df: DataFrame) -> Periods:
    return store.periods_of({table: df}).get(table, ())


def _plan_paper_rewrite(
    store: Store, duplicates: DataFrame, months: Periods
) -> _Rewrite:
    unique_papers = store.read("paper", months).join(duplicates, PAPER_KEY, "left_anti")
    return months, union_by_name([unique_papers, survivors.merged_papers(duplicates)])


def _plan_child_rewrite(
    store: Store,
    table: str,
    duplicates: DataFrame,
    duplicate_months: Periods,
    staging: Staging,
) -> _Rewrite:
    """Return the months to overwrite and the rows to write for a child table.

    Child rows are stored in their paper's month, or in the null partition if they arrived without
    it. The planned moves therefore identify the affected months, and only the null partition has
    to be searched.
    """
    children = store.read(table, {None, *duplicate_months})
    salt_columns = spread_by_row_position("name")
    moves, move_months = staging.pin_and_measure(
        survivors.plan_child_moves(duplicates, children, staging),
        F.collect_set(month_start("published_date")),
    )
    move_lookup = LookupTable(moves.drop("published_date"), PAPER_KEY)
    undated = move_lookup.join(store.read(table, [None]), salt_columns, "left_semi")
    months = {*move_months, *_get_affected_months(store, table, undated)}
    updates = {
        key: F.coalesce(lead_key, key) for key, lead_key in zip(PAPER_KEY, LEAD_KEY)
    }
    updates[MONTH_COLUMN] = F.when(
        F.col("passes_on"), month_start("lead_date")
    ).otherwise(F.col(MONTH_COLUMN))
    flagged = move_lookup.join(store.read(table, months), salt_columns, "left")
    return months, flagged.where("passes_on IS NOT FALSE").withColumns(updates)


def _plan_alias_rewrite(store: Store, duplicates: DataFrame) -> _Rewrite:
    """Add new aliases, repoint those whose target is removed, and drop those of re-merged keys."""
    removed = duplicates.where("NOT is_lead")
    redirects = removed.select(*PAPER_KEY, F.struct(*LEAD_KEY)).toDF(
        *LEAD_KEY, "onward"
    )
    redirect_lookup = LookupTable(redirects, LEAD_KEY)
    merged_keys = duplicates.selectExpr(*PAPER_KEY, "true AS ends")

    def read_flagged_aliases(months: Periods | None = None) -> DataFrame:
        with_redirects = redirect_lookup.join(
            store.read(PAPER_ALIAS.name, months), PAPER_KEY, "left"
        )
        return with_redirects.join(merged_keys, PAPER_KEY, "left")

    months = _get_affected_months(
        store,
        PAPER_ALIAS.name,
        read_flagged_aliases().where("ends OR onward IS NOT NULL"),
    )
    new_targets = {name: F.coalesce(f"onward.{name}", name) for name in LEAD_KEY}
    retained = (
        read_flagged_aliases(months).where("ends IS NULL").withColumns(new_targets)
    )
    return months, union_by_name(
        df.select(PAPER_ALIAS.stored_columns) for df in (retained, removed)
    )


def merge_duplicates(store: Store) -> None:
    """Replace each `identity.paper_groups` group with its `survivors`, and alias the old keys.

    Only months containing duplicates are rewritten, and papers, child rows and aliases are
    committed atomically. Orphaned child rows are kept. Nothing is written if there are no
    duplicates. Requires the `PAPER_ALIAS` table.
    """
    with Staging(store.spark) as staging:
        duplicates = survivors.find_duplicates(store.read("paper"), staging)
        duplicate_months = _get_affected_months(store, "paper", duplicates)
        if not duplicate_months:
            return
        rewrites = {
            "paper": _plan_paper_rewrite(store, duplicates, duplicate_months),
            "author": _plan_child_rewrite(
                store, "author", duplicates, duplicate_months, staging
            ),
            "journal": _plan_child_rewrite(
                store, "journal", duplicates, duplicate_months, staging
            ),
            PAPER_ALIAS.name: _plan_alias_rewrite(store, duplicates),
        }
        store.commit(
            {table: df for table, (_, df) in rewrites.items()},
            replaced={table: months for table, (months, _) in rewrites.items()},
        )


def with_current_keys(store: Store, df: DataFrame) -> DataFrame:
    """Resolve paper keys removed by merges to their current keys, e.g. in deletion requests.

    A key that was reloaded after its merge identifies a paper again and is left unchanged.
    """
    aliases = store.read(PAPER_ALIAS.name).join(
        store.read("paper"), PAPER_KEY, "left_anti"
    )
    alias_lookup = LookupTable(aliases.select(PAPER_ALIAS.columns), PAPER_KEY)
    resolved_keys = {
        key: F.coalesce(lead_key, key) for key, lead_key in zip(PAPER_KEY, LEAD_KEY)
    }
    return (
        alias_lookup.join(df, spread_by_row_position(), "left")
        .withColumns(resolved_keys)
        .select(df.columns)
    )
