"""Delete, upsert and repair jobs for stored rows.

Each job finds the affected months from a few narrow columns, rewrites only those months, and
commits all tables atomically. All jobs are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.functions.identifiers import is_versioned
from papertrends.functions.missing import LEGACY_NULL, legacy_nan_to_null
from papertrends.operators.admission import prepare_candidates
from papertrends.operators.skew import LookupTable, spread_by_row_position
from papertrends.plans.loading import add_papers, admit_to_store, to_table_rows
from papertrends.plans.paper_index import PAPER_INDEX, PaperIndex
from papertrends.schemas import ATOM_SOURCE, JSON_SOURCE, PAPER_KEY
from papertrends.sources.store import Periods, Store
from papertrends.workspace import Staging, save_result

PAPER_TABLES = ("paper", "author", "journal")

_REFRESHED_COLUMNS = ("doi", "publisher")
_LEGACY_NULL_COLUMNS = {
    "paper": ("doi", "publisher"),
    "author": ("name",),
    "journal": ("name", "issn"),
}


def _join_keys(df: DataFrame, key_lookup: LookupTable, how: str) -> DataFrame:
    return key_lookup.join(
        df, spread_by_row_position("name") if "name" in df.columns else PAPER_KEY, how
    )


def _get_paper_index(store: Store) -> PaperIndex | None:
    return PaperIndex(store) if PAPER_INDEX.name in store.tables else None


def _read_rows_by_keys(
    store: Store, key_lookup: LookupTable, months: Periods | None
) -> dict[str, DataFrame]:
    return {
        name: _join_keys(store.read(name, months), key_lookup, "left_semi")
        for name in PAPER_TABLES
    }


def find_rows_to_delete(store: Store, requests: DataFrame) -> dict[str, DataFrame]:
    """Return the paper, author and journal rows that `delete_papers` would delete for these keys.

    If the store has an index, only the months containing those papers are read.
    """
    requested_keys = save_result(
        requests.select(PAPER_KEY).distinct(), "requested-keys"
    )
    with Staging(store.spark) as staging:
        index = _get_paper_index(store)
        months = index.months_of(requested_keys, staging) if index else None
    return _read_rows_by_keys(store, LookupTable(requested_keys, PAPER_KEY), months)


def delete_papers(store: Store, requests: DataFrame) -> None:
    """Delete the paper, author and journal rows with a requested key. Keywords are unchanged.

    If the store has an index, only the months containing those papers are read, and only the index
    partitions containing their keys and titles are rewritten.
    """
    with Staging(store.spark) as staging:
        requested_keys = staging.pin(requests.select(PAPER_KEY).distinct())
        key_lookup = LookupTable(requested_keys, PAPER_KEY)
        index = _get_paper_index(store)
        matched = _read_rows_by_keys(
            store,
            key_lookup,
            index.months_of(requested_keys, staging) if index else None,
        )
        affected_periods = store.periods_of(matched)
        progress = {}
        remaining = {
            table: _join_keys(store.read(table, months), key_lookup, "left_anti")
            for table, months in affected_periods.items()
        }
        if index and "paper" in affected_periods:
            index_name = PAPER_INDEX.name
            index_update = index.removals(matched["paper"], remaining["paper"], staging)
            (
                remaining[index_name],
                affected_periods[index_name],
                progress[index_name],
            ) = index_update
        store.commit(remaining, affected_periods, progress)


def upsert_papers(store: Store, works: DataFrame) -> None:
    """Upsert the latest work for each key into the store.

    Existing papers are updated with the work's DOI and publisher where these are not null. Other
    works are inserted with their child rows, unless their title is already in use. If the store has
    an index, only the months containing the matching papers are read.
    """
    latest_fetches = (
        works.where("id IS NOT NULL")
        .groupBy("api_name", "id")
        .agg(F.max("seq").alias("seq"))
    )
    with Staging(store.spark) as staging:
        latest = staging.pin(
            prepare_candidates(works.join(latest_fetches, "seq", "left_semi"))
        )
        updates = latest.selectExpr(
            *PAPER_KEY, *(f"{c} AS new_{c}" for c in _REFRESHED_COLUMNS)
        )
        merged_columns = {
            column: F.coalesce(f"new_{column}", column) for column in _REFRESHED_COLUMNS
        }
        has_changed = F.array(*merged_columns.values()) != F.array(*merged_columns)
        index = _get_paper_index(store)
        papers = store.read(
            "paper", index.months_of(latest, staging) if index else None
        )
        affected_periods = store.periods_of(
            {"paper": papers.join(updates, PAPER_KEY).where(has_changed)}
        )

        accepted = admit_to_store(store, latest, staging).accepted
        rows_by_table = to_table_rows(accepted)
        papers_to_rewrite = store.read("paper", affected_periods.get("paper", ())).join(
            updates, PAPER_KEY, "left"
        )
        rows_by_table["paper"] = rows_by_table["paper"].unionByName(
            papers_to_rewrite.withColumns(merged_columns), allowMissingColumns=True
        )
        add_papers(store, accepted, rows_by_table, replaced=affected_periods)


def find_mistagged_preprints(papers: DataFrame) -> DataFrame:
    """Return the keys of preprints tagged with the JSON source whose correct key is unused."""
    existing_atom_ids = papers.where(F.col("api_name") == ATOM_SOURCE).select("api_id")
    mistagged = papers.where(
        (F.col("api_name") == JSON_SOURCE) & is_versioned("api_id")
    )
    return mistagged.join(existing_atom_ids, "api_id", "left_anti").select(PAPER_KEY)


def repair_legacy(store: Store) -> None:
    """Convert 'NaN' back to null, and retag mistagged preprints and their child rows."""
    with Staging(store.spark) as staging:
        mistagged = find_mistagged_preprints(store.read("paper")).withColumn(
            "move", F.lit(True)
        )
        retag_lookup = LookupTable(staging.pin(mistagged), PAPER_KEY)

        def read_with_retag_flag(
            table: str, months: Periods | None = None
        ) -> DataFrame:
            return _join_keys(store.read(table, months), retag_lookup, "left")

        rows_to_repair = {
            table: read_with_retag_flag(table).where(
                f"move OR '{LEGACY_NULL}' IN ({', '.join(columns)})"
            )
            for table, columns in _LEGACY_NULL_COLUMNS.items()
        }
        affected_periods = store.periods_of(rows_to_repair)
        repaired = {
            table: read_with_retag_flag(table, months)
            .withColumns(
                {name: legacy_nan_to_null(name) for name in _LEGACY_NULL_COLUMNS[table]}
            )
            .withColumn("api_name", F.expr(f"if(move, '{ATOM_SOURCE}', api_name)"))
            for table, months in affected_periods.items()
        }
        store.commit(repaired, replaced=affected_periods)
