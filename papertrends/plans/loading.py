"""Store ingestion: import existing tables and load batches of works.

Each load is one atomic commit, so a paper and its child rows become visible together. Loads are
idempotent: reloaded works conflict with stored papers, so nothing is added.
"""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends import schemas
from papertrends.functions.dates import distinct_dates, month_start
from papertrends.operators import language
from papertrends.operators.admission import (
    AdmissionResult,
    admit_candidates,
    prepare_candidates,
)
from papertrends.operators.flatten import author_rows, journal_rows
from papertrends.operators.screening import (
    RUN_WEEK_ORDER,
    defect,
    page_candidates,
    requested_works,
)
from papertrends.operators.skew import join_children
from papertrends.operators.stop_words import StopWords
from papertrends.plans.paper_index import PAPER_INDEX, PaperIndex
from papertrends.schemas import MONTH_COLUMN, PAPER_KEY
from papertrends.sources.store import Periods, Store, Table
from papertrends.workspace import Staging, save_result

LANGUAGE_PROFILE = Table(
    "language_profile", schemas.LANGUAGE_PROFILE_SCHEMA, "trained_on", "trained_on date"
)

_DAILY_PROGRESS_KEY = "daily_batches"


def with_store_columns(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add the store's internal columns to paper, author, journal or keyword tables."""
    result = dict(tables)
    if "paper" in result:
        store_cols = {
            MONTH_COLUMN: month_start("published_date"),
            "seq": F.lit(None).cast("bigint"),
        }
        result["paper"] = result["paper"].withColumns(store_cols)
    for child in result.keys() & {"author", "journal"}:
        result[child] = join_children(
            result[child], result["paper"].select(*PAPER_KEY, MONTH_COLUMN), "left"
        )
    return result


def import_tables(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Import paper, author, journal or keyword tables as is into a new store."""
    if any(store.partitions(table) for table in tables):
        raise ValueError(
            f"{store.location} already holds data, which an import would repeat."
        )
    store.commit(with_store_columns(tables))


def to_table_rows(accepted: DataFrame) -> dict[str, DataFrame]:
    """Convert accepted candidates to rows for the paper, author and journal tables."""
    papers = accepted.withColumn(MONTH_COLUMN, month_start("published_date"))
    return {
        "author": author_rows(papers, [MONTH_COLUMN]),
        "journal": journal_rows(papers, [MONTH_COLUMN]),
        "paper": papers,
    }


def admit_to_store(
    store: Store, candidates: DataFrame, staging: Staging
) -> AdmissionResult:
    """Deduplicate materialised candidates against the store's index, or its papers if it has none."""
    if PAPER_INDEX.name in store.tables:
        return admit_candidates(
            candidates, PaperIndex(store).taken(candidates, staging), staging
        )
    return admit_candidates(candidates, store.read("paper"), staging)


def add_papers(
    store: Store,
    accepted: DataFrame,
    table_rows: Mapping[str, DataFrame] | None = None,
    replaced: Mapping[str, Periods] | None = None,
    progress: Mapping[str, str] | None = None,
) -> None:
    """Atomically commit accepted candidates, their index entries and changes to other tables."""
    table_rows = {**to_table_rows(accepted), **(table_rows or {})}
    progress = dict(progress or {})
    if PAPER_INDEX.name in store.tables:
        table_rows[PAPER_INDEX.name], progress[PAPER_INDEX.name] = PaperIndex(
            store
        ).additions(accepted)
    store.commit(table_rows, replaced, progress)


def load(store: Store, candidates: DataFrame) -> None:
    """Insert the rows from `prepare_candidates` whose key and title are not already in use."""
    with Staging(store.spark) as staging:
        add_papers(
            store, admit_to_store(store, staging.pin(candidates), staging).accepted
        )


def load_pages(
    store: Store,
    pages: DataFrame,
    stop_words: StopWords,
    order_by: Sequence[str] = RUN_WEEK_ORDER,
) -> None:
    """Load the English works from landed pages that fall within their run's week."""
    load(store, page_candidates(pages, stop_words, order_by))


def load_english_works(store: Store, works: DataFrame) -> DataFrame:
    """Load the works that have an ID and a valid date and are flagged `is_english`.

    Returns a saved report with one row per work: an `accepted` flag, the rejection `reason` (from
    `defect` or `AdmissionResult.rejected`), and the conflicting work in `blocked_by`.
    """
    with Staging(store.spark) as staging:
        validated = works.withColumn("defect", defect())
        candidates = staging.pin(
            prepare_candidates(validated, keep=["is_english", "defect"])
        )
        admission = admit_to_store(store, candidates.where("defect IS NULL"), staging)
        rejected = admission.rejected.select("arrival", "reason", "blocked_by")
        outcome_exprs = (
            "is_english",
            "reason IS NULL AS accepted",
            "reason",
            "blocked_by",
        )
        report = (
            candidates.join(rejected, "arrival", "left")
            .withColumn("reason", F.coalesce("defect", "reason"))
            .selectExpr("seq", *PAPER_KEY, "title", *outcome_exprs)
        )
        saved_report = save_result(report, "load-report")
        add_papers(store, admission.accepted)
        return saved_report


def _with_detected_language(
    store: Store, works: DataFrame, key: str, training_df: DataFrame, staging: Staging
) -> DataFrame:
    """Detect languages, training a model only if none is stored so retries give the same result."""
    if store.read(LANGUAGE_PROFILE.name).isEmpty():
        profiles = language.train_profiles(training_df, staging)
        dated_profiles = profiles.withColumn(LANGUAGE_PROFILE.period, F.current_date())
        store.commit({LANGUAGE_PROFILE.name: dated_profiles})
    return language.detect(works, key, store.read(LANGUAGE_PROFILE.name), staging)


def load_with_detector(
    store: Store, works: DataFrame, training_df: DataFrame
) -> DataFrame:
    """Run `load_english_works` with a trained language detector, stored in `LANGUAGE_PROFILE`."""
    with Staging(store.spark) as staging:
        return load_english_works(
            store, _with_detected_language(store, works, "seq", training_df, staging)
        )


def load_pages_with_detector(
    store: Store, pages: DataFrame, training_df: DataFrame, staging: Staging
) -> DataFrame:
    """Load pages like `load_pages`, using the `load_with_detector` model instead of stop word voting.

    Returns all `requested_works` as candidates with `is_english`. Their `seq`, which is stored with
    the paper, is a hash of the record's position in its page, so it is stable across runs.
    """
    works = requested_works(pages).withColumn(
        "seq", F.xxhash64("run_date", "page_id", "position")
    )
    works = prepare_candidates(works, F.struct(*RUN_WEEK_ORDER))
    works = staging.pin(works.withColumn("record", F.monotonically_increasing_id()))
    classified = _with_detected_language(store, works, "record", training_df, staging)
    classified = staging.pin(classified.drop("record"))
    admission = admit_to_store(
        store, classified.where("is_english AND api_id IS NOT NULL"), staging
    )
    add_papers(store, admission.accepted)
    return classified


def with_batch_date(works: DataFrame) -> DataFrame:
    """Add `batch_date`, the calendar day on which a work was staged."""
    return works.withColumn("batch_date", F.col("staged_at").cast("date"))


def load_daily_batches(
    store: Store, works: DataFrame, days_per_commit: int = 1
) -> None:
    """Load complete days of staged works, oldest first, resuming after the last committed day.

    Conflicts are resolved once for all pending days, since a work's acceptance depends only on
    earlier works. Each day is then committed separately, along with its progress checkpoint.
    Increasing `days_per_commit` writes the same rows in fewer files.
    """
    pending = with_batch_date(works)
    if last_committed_day := store.progress(_DAILY_PROGRESS_KEY):
        pending = pending.where(f"batch_date > DATE'{last_committed_day}'")
    days = distinct_dates(pending, "batch_date")
    if not days:
        return
    with Staging(store.spark) as staging:
        candidates = staging.pin(
            prepare_candidates(pending, F.struct("batch_date", "seq"), ["batch_date"])
        )
        accepted = admit_to_store(store, candidates, staging).accepted
        accepted_by_day = staging.pin(
            accepted.hint("rebalance", "batch_date"), "batch_date"
        )
        for batch_days in batched(days, days_per_commit):
            batch = accepted_by_day.where(
                f"batch_date BETWEEN DATE'{batch_days[0]}' AND DATE'{batch_days[-1]}'"
            )
            add_papers(
                store, batch, progress={_DAILY_PROGRESS_KEY: str(batch_days[-1])}
            )
