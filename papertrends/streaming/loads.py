"""Streaming jobs that modify the paper tables.

Keys and titles must be unique across the full history, so the store itself serves as the
deduplication state and there is no watermark. If the store has a `paper_index`, batches don't scan
stored papers. Batches are idempotent, so a replay is a no-op.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from papertrends.functions.dates import distinct_dates, week_start
from papertrends.operators.admission import prepare_candidates
from papertrends.operators.keywords import to_keyword_rows
from papertrends.operators.screening import FETCH_TIME_ORDER, page_candidates
from papertrends.operators.stop_words import StopWords
from papertrends.plans.loading import add_papers, admit_to_store, load
from papertrends.plans.maintenance import delete_papers
from papertrends.plans.running_counts import GRAM_LEADER, RunningCounts
from papertrends.sources.store import Store
from papertrends.streaming.runner import start
from papertrends.workspace import Staging


def load_works(
    store: Store, works: DataFrame, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Load a stream of staged works in `seq` order, without filtering."""
    return start(
        works,
        checkpoint,
        lambda batch, _: load(store, prepare_candidates(batch)),
        interval,
    )


def remove_papers(
    store: Store, requests: DataFrame, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Delete papers and their child rows as removal requests arrive."""
    return start(
        requests, checkpoint, lambda batch, _: delete_papers(store, batch), interval
    )


def refresh_weeks(
    store: Store,
    stop_words: StopWords,
    pages: DataFrame,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Load a stream of landed pages and refresh the keywords of every week with new papers.

    The store must include the `running_counts` tables, to which each batch adds its title n-grams.
    Papers, counts and keywords are committed atomically, so they stay consistent if the job stops.
    """
    running_counts = RunningCounts(store, stop_words)
    running_counts.catch_up()

    def process_batch(batch: DataFrame, _: int) -> None:
        with Staging(store.spark) as staging:
            works = staging.pin(page_candidates(batch, stop_words, FETCH_TIME_ORDER))
            accepted = admit_to_store(store, works, staging).accepted
            if affected_weeks := distinct_dates(accepted, week_start("published_date")):
                updates = running_counts.additions(accepted, affected_weeks, staging)
                updates["keyword"] = to_keyword_rows(updates[GRAM_LEADER.name])
                replaced = {"keyword": affected_weeks, GRAM_LEADER.name: affected_weeks}
                add_papers(store, accepted, updates, replaced, running_counts.progress)

    return start(pages, checkpoint, process_batch, interval)
