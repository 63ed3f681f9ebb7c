"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from papertrends import schemas
from papertrends.queries import streams, streams_sql
from papertrends.queries.copies import new_store
from papertrends.sources.tables import InputTables
from papertrends.streaming import boards, lateness, loads, runner
from tests import by_hand
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = [
    "stream_load_works",
    "stream_weekly_keywords",
    "stream_sliding_keywords",
    "stream_monthly_leaderboards",
    "stream_late_arrivals",
    "stream_paper_removals",
]


@pytest.fixture
def replayed_batches(monkeypatch):
    """Fail the second micro-batch between its writes and its checkpoint commit, then restart."""
    failed_batch_ids = []

    def start_with_failure(stream, checkpoint, handle_batch, interval):
        def handle_batch_then_fail(batch, batch_id):
            handle_batch(batch, batch_id)
            if batch_id == 1:
                failed_batch_ids.append(batch_id)
                raise RuntimeError("stopped for the test")

        query = runner.start(stream, checkpoint, handle_batch_then_fail)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            return runner.start(stream, checkpoint, handle_batch)
        return query

    for module in (boards, lateness, loads):
        monkeypatch.setattr(module, "start", start_with_failure)
    return failed_batch_ids


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_batch_replay_is_idempotent(spark, awkward_dir, replayed_batches, name):
    result = getattr(streams, name)(spark, awkward_dir, deliveries=3)
    assert replayed_batches == [1]
    assert_same_rows(
        result.collect(), run_sql(awkward_dir, getattr(streams_sql, name.upper()))[1]
    )


def test_weekly_refresh_batch_replay_is_idempotent(
    spark, awkward_dir, replayed_batches
):
    reference = by_hand.ReferencePipeline(awkward_dir)
    for week in {
        paper["week"] for paper in reference.load(reference.records("fetched_at"))
    }:
        reference.count_keywords(week, replace=True)
    result = streams.stream_weekly_refresh(spark, awkward_dir)
    assert replayed_batches == [1]
    assert_same_rows(result.collect(), reference.keywords.values())


def test_running_query_ingests_new_files(spark, awkward_dir, tmp_path):
    works = InputTables(spark, awkward_dir).works
    landing_dir = str(tmp_path / "landing")
    works.where("seq < 1000").write.parquet(landing_dir)
    store = new_store(spark, [lateness.LATE_ARRIVAL])
    stream = runner.read_landing_stream(
        spark, landing_dir, schemas.WORK_SCHEMA, files_per_batch=1
    )
    query = lateness.track_late_arrivals(
        store, stream, str(tmp_path / "checkpoint"), "1 second"
    )
    try:
        query.processAllAvailable()
        works.where("seq >= 1000").repartition(2).write.mode("append").parquet(
            landing_dir
        )
        query.processAllAvailable()
    finally:
        query.stop()
    _, expected = run_sql(awkward_dir, streams_sql.STREAM_LATE_ARRIVALS)
    assert_same_rows(store.snapshot()["late_arrival"].collect(), expected)
