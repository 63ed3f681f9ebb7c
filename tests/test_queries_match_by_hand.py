"""Tests for queries that read Atom pages. SQL can't parse Atom, so the reference runs row by row."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from papertrends.plans import running_counts, schedule
from papertrends.queries import loads, pages, streams
from tests import by_hand
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def chain(data_dir):
    return by_hand.ReferencePipeline(data_dir)


def select_fields(record, field_names):
    return tuple(record[name] for name in field_names.split())


def test_scan_atom_entries(spark, data_dir, chain):
    expected = [
        select_fields(entry, "page_id position id title published")
        + ("; ".join(filter(None, entry["authors"])), len(entry["authors"]))
        for entry in chain.records(api_name="arxiv")
    ]
    assert_same_rows(pages.scan_atom_entries(spark, data_dir).collect(), expected)


def test_union_source_works(spark, data_dir, chain):
    expected = [
        select_fields(
            work, "api_name page_id position week id title doi published_date publisher"
        )
        + (len(work["authors"]), len(work["journals"]))
        for work in chain.records("week")
        if by_hand.is_declared_english(work) and by_hand.is_in_week(work)
    ]
    result = pages.union_source_works(spark, data_dir)
    assert collect_tuples(result.orderBy("seq").drop("seq")) == expected
    assert result.select("seq").distinct().count() == len(expected)


def test_validate_landed_pages(spark, data_dir, chain, tmp_path):
    expected = []
    expected_quarantine = []
    first_page_by_body = {}
    for page in sorted(chain.pages, key=lambda page: page["page_id"]):
        records = by_hand.parse_page_records(page)
        duplicate_of = None
        if records is None:
            status = "unreadable" if page["http_status"] == 200 else "failed"
            expected_quarantine.append(
                (*select_fields(page, "api_name page_id body"), status)
            )
        elif not records:
            status = "empty"
        else:
            status = "ok"
            duplicate_of = first_page_by_body.get(select_fields(page, "api_name body"))
            first_page_by_body.setdefault(
                select_fields(page, "api_name body"), page["page_id"]
            )
        validation = (status, len(records or []), duplicate_of)
        expected.append(select_fields(page, "api_name page_id week") + validation)

    quarantine_dir = str(tmp_path / "quarantine")
    assert_same_rows(
        pages.validate_landed_pages(spark, data_dir, quarantine_dir).collect(), expected
    )
    quarantine = spark.read.parquet(quarantine_dir)
    assert_same_rows(
        collect_tuples(quarantine, "api_name", "page_id", "body", "verdict"),
        expected_quarantine,
    )


def test_ingest_funnel(spark, data_dir, chain):
    checks_passed_by_run = defaultdict(list)
    for record in chain.records():
        checks_passed_by_run[select_fields(record, "api_name week")].append(
            chain.tests_passed(record)
        )
    expected = [
        (*run, *(sum(count >= step for count in counts) for step in range(6)))
        for run, counts in checks_passed_by_run.items()
    ]
    assert_same_rows(pages.ingest_funnel(spark, data_dir).collect(), expected)


def test_ingest_atom_source(spark, data_dir, chain):
    expected = [
        (
            *select_fields(entry, "api_name id title doi published_date publisher"),
            len(entry["authors"]),
        )
        for entry in chain.load(chain.records(api_name="arxiv"))
    ]
    assert_same_rows(loads.ingest_atom_source(spark, data_dir).collect(), expected)


def test_weekly_chain_catchup_matches_sequential_weekly_runs(spark, data_dir, chain):
    for week in sorted({page["week"] for page in chain.pages}):
        chain.load(chain.records(week=week))
        chain.count_keywords(week)
    assert_same_rows(
        loads.weekly_chain_catchup(spark, data_dir).collect(), chain.keywords.values()
    )


def test_run_one_week(spark, data_dir, chain):
    week_start = date(2025, 1, 6)
    week_end = date(2025, 1, 12)
    before = chain.sizes()
    chain.load(chain.records(week=week_start))
    chain.count_keywords(week_start)
    expected = [
        (table, week_start, week_end, before[table], after - before[table], after)
        for table, after in chain.sizes().items()
    ]
    assert_same_rows(loads.run_one_week(spark, data_dir).collect(), expected)


def test_stream_weekly_refresh(spark, data_dir, chain):
    for week in {paper["week"] for paper in chain.load(chain.records("fetched_at"))}:
        chain.count_keywords(week, replace=True)
    result = streams.stream_weekly_refresh(spark, data_dir, deliveries=3)
    assert_same_rows(result.collect(), chain.keywords.values())


def test_stream_ngram_counts(spark, data_dir, chain):
    chain.load(chain.records("fetched_at"))
    weeks = {
        by_hand.get_week_start(paper["published_date"]) for paper in chain.papers
    } - {None}
    expected = [
        (week, n, *ngram_and_count)
        for week in weeks
        for n in (1, 2, 3)
        for ngram_and_count in chain.gram_counts(week, n).items()
    ]
    assert_same_rows(streams.stream_ngram_counts(spark, data_dir).collect(), expected)


def test_large_batches_retain_ngram_counts_outside_top_k(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(running_counts, "SMALL_LOAD_GRAMS", 0)
    monkeypatch.setattr(running_counts.RunningCounts.__init__, "__defaults__", (1,))
    test_stream_ngram_counts(spark, awkward_dir, by_hand.ReferencePipeline(awkward_dir))


def test_plan_catchup_runs(spark, data_dir, chain):
    def count_papers_by_run(papers):
        return Counter(
            (p["api_name"], by_hand.get_week_start(p["published_date"])) for p in papers
        )

    stored_counts = count_papers_by_run(chain.papers)
    failure_flags = defaultdict(list)
    expected = []
    pending_counts = count_papers_by_run(chain.load(chain.records("week")))
    for page in sorted(
        chain.pages, key=lambda page: select_fields(page, "fetched_at page_id")
    ):
        failure_flags[select_fields(page, "api_name week")].append(
            by_hand.parse_page_records(page) is None
        )
    for week in (date(2023, 8, 28) + timedelta(weeks=offset) for offset in range(80)):
        runs = [(source, week) for source in by_hand.PAGE_TABLES]
        num_ngram_sizes = len(
            {n for week_start, n, *_ in chain.keywords.values() if week_start == week}
            & {1, 2, 3}
        )
        needs_keywords = any(
            pending_counts[run] or (stored_counts[run] and num_ngram_sizes < 3)
            for run in runs
        )
        expected += [
            (
                *run,
                week + timedelta(days=13),
                failure_flags[run].count(False),
                failure_flags[run].count(True),
            )
            + (stored_counts[run], pending_counts[run], num_ngram_sizes)
            + (
                (
                    failure_flags[run][-1]
                    if failure_flags[run]
                    else not stored_counts[run]
                ),
                needs_keywords,
            )
            for run in runs
        ]
    assert_same_rows(loads.plan_catchup_runs(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    ("today", "weeks"), [("2024-01-01", 0), ("2025-01-18", 0), ("2025-01-19", 1)]
)
def test_run_is_due_thirteen_days_after_week_start(spark, today, weeks):
    assert schedule.due_runs(spark, "2025-01-12", today).count() == 2 * weeks
