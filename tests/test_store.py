import json
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from papertrends import schemas, workspace
from papertrends.operators.admission import prepare_candidates
from papertrends.plans import keyword_upkeep, loading, maintenance, weekly
from papertrends.plans.charts import Charts
from papertrends.queries import reports
from papertrends.queries.loads import JobStopped, StoppingStore
from papertrends.sources.store import PUBLICATION_TABLES, StaleStoreError, Store
from tests import by_hand
from tests.stores import (
    NoRollbackStore,
    collect_store_contents,
    list_data_files,
    make_store_from_inputs,
    rows_on_disk,
    make_works_df,
)
from tests.support import assert_same_rows, make_df, read_table, collect_tuples

JOBS = {
    "load": lambda store, inputs: loading.load(store, prepare_candidates(inputs.works)),
    "catch_up": lambda store, inputs: weekly.catch_up(
        store, inputs.pages, inputs.stop_words
    ),
    "delete": lambda store, inputs: maintenance.delete_papers(store, inputs.removals),
    "upsert": lambda store, inputs: maintenance.upsert_papers(store, inputs.works),
    "repair": lambda store, inputs: maintenance.repair_legacy(store),
    "backfill": lambda store, inputs: keyword_upkeep.backfill_keywords(
        store, store.read("paper"), inputs.stop_words
    ),
    "replace": lambda store, inputs: keyword_upkeep.replace_keywords(
        store, store.read("paper"), inputs.stop_words, "2024-01-01", "2024-12-31"
    ),
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_is_idempotent(store, inputs, job):
    before = collect_store_contents(store)
    job(store, inputs)
    after_first_run = collect_store_contents(store)
    job(store, inputs)
    assert before != after_first_run == collect_store_contents(store)


def test_uncommitted_load_is_invisible_and_cleaned_up_on_restart(
    store, inputs, tmp_path_factory, shared_folder
):
    baseline_store = make_store_from_inputs(
        inputs, tmp_path_factory.mktemp("undisturbed")
    )
    loading.load_daily_batches(baseline_store, inputs.works, days_per_commit=10)

    staging_dirs_before = set(shared_folder.glob("staging-*"))
    with pytest.raises(JobStopped):
        loading.load_daily_batches(
            NoRollbackStore(store, fatal_version=3).open(), inputs.works
        )
    assert set(shared_folder.glob("staging-*")) == staging_dirs_before
    assert store.open().version == 2
    assert rows_on_disk(store, "author") > store.read("author").count()

    first_day_files = list_data_files(store.location.removeprefix("file:"), "version=2")
    loading.load_daily_batches(store, inputs.works, days_per_commit=3)
    assert collect_store_contents(store) == collect_store_contents(baseline_store)
    assert first_day_files and all(path.exists() for path in first_day_files)
    for table in store.tables:
        assert rows_on_disk(store, table) == store.read(table).count()


def test_interrupted_delete_leaves_store_unchanged(store, inputs):
    before = collect_store_contents(store)
    with pytest.raises(JobStopped):
        maintenance.delete_papers(
            StoppingStore(store, fatal_version=2).open(), inputs.removals
        )
    assert collect_store_contents(store.open()) == before


def test_new_run_resumes_after_last_committed_day_without_obsolete_folders(
    store, inputs, tmp_path, tmp_path_factory, start_new_run
):
    baseline_store = make_store_from_inputs(
        inputs, tmp_path_factory.mktemp("undisturbed")
    )
    loading.load_daily_batches(baseline_store, inputs.works, days_per_commit=100)
    with pytest.raises(JobStopped):
        loading.load_daily_batches(
            StoppingStore(store, fatal_version=4).open(), inputs.works
        )
    committed_mtimes = {
        path: path.stat().st_mtime_ns for path in list_data_files(tmp_path, "")
    }
    assert list_data_files(tmp_path, "version=3") and not list_data_files(
        tmp_path, "version=4"
    )

    start_new_run()
    restarted_store = Store(store.spark, tmp_path).open()
    loading.load_daily_batches(restarted_store, inputs.works)
    num_days = (
        loading.with_batch_date(inputs.works).select("batch_date").distinct().count()
    )
    assert restarted_store.version == 1 + num_days
    assert collect_store_contents(restarted_store) == collect_store_contents(
        baseline_store
    )
    assert committed_mtimes == {
        path: path.stat().st_mtime_ns for path in committed_mtimes
    }
    assert restarted_store.obsolete_folders() == []


def test_open_reader_never_sees_partial_snapshot(spark, store, inputs):
    reader = Store(spark, store.location).open()
    papers = reader.read("paper")
    maintenance.delete_papers(store, inputs.removals)
    assert papers.count() == inputs.papers.count() > store.read("paper").count()
    store.clean_up()
    with pytest.raises(StaleStoreError):
        reader.read("paper")
    assert reader.read("keyword").count() == inputs.keywords.count()
    assert reader.open().read("paper").count() == rows_on_disk(store, "paper")


def test_open_reads_only_latest_commit(spark, tmp_path, monkeypatch):
    store = Store(spark, tmp_path).open()
    for position in range(45):
        store.commit({}, progress={"job": str(position)})
    read, paths = workspace.read_small_file, []
    monkeypatch.setattr(
        workspace, "read_small_file", lambda s, p: paths.append(p) or read(s, p)
    )
    assert Store(spark, tmp_path).open().progress("job") == "44"
    assert len(paths) == 1


def test_delete_in_later_run_hides_rows_and_lists_obsolete_folders(
    store, inputs, tmp_path, start_new_run
):
    files_before = list_data_files(tmp_path, "")
    start_new_run()
    maintenance.delete_papers(store, inputs.removals)
    store.clean_up()
    keyword_upkeep.append_keywords(store.open(), inputs.papers, inputs.stop_words)
    remaining = inputs.papers.join(inputs.removals, schemas.PAPER_KEY, "left_anti")
    assert_same_rows(store.open().snapshot()["paper"].collect(), remaining.collect())
    assert files_before <= list_data_files(tmp_path, "")
    obsolete_folders = [
        folder for folder in store.obsolete_folders() if "/paper/" in folder
    ]
    assert rows_on_disk(store, "paper") - store.spark.read.parquet(
        *obsolete_folders
    ).count() == (remaining.count())


def test_later_run_skips_uncommitted_version(
    store, inputs, tmp_path_factory, start_new_run
):
    baseline_store = make_store_from_inputs(
        inputs, tmp_path_factory.mktemp("undisturbed")
    )
    loading.load(baseline_store, prepare_candidates(inputs.works))
    with pytest.raises(JobStopped):
        loading.load(
            NoRollbackStore(store, fatal_version=2).open(),
            prepare_candidates(inputs.works),
        )
    start_new_run()
    loading.load(store.open(), prepare_candidates(inputs.works))
    assert collect_store_contents(store.open()) == collect_store_contents(
        baseline_store
    )
    orphaned_folders = [
        f"{store.folder(table)}/version=2" for table in ("author", "journal")
    ]
    assert store.obsolete_folders() == orphaned_folders


def test_rows_do_not_reappear_after_drop_in_later_run(
    store, inputs, tmp_path, start_new_run
):
    contents_before = collect_store_contents(store)
    files_before = list_data_files(tmp_path, "")
    start_new_run()
    store.drop()
    assert not store.has_table("paper")
    assert not any(collect_store_contents(store.open()).values())
    assert list_data_files(tmp_path, "") == files_before
    loading.import_tables(store, inputs.stored())
    assert collect_store_contents(store) == contents_before


def test_delete_rewrites_only_affected_month_partitions(store, inputs, tmp_path):
    march_papers = inputs.papers.where(
        "trunc(published_date, 'month') = DATE'2024-03-01'"
    )
    other_files = list_data_files(tmp_path, "") - list_data_files(
        tmp_path, "month_start=2024-03-01"
    )
    maintenance.delete_papers(store, march_papers)
    store.clean_up()
    assert march_papers.count() > 0
    assert list_data_files(tmp_path, "") == other_files


def test_charts_from_views_match_charts_from_snapshot(store, inputs):
    loading.load(store, prepare_candidates(inputs.works))
    pruned = Charts(store.views())
    unpruned = Charts(store.snapshot())
    for month in (None, "2025-01-31"):
        assert_same_rows(
            pruned.top_authors(month).collect(), unpruned.top_authors(month).collect()
        )
        assert_same_rows(
            pruned.top_journals(month).collect(), unpruned.top_journals(month).collect()
        )
    assert_same_rows(
        pruned.leaders_by_month(99).collect(), unpruned.leaders_by_month(99).collect()
    )


def test_child_rows_partitioned_by_paper_month_are_ranked_without_paper_join(store):
    tables = store.views()
    without_papers = Charts(
        tables | {"paper": tables["paper"].limit(0)}
    ).leaders_by_month()
    joined = Charts(store.snapshot()).leaders_by_month()
    assert_same_rows(without_papers.collect(), joined.collect())
    assert without_papers.count() > 100


def test_store_handles_calendar_boundary_dates(spark, stop_words, tmp_path):
    days = [date.min, date(1582, 10, 12), date.max]
    papers = make_df(
        spark,
        [("core", str(day), "graph", None, day) for day in days],
        schemas.PAPER_SCHEMA,
    )
    store = Store(spark, tmp_path).open()
    loading.import_tables(store, {"paper": papers})
    keyword_upkeep.backfill_keywords(store, store.read("paper"), stop_words)
    weeks = collect_tuples(store.open().read("keyword"), "week_start_date")
    assert sorted(weeks) == [(by_hand.get_week_start(day),) for day in days]
    maintenance.delete_papers(store, papers)
    assert store.read("paper").isEmpty()


def test_commit_from_stale_writer_is_rejected(spark, store, inputs):
    other_writer = Store(spark, store.location).open()
    maintenance.delete_papers(other_writer, inputs.removals)
    with pytest.raises(StaleStoreError):
        store.commit({"keyword": inputs.keywords})


def test_import_requires_empty_store(store, inputs):
    with pytest.raises(ValueError, match="already holds data"):
        loading.import_tables(store, inputs.stored())


def test_drop_removes_only_its_own_namespace(spark, inputs, tmp_path):
    location = tmp_path / "the team's data"
    store = make_store_from_inputs(inputs, location)
    other_store = make_store_from_inputs(inputs, location / "other")
    (location / "notes.txt").write_text("kept")
    assert store.read("paper").count() == inputs.papers.count()
    store.drop()
    store.drop()
    assert not spark.catalog.databaseExists(store.namespace)
    assert {path.name for path in location.iterdir()} == {"other", "notes.txt"}
    assert other_store.read("paper").count() == inputs.papers.count()


def test_run_week_creates_missing_store_and_is_idempotent(inputs, tmp_path):
    first = weekly.run_week(
        "2025-01-08", tmp_path, inputs.pages, inputs.stop_words
    ).collect()
    assert all(row.rows_before == 0 and row.rows_added > 0 for row in first)
    retry = weekly.run_week(
        date(2025, 1, 12), tmp_path, inputs.pages, inputs.stop_words
    ).collect()
    assert [(row.rows_after, 0) for row in first] == [
        (r.rows_after, r.rows_added) for r in retry
    ]


def test_run_week_rejects_invalid_date_before_writing(inputs, tmp_path):
    with pytest.raises(ValueError):
        weekly.run_week("2025-02-30", tmp_path, inputs.pages, inputs.stop_words)
    assert not list(tmp_path.iterdir())


def test_load_reports_reason_for_each_rejected_work(spark, stop_words, tmp_path):
    store = Store(spark, tmp_path).open()
    loading.import_tables(
        store,
        {"paper": make_df(spark, [("core", "1", "Stored")], schemas.PAPER_SCHEMA)},
    )
    cases = [
        ("2", "New", "2025-01-08", None, None),
        (None, "Stored", None, "no_id", None),
        ("1", "Undated", "2025-01", "bad_date", None),
        ("4", "Casa de la luz", "2025-01-08", "not_english", None),
        ("1", "New", "2025-01-08", "stored_key", None),
        ("2", "Stored", "2025-01-08", "stored_title", None),
        ("1", "Stored", "2025-01-08", "stored_key", None),
        ("4", "New", "2025-01-08", "repeated_title", 0),
        ("4", "Undated", "2025-01-08", None, None),
        ("4", "New", "2025-01-08", "repeated_key", 8),
    ]
    works = make_works_df(spark, *(case[:3] for case in cases))
    report = loading.load_english_works(store, stop_words.vote(works))
    assert collect_tuples(report.orderBy("seq"), "reason", "blocked_by") == [
        case[3:] for case in cases
    ]


def test_load_with_detector_stores_only_accepted_works_and_reuses_detector(
    inputs, awkward_dir, tmp_path
):
    store = make_store_from_inputs(
        inputs, tmp_path, [*PUBLICATION_TABLES, loading.LANGUAGE_PROFILE]
    )
    report = loading.load_with_detector(
        store, inputs.works, inputs.labelled_titles
    ).collect()

    english_seqs = {row.seq for row in report if row.is_english}
    reference = by_hand.ReferencePipeline(awkward_dir)
    works_by_seq = {
        work["seq"]: work for work in read_table(awkward_dir, "staged_works")
    }
    expected_seqs = by_hand.dedup_first_wins(
        (seq, (work["api_name"], work["id"]), work["title"])
        for seq, work in works_by_seq.items()
        if seq in english_seqs and work["id"] and by_hand.parse_date(work["published"])
        if reference.is_unstored(work)
    )
    assert sorted(row.seq for row in report if row.accepted) == expected_seqs != []
    is_new = F.col("version") == store.version
    assert (
        sorted(row.seq for row in store.read("paper").where(is_new).collect())
        == expected_seqs
    )
    expected_author_count = sum(
        len(works_by_seq[seq]["authors"] or []) for seq in expected_seqs
    )
    assert store.read("author").where(is_new).count() == expected_author_count

    relabelled = inputs.labelled_titles.withColumn("lang", F.lit("fr"))
    retry_report = loading.load_with_detector(store, inputs.works, relabelled).collect()
    assert {row.seq for row in retry_report if row.is_english} == english_seqs
    assert not any(row.accepted for row in retry_report)


def test_catch_up_with_detector_is_idempotent(inputs, tmp_path):
    store = make_store_from_inputs(
        inputs, tmp_path, [*PUBLICATION_TABLES, loading.LANGUAGE_PROFILE]
    )
    snapshots = [collect_store_contents(store)]
    for _ in range(2):
        weekly.catch_up(store, inputs.pages, inputs.stop_words, inputs.labelled_titles)
        snapshots.append(collect_store_contents(store))
    assert (
        snapshots[0]["paper"] < snapshots[1]["paper"] and snapshots[1] == snapshots[2]
    )


def test_resume_catch_up_processes_only_new_pages(spark, inputs, tmp_path, monkeypatch):
    page_counts = []
    store = Store(spark, tmp_path).open()
    monkeypatch.setattr(
        weekly, "catch_up", lambda _, pages, *args: page_counts.append(pages.count())
    )
    (mean_page_id,) = inputs.json_pages.agg(F.avg("page_id")).first()
    early_pages = inputs.pages.where(F.col("page_id") < mean_page_id)
    for pages in early_pages, early_pages, inputs.pages:
        weekly.resume_catch_up(store, "tables", pages, inputs.stop_words)
    assert page_counts == [
        early_pages.count(),
        inputs.pages.count() - early_pages.count(),
    ]


def test_table_preview_returns_subset_of_source_rows(spark, data_dir):
    all_previews = reports.table_preview(spark, data_dir).collect()
    for table in schemas.STORE_TO_INPUT_TABLE.values():
        source_rows = Counter(
            repr(
                {
                    name: str(value).lower()
                    for name, value in row.items()
                    if value is not None
                }
            )
            for row in read_table(data_dir, table)
        )
        preview = [row for row in all_previews if row.table_name == table]
        assert sorted(row.row_no for row in preview) == list(
            range(1, min(20, source_rows.total()) + 1)
        )
        assert all(row.total_rows == source_rows.total() for row in preview)
        decoded = [
            json.loads(row.row_json.replace('"Infinity"', "Infinity"))
            for row in preview
        ]
        assert (
            Counter(
                repr({k: str(v).lower() for k, v in row.items()}) for row in decoded
            )
            <= source_rows
        )
