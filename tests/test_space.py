"""Tests for compaction and purging of deleted rows, verified against the files on disk."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from papertrends.operators.admission import prepare_candidates
from papertrends.plans import loading, maintenance, space
from papertrends.queries.loads import JobStopped
from papertrends.sources import inventory
from papertrends.sources.store import StaleStoreError, Store, Table
from tests.stores import (
    NoRollbackStore,
    collect_store_contents,
    list_data_files,
    rows_on_disk,
)
from tests.support import assert_same_rows, make_df, collect_tuples, settings

NOTE = Table("note", "day date, text string", "day")
MONDAY = date(2025, 1, 6)


def collect_by_table(report):
    return {row.table_name: row for row in report.collect()}


def notes(spark, num_rows, day=MONDAY):
    """Generate incompressible rows of about 64 bytes each."""
    day_expr = f"DATE'{day}'" if day else "date(NULL)"
    return spark.range(num_rows).selectExpr(
        f"{day_expr} AS day", "sha2(string(rand()), 256) AS text"
    )


@pytest.fixture
def scattered(store, inputs):
    loading.load(store, prepare_candidates(inputs.works))
    store.commit({"keyword": inputs.keywords})
    return store


def test_disk_usage_includes_live_and_obsolete_files(store, inputs):
    maintenance.delete_papers(store, inputs.removals)
    usage = collect_by_table(inventory.compute_disk_usage(store))
    for table in store.tables:
        files = list_data_files(store.folder(table))
        on_disk = (
            len(files),
            sum(path.stat().st_size for path in files),
            rows_on_disk(store, table),
        )
        assert usage[table][1:4] == on_disk
        assert usage[table].rows_obsolete == on_disk[2] - store.read(table).count()
        assert usage[table].files_obsolete == len(files) - len(
            store.read(table).inputFiles()
        )
    assert usage["paper"].rows_obsolete > 0 == usage["keyword"].rows_obsolete


def test_reclaim_purges_deleted_rows_and_is_idempotent(spark, store, inputs, tmp_path):
    with pytest.raises(JobStopped):
        maintenance.repair_legacy(NoRollbackStore(store, fatal_version=2).open())
    maintenance.delete_papers(store, inputs.removals)
    with pytest.raises(JobStopped):
        maintenance.repair_legacy(NoRollbackStore(store, fatal_version=3).open())
    (tmp_path / "other.parquet").write_text("not the store's")
    live_rows = collect_store_contents(store)
    counts_before = {table: rows_on_disk(store, table) for table in store.tables}

    report = collect_by_table(space.reclaim(spark, str(tmp_path)))
    assert (
        collect_store_contents(store.open()) == live_rows
        and store.obsolete_folders() == []
    )
    deleted_keys = set(collect_tuples(inputs.removals, "api_name", "api_id"))
    for table in store.tables:
        assert (
            report[table].rows_on_disk
            == rows_on_disk(store, table)
            == live_rows[table].total()
        )
        assert (
            report[table].rows_freed == counts_before[table] - live_rows[table].total()
        )
        for path in list_data_files(store.folder(table)):
            file_rows = pq.ParquetFile(path).read().to_pylist()
            assert deleted_keys.isdisjoint(
                (row.get("api_name"), row.get("api_id")) for row in file_rows
            )

    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert {
        row.bytes_freed for row in space.reclaim(spark, str(tmp_path)).collect()
    } == {0}
    assert {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")} == mtimes
    assert tmp_path / "other.parquet" in mtimes


def test_stale_dataframe_returns_full_snapshot_or_raises(spark, store, inputs):
    reader = Store.existing(spark, store.location)
    papers = reader.read("paper")
    keywords = reader.read("keyword")
    maintenance.delete_papers(
        store, inputs.papers.where("published_date = DATE'2025-01-12'")
    )
    assert papers.count() == inputs.papers.count() > store.read("paper").count()
    space.reclaim(spark, store.location)
    with settings(spark, {"spark.sql.files.ignoreMissingFiles": "true"}):
        with pytest.raises(Exception, match="FILE_NOT_EXIST"):
            papers.select("title").collect()
    with pytest.raises(StaleStoreError):
        reader.read("paper")
    assert keywords.count() == inputs.keywords.count()
    assert reader.read("paper", [date(2024, 3, 1)]).count() > 0


def test_reclaim_retains_and_reports_obsolete_files_from_earlier_runs(
    spark, store, inputs, start_new_run
):
    imported_files = list_data_files(store.location)
    start_new_run()
    maintenance.delete_papers(store, inputs.removals)
    maintenance.repair_legacy(store)
    paper_usage = collect_by_table(space.reclaim(spark, store.location))["paper"]
    assert imported_files <= list_data_files(store.location)
    assert paper_usage.rows_freed > 0 and paper_usage.rows_obsolete > 0
    assert (
        paper_usage.rows_on_disk - paper_usage.rows_obsolete
        == store.read("paper").count()
    )
    obsolete = [folder for folder in store.obsolete_folders() if "/paper/" in folder]
    assert (
        sum(len(list_data_files(folder)) for folder in obsolete)
        == paper_usage.files_obsolete
    )


def test_catalog_shows_only_committed_rows(spark, store, inputs):
    maintenance.delete_papers(store, inputs.removals)
    with pytest.raises(JobStopped):
        loading.load(
            NoRollbackStore(store, fatal_version=3).open(),
            prepare_candidates(inputs.works),
        )
    for table in store.open().tables:
        catalog_table = spark.table(f"{store.namespace}.{table}")
        assert_same_rows(catalog_table.collect(), store.read(table).collect())
    store.drop()
    with pytest.raises(PySparkException):
        spark.table(f"{store.namespace}.paper")


def test_compaction_preserves_rows_and_writes_one_file_per_period(spark, scattered):
    before = collect_store_contents(scattered)
    original_files = list_data_files(scattered.location)
    papers = scattered.read("paper")
    space.compact(spark, scattered.location)
    assert papers.count() == before["paper"].total()
    space.reclaim(spark, scattered.location)
    assert collect_store_contents(scattered.open()) == before
    for table in scattered.tables:
        assert len(list_data_files(scattered.folder(table))) == len(
            scattered.periods(table)
        )
    assert len(compacted_files := list_data_files(scattered.location)) < 0.6 * len(
        original_files
    )

    space.compact(spark, scattered.location)
    assert list_data_files(scattered.location) == compacted_files


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, scattered, monkeypatch
):
    before = collect_store_contents(scattered)
    failing_store = NoRollbackStore(scattered, scattered.version + 1).open()
    with monkeypatch.context() as patch, pytest.raises(JobStopped):
        patch.setattr(Store, "existing", lambda *_: failing_store)
        space.compact(spark, scattered.location)
    assert rows_on_disk(scattered, "author") > before["author"].total()
    assert collect_store_contents(scattered.open()) == before
    space.compact(spark, scattered.location)
    space.reclaim(spark, scattered.location)
    assert collect_store_contents(scattered.open()) == before
    assert rows_on_disk(scattered, "author") == before["author"].total()


def test_compaction_skips_large_files_and_merges_small_files_to_target_size(
    spark, tmp_path
):
    store = Store(spark, tmp_path, [NOTE]).open()
    store.commit({"note": notes(spark, 2_000)})
    large_files = list_data_files(tmp_path)
    for _ in range(8):
        store.commit({"note": notes(spark, 10).union(notes(spark, 500, day=None))})
    before = collect_store_contents(store)
    plan = space.plan_compaction(store, target_bytes=100_000)["note"]
    assert {(group.period, len(group.partitions), group.files) for group in plan} == {
        (MONDAY, 8, 1),
        (None, 8, 3),
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        space.compact(spark, str(tmp_path), target_bytes=100_000)
    space.reclaim(spark, str(tmp_path))
    assert collect_store_contents(
        store.open()
    ) == before and large_files < list_data_files(tmp_path)
    assert len(list_data_files(tmp_path, str(MONDAY))) == 2
    assert 2 <= len(list_data_files(tmp_path, "DEFAULT")) <= 3


def test_compaction_aggregates_partial_sums(spark, tmp_path):
    counts_table = Table(
        "tally", "day date, word string, count bigint", "day", summed="count"
    )
    store = Store(spark, tmp_path, [counts_table]).open()
    for words in "ab", "bc", "b":
        store.commit(
            {
                "tally": make_df(
                    spark, [(MONDAY, word, 2) for word in words], counts_table.schema
                )
            }
        )
    space.compact(spark, str(tmp_path))
    counts = collect_tuples(store.open().read("tally"), "word", "count")
    assert sorted(counts) == [("a", 2), ("b", 6), ("c", 2)]


def test_missing_store_raises_and_is_not_created(spark, tmp_path):
    for job in space.compact, space.reclaim:
        with pytest.raises(FileNotFoundError):
            job(spark, str(tmp_path))
    assert not list(tmp_path.iterdir())
