"""Tests for indexed deletes and upserts, residual rows on disk, and leaderboard refresh."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from papertrends.cli import main
from papertrends.operators import skew
from papertrends.operators.admission import prepare_candidates
from papertrends.plans import loading, maintenance, standings
from papertrends.plans.paper_index import MIN_PARTS, PAPER_INDEX, PaperIndex
from papertrends.plans.standings import MONTHLY_LEADER
from papertrends.sources.inventory import traces
from tests.stores import list_data_files, make_store_from_rows, make_works_df
from tests.support import assert_same_rows, make_df, collect_tuples

MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))

TABLES = {
    "paper": [
        ("core", "1", "Own", None, MARCH),
        ("core", "2", "Shared", None, MARCH),
        ("core", "3", "Shared", None, MARCH),
        ("core", "4", "Undated", None, None),
        *(("core", f"april {i}", f"Title {i}", None, APRIL) for i in range(200)),
    ],
    "author": [
        *[("core", "1", "Ash")] * 3,
        ("core", "3", "Birch"),
        ("core", "4", "Cedar"),
        ("core", "orphan", "Elm"),
        ("core", "april 0", "Fir"),
    ],
    "journal": [("core", "2", "1111", "Annals"), ("core", "orphan", "NaN", "Letters")],
}


def make_removal_requests(spark, *ids):
    return make_df(
        spark, [("core", api_id) for api_id in ids], "api_name string, api_id string"
    )


def corrupt_month_partition(store, month):
    """Overwrite a month partition's files with invalid bytes so any job that reads them fails."""
    for table in maintenance.PAPER_TABLES:
        for path in list_data_files(store.folder(table), str(month)):
            path.write_bytes(b"not parquet")


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_indexed_delete_touches_only_affected_month_and_index_partitions(
    spark, tmp_path, staging, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    store = make_store_from_rows(spark, tmp_path, PAPER_INDEX, **TABLES)
    PaperIndex(store)
    index_partitions = set(store.partitions(PAPER_INDEX.name))
    corrupt_month_partition(store, APRIL)
    maintenance.delete_papers(
        store, make_removal_requests(spark, "1", "1", "2", "4", "orphan", "new", None)
    )

    remaining = (store.read(table, [MARCH, None]) for table in maintenance.PAPER_TABLES)
    assert [collect_tuples(df, "api_id") for df in remaining] == [
        [("3",)],
        [("3",)],
        [],
    ]
    assert (
        MIN_PARTS - 5
        <= len(index_partitions.intersection(store.partitions(PAPER_INDEX.name)))
        < MIN_PARTS
    )

    version = store.version
    candidates = prepare_candidates(
        make_works_df(spark, *((*paper[1:3], None) for paper in TABLES["paper"][:5]))
    )
    existing_keys = collect_tuples(
        PaperIndex(store).taken(candidates, staging), "api_id", "title"
    )
    assert {api_id or title for api_id, title in existing_keys} == {
        "3",
        "Shared",
        "april 0",
        "Title 0",
    }
    assert store.version == version


def test_indexed_upsert_reads_only_affected_month_partitions(spark, tmp_path, staging):
    store = make_store_from_rows(spark, tmp_path, PAPER_INDEX, **TABLES)
    PaperIndex(store)
    corrupt_month_partition(store, APRIL)
    works = make_works_df(
        spark, ("1", "Other", None), ("5", "New", str(MAY)), ("6", "Title 7", None)
    )
    maintenance.upsert_papers(store, works.withColumn("doi", F.lit("10.1/x")))
    papers = store.read("paper", [MARCH, MAY, None])
    assert papers.count() == 5
    upserted = collect_tuples(papers.where("doi = '10.1/x'"), "api_id", "title")
    assert_same_rows(upserted, [("1", "Own"), ("5", "New")])

    version = store.version
    assert PaperIndex(store).months_of(
        make_removal_requests(spark, "5", "6"), staging
    ) == {MAY, None}
    assert store.version == version


def test_traces_reports_obsolete_folders_a_later_run_cannot_delete(
    spark, store, awkward_dir, tmp_path, start_new_run, capsys
):
    start_new_run()
    store_args = ["--store", store.location]
    output_dir = str(tmp_path / "traces")
    main(["delete", "--input", awkward_dir, *store_args])
    main(["traces", "--input", awkward_dir, *store_args, "--output", output_dir])
    trace_rows = spark.read.parquet(output_dir).collect()
    obsolete = set(store.open().obsolete_folders())
    assert trace_rows and not any(row.in_use for row in trace_rows)
    # A version with no live month partitions is listed as a single folder.
    reported = {
        r.folder if r.folder in obsolete else r.folder.rpartition("/")[0]
        for r in trace_rows
    }
    assert reported == obsolete
    main(["leaders", *store_args])
    assert "author" in capsys.readouterr().out


def test_deleted_paper_remains_on_disk_until_cleanup(spark, tmp_path):
    store = make_store_from_rows(spark, tmp_path, **TABLES)
    requests = make_removal_requests(spark, "1", "1", None)

    def collect_traces():
        return collect_tuples(
            traces(store, requests), "table_name", "in_use", "rows", "folder"
        )

    assert {row[:3] for row in collect_traces()} == {
        ("paper", True, 1),
        ("author", True, 3),
    }
    maintenance.delete_papers(store, requests)
    trace_rows = collect_traces()
    assert {row[:3] for row in trace_rows} == {
        ("paper", False, 1),
        ("author", False, 3),
    }
    assert {row[3] for row in trace_rows} == set(store.obsolete_folders())
    store.clean_up()
    assert collect_traces() == []


def test_leaderboard_refresh_recomputes_only_changed_months(spark, tmp_path):
    store = make_store_from_rows(spark, tmp_path, MONTHLY_LEADER, **TABLES)
    assert standings.refresh_leaderboards(store, k=1) == {MARCH, APRIL}
    assert standings.refresh_leaderboards(store, k=2) == {MARCH, APRIL}
    maintenance.delete_papers(store, make_removal_requests(spark, "1", "2"))
    corrupt_month_partition(store, APRIL)
    assert standings.refresh_leaderboards(store, k=1) == {MARCH}

    version = store.version
    leaderboards = standings.leaders(store, k=2)
    expected = [
        ("author", MARCH, 1, "Birch", None, 1),
        ("author", APRIL, 1, "Fir", None, 1),
    ]
    assert_same_rows(leaderboards.collect(), expected)
    assert collect_tuples(standings.leaders(store, "2024-04-17", k=1)) == expected[1:]
    plan = leaderboards._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan and store.version == version


def test_orphan_child_rows_are_ranked_in_month_of_late_arriving_paper(spark, tmp_path):
    store = make_store_from_rows(spark, tmp_path, MONTHLY_LEADER, **TABLES)
    assert collect_tuples(standings.leaders(store, MAY)) == []
    loading.load(
        store,
        prepare_candidates(make_works_df(spark, ("orphan", "Late", "2024-05-02"))),
    )
    leaderboard = standings.leaders(store, MAY)
    assert set(collect_tuples(leaderboard, "name", "issn")) == {
        ("Elm", None),
        ("Letters", "NaN"),
    }
    maintenance.repair_legacy(store)
    leaderboard = standings.leaders(store, MAY)
    assert set(collect_tuples(leaderboard, "name", "issn")) == {
        ("Elm", None),
        ("Letters", None),
    }
