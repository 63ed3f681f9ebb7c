"""Tests for merging duplicate papers, checked against a group-by-group reference implementation."""

import re
from collections import defaultdict
from datetime import date

import pytest

from papertrends import schemas
from papertrends.operators import identity, skew
from papertrends.operators.admission import prepare_candidates
from papertrends.plans import loading, merging
from papertrends.plans.merging import PAPER_ALIAS
from papertrends.queries.loads import JobStopped, StoppingStore
from papertrends.sources.store import Store
from tests import by_hand
from tests.stores import (
    collect_store_contents,
    list_data_files,
    make_store_from_rows,
    make_works_df,
)
from tests.support import assert_same_rows, make_df, collect_tuples

MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))


def group_duplicate_papers(papers):
    groups = []
    for paper in papers:
        _, api_id, title, doi, *_ = paper
        match_keys = {("title", *by_hand.tokens(title))} - {("title",)}
        match_keys |= (
            {("doi", doi.encode().lower())} if doi not in (None, "", "NaN") else set()
        )
        match_keys |= {
            ("id", base_id) for base_id in re.findall(r"^(.*)v[0-9]+\Z", api_id)
        }
        matched = [group for group in groups if group[0] & match_keys]
        groups = [group for group in groups if not group[0] & match_keys]
        members = [paper, *(member for _, records in matched for member in records)]
        groups.append((match_keys.union(*(keys for keys, _ in matched)), members))
    return [
        sorted(records, key=lambda p: (p[4] or date.max, *p[:2]))
        for _, records in groups
    ]


def reference_merge(tables):
    merged = {"paper": [], "paper_alias": []}
    child_tables = {table: defaultdict(list) for table in ("author", "journal")}
    for table, rows_by_key in child_tables.items():
        for row in tables[table]:
            rows_by_key[row[:2]].append(row[2:])
    for group in group_duplicate_papers(tables["paper"]):
        canonical = list(group[0])
        for i in 2, 3, 5:
            canonical[i] = next(
                (p[i] for p in group if p[i] not in (None, "", "NaN")), canonical[i]
            )
        merged["paper"].append(canonical)
        merged["paper_alias"] += [(*paper[:2], *canonical[:2]) for paper in group[1:]]
        for rows_by_key in child_tables.values():
            rows_per_paper = [
                rows_by_key.pop(paper[:2])
                for paper in group
                if paper[:2] in rows_by_key
            ]
            rows_by_key[group[0][:2]] = rows_per_paper[0] if rows_per_paper else []
    for table, rows_by_key in child_tables.items():
        merged[table] = [
            (*key, *row) for key, rows in rows_by_key.items() for row in rows
        ]
    return merged


def assert_merge_matches_reference(spark, location, tables):
    store = make_store_from_rows(spark, location, PAPER_ALIAS, **tables)
    merging.merge_duplicates(store)
    for table, expected in reference_merge(tables).items():
        assert_same_rows(store.snapshot()[table].collect(), expected, table)
    month_by_key = {row[:2]: row.month_start for row in store.read("paper").collect()}
    for table in "author", "journal":
        assert all(
            row.month_start == month_by_key.get(row[:2])
            for row in store.read(table).collect()
        )
    return store


def test_merge_matches_reference_on_edge_cases_and_rerun_is_noop(
    spark, inputs, tmp_path
):
    tables = inputs.stored("paper", "author", "journal")
    store = assert_merge_matches_reference(
        spark, tmp_path, {t: collect_tuples(tables[t]) for t in tables}
    )
    version = store.version
    files = list_data_files(tmp_path)
    merging.merge_duplicates(store)
    assert (store.open().version, list_data_files(tmp_path)) == (version, files)


def test_merge_handles_skewed_duplicate_group(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 40)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    papers = [
        (
            "core",
            str(i),
            None if i % 3 else f"Editorial {i}",
            f"10/{i}" if i > 90 else "NaN",
        )
        + ([MARCH, APRIL, MAY, None][i % 4], "")
        for i in range(900)
    ]
    authors = [("core", str(i), f"Name {i}") for i in range(1, 950)]
    authors += [("core", "108", "Consortium")] * 400
    tables = {
        "paper": papers,
        "author": authors,
        "journal": [("core", "3", None, "Acta")] * 2,
    }
    assert_merge_matches_reference(spark, tmp_path, tables)


@pytest.fixture
def twins(spark, tmp_path):
    papers = [
        ("arxiv", "7v1", "", "NaN", APRIL, None),
        ("arxiv", "7v2", "Graph Models", "", MAY, "NaN"),
        ("core", "1", "graph-models", "10.1/x", None, ""),
        ("core", "2", "Another Work", None, MARCH, None),
    ]
    authors = [("arxiv", "7v2", name) for name in ("Orn", "Orn", None)]
    authors += [("core", "1", "Lund"), ("core", "2", "Vale"), ("core", "gone", "Stray")]
    journals = [("core", "1", "1-2", "Acta")]
    return make_store_from_rows(
        spark, tmp_path, PAPER_ALIAS, paper=papers, author=authors, journal=journals
    )


def test_merge_consolidates_fields_and_child_rows_in_canonical_partition(
    twins, tmp_path
):
    march_files = list_data_files(tmp_path, str(MARCH))
    merging.merge_duplicates(twins)
    twins.clean_up()
    april_tables = {
        table: twins.read(table, [APRIL]) for table in ("paper", "author", "journal")
    }
    fields = collect_tuples(
        april_tables["paper"], "api_id", "title", "doi", "publisher"
    )
    assert fields == [("7v1", "Graph Models", "10.1/x", None)]
    assert_same_rows(
        collect_tuples(april_tables["author"], "name"), [("Orn",), ("Orn",), (None,)]
    )
    assert collect_tuples(april_tables["journal"], "api_id", "name") == [
        ("7v1", "Acta")
    ]
    assert collect_tuples(twins.read("author", [None]), "name") == [("Stray",)]
    assert list_data_files(tmp_path, str(MARCH)) == march_files


def test_merge_skips_child_partitions_without_duplicates(twins, monkeypatch):
    original_read = Store.read_partitions
    months_read = defaultdict(set)

    def spy_read_partitions(store, table, partitions):
        months_read[table].update(month for _, month in partitions)
        return original_read(store, table, partitions)

    monkeypatch.setattr(Store, "read_partitions", spy_read_partitions)
    merging.merge_duplicates(twins)
    assert months_read["author"] == {MAY, None}


def test_merge_moves_child_rows_of_late_arriving_paper(spark, twins):
    loading.load(
        twins, prepare_candidates(make_works_df(spark, ("gone", "New Work", str(MAY))))
    )
    merging.merge_duplicates(twins)
    loading.load(
        twins,
        prepare_candidates(make_works_df(spark, ("first", "NEW WORK", str(MARCH)))),
    )
    merging.merge_duplicates(twins)
    moved_authors = twins.read("author").where("name = 'Stray'")
    assert collect_tuples(moved_authors, "api_id", "month_start") == [("first", MARCH)]


def test_grouping_null_and_duplicate_keys_skips_hot_key_detection(
    spark, staging, hot_key_searches
):
    papers = [
        ("core", None, "Graph", None, MARCH),
        ("core", "1", "graph", None, APRIL),
        *[("core", "2", "Twice", None, None)] * 2,
        ("core", "3", None, None, None),
    ]
    groups = identity.paper_groups(
        make_df(spark, papers, schemas.PAPER_SCHEMA), staging
    )
    expected = [
        (None, None, 2),
        ("1", None, 2),
        ("2", "2", 2),
        ("2", "2", 2),
        ("3", "3", 1),
    ]
    assert_same_rows(
        collect_tuples(groups, "api_id", "lead_api_id", "group_size"), expected
    )
    assert ["component"] not in hot_key_searches


def test_interrupted_merge_leaves_tables_unchanged(twins):
    before = collect_store_contents(twins)
    with pytest.raises(JobStopped):
        merging.merge_duplicates(StoppingStore(twins, fatal_version=2).open())
    assert collect_store_contents(twins.open()) == before


def test_aliases_resolve_to_current_keys_after_later_loads_and_merges(spark, twins):
    merging.merge_duplicates(twins)
    new_works = make_works_df(
        spark, ("0", "GRAPH MODELS", "2024-01-01"), ("1", "Reused Key", "2024-06-01")
    )
    loading.load(twins, prepare_candidates(new_works))
    merging.merge_duplicates(twins)
    aliases = collect_tuples(twins.read(PAPER_ALIAS.name), "api_id", "lead_api_id")
    assert sorted(aliases) == [("1", "0"), ("7v1", "0"), ("7v2", "0")]
    lookup_keys = make_df(
        spark, [("arxiv", "7v2"), ("core", "1"), ("core", None)], schemas.REMOVAL_SCHEMA
    )
    current_keys = collect_tuples(
        merging.with_current_keys(twins, lookup_keys), *schemas.PAPER_KEY
    )
    assert_same_rows(current_keys, [("core", "0"), ("core", "1"), ("core", None)])

    loading.load(
        twins,
        prepare_candidates(make_works_df(spark, ("9", "reused key", "2024-02-01"))),
    )
    merging.merge_duplicates(twins)
    aliases = collect_tuples(twins.read(PAPER_ALIAS.name), "api_id", "lead_api_id")
    assert sorted(aliases) == [("1", "9"), ("7v1", "0"), ("7v2", "0")]
