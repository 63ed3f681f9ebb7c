"""Tests that the paper index and running counts stay exact and that cost scales with load size."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from papertrends.operators import admission, keywords, skew
from papertrends.operators.admission import prepare_candidates
from papertrends.operators.stop_words import StopWords
from papertrends.plans import (
    loading,
    maintenance,
    merging,
    paper_index,
    running_counts,
    space,
)
from papertrends.plans.paper_index import PAPER_INDEX, PaperIndex
from papertrends.plans.running_counts import (
    COUNT_TABLES,
    GRAM_LEADER,
    RunningCounts,
    read_gram_counts,
)
from papertrends.queries.loads import JobStopped
from papertrends.schemas import WEEK_COLUMN
from papertrends.sources.store import Store
from papertrends.streaming import loads, runner
from tests import by_hand
from tests.stores import list_data_files, make_store_from_rows, make_works_df
from tests.support import assert_same_rows, collect_tuples

MONDAY = date(2025, 1, 6)


@pytest.fixture
def files_opened(monkeypatch):
    """Record the input files of every DataFrame read from any store, keyed by table."""
    original_read = Store.read_partitions
    files_by_table = defaultdict(set)

    def spy_read_partitions(store, table, partitions):
        df = original_read(store, table, partitions)
        files_by_table[table].update(df.inputFiles())
        return df

    monkeypatch.setattr(Store, "read_partitions", spy_read_partitions)
    return files_by_table


def assert_index_decisions_match_papers(store, works, staging):
    candidates = prepare_candidates(works).select(admission.CLAIM)
    actual = admission.check_against_store(
        candidates, PaperIndex(store).taken(candidates, staging)
    )
    expected = admission.check_against_store(candidates, store.read("paper"))
    assert_same_rows(actual.collect(), expected.collect())


def assert_keyword_counts_match_papers(store, stop_words, k=keywords.WEEKLY_TOP_K):
    titles = keywords.select_dated_titles(store.read("paper"))
    expected_counts = keywords.gram_counts(titles, stop_words, [WEEK_COLUMN])
    assert_same_rows(read_gram_counts(store).collect(), expected_counts.collect())
    top_ngrams = keywords.to_keyword_rows(store.read(GRAM_LEADER.name))
    assert_same_rows(
        top_ngrams.collect(), keywords.keyword_rows(titles, stop_words, k).collect()
    )


def test_small_load_reads_only_matching_index_partitions(spark, tmp_path, files_opened):
    papers = [("core", str(i), f"Title {i}", None, MONDAY) for i in range(500)]
    store = make_store_from_rows(spark, tmp_path, PAPER_INDEX, paper=papers)
    PaperIndex(store)
    assert len(list_data_files(store.folder(PAPER_INDEX.name))) == paper_index.MIN_PARTS
    for works, expected_inserts in [
        ([("7", "New", None), ("new", "Title 8", None)], 0),
        ([("new", "New", None), ("07", None, None)], 2),
        ([("newer", "New", None)], 0),
    ]:
        files_opened.clear()
        loading.load(store, prepare_candidates(make_works_df(spark, *works)))
        assert files_opened.keys() == {PAPER_INDEX.name}
        partitions = {path.split("/")[-2] for path in files_opened[PAPER_INDEX.name]}
        assert 0 < len(partitions) <= 2 * len(works)
        assert (
            store.read("paper").where(f"version = {store.version}").count()
            == expected_inserts
        )


def test_index_keys_and_titles_do_not_collide(spark, tmp_path, staging):
    papers = [("cor", "e1", "4:core2"), ("core", "3", ""), ("title", ":", None)]
    store = make_store_from_rows(spark, tmp_path, PAPER_INDEX, paper=papers)
    works = [
        ("1", "4:core3", None),
        ("2", None, None),
        (None, "", None),
        ("3", "4:core2", None),
    ]
    assert_index_decisions_match_papers(store, make_works_df(spark, *works), staging)


def test_index_syncs_after_jobs_that_bypass_it(
    spark, store, inputs, staging, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    store = Store.existing(spark, store.location, [PAPER_INDEX, merging.PAPER_ALIAS])
    assert_index_decisions_match_papers(store, inputs.works, staging)
    maintenance.delete_papers(store, inputs.removals)
    maintenance.upsert_papers(store, inputs.works)
    assert_index_decisions_match_papers(store, inputs.works, staging)
    merging.merge_duplicates(store)
    assert_index_decisions_match_papers(store, inputs.works, staging)
    store.drop()
    assert_index_decisions_match_papers(store.open(), inputs.works, staging)


def test_index_partition_count_grows_with_store(spark, tmp_path, staging, monkeypatch):
    monkeypatch.setattr(paper_index, "PAPERS_PER_PART", 10)
    store = make_store_from_rows(spark, tmp_path, PAPER_INDEX)
    works = make_works_df(spark, *((str(i), f"Title {i}", None) for i in range(400)))
    loading.load(store, prepare_candidates(works.where("seq < 300")))
    assert len(store.periods(PAPER_INDEX.name)) == 16
    assert_index_decisions_match_papers(store, works, staging)
    assert len(store.periods(PAPER_INDEX.name)) == 32


def test_micro_batch_does_not_scan_paper_table(
    spark, store, inputs, tmp_path, files_opened
):
    store = Store.existing(spark, store.location, [PAPER_INDEX, *COUNT_TABLES])
    landing_dir = str(tmp_path / "landing")
    stop_words = inputs.stop_words
    PaperIndex(store)
    RunningCounts(store, stop_words).catch_up()
    for batch_filter in f"run_date < DATE'{MONDAY}'", f"run_date >= DATE'{MONDAY}'":
        space.compact(spark, store.location)
        inputs.pages.where(batch_filter).write.mode("append").parquet(landing_dir)
        stream = runner.read_landing_stream(spark, landing_dir, inputs.pages.schema)
        files_opened.clear()
        query = loads.refresh_weeks(
            store.open(), stop_words, stream, str(tmp_path / "checkpoint")
        )
        query.awaitTermination()
        assert files_opened.keys() == {"paper_index", "gram_count", "gram_leader"}
    assert all(str(MONDAY) in path for path in files_opened["gram_count"])
    assert store.read("paper").count() > inputs.papers.count()
    assert_keyword_counts_match_papers(store, stop_words)


def test_ngram_below_cutoff_accumulates_and_enters_top_k(
    spark, stop_words, tmp_path, staging
):
    titles = ["graph"] * 3 + ["deep"] * 3 + ["model"] * 2
    papers = [("core", str(i), title, None, MONDAY) for i, title in enumerate(titles)]
    store = make_store_from_rows(spark, tmp_path, *COUNT_TABLES, paper=papers)
    counts = RunningCounts(store, stop_words, k=2)
    for title in "Model", "MODEL of neural", "the":
        works = prepare_candidates(make_works_df(spark, (title, title, str(MONDAY))))
        accepted = loading.admit_to_store(store, works, staging).accepted
        rows = counts.additions(accepted, [MONDAY], staging)
        loading.add_papers(
            store, accepted, rows, {GRAM_LEADER.name: [MONDAY]}, counts.progress
        )
        titles.append(title)
        word_counts = Counter(
            ngram for text in titles for ngram in by_hand.grams(text, 1, {"of", "the"})
        )
        top_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[:2]
        assert_same_rows(
            collect_tuples(store.read(GRAM_LEADER.name), "word", "count", "total"),
            [(word, word_counts[word], word_counts.total()) for word in top_words],
        )
    assert top_words == ["model", "deep"]


def test_large_load_aggregates_only_top_k_candidates(
    spark, stop_words, tmp_path, staging, monkeypatch
):
    titles = ["graph"] * 10 + ["model"] * 9 + ["deep"] * 3
    papers = [("core", str(i), title, None, MONDAY) for i, title in enumerate(titles)]
    store = make_store_from_rows(spark, tmp_path, *COUNT_TABLES, paper=papers)
    counts = RunningCounts(store, stop_words, k=2)
    ranked_words = set()

    def spy_leaders_and_totals(candidates, *args):
        ranked_words.update(collect_tuples(candidates, "word"))
        return keywords.leaders_and_totals(candidates, *args)

    monkeypatch.setattr(running_counts, "SMALL_LOAD_GRAMS", 0)
    monkeypatch.setattr(running_counts, "leaders_and_totals", spy_leaders_and_totals)
    for rare_word in "neural", "quantum":
        title = f"deep of deep of deep of {rare_word}"
        works = prepare_candidates(make_works_df(spark, (title, title, str(MONDAY))))
        accepted = loading.admit_to_store(store, works, staging).accepted
        rows = counts.additions(accepted, [MONDAY], staging)
        loading.add_papers(
            store, accepted, rows, {GRAM_LEADER.name: [MONDAY]}, counts.progress
        )
    top_ngrams = collect_tuples(store.read(GRAM_LEADER.name), "word", "count", "total")
    assert_same_rows(top_ngrams, [("graph", 10, 30), ("deep", 9, 30)])
    assert ranked_words == {("graph",), ("model",), ("deep",), (None,)}


def test_only_weeks_with_multiple_partitions_are_aggregated(
    spark, stop_words, tmp_path, staging
):
    next_week = date.fromordinal(MONDAY.toordinal() + 7)
    papers = [
        ("core", "1", "graph", None, MONDAY),
        ("core", "2", "deep of deep", None, next_week),
    ]
    store = make_store_from_rows(spark, tmp_path, *COUNT_TABLES, paper=papers)
    counts = RunningCounts(store, stop_words)
    works = prepare_candidates(make_works_df(spark, ("3", "Graph", str(MONDAY))))
    accepted = loading.admit_to_store(store, works, staging).accepted
    rows = counts.additions(accepted, [MONDAY], staging)
    loading.add_papers(
        store, accepted, rows, {GRAM_LEADER.name: [MONDAY]}, counts.progress
    )

    expected = [(MONDAY, 1, "graph", 2), (next_week, 1, "deep", 2)]
    assert_same_rows(
        collect_tuples(read_gram_counts(store), WEEK_COLUMN, "n", "word", "count"),
        expected,
    )
    for week, expect_shuffle in (MONDAY, True), (next_week, False):
        plan = (
            read_gram_counts(store, [week])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert ("Exchange" in plan) == expect_shuffle


def test_counts_refresh_after_deletes_and_stop_word_changes(
    spark, store, inputs, files_opened
):
    store = Store.existing(spark, store.location, COUNT_TABLES)
    stop_words = inputs.stop_words
    RunningCounts(store, stop_words).catch_up()
    maintenance.delete_papers(
        store, inputs.papers.where("published_date = DATE'2025-01-01'")
    )
    files_opened.clear()
    RunningCounts(store, stop_words).catch_up()
    months_read = {path.split("/")[-2] for path in files_opened["paper"]}
    assert months_read == {"month_start=2024-12-01", "month_start=2025-01-01"}
    assert_keyword_counts_match_papers(store, stop_words)

    new_stop_words = StopWords.from_lists(spark, {"en": ["graph"]})
    RunningCounts(store, new_stop_words, k=3).catch_up()
    assert_keyword_counts_match_papers(store, new_stop_words, k=3)


@pytest.fixture
def odd_store(spark, tmp_path):
    titles = ["graph model", "graph model", "the deep graph", "of the", "", None]
    papers = [
        ("core", str(i // 2), title, None, MONDAY) for i, title in enumerate(titles)
    ]
    papers.append(("core", "undated", "neural graph", None, None))
    return make_store_from_rows(
        spark, tmp_path, PAPER_INDEX, *COUNT_TABLES, paper=papers
    )


def test_weekly_counts_are_written_without_staging(odd_store, stop_words, pinned_rows):
    RunningCounts(odd_store, stop_words).catch_up()
    assert pinned_rows == []
    assert_keyword_counts_match_papers(odd_store, stop_words)


def test_recount_recovers_from_failure_before_ranking(
    spark, odd_store, stop_words, monkeypatch
):
    def raise_job_stopped(*_):
        raise JobStopped

    RunningCounts(odd_store, stop_words).catch_up()
    with monkeypatch.context() as patch, pytest.raises(JobStopped):
        patch.setattr(running_counts, "leaders_and_totals", raise_job_stopped)
        RunningCounts(
            odd_store, StopWords.from_lists(spark, {"en": ["graph"]})
        ).catch_up()
    RunningCounts(odd_store.open(), stop_words).catch_up()
    assert_keyword_counts_match_papers(odd_store, stop_words)


def test_large_load_skips_hot_key_detection_for_index_and_counts(
    spark, odd_store, stop_words, staging, monkeypatch, hot_key_searches
):
    monkeypatch.setattr(running_counts, "SMALL_LOAD_GRAMS", 0)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    weeks = [MONDAY, date.fromordinal(MONDAY.toordinal() + 7)]
    new_works = [
        ("a", "Deep", str(MONDAY)),
        ("b", None, str(MONDAY)),
        ("c", "deep net", str(weeks[1])),
    ]
    candidates = prepare_candidates(
        make_works_df(spark, *new_works, (None, "graph model", None))
    )
    accepted = prepare_candidates(make_works_df(spark, *new_works))
    counts = RunningCounts(odd_store, stop_words, k=2)
    hot_key_searches.clear()
    assert collect_tuples(
        PaperIndex(odd_store).taken(candidates, staging), "title"
    ) == [("graph model",)]
    rows = counts.additions(accepted, weeks, staging)
    assert hot_key_searches == []
    loading.add_papers(
        odd_store, accepted, rows, {GRAM_LEADER.name: weeks}, counts.progress
    )
    assert_keyword_counts_match_papers(odd_store, stop_words, k=2)
