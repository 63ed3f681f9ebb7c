"""Tests for response files and the weekly pipeline that ingests them. All bodies are synthetic."""

import json
from collections import defaultdict
from datetime import date
from statistics import mean

import pytest
from pyspark.sql import functions as F

from papertrends import schemas
from papertrends.plans import weekly
from papertrends.queries import loads
from papertrends.sources import responses
from papertrends.sources.pages import tag_with_source
from papertrends.sources.store import Store
from tests import by_hand
from tests.stores import collect_store_contents, make_store_from_rows
from tests.support import assert_same_rows, make_df, collect_tuples

SUNDAY = date(2025, 1, 12)


def reference_outcome_report(data_dir, actual_rows):
    """Build the expected report, reusing only the language predictions from the actual one."""
    predictions_by_title = defaultdict(set)
    for row in actual_rows:
        predictions_by_title[row.title].add(row.is_english)
    assert all(len(predictions) == 1 for predictions in predictions_by_title.values())
    pipeline = by_hand.ReferencePipeline(data_dir)
    expected = []
    pipeline.is_english = lambda record: predictions_by_title[record["title"]] == {True}
    successful_pages = [
        p for p in pipeline.pages if p["http_status"] == 200 and p["body"] is not None
    ]
    for week in sorted({page["week"] for page in successful_pages}):
        records = pipeline.records(week=week)
        accepted = set(map(id, pipeline.load(records)))
        pipeline.count_keywords(week)
        counts = [
            row[3]
            for (week_start, _), row in pipeline.keywords.items()
            if week_start == week
        ]
        for record in filter(
            by_hand.is_declared_english, filter(by_hand.is_in_week, records)
        ):
            is_accepted = id(record) in accepted
            expected.append(
                [
                    record[name]
                    for name in "api_name page_id position week id title".split()
                ]
                + [pipeline.is_english(record), is_accepted]
                + [
                    is_accepted * len(record["authors"]),
                    is_accepted * len(record["journals"]),
                ]
                + [len(counts), sum(counts)]
            )
    return expected


def test_save_responses_preserves_bytes_and_is_idempotent(spark, tmp_path):
    bodies = ["{}", "\ufeff<feed/>\r\n", "é 😀\x00\n\n", " ", "", "x" * 3_000_000]
    rows = [(i - 1, SUNDAY, None, 200, body) for i, body in enumerate(bodies)]
    rows += [(7, SUNDAY, None, 500, "error"), (8, SUNDAY, None, 200, None), (9, SUNDAY)]
    pages = tag_with_source(make_df(spark, rows, schemas.PAGE_SCHEMA), "core")
    responses_dir = tmp_path / "50% off é"
    assert responses.save_responses(pages, str(responses_dir)) == len(bodies)
    assert responses.save_responses(pages, str(responses_dir)) == 0
    saved = {
        path.name: path.read_bytes()
        for path in responses_dir.glob(f"core/run_date={SUNDAY}/*")
    }
    assert saved == {f"{i - 1}.json": body.encode() for i, body in enumerate(bodies)}
    reloaded = responses.read_responses(spark, str(responses_dir))
    assert dict(collect_tuples(reloaded, "page_id", "body")) == {
        r[0]: r[4] for r in rows[:6] if r[4]
    }


def test_record_outcomes_match_reference_given_language_predictions(spark, data_dir):
    report = loads.weekly_chain_learned(spark, data_dir).collect()
    assert_same_rows(report, reference_outcome_report(data_dir, report))
    assert not any(row.is_english for row in report if not by_hand.tokens(row.title))
    if len(report) > 1_000:
        english_margin = by_hand.ReferencePipeline(data_dir).english_lead
        assert {row.api_name for row in report if row.accepted} == {"core", "arxiv"}
        assert (
            mean(row.is_english for row in report if english_margin(row.title) >= 2)
            >= 0.95
        )
        assert (
            mean(row.is_english for row in report if english_margin(row.title) <= -2)
            <= 0.05
        )


def test_resumed_run_produces_consistent_outcomes_and_report(
    spark, store, inputs, awkward_dir, tmp_path, monkeypatch
):
    responses_dir = str(tmp_path / "responses")
    stop_words = inputs.stop_words
    responses.save_responses(inputs.pages, responses_dir)

    def run_pipeline(labelled_titles):
        return weekly.run_saved_responses(
            spark, responses_dir, store.location, stop_words, labelled_titles
        )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(weekly, "append_keywords", None)
        run_pipeline(inputs.labelled_titles)
    after_failure = collect_store_contents(store.open())
    report = run_pipeline(inputs.labelled_titles.limit(0)).collect()
    assert any(row.accepted and row.author_rows for row in report)
    assert_same_rows(report, reference_outcome_report(awkward_dir, report))
    after_resume = collect_store_contents(store.open())
    assert [
        table for table in after_resume if after_resume[table] != after_failure[table]
    ] == ["keyword"]
    assert_same_rows(run_pipeline(inputs.labelled_titles).collect(), report)
    assert collect_store_contents(store.open()) == after_resume


def test_invalid_files_are_skipped_and_week_of_empty_file_is_still_processed(
    spark, stop_words, tmp_path
):
    def make_page_body(api_id):
        record = {
            "id": api_id,
            "title": f"graph {api_id}",
            "publishedDate": str(SUNDAY),
        }
        return json.dumps({"results": [record]}).encode()

    files = {
        f"run_date={SUNDAY}/1.json": make_page_body(1),
        f"run_date={SUNDAY}/2.json": make_page_body(2).replace(b"graph", b"gr\xffph"),
        f"run_date={SUNDAY}/3.json": make_page_body(3)[:-1],
        f"run_date={SUNDAY}/notes.json": make_page_body(4),
        "run_date=2025-02-30/5.json": make_page_body(5),
        "run_date=2024-03-03/6.json": b"",
        "7.json": make_page_body(7),
    }
    for name, body in files.items():
        path = tmp_path / "responses" / "core" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body)
    labelled_titles = make_df(
        spark, [(1, "graph", "en", 0)], schemas.LABELLED_TITLE_SCHEMA
    )
    responses_dir, new_store_dir, existing_store_dir = (
        str(tmp_path / name) for name in ("responses", "new", "old")
    )

    report = weekly.run_saved_responses(
        spark, responses_dir, new_store_dir, stop_words, labelled_titles
    )
    assert collect_tuples(report, "id", "accepted", "week_keywords") == [("1", True, 1)]
    assert collect_tuples(
        Store.existing(spark, new_store_dir).read("paper"), "api_id"
    ) == [("1",)]
    store = make_store_from_rows(
        spark,
        existing_store_dir,
        paper=[("core", "0", "early", None, date(2024, 3, 1))],
    )
    weekly.run_saved_responses(
        spark, responses_dir, existing_store_dir, stop_words, labelled_titles
    )
    assert sorted(collect_tuples(store.open().read("keyword"), "word")) == [
        ("early",),
        ("graph",),
    ]


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    run_dir = tmp_path / f"run_date={SUNDAY}"
    run_dir.mkdir()
    for page_id in range(200 * parallelism):
        (run_dir / f"{page_id}.json").write_text("{}")
    pages = responses.read_page_files(spark, str(tmp_path), schemas.JSON_SOURCE)
    partition_by_page = dict(collect_tuples(pages, "page_id", F.spark_partition_id()))
    assert sorted(partition_by_page) == list(range(200 * parallelism))
    assert parallelism <= len(set(partition_by_page.values())) <= 2 * parallelism
