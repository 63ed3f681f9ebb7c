"""Tests for the corpus pipeline. All documents and credentials are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    assert_extra_columns_preserved,
    make_df_with_colliding_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def test_pipeline_applies_every_stage(spark, tmp_path, shared_folder):
    generator = TextGenerator(1)
    clean_texts = [generator.text(120) for _ in range(40)]
    benchmark_text = generator.text(12)
    texts = [
        *clean_texts,
        *(generator.text(120).replace(" ", "### ") for _ in range(20)),
        clean_texts[0],
        f"{clean_texts[1]} edited",
        f"{generator.text(100)} {benchmark_text}",
        f"{generator.text(120)} password=Zx9kqLm2Rt",
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
        ],
        labels=[(doc_id, int(doc_id < 40)) for doc_id in range(0, 60, 2)],
        benchmark=[(1, benchmark_text)],
    )
    staging_dirs_before = set(shared_folder.glob("staging-*"))
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    masked_text = texts[63].replace("password=Zx9kqLm2Rt", "[SECRET]")
    assert sorted(row[:2] for row in rows) == [
        *enumerate(clean_texts),
        (63, masked_text),
    ]
    assert all(
        row.n_chars == len(row.text) and row.token_ids and row.round_trip
        for row in rows
    )
    assert set(shared_folder.glob("staging-*")) == staging_dirs_before


def test_stages_preserve_edge_case_rows_and_extra_columns(spark, tmp_path, staging):
    documents = [*EDGE_CASE_DOCUMENTS, (1, TextGenerator(2).text(50_000))]
    corpus_dir = write_corpus(tmp_path)
    df = make_df_with_colliding_columns(spark, documents, "score", "spans", "kept")
    columns = df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = staging.pin(stage(spark, df, corpus_dir))
    assert_extra_columns_preserved(df.collect())
    assert_same_rows(df.select("doc_id", "text").collect(), set(documents))


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(
        tmp_path, documents=[(doc_id, "text") for doc_id in range(6)]
    )

    def run_with_filters(**conditions):
        stages = [
            (name, lambda _, df, __, condition=condition: df.where(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_with_checkpoints(
            spark, corpus_dir, str(tmp_path / "stages")
        )

    failing_condition = "assert_true(doc_id < 0, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_with_filters(first="doc_id > 1", second=failing_condition)
    checkpoint_paths = run_with_filters(first=failing_condition, second="doc_id < 5")
    assert [spark.read.parquet(path).count() for path in checkpoint_paths.values()] == [
        4,
        3,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
