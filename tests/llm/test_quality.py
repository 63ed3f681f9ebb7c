import zlib

import numpy as np
import pytest

from papertrends.llm import quality, queries
from papertrends.llm.batches import matrix_to_ragged
from papertrends.llm.quality import TrainingConfig
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    assert_extra_columns_preserved,
    make_df_with_colliding_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, read_table

LABEL_SCHEMA = "doc_id long, quality int"


def generate_corpus(count):
    """Return documents and quality labels, with every third document corrupted by symbols."""
    generator = TextGenerator(1)
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(count)]
    return [
        (doc_id, (" " if label else "$$$ ").join(generator.words(30)))
        for doc_id, label in labels
    ], labels


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_predictions_agree_with_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")}
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_table(sample_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    positives, negatives = (
        [r for r in rows if r.held_out and labels.get(r.doc_id) == q] for q in (1, 0)
    )
    assert np.mean([row.predicted for row in positives]) >= 0.97
    assert np.mean([row.predicted for row in negatives]) <= 0.35
    assert (
        np.mean([pos.score > neg.score for pos in positives for neg in negatives])
        >= 0.97
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    documents, labels = generate_corpus(90)
    flipped_labels = [(doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels]
    corpus_dirs = (
        write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=documents, labels=label_rows
        )
        for label_rows in (labels, flipped_labels)
    )
    assert_same_rows(
        *(
            queries.quality_scores(spark, corpus_dir).collect()
            for corpus_dir in corpus_dirs
        )
    )


def test_dual_descent_minimises_regularised_hinge_loss():
    rng = np.random.default_rng(1)
    rows = [np.flatnonzero(rng.random(12) < 0.5) for _ in range(80)]
    labels = np.array([(0 in row) != (rng.random() < 0.1) for row in rows])
    fitted = quality.fit_svm(
        rows, labels, TrainingConfig(smoothing=1, max_epochs=900, tolerance=1e-5)
    )

    def objective(delta):
        weights = fitted.weights[:12] + delta[:12]
        bias = fitted.bias + delta[12]
        model = quality.QualityModel(fitted.ratios, weights, bias)
        margins = np.array(
            [model.margins([matrix_to_ragged(row[None])])[0] for row in rows]
        )
        losses = np.maximum(1 - np.where(labels, margins, -margins), 0)
        return (weights @ weights + bias**2) / 2 + losses.sum()

    assert objective(np.zeros(13)) < min(map(objective, rng.normal(0, 0.03, (40, 13))))


def reference_svm_margins(features, labels, train_idx):
    """Fit an SVM to the training rows by projected gradient on the dual; return all rows' margins."""
    priors = [
        (np.sum(labels[train_idx] == label) + 1) / (len(train_idx) + 2)
        for label in (0, 1)
    ]
    rates = [
        features[train_idx][labels[train_idx] == label].sum(0) / priors[label] + 1
        for label in (0, 1)
    ]
    scaled = features * np.log(rates[1] / rates[0])
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    inputs = np.column_stack([scaled, np.ones(len(labels))])
    signed = inputs[train_idx] * np.where(labels[train_idx], 1, -1)[:, None]
    duals = np.zeros(len(train_idx))
    step = 1 / np.linalg.norm(signed, 2) ** 2
    for _ in range(30_000):
        duals = np.clip(duals + step * (1 - signed @ (duals @ signed)), 0, 1)
    return inputs @ (duals @ signed)


@pytest.mark.parametrize(("count", "bad"), [(9, 1), (49, 15), (51, 15), (60, 1)])
def test_scores_match_dense_reference_across_training_sizes(count, bad):
    labels = np.arange(count) >= bad
    features = np.random.default_rng(count).random((count, 12)) < 0.5
    features[:, :3] = ~labels[:, None]
    held_out_margins = np.zeros(count)
    for fold in range(3):
        train_idx = np.flatnonzero(np.arange(count) % 3 != fold)
        held_out_margins[fold::3] = reference_svm_margins(features, labels, train_idx)[
            fold::3
        ]
    slope, intercept = quality._fit_platt_scaling(held_out_margins, labels)
    expected = (
        slope * reference_svm_margins(features, labels, np.arange(count)) + intercept
    )

    rows = list(map(np.flatnonzero, features))
    config = TrainingConfig(smoothing=1, max_epochs=2_000, tolerance=1e-6)
    model = quality.fit_calibrated_svm(rows, labels, config)
    log_odds = np.array(
        [model.margins([matrix_to_ragged(row[None])])[0] for row in rows]
    )
    assert log_odds == pytest.approx(expected, abs=0.02)
    assert log_odds[~labels].max() < log_odds[labels].min()


def test_handles_edge_case_documents_and_labels(spark):
    documents, labels = generate_corpus(90)
    labels += [
        (1, 1),
        (2, 0),
        (4, None),
        (5, 7),
        (None, 1),
        (777, 0),
        (9001, 0),
        (9005, 1),
    ]
    long_texts = [(-1, documents[1][1] * 6_000), (-2, documents[0][1] * 6_000)]
    documents_df = make_df_with_colliding_columns(
        spark, documents + long_texts + EDGE_CASE_DOCUMENTS, "score", "quality", "good"
    )
    model = quality.train_quality_model(
        documents_df, make_df(spark, labels, LABEL_SCHEMA), TrainingConfig(max_rows=70)
    )
    rows = quality.score_quality(documents_df, model).collect()
    assert_extra_columns_preserved(rows)
    scores = {row.doc_id: row.score for row in rows}
    assert all((scores[doc_id] >= 0.5) == label for doc_id, label in labels[:90])
    assert scores[-1] > 0.5 > scores[-2] and scores[9001] == scores[9002]
    filtered_rows = quality.filter_quality(
        documents_df, model, min_score=scores[1]
    ).collect()
    assert [row[:2] for row in filtered_rows] == [
        row[:2] for row in rows if row.score >= scores[1]
    ]
    assert all(row.score == "mine" for row in filtered_rows)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(9004, 1)], 2 / 3), ([(9002, 0)], 1 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    documents_df = make_df_with_colliding_columns(spark, EDGE_CASE_DOCUMENTS)
    model = quality.train_quality_model(
        documents_df, make_df(spark, labels, LABEL_SCHEMA)
    )
    scores = [row.score for row in quality.score_quality(documents_df, model).collect()]
    assert scores == pytest.approx([score] * len(EDGE_CASE_DOCUMENTS))


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [], DOCUMENT_SCHEMA)
    model = quality.train_quality_model(
        empty_df, make_df(spark, [(1, 1)], LABEL_SCHEMA)
    )
    assert quality.score_quality(empty_df, model).collect() == []
