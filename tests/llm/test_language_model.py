import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from papertrends.llm import language_model, maxent, queries
from papertrends.llm.language_model import TrainingConfig
from papertrends.llm.words import mix64
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    force_large_input_paths,
    assert_extra_columns_preserved,
    make_df_with_colliding_columns,
    words_of,
)
from tests.support import assert_same_rows, make_df, read_table

SMALL_TRAINING_CONFIG = TrainingConfig(
    classes=8, hash_bits=10, frequent_tokens=45, steps=2, prior=1.0
)
VOCABULARY = TextGenerator(1).words(40)


def compute_unigram_scores(counts, text):
    """Return the token count, known token count and add-one smoothed log probability."""
    frequencies = [counts[token] for token in (*words_of(text), None)]
    denominator = counts.total() + len(counts) + 1
    return (
        len(frequencies),
        sum(map(bool, frequencies)),
        sum(math.log10((c + 1) / denominator) for c in frequencies),
    )


def count_tokens(texts):
    return Counter(token for text in texts for token in (*words_of(text), None))


def make_word_sequence(start, count):
    return [VOCABULARY[(start + i) % len(VOCABULARY)] for i in range(count)]


TRAINING_ROWS = [
    (i, " ".join(make_word_sequence(i, 60))) for i in range(80)
] + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="module")
def model(spark):
    return language_model.train_language_model(
        make_df_with_colliding_columns(spark, TRAINING_ROWS, "token"),
        SMALL_TRAINING_CONFIG,
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = count_tokens(texts[doc_id] for doc_id in texts.keys() - held_out)
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert_same_rows(
        [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.base_score) for r in rows],
        [
            (doc_id, doc_id in held_out, *compute_unigram_scores(counts, text))
            for doc_id, text in texts.items()
        ],
    )
    assert {row.train_tokens for row in rows} == {counts.total()}
    assert all(row.score < 0 for row in rows)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.8


@pytest.mark.parametrize("history", [[], VOCABULARY[:3], ["never", "seen"]])
def test_next_token_probabilities_sum_to_one(model, history):
    counts = count_tokens(text for _, text in TRAINING_ROWS)
    next_tokens = [*counts, "unknown"]
    texts = pa.array([" ".join([*history, token or ""]) for token in next_tokens])
    codes, hashes = maxent.coded_tokens(texts)
    tokens = codes.with_values(hashes[codes.values])
    _, outputs = model.lexicon.look_up(tokens.values)
    tree = maxent.ClassTree(model.lexicon.masses, model.weights.shape[-1])
    gains = maxent.context_gains(model.weights, tree, tokens, outputs)
    smoothed_counts = np.array([counts[token] + 1 for token in next_tokens])
    assert 10 ** gains[
        tokens.positions == len(history)
    ] @ smoothed_counts == pytest.approx(smoothed_counts.sum())


def reference_log_probability(model, text):
    """Score token by token: a softmax over classes, then a binary decision at each tree node."""
    codes, hashes = maxent.coded_tokens(pa.array([text]))
    tokens = codes.with_values(hashes[codes.values])
    masses = model.lexicon.masses
    bounds = maxent._class_bounds(
        np.append(0.0, np.cumsum(masses)), SMALL_TRAINING_CONFIG.classes
    ).tolist()
    class_tables = model.weights[0]
    node_tables = model.weights[1].reshape(len(maxent.CONTEXTS), -1)

    def sum_weights(tables, features, slot=0):
        indices = maxent._table_indices(features, tables.shape[1]) ^ slot
        return sum(table[index] for table, index in zip(tables, indices))

    log_prob, (_, outputs) = 0.0, model.lexicon.look_up(tokens.values)
    for history, word in zip(maxent.context_hashes(tokens).T, outputs):
        logits = zip(pairwise(bounds), sum_weights(class_tables, history))
        class_scores = {
            (a, b): masses[a:b].sum() * math.exp(logit) for (a, b), logit in logits
        }
        ((start, end),) = (
            interval for interval in class_scores if word in range(*interval)
        )
        log_prob += math.log10(class_scores[start, end] / sum(class_scores.values()))
        slot = num_slots = 2**maxent.BRANCH_LEVELS
        while end - start > 1:
            mid = (start + end) // 2
            if slot >= num_slots:
                salt, slot = mix64(np.array([mid])).astype(np.uint32), 1
            logit = sum_weights(node_tables, history ^ salt, slot)
            slot = 2 * slot + int(word >= mid)
            left = masses[start:mid].sum()
            right = masses[mid:end].sum() * math.exp(logit)
            log_prob += math.log10((right if word >= mid else left) / (right + left))
            start, end = (mid, end) if word >= mid else (start, mid)
    return log_prob


def test_scores_match_per_token_tree_traversal(spark, model):
    texts = [
        "",
        " ".join(make_word_sequence(3, 50)),
        " ".join(random.Random(2).choices(VOCABULARY, k=50)),
    ]
    scored_df = language_model.score_documents(
        make_df(spark, enumerate(texts), DOCUMENT_SCHEMA), model
    )
    expected = [reference_log_probability(model, text) for text in texts]
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(
        expected, rel=1e-4
    )


def test_scoring_uses_word_order_and_joins_rare_tokens(spark, model, monkeypatch):
    force_large_input_paths(monkeypatch)
    ordered = make_word_sequence(5, 50)
    texts = [
        ordered,
        random.Random(1).sample(ordered, 50),
        [*ordered, "one", "x"] * 2_000,
    ]
    documents = [*enumerate(map(" ".join, texts)), *EDGE_CASE_DOCUMENTS]
    rows = language_model.score_documents(
        make_df_with_colliding_columns(spark, documents, "score"), model
    ).collect()
    assert_extra_columns_preserved(rows)
    counts = count_tokens(text for _, text in TRAINING_ROWS)
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows],
        [(doc_id, *compute_unigram_scores(counts, text)) for doc_id, text in documents],
    )
    scores = {row.doc_id: row for row in rows}
    assert scores[0].score - 30 > scores[0].base_score > scores[1].score
    assert scores[9001].score == scores[9002].score


def train_word_pair_model(spark, frequent_tokens):
    """Train a model on 600 fixed word pairs and return it with probe texts.

    The probes follow one context word with each candidate word, the correct one first.
    """
    generator = TextGenerator(2)
    pairs = [generator.words(2) for _ in range(600)]
    texts = [" ".join(sum(generator.sample(pairs, len(pairs)), [])) for _ in range(30)]
    config = TrainingConfig(
        hash_bits=14, frequent_tokens=frequent_tokens, steps=2, prior=1.0
    )
    model = language_model.train_language_model(
        make_df(spark, enumerate(texts), DOCUMENT_SCHEMA), config
    )
    context_word, next_word = pairs[0]
    candidates = [next_word, *{word for pair in pairs for word in pair} - {next_word}]
    return model, [f"{context_word} {word}" for word in candidates]


def test_context_predicts_next_word_among_equally_frequent_words(spark):
    model, probes = train_word_pair_model(spark, frequent_tokens=10_000)
    codes, hashes = maxent.coded_tokens(pa.array(probes))
    tokens = codes.with_values(hashes[codes.values])
    _, outputs = model.lexicon.look_up(tokens.values)
    tree = maxent.ClassTree(model.lexicon.masses, model.weights.shape[-1])
    gains = maxent.context_gains(model.weights, tree, tokens, outputs)
    correct, *incorrect = gains[tokens.positions == 1]
    assert correct > max(incorrect)
    assert 10**correct / sum(10**gain for gain in incorrect) > 0.02


def test_context_predicts_next_word_outside_lexicon(spark):
    model, probes = train_word_pair_model(spark, frequent_tokens=1)
    scored_df = language_model.score_documents(
        make_df(spark, enumerate(probes), DOCUMENT_SCHEMA), model
    )
    correct, *incorrect = (row.score for row in sorted(scored_df.collect()))
    assert correct > max(incorrect)
    assert 10**correct / sum(10**score for score in incorrect) > 0.02


def test_rare_token_probabilities_sum_to_one():
    groups = [np.arange(2, 9), np.array([], int), np.array([5, 3, 2]), np.array([1])]
    group_masses = np.array([group.sum() for group in groups])
    token_masses = np.concatenate(groups)
    paths = pa.array([path for group in groups for path in maxent.pack_paths(group)])
    decisions = maxent.rare_token_decisions(
        group_masses, np.repeat(range(4), list(map(len, groups))), paths
    )
    weights = np.random.default_rng(1).normal(size=(len(maxent.CONTEXTS), 64, 8))
    gains = maxent.node_gains(
        weights, np.ones((len(weights), len(token_masses)), np.uint32), decisions
    )
    assert len(set(gains)) == len(token_masses)
    assert 10**gains @ token_masses == pytest.approx(token_masses.sum())


def test_gradients_batched_by_subtree_match_per_node_reference():
    rng, size = np.random.default_rng(3), 700
    masses = rng.integers(1, 50, size)
    targets = rng.integers(0, size, 300)
    tree = maxent.BisectionTree(np.append(0.0, np.cumsum(masses)), np.array([0, size]))
    targets = targets[tree.deepest_first(targets)]
    contexts = rng.integers(0, 9, (len(maxent.CONTEXTS), len(targets)), np.uint32)
    weights = np.float32(rng.normal(size=(len(contexts), 512)))
    decisions = list(tree.forks(targets))
    gradient_sums = np.zeros(weights.shape, np.complex64)
    maxent.accumulate_node_gradients(gradient_sums, weights, contexts, decisions)

    expected = np.zeros(weights.shape, complex)
    num_slots = 2**maxent.BRANCH_LEVELS
    for history, word in zip(contexts.T, targets):
        start, end, slot = 0, size, num_slots
        while end - start > 1:
            mid = (start + end) // 2
            if slot >= num_slots:
                salt = mix64(np.array([mid])).astype(np.uint32)
                slot = 1
            indices = (
                np.arange(len(contexts)),
                maxent._table_indices(history ^ salt, 512) ^ slot,
            )
            right = masses[mid:end].sum() * math.exp(weights[indices].sum())
            prob_right = right / (right + masses[start:mid].sum())
            error = int(word >= mid) - prob_right
            expected[indices] += error + 0.5j * (
                error**2 + prob_right * (1 - prob_right)
            )
            slot = 2 * slot + int(word >= mid)
            start, end = (mid, end) if word >= mid else (start, mid)
    np.testing.assert_allclose(gradient_sums, expected, atol=1e-4)
    assert len(decisions) == math.ceil(math.log2(size) / maxent.BRANCH_LEVELS)


def test_rare_tokens_use_one_row_per_bundle_not_per_occurrence(
    spark, monkeypatch, pinned_rows
):
    monkeypatch.setattr(language_model, "BUNDLE_TOKENS", 64)
    force_large_input_paths(monkeypatch)
    generator = TextGenerator(4)
    words = generator.words(300)
    texts = [" ".join(generator.sample(words, 250)) for _ in range(40)]
    config = TrainingConfig(classes=4, hash_bits=6, frequent_tokens=1, steps=1)
    model = language_model.train_language_model(
        make_df(spark, enumerate(texts), DOCUMENT_SCHEMA), config
    )
    probes = [*texts, "unknown " * 3_000]
    scored_df = language_model.score_documents(
        make_df(spark, enumerate(probes), DOCUMENT_SCHEMA), model
    )
    counts = count_tokens(texts)
    assert_same_rows(
        [
            (row.doc_id, row.n_tokens, row.n_known, row.base_score)
            for row in scored_df.collect()
        ],
        [
            (doc_id, *compute_unigram_scores(counts, text))
            for doc_id, text in enumerate(probes)
        ],
    )
    assert max(pinned_rows) < counts.total() / 10


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    empty_df = make_df(spark, [], DOCUMENT_SCHEMA)
    empty_model = language_model.train_language_model(empty_df, SMALL_TRAINING_CONFIG)
    assert language_model.score_documents(empty_df, empty_model).collect() == []
    (row,) = language_model.score_documents(
        make_df(spark, [(1, "a b")], DOCUMENT_SCHEMA), empty_model
    ).collect()
    assert row[2:] == (3, 0, 0.0, 0.0)
