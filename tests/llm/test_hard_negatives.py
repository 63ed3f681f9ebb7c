import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from papertrends.llm import hard_negatives, strassen
from papertrends.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.support import force_large_input_paths, make_df_with_colliding_columns
from tests.support import assert_same_rows, make_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label string"
SIDES = st.integers(0, 13)


def reference_triplets(rows, config):
    valid_by_id = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and None not in vector:
            if all(abs(config.scale * value) < 2**63 for value in vector):
                quantized_entry = label, [
                    math.floor(config.scale * value) for value in vector
                ]
                valid_by_id[vec_id] = max(
                    quantized_entry, valid_by_id.get(vec_id, quantized_entry)
                )
    for anchor, (label, vector) in valid_by_id.items():
        scored = [
            (sum(a * b for a, b in zip(vector, other)), vec_id, other_label == label)
            for vec_id, (other_label, other) in valid_by_id.items()
            if vec_id != anchor and anchor % 5 == 0
        ]
        ranked = sorted(
            (s for s in scored if abs(s[0]) < 2**63), key=lambda s: (-s[0], s[1])
        )
        for positive_score, positive, _ in [
            candidate for candidate in ranked if candidate[2]
        ][: config.positives]:
            score_range = range(
                config.min_percent * positive_score,
                config.max_percent * positive_score + 1,
            )
            negatives = [
                candidate
                for candidate in ranked
                if not candidate[2] and 100 * candidate[0] in score_range
            ]
            for rank, (negative_score, negative, _) in enumerate(
                negatives[: config.negatives], 1
            ):
                yield anchor, positive, rank, negative, positive_score, negative_score


def assert_triplets_match_reference(spark, rows, config=MiningConfig()):
    embeddings_df = make_df_with_colliding_columns(
        spark, rows, "vector", "is_anchor", "group", "score", schema=EMBEDDING_SCHEMA
    )
    actual = mine_hard_negatives(
        embeddings_df, F.col("vec_id") % 5 == 0, config
    ).collect()
    assert_same_rows(actual, reference_triplets(rows, config))
    return actual


@given(SIDES, SIDES, SIDES, st.integers(1, 4), st.sampled_from([3, 2**62]))
def test_strassen_matches_matmul_including_overflow(
    num_rows, inner_dim, num_cols, leaf_size, bound
):
    rng = np.random.default_rng(num_rows + inner_dim)
    left, right = (
        rng.integers(-bound, bound, shape)
        for shape in ((num_rows, inner_dim), (inner_dim, num_cols))
    )
    assert np.array_equal(
        strassen.strassen_multiply(left, right, leaf_size), left @ right
    )


def test_high_dimensional_vectors_across_many_tiles(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(3, 67))
    labels = rng.integers(0, 3, 2_300)
    vectors = 0.3 * centres[labels] + rng.normal(size=(len(labels), 67))
    ids = [5 * i + (i >= 140) for i in range(len(labels))]
    actual = assert_triplets_match_reference(
        spark, list(zip(ids, vectors.tolist(), map(str, labels)))
    )
    assert len(actual) == 140 * 5 * 3


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(2, 1, 9, min_percent=0, max_percent=100)]
)
def test_ties_and_label_skew_across_small_blocks(spark, monkeypatch, mining):
    force_large_input_paths(monkeypatch)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_BLOCK", 60)
    rng = random.Random(1)
    labels = ["hot"] * 30 + [str(number) for number in range(60)]
    rows = [
        (vec_id, rng.choices([-1, 0, 0.5, 1], k=3), rng.choice(labels))
        for vec_id in range(-99, 300)
    ]
    assert len(assert_triplets_match_reference(spark, rows, mining)) > 200


def test_edge_case_rows(spark):
    rows = [(0, [1, 0], "a"), (1, [1, 1], "a"), (2, [0.5], "b"), (3, [0.95, 0, 7], "b")]
    rows += [
        rows[1],
        (2, [0.4], "b"),
        (4, [0.9], None),
        (None, [0.9], "b"),
        (6, None, "b"),
    ]
    rows += [
        (7 + i, [0.9, invalid_value], "b")
        for i, invalid_value in enumerate([None, math.nan, math.inf, 1e30])
    ]
    rows += [(15, [], "c"), (16, [0], "c"), (20, [-1], "a"), (25, [1], "alone")]
    rows += [
        (30, [0, 1e10], "d"),
        (31, [0, 2e10], "d"),
        (32, [0, 1.5], "d"),
        (33, [0, 3e7], "e"),
    ]
    actual = assert_triplets_match_reference(spark, rows)
    assert {(0, 1, 2, 2), (15, 16, 1, 0), (30, 32, 1, 1)} < {row[:4] for row in actual}


def test_empty_input_returns_no_rows(spark):
    assert (
        mine_hard_negatives(make_df(spark, [], EMBEDDING_SCHEMA), F.lit(True)).collect()
        == []
    )
