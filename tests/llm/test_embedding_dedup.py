import math

import numpy as np

from papertrends.llm import buckets, embedding_dedup, queries
from papertrends.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from papertrends.operators.graph import label_local_components
from tests.llm.support import (
    force_large_input_paths,
    assert_extra_columns_preserved,
    make_df_with_colliding_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_embedding_duplicates(vectors):
    unit_vectors = unit(vectors.astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = label_local_components(len(vectors), *np.nonzero(adjacency)).tolist()
    return [
        (i, adjacency[i].sum() - 1, component_id, component_id == i)
        for i, component_id in enumerate(components)
    ]


def test_hadamard_transform_is_orthogonal_up_to_scale():
    matrix = hadamard_transform(np.eye(16))
    assert (np.abs(matrix) == 1).all() and (matrix @ matrix.T == 16 * np.eye(16)).all()


def test_lsh_collides_for_pairs_at_threshold_but_not_orthogonal_pairs():
    base, noise = np.random.default_rng(1).normal(size=(2, 1_000, 48))
    base = unit(base)
    orthogonal = unit(noise - base * (base * noise).sum(axis=1, keepdims=True))

    def compute_collision_rate(other, lsh):
        collisions = lsh.buckets(base)[:, :, None] == lsh.buckets(other)[:, None]
        return collisions.any(axis=(1, 2)).mean()

    at_threshold = 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal
    assert compute_collision_rate(at_threshold, CrossPolytopeLSH()) >= 0.999
    assert compute_collision_rate(at_threshold, CrossPolytopeLSH(probes=1)) < 0.95
    assert compute_collision_rate(orthogonal, CrossPolytopeLSH()) <= 0.002


def test_links_and_components_match_brute_force(spark, tmp_path, monkeypatch):
    force_large_input_paths(monkeypatch)
    monkeypatch.setattr(buckets, "BLOCK_LOAD", 24)
    rng = np.random.default_rng(2)
    noise_scales = [[0.02] * 150 + [0.25] * 30, [0.2] * 90, *[[0.22] * 3] * 30]
    clusters = [
        rng.normal(size=24) + rng.normal(0, scales, (24, len(scales))).T
        for scales in noise_scales
    ]
    angles = np.arange(12) * 0.25
    arc = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 22)))
    duplicates = 4 * arc[:3], clusters[0][:5], clusters[1][:1].repeat(40, 0)
    vectors = rng.permutation(np.concatenate([*clusters, arc, *duplicates])).astype(
        np.float32
    )
    data_dir = write_corpus(tmp_path, embeddings=list(enumerate(vectors.tolist())))
    assert_same_rows(
        queries.embedding_duplicates(spark, data_dir).collect(),
        reference_embedding_duplicates(vectors),
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
        (None, [1e-300, 0.0]),
    ]
    threshold_rows = [(23, [20.0, 0, 0, 0, 0]), (24, [19.0, 5, 3, 2, 1])]
    input_rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (22, [1.0]),
        *threshold_rows,
        (25, [1.0] * 999),
    ]
    embeddings_df = make_df_with_colliding_columns(
        spark, input_rows, "kept", schema=EMBEDDING_SCHEMA
    )
    rows = embedding_dedup.link_embeddings(embeddings_df).collect()
    assert_extra_columns_preserved(rows)
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22, 25)
    ]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in valid_rows]
    expected += [(23, 1, 23, True), (24, 1, 23, False)]
    assert_same_rows(
        [(r.vec_id, r.n_links, r.component_id, r.kept) for r in rows], expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_dedup.link_embeddings(make_df(spark, [], EMBEDDING_SCHEMA)).collect()
        == []
    )
