from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from papertrends.llm import buckets, crowds, queries
from tests.llm import test_embedding_dedup, test_near_dedup
from tests.llm.support import TextGenerator, force_large_input_paths, write_corpus
from tests.support import assert_same_rows, make_df


@pytest.fixture
def tile_rows(monkeypatch):
    """Record tile input row counts for regular buckets (0) and dense clusters (1)."""
    counts = {0: 0, 1: 0}
    original_per_group = buckets.per_group

    def spy_per_group(df, *args):
        counts.update(df.groupBy("is_crowd").count().collect())
        return original_per_group(df, *args)

    monkeypatch.setattr(buckets, "per_group", spy_per_group)
    return counts


def find_embedding_duplicates(spark, data_dir, vectors):
    data_dir = write_corpus(data_dir, embeddings=list(enumerate(vectors.tolist())))
    return sorted(queries.embedding_duplicates(spark, data_dir).collect())


def find_near_duplicates(spark, data_dir, texts):
    data_dir = write_corpus(data_dir, documents=list(enumerate(texts)))
    return sorted(queries.near_duplicates(spark, data_dir).collect())


@given(st.lists(st.tuples(st.floats(0, 30), st.floats(0, 2)), min_size=1, max_size=12))
def test_safe_radii_separate_groups_by_more_than_link_distance(pivots):
    points, radii = np.array(pivots).T
    ids = np.arange(len(pivots))
    groups = dict(bucket=ids, group=ids, rank=ids, point=points, radius=radii)
    rows = crowds.compute_safe_radii(groups, lambda a, b: abs(a - b), 1)
    safe_radii = {group_id: radius for _, group_id, radius in rows}
    assert 0 in safe_radii and all(
        safe_radii[group_id] >= radii[group_id] for group_id in safe_radii
    )
    for a, b in combinations(safe_radii, 2):
        assert abs(points[a] - points[b]) - safe_radii[a] - safe_radii[b] > 1


def test_shared_outlier_does_not_merge_clusters(spark, staging):
    memberships = [
        (cluster * 10 + bucket, 20 + bucket, cluster * 100 + member, 1)
        for cluster in (0, 1)
        for member in range(30)
        for bucket in range(6)
        if (member + bucket) % 3
    ]
    memberships += [(5, 25, 999, 1), (15, 25, 999, 1)]
    memberships = make_df(
        spark, memberships, "bucket long, size long, unit long, load long"
    )
    labels = (
        crowds.propagate_cluster_labels(memberships, staging)
        .where("unit != 999")
        .collect()
    )
    assert len(labels) == 60
    assert (
        len({label for _, label in labels})
        == len({(member // 100, label) for member, label in labels})
        == 2
    )


def test_vector_cluster_near_threshold_is_tiled_once(spark, tmp_path, tile_rows):
    rng = np.random.default_rng(1)
    centre = test_embedding_dedup.unit(rng.normal(size=(1, 64)))
    vectors = (centre + rng.normal(0, 0.029, (8_000, 64))).astype(np.float32)
    actual_links = np.array(
        [row.n_links for row in find_embedding_duplicates(spark, tmp_path, vectors)]
    )
    unit_vectors = test_embedding_dedup.unit(vectors.astype(float))
    similarities = (chunk @ unit_vectors.T for chunk in np.split(unit_vectors, 16))
    expected_links = np.concatenate(
        [(chunk >= 0.95).sum(axis=1) - 1 for chunk in similarities]
    )
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.999 * expected_links.sum() > 10_000_000
    assert sum(tile_rows.values()) < 150_000


def test_separated_tight_vector_groups_skip_tiling(spark, tmp_path, tile_rows):
    rng = np.random.default_rng(2)
    base, orthogonal = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
    centres = np.array([base, 0.94 * base + np.sqrt(1 - 0.94**2) * orthogonal])
    vectors = centres.repeat(1_000, axis=0) + rng.normal(0, 0.0005, (2_000, 32))
    actual = find_embedding_duplicates(spark, tmp_path, vectors)
    assert [row[1:3] for row in actual] == [
        (999, i // 1_000 * 1_000) for i in range(2_000)
    ]
    assert sum(tile_rows.values()) == 0


def test_similar_but_unlinked_near_duplicate_groups_skip_tiling(
    spark, tmp_path, tile_rows
):
    generator = TextGenerator(3)
    shared_prefix = generator.text(260)
    originals = [f"{shared_prefix} {generator.text(32)}" for _ in range(3)]
    texts = [f"{originals[i % 3]} copy{i}" for i in range(6_000)]
    actual = find_near_duplicates(spark, tmp_path, texts)
    assert [row.component_id for row in actual] == [i % 3 for i in range(len(texts))]
    assert sum(tile_rows.values()) == 0


def test_groups_are_linked_through_boundary_members(
    spark, tmp_path, monkeypatch, tile_rows
):
    force_large_input_paths(monkeypatch)
    monkeypatch.setattr(buckets, "BLOCK_LOAD", 16)
    generator = TextGenerator(4)
    words = generator.words(400)
    texts = [
        [*words[start : start + 200], generator.text(1)]
        for start in (0, 26, 52)
        for _ in range(80)
    ]
    texts += [
        words[7:207],
        words[19:219],
        *(generator.edited(words[:200], 9) for _ in range(20)),
    ]
    texts = list(map(" ".join, texts))
    expected = test_near_dedup.reference_near_duplicates(texts)
    assert [expected[i][2] for i in (0, 80, 160)] == [0, 0, 160]
    assert_same_rows(find_near_duplicates(spark, tmp_path, texts), expected)
    assert tile_rows[1] > 0


def test_links_are_not_double_counted_across_clusters_and_buckets(
    spark, tmp_path, monkeypatch, tile_rows
):
    monkeypatch.setattr(buckets, "BLOCK_LOAD", 48)
    rng = np.random.default_rng(5)
    base, orthogonal = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
    angles = np.concatenate([np.zeros(150), np.full(150, 0.7), rng.uniform(-1, 2, 100)])
    arc = np.outer(np.cos(angles), base) + np.outer(np.sin(angles), orthogonal)
    vectors = arc + rng.normal(0, 0.035, arc.shape)
    with_clustering = find_embedding_duplicates(spark, tmp_path, vectors)
    assert min(tile_rows.values()) > 0
    monkeypatch.setattr(buckets.Buckets, "crowds", lambda *_: None)
    assert with_clustering == find_embedding_duplicates(spark, tmp_path, vectors)
