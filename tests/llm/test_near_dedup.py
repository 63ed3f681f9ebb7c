from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from papertrends.llm import buckets, hyperminhash, near_dedup, queries
from papertrends.llm.near_dedup import SimilarityConfig
from papertrends.operators.graph import label_local_components
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    force_large_input_paths,
    assert_extra_columns_preserved,
    make_df_with_colliding_columns,
    words_of,
    write_corpus,
)
from tests.support import assert_same_rows, make_df


def reference_near_duplicates(texts):
    shingles = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} - {()}
        for words in map(words_of, texts)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= 85 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    components = label_local_components(len(shingles), *np.array(edges).T).tolist()
    return [
        (i, len(shingles[i]), component_id, component_id == i)
        for i, component_id in enumerate(components)
    ]


@pytest.mark.parametrize("size", [20, 200, 2_000])
def test_pairs_at_threshold_share_a_band_and_pass_sketch_filter(size):
    generator, num_pairs = TextGenerator(size), 100
    texts = [generator.words(size) for _ in range(num_pairs)]
    texts += [words[: size * 85 // 100] for words in texts]
    registers = hyperminhash.sketch(
        SimilarityConfig(1).shingles(pa.array(map(" ".join, texts)))
    )
    keys = hyperminhash.band_keys(registers, hyperminhash.choose_band_width(0.85))
    assert (keys[:num_pairs] == keys[num_pairs:]).any(axis=1).all()
    assert not (keys[: num_pairs - 1] == keys[1:num_pairs]).any()
    estimates, used_registers = np.hstack(
        [
            hyperminhash.estimate_jaccard(a, b[None], 0.85)
            for a, b in zip(*np.split(registers, 2))
        ]
    )
    assert estimates.mean() == pytest.approx(0.85, abs=0.01)
    assert hyperminhash.may_reach_threshold(estimates, used_registers, 0.85).all()


def test_components_match_all_pairs_reference(spark, tmp_path, monkeypatch):
    force_large_input_paths(monkeypatch)
    monkeypatch.setattr(buckets, "BLOCK_LOAD", 16)
    generator = TextGenerator(1)
    base, chain, borderline, long_doc = (
        generator.words(count) for count in (150, 400, 22, 20_000)
    )
    texts = [generator.edited(base, i % 8) for i in range(200)]
    texts += [chain[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        borderline,
        borderline[:19],
        borderline[4:],
        long_doc,
        generator.edited(long_doc, 300),
        ["A", "b"],
        ["a", "B"],
        ["É"],
    ]
    texts = [*map(" ".join, texts), "é", "", "", None, " \n", "so " * 9, "so\tso\nso"]
    generator.shuffle(texts)
    result_df = queries.near_duplicates(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert_same_rows(result_df.collect(), reference_near_duplicates(texts))


def test_large_near_duplicate_cluster_is_resolved_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail(*_):
        raise AssertionError("near copies of one pivot were paired")

    monkeypatch.setattr(near_dedup, "_candidates_in_tile", fail)
    text = TextGenerator(2).text(200)
    near_duplicates = [(doc_id, f"{text} copy{doc_id}") for doc_id in range(2_000)]
    documents_df = make_df_with_colliding_columns(
        spark, near_duplicates + EDGE_CASE_DOCUMENTS, "kept"
    )
    rows = near_dedup.mark_near_duplicates(documents_df).collect()
    assert_extra_columns_preserved(rows)
    expected = [(doc_id, 0, doc_id == 0) for doc_id, _ in near_duplicates]
    expected += [(doc_id, doc_id, bool(doc_id)) for doc_id, _ in EDGE_CASE_DOCUMENTS]
    assert_same_rows(
        [(row.doc_id, row.component_id, row.kept) for row in rows], expected
    )


def test_distinct_templated_pages_are_kept_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail(*_):
        raise AssertionError("pages that can't link were paired")

    monkeypatch.setattr(near_dedup, "_candidates_in_tile", fail)
    monkeypatch.setattr(buckets, "BLOCK_LOAD", 16)
    generator = TextGenerator(4)
    template = generator.text(200)
    pages = [(doc_id, f"{template} {generator.text(40)}") for doc_id in range(600)]
    marked_df = near_dedup.mark_near_duplicates(make_df(spark, pages, DOCUMENT_SCHEMA))
    assert marked_df.where("kept").count() == len(pages)


def test_finds_all_near_duplicates_among_templated_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BLOCK_LOAD", 16)
    monkeypatch.setattr(buckets, "CROWD", 1_000)
    generator = TextGenerator(5)
    template = generator.words(172)
    # A page with 30 unique words matches only the bare template, exactly at the threshold.
    bodies = [
        [],
        *(generator.words(length) for length in range(28, 68) for _ in range(6)),
    ]
    bodies += [generator.edited(body, 3) for body in bodies[5::20]]
    texts = [" ".join(template + body) for body in bodies]
    result_df = queries.near_duplicates(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert_same_rows(result_df.collect(), reference_near_duplicates(texts))


@pytest.mark.parametrize("settings", [(0, 80), (5, 0), (5, 101)])
def test_rejects_invalid_similarity_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(*settings)


def test_keeps_one_row_per_component(spark):
    text = TextGenerator(3).text(100)
    duplicates = [
        (None, text),
        (2, text),
        (1, f"{text} more"),
        (1, f"{text} more"),
        (3, text.upper()),
    ]
    documents_df = make_df_with_colliding_columns(
        spark, duplicates + EDGE_CASE_DOCUMENTS, "component_id", "leads"
    )
    deduplicated_df = near_dedup.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        [row[:2] for row in deduplicated_df.collect()],
        {duplicates[2], *EDGE_CASE_DOCUMENTS},
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_dedup.mark_near_duplicates(make_df(spark, [], DOCUMENT_SCHEMA)).collect()
        == []
    )
