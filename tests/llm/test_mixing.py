import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from papertrends.llm import mixing, queries
from papertrends.llm.mixing import MixConfig
from papertrends.llm.prefix_sums import with_prefix_sums
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    force_large_input_paths,
    assert_extra_columns_preserved,
    make_df_with_colliding_columns,
    words_of,
)
from tests.support import (
    assert_same_rows,
    make_df,
    read_table,
    collect_tuples,
    settings,
)

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, size long, quality double"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_targets(sizes, config):
    """Allocate the budget by weight, capping sources and redistributing until none is over its limit."""
    weights = config.weights
    if not isinstance(weights, dict):
        sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
        weights = {
            source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
        }
    targets = {source: 0 for source in sizes if not weights.get(source)}
    while pending := sizes.keys() - targets.keys():
        remaining = config.budget * sizes.total() - sum(targets.values())
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, pending))
            for source in pending
        }
        limits = {source: config.max_epochs * sizes[source] for source in pending}
        targets |= {s: limits[s] for s in pending if shares[s] > limits[s]} or shares
    return targets


def assert_mix_matches_reference(documents_df, config):
    mixed_df = mixing.mix(documents_df, config).withColumn(
        "drawn", mixing.sampling_key(config.seed)
    )
    by_source, sizes = defaultdict(list), Counter()
    for row in sorted(mixed_df.collect(), key=lambda row: row.drawn):
        by_source[row.source].append(row)
        sizes[row.source] += max(row.size or 0, 0)
    for source, target in reference_targets(sizes, config).items():
        epochs, remaining = divmod(target, sizes[source] or 1)
        for _, (*tied_rows,) in groupby(by_source[source], lambda row: row.drawn):
            size = sum(max(row.size or 0, 0) for row in tied_rows)
            for row in tied_rows:
                assert (row.source_size, row.target) == (
                    sizes[source],
                    pytest.approx(target),
                )
                assert (
                    row.copies == epochs + (size / 2 < remaining) <= config.max_epochs
                )
                assert row.taken == row.copies * max(row.size or 0, 0)
            remaining -= size
    return [row for source_rows in by_source.values() for row in source_rows]


def test_source_mix_samples_each_source_close_to_target(spark, sample_dir):
    documents = {row["doc_id"]: row for row in read_table(sample_dir, "documents")}
    sizes, sampled_sizes, max_doc_sizes = Counter(), Counter(), Counter()
    rows = queries.source_mix(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for row in rows:
        source = documents[row.doc_id]["source"]
        assert row.size == len(words_of(documents[row.doc_id]["text"])) >= row.taken / 3
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
        max_doc_sizes |= {source: row.size}
    targets = reference_targets(sizes, MixConfig((1, 2, 3)))
    assert all(
        r.target == pytest.approx(targets[documents[r.doc_id]["source"]]) for r in rows
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


@pytest.mark.parametrize(
    "recipe",
    [
        MixConfig((1, 2, 3)),
        MixConfig({"hot": 0.3, None: 5, "é": 1, "gone": 2}, budget=0.5, seed=4),
    ],
)
def test_mix_handles_skewed_source_and_cascading_epoch_caps(spark, monkeypatch, recipe):
    force_large_input_paths(monkeypatch)
    rng = random.Random(1)
    sources = (
        ["hot"] * 300
        + [None, "é", "😀", "\uffff", ""]
        + [f"s{n // 9}" for n in range(199)]
    )
    rows = [
        (doc_id, rng.choice(sources), rng.randrange(50), rng.random())
        for doc_id in range(2_000)
    ]
    with settings(spark, NO_COALESCE_SETTINGS):
        mixed_rows = assert_mix_matches_reference(
            make_df(spark, rows, SIZED_DOCUMENT_SCHEMA), recipe
        )
    assert {row.copies for row in mixed_rows} >= {0, 1, 3}


def test_sampling_is_weighted_by_quality_and_independent_of_partitioning(spark):
    documents_df = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "'web' AS source",
        "10L AS size",
        "if(id % 2 = 0, 1, 4) AS quality",
    )
    config = MixConfig([1], budget=0.05)
    sampled_rows = mixing.repeat(mixing.mix(documents_df, config)).collect()
    rates = {
        quality: n / 20_000
        for quality, n in Counter(r.quality for r in sampled_rows).items()
    }
    assert len(sampled_rows) == 2_000
    assert math.log(1 - rates[4]) / math.log(1 - rates[1]) == pytest.approx(4, rel=0.15)
    assert_same_rows(
        mixing.repeat(mixing.mix(documents_df.repartition(5), config)).collect(),
        sampled_rows,
    )


def test_mix_handles_edge_case_documents(spark):
    documents_df = make_df_with_colliding_columns(
        spark, [*EDGE_CASE_DOCUMENTS, (1, "long 4 " * 200_000)], "size", "copies", "key"
    )
    sized_df = mixing.with_size_and_quality(
        documents_df.withColumn("source", F.expr("string(doc_id % 2)"))
    )
    rows = assert_mix_matches_reference(sized_df, MixConfig((1, 2, 3)))
    assert_extra_columns_preserved(rows)
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 1 and all(
        row.key == "mine" for row in rows
    )
    assert all(
        row.size == len(words_of(row.text)) and 0 < row.quality <= 1 for row in rows
    )


def test_mix_handles_invalid_sizes_and_qualities_and_budget_above_caps(spark):
    qualities = [None, math.nan, math.inf, -1.0, 0.0]
    rows = [(doc_id, "a", 5, quality) for doc_id, quality in enumerate(qualities)]
    documents_df = make_df(
        spark, [*rows, (7, "b", None, 1.0), (8, "b", -3, 1.0)], SIZED_DOCUMENT_SCHEMA
    )
    mixed_rows = assert_mix_matches_reference(documents_df, MixConfig([1], budget=0.2))
    assert [row.doc_id for row in mixed_rows if row.copies] == [2]
    repeated_df = mixing.repeat(
        mixing.mix(documents_df, MixConfig([1], budget=9, max_epochs=2))
    )
    assert sorted(collect_tuples(repeated_df, "doc_id", "epoch")) == [
        (n // 2, n % 2 + 1) for n in range(10)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.mix(make_df(spark, [], SIZED_DOCUMENT_SCHEMA), MixConfig([1])).collect()
        == []
    )


def test_prefix_sums_split_skewed_group_across_partitions(spark, staging):
    df = spark.range(30_000).selectExpr("id", "if(id < 20000, NULL, id div 7) AS team")
    with settings(spark, NO_COALESCE_SETTINGS):
        summed_df = with_prefix_sums(
            df, F.col("team"), [F.col("id")], {"place": F.lit(1)}, staging
        )
        rows = collect_tuples(summed_df, "id", "place", F.spark_partition_id())
    assert all(
        prefix_sum == (i if i < 20_000 else min(i % 7, i - 20_000))
        for i, prefix_sum, _ in rows
    )
    assert (
        len(rows) == 30_000
        and len({partition_id for i, _, partition_id in rows if i < 20_000}) > 2
    )
