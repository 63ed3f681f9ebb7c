import json
import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql import functions as F

from papertrends.llm import queries, sharding
from papertrends.llm.sharding import Shard, regular_tree, shard_of
from papertrends.operators import skew
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    make_df_with_colliding_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def count_shard_transitions(spark, *trees):
    """Assign 40,000 keys to a shard in each tree and count the keys per shard combination."""
    return Counter(
        collect_tuples(
            spark.range(40_000), *(shard_of(F.col("id"), tree) for tree in trees)
        )
    )


def assert_slots_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def reference_shard(key, shards):
    path = []
    for level in sharding.LEVELS:
        weights, scores = Counter(), {}
        for shard in shards:
            weights[getattr(shard, level)] += shard.weight
        for child, weight in weights.items():
            seed = xxhash.xxh64_intdigest(str(key).encode(), 42)
            hash_bits = (
                xxhash.xxh64_intdigest(json.dumps([*path, child]).encode(), seed) >> 12
            )
            scores[child] = -math.log((hash_bits + 0.5) / 2**52) / weight
        path.append(min(scores, key=scores.get))
        shards = [shard for shard in shards if getattr(shard, level) == path[-1]]
    return path[-1]


def test_placement_matches_reference_on_unbalanced_tree(spark):
    tree = [
        Shard(i, f"region-{i % 3}", f"rack-{i % 2}", 0.5 + i % 4) for i in range(14)
    ]
    placements = collect_tuples(
        spark.range(-500, 500), "id", shard_of(F.col("id"), tree)
    )
    assert placements == [(key, reference_shard(key, tree)) for key in range(-500, 500)]


def test_assigns_every_document_and_rebalances_only_to_new_shard(spark, tmp_path):
    documents = [
        *((i, "é" * (i % 9)) for i in range(3_000)),
        (-1, "x" * 10**6),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = queries.shard_placement(
        spark, write_corpus(tmp_path, documents=documents)
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "key") for doc_id, data in encoded
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_slots_contiguous(rows)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert sum(row.grown_shard == 16 for row in rows) == pytest.approx(
        len(rows) / 17, rel=0.25
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )


def test_adding_shard_moves_only_its_share_of_keys_at_any_shard_count(spark):
    shard_counts = range(3, 10)
    placements = count_shard_transitions(spark, *map(regular_tree, shard_counts))
    for step, num_shards in enumerate(shard_counts[:-1]):
        moved = Counter(
            p[step + 1] for p in placements.elements() if p[step] != p[step + 1]
        )
        assert moved == {num_shards: pytest.approx(40_000 / (num_shards + 1), rel=0.05)}
        shard_sizes = Counter(placement[step] for placement in placements.elements())
        assert shard_sizes == pytest.approx(
            dict.fromkeys(range(num_shards), 40_000 / num_shards), rel=0.05
        )


def test_increasing_shard_weight_moves_rows_only_into_its_branch(spark):
    before = regular_tree(16)
    after = [
        replace(shard, weight=3) if shard.number == 5 else shard for shard in before
    ]
    transitions = count_shard_transitions(spark, before, after)
    shard_sizes = Counter()
    for (old, new), count in transitions.items():
        shard_sizes[new] += count
        for level in sharding.LEVELS:
            if getattr(after[old], level) != getattr(after[new], level):
                assert getattr(after[new], level) == getattr(after[5], level)
                break
    for shard in after:
        assert shard_sizes[shard.number] == pytest.approx(
            40_000 * shard.weight / 18, rel=0.1
        )


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    before = regular_tree(16)
    after = [replace(before[0], weight=0), replace(before[1], weight=2), *before[2:]]
    assert {
        pair
        for pair in count_shard_transitions(spark, before, after[::-1])
        if len(set(pair)) > 1
    } == {(0, 1)}


def test_writes_shards_with_contiguous_slots_despite_hot_key(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 20)
    documents = [
        *((i if i % 3 else 7, "text") for i in range(900)),
        *EDGE_CASE_DOCUMENTS,
    ]
    assigned_df = sharding.assign_shards(
        make_df_with_colliding_columns(spark, documents, "shard", "slot"),
        regular_tree(4),
    )
    sharding.write_shards(assigned_df, str(tmp_path / "shards"), rows_per_run=100)
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_same_rows([row[:2] for row in rows], documents)
    assert_extra_columns_preserved(rows)
    assert_slots_contiguous(rows)


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_of(
            F.lit(1), [Shard(i, "a", "b", weight) for i, weight in enumerate(weights)]
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        sharding.assign_shards(
            make_df(spark, [], DOCUMENT_SCHEMA), regular_tree(3)
        ).collect()
        == []
    )
