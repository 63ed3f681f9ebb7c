"""Clusters near-duplicate documents by the Jaccard similarity of their word shingles.

Exact duplicates are collapsed first. LSH banding of HyperMinHash registers then generates candidate
pairs of distinct texts. A collision-corrected similarity estimate filters out unlikely pairs, and
every remaining pair is verified against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.llm import hyperminhash
from papertrends.llm.batches import (
    Group,
    Ragged,
    matrix_to_ragged,
    per_group,
    record,
    sliced_udf,
    unpack_matrix,
)
from papertrends.llm.buckets import (
    ALOOF_GROUP,
    TILE,
    TILE_SCHEMA,
    Buckets,
    Tile,
    with_component_min,
    find_duplicate_values,
)
from papertrends.llm.corpus import (
    join_by_digest,
    digest_of,
    text_digest,
    unique_column_name,
    text_or_empty,
)
from papertrends.llm.crowds import Metric
from papertrends.llm.overlap_bounds import find_prunable_candidates
from papertrends.llm.words import hash_ngrams, hash_words
from papertrends.operators.graph import label_local_components
from papertrends.operators.skew import salted_join
from papertrends.workspace import Staging, save_result

SHINGLES_PER_LOAD = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: the Jaccard similarity of two shingle sets must be at least `min_percent`."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the share must be from 1 to 100 percent."
            )

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct 64-bit shingle hashes.

        A non-blank text with fewer than `shingle_words` words produces a single shingle.
        """
        words = hash_words(texts)
        is_shingle_start = (words.remaining >= self.shingle_words) | (
            words.positions == 0
        )
        return hash_ngrams(words, self.shingle_words).where(is_shingle_start).distinct()

    def links(
        self, intersection_sizes: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold exactly, using integer arithmetic."""
        return 100 * intersection_sizes >= self.min_percent * (
            total_sizes - intersection_sizes
        )


def _sketch_distinct_texts(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    band_width = hyperminhash.choose_band_width(similarity.min_percent / 100)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.shingles(texts)
        registers = hyperminhash.sketch(shingle_sets)
        return record(
            n_shingles=shingle_sets.lengths,
            registers=matrix_to_ragged(registers).to_binary(),
            buckets=matrix_to_ragged(
                hyperminhash.band_keys(registers, band_width)
            ).to_lists(),
        )

    sketch_udf = sliced_udf(
        compute_sketches, "n_shingles long, registers binary, buckets array<long>"
    )
    return (
        documents.select(
            "doc_id", text_digest(), sketch_udf(text_or_empty()).alias("sketch")
        )
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.first("sketch").alias("sketch"))
        .select(
            "digest",
            "first_id",
            "sketch.*",
            F.monotonically_increasing_id().alias("node"),
        )
        .where("n_shingles > 0")
        .withColumn("load", F.ceil(F.col("n_shingles") / SHINGLES_PER_LOAD))
    )


def _build_shingle_sets(
    documents: DataFrame, candidate_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute packed `shingles` from the document text, for the candidate nodes only."""
    shingle_udf = sliced_udf(
        lambda texts: similarity.shingles(texts).to_binary(), "binary"
    )
    texts = join_by_digest(
        documents.select("text"), candidate_nodes, "inner"
    ).dropDuplicates(["node"])
    return texts.select("node", shingle_udf(text_or_empty()).alias("shingles"))


def _intersection_and_total_size(one: bytes, other: bytes) -> tuple[int, int]:
    merged = np.sort(np.frombuffer(one + other, np.uint64), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1]), len(merged)


def _jaccard_distance(one: bytes, other: bytes) -> float:
    intersection_size, total_size = _intersection_and_total_size(one, other)
    return 1 - intersection_size / (total_size - intersection_size)


def _group_by_pivot(
    pivots: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compute_match_distances(left: pa.Array, right: pa.Array) -> pa.Array:
        intersections, totals = np.array(
            [*map(_intersection_and_total_size, left.to_pylist(), right.to_pylist())]
        ).T
        return pa.array(
            1 - intersections / (totals - intersections),
            mask=~similarity.links(intersections, totals),
        )

    pivot_sets = shingle_sets.selectExpr("node AS pivot", "shingles AS centre")
    pairs = salted_join(pivots, pivot_sets, ["pivot"], ["node"]).join(
        shingle_sets, "node"
    )
    # Mark the UDF nondeterministic, or the optimizer evaluates it for both filter and projection.
    radius = F.arrow_udf(compute_match_distances, "double").asNondeterministic()(
        "shingles", "centre"
    )
    return pairs.select(
        "node", F.col("pivot").alias("group"), radius.alias("radius")
    ).dropna()


def _prune_clusters(
    buckets: Buckets,
    groups: DataFrame,
    shingle_sets: DataFrame,
    min_percent: int,
    staging: Staging,
) -> tuple[DataFrame, DataFrame | None]:
    """Prune the members of loosely clustered buckets that cannot match any other member.

    Returns the groups, including an extra group for outlier (`aloof`) texts, and the remaining
    clusters.
    """
    loose_members = buckets.loose_members(groups)
    if loose_members is None:
        return groups, None
    prunable = find_prunable_candidates(
        loose_members.select("bucket", "node"), shingle_sets, min_percent, staging
    )
    buckets.excuse(prunable.excused)
    outliers = prunable.aloof.join(groups, "node", "left_anti").withColumn(
        "group", F.lit(ALOOF_GROUP)
    )
    all_groups = staging.pin(groups.unionByName(outliers, allowMissingColumns=True))
    jaccard = Metric(
        shingle_sets.toDF("node", "point"), _jaccard_distance, 1 - min_percent / 100
    )
    return all_groups, buckets.crowds(
        buckets.loose_members(all_groups), all_groups, jaccard
    )


def _candidates_in_tile(tile: Tile, min_percent: int) -> Iterator[tuple]:
    """Yield each node in a pair that passes the size and sketch filters, with its candidates."""
    nodes, groups, sizes = (
        tile.members[name] for name in ("node", "group", "n_shingles")
    )
    registers = unpack_matrix(tile.members["registers"], np.uint16)
    pair_sizes = sizes[tile.left, None], sizes[tile.right]
    passes_size_filter = 100 * np.minimum(*pair_sizes) >= min_percent * np.maximum(
        *pair_sizes
    )
    pair_mask = tile.open_pairs() & passes_size_filter
    if not pair_mask.any():
        return
    pair_mask &= tile.first_meetings()
    candidates = {}
    is_paired = np.zeros(len(nodes), bool)
    for row in np.flatnonzero(pair_mask.any(axis=1)):
        index = tile.left[row]
        candidate_indices = tile.right[pair_mask[row]]
        estimates, used_registers = hyperminhash.estimate_jaccard(
            registers[index],
            registers[candidate_indices],
            sizes[candidate_indices] / sizes[index],
        )
        may_match = hyperminhash.may_reach_threshold(
            estimates, used_registers, min_percent / 100
        )
        if may_match.any():
            candidates[index] = nodes[
                candidate_indices[may_match][np.argsort(-estimates[may_match])]
            ]
            is_paired[index] = is_paired[candidate_indices[may_match]] = True
    for index in np.flatnonzero(is_paired):
        yield *tile.key, nodes[index], groups[index], candidates.get(index, nodes[:0])


def _verify_links_in_tile(
    members: Group, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Verify candidates and yield each node's edge to its tile-local component root, not all edges.

    Each shingle set is encoded as a bitset, with one bit per shingle shared by at least two nodes.
    """
    nodes = members["node"]
    node_order = np.argsort(members["node"])
    shingle_sets = [np.frombuffer(packed, np.uint64) for packed in members["shingles"]]
    sizes = np.array(list(map(len, shingle_sets)))
    positions, bit_indices, num_bits = find_duplicate_values(
        np.concatenate(shingle_sets)
    )
    bitsets = np.zeros((len(nodes), num_bits // 32 + 1), np.uint32)
    flat_indices = (
        np.repeat(np.arange(len(nodes)), sizes)[positions] * bitsets.shape[1]
        + bit_indices // 32
    )
    np.add.at(bitsets.ravel(), flat_indices, (1 << bit_indices % 32).astype(np.uint32))

    neighbours = []
    for index, candidates in enumerate(members["partners"]):
        candidate_indices = node_order[
            np.searchsorted(nodes, candidates, sorter=node_order)
        ]
        intersections = np.bitwise_count(
            bitsets[candidate_indices] & bitsets[index]
        ).sum(axis=1, dtype=np.int64)
        neighbours.append(
            candidate_indices[
                similarity.links(intersections, sizes[candidate_indices] + sizes[index])
            ]
        )
    edge_sources = np.repeat(np.arange(len(nodes)), list(map(len, neighbours)))
    roots = nodes[
        label_local_components(len(nodes), edge_sources, np.concatenate(neighbours))
    ]
    return zip(nodes[roots != nodes].tolist(), roots[roots != nodes].tolist())


def _find_text_components(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `n_shingles` and `component_id` for each distinct non-blank text.

    The `leads` column flags the representative text of each connected component.
    """
    with Staging(documents.sparkSession) as staging:
        nodes = staging.pin(_sketch_distinct_texts(documents, similarity))
        buckets = Buckets(nodes, staging)
        candidate_nodes = nodes.select("digest", "node").join(
            buckets.members, "node", "left_semi"
        )
        shingle_sets = staging.pin(
            _build_shingle_sets(documents, staging.pin(candidate_nodes), similarity)
        )
        groups = staging.pin(
            _group_by_pivot(staging.pin(buckets.pivots()), shingle_sets, similarity)
        )
        all_groups, clusters = _prune_clusters(
            buckets, groups, shingle_sets, similarity.min_percent, staging
        )
        candidates = buckets.compare(
            all_groups,
            clusters,
            nodes.select("node", "buckets", "n_shingles", "registers"),
            lambda tile: _candidates_in_tile(tile, similarity.min_percent),
            f"{TILE_SCHEMA}, node long, group long, partners array<long>",
        )
        edges = per_group(
            candidates.join(shingle_sets, "node"),
            TILE,
            lambda members: _verify_links_in_tile(members, similarity),
            "a long, b long",
        )
        sort_key = F.struct(
            F.col("first_id").isNull().alias("unnamed"), "first_id", "digest"
        )
        components = with_component_min(
            nodes, edges.union(groups.drop("radius")), sort_key, staging
        ).selectExpr(
            "digest",
            "n_shingles",
            "least.first_id AS component_id",
            "least.digest = digest AS leads",
        )
        return save_result(components, "near-duplicates")


def mark_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the component's minimum id) and `kept` (true for that id).

    Words are split on ASCII whitespace and compared with A-Z lowercased. The threshold is
    inclusive; banding misses about 1 in 100,000 pairs exactly at the threshold, and fewer above it.

    Null or blank texts have no shingles and never match. Texts are never truncated. Rows are
    matched on text only: duplicate rows get identical results, and sharing an id is not a match.
    A row with a null id is matched like any other but is never marked `kept`.
    """
    return (
        join_by_digest(
            documents, _find_text_components(documents, similarity).drop("leads")
        )
        .withColumn("n_shingles", F.coalesce("n_shingles", F.lit(0)))
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.expr("(doc_id = component_id) IS TRUE"))
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per `mark_near_duplicates` component, leaving its columns unchanged.

    Keeps a single copy of the row with the minimum id, even if that row is duplicated. A component
    whose ids are all null still keeps one row.
    """
    component_col = unique_column_name("verdict")
    components = _find_text_components(documents, similarity)
    component_lookup = components.select(
        "digest", F.struct("leads", "component_id").alias(component_col)
    )
    keep_condition = f"{component_col} IS NULL OR {component_col}.leads AND {component_col}.component_id <=> doc_id"
    representatives = (
        join_by_digest(documents, component_lookup)
        .where(keep_condition)
        .drop(component_col)
    )

    id_digest = digest_of(F.concat_ws("", "doc_id")).alias("digest")
    duplicate_ids = (
        documents.select("doc_id").groupBy("doc_id").count().where("count > 1")
    )
    duplicate_ids = save_result(duplicate_ids.select(id_digest), "repeated-ids")
    if duplicate_ids.isEmpty():
        return representatives
    deduplicated = join_by_digest(
        representatives, duplicate_ids, "left_semi", id_digest
    ).dropDuplicates(["doc_id", "text"])
    return join_by_digest(representatives, duplicate_ids, "left_anti", id_digest).union(
        deduplicated
    )
