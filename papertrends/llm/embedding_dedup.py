"""Links embeddings that point almost the same way, and names one to keep of each component.

Cross-polytope buckets propose the pairs, and the exact cosine decides each of them.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrends.llm.batches import matrix_to_ragged, sliced_udf
from papertrends.llm.buckets import Buckets, Tile, with_component_min
from papertrends.llm.corpus import join_by_digest, digest_of
from papertrends.llm.cross_polytope import CrossPolytopeLSH
from papertrends.llm.crowds import Metric
from papertrends.operators.graph import label_local_components
from papertrends.operators.skew import SaltedJoin, salted_join
from papertrends.workspace import Staging, save_result

MIN_COSINE = 0.95

_ROUNDING_TOLERANCE = 1e-7


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """The vectors as a matrix of doubles, times powers of two that keep their squares in range."""
    matrix = np.stack(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _vector_digest() -> Column:
    return digest_of(F.coalesce(F.col("embedding").cast("string"), F.lit(""))).alias(
        "digest"
    )


def _deduplicate_vectors(embeddings: DataFrame, hashing: CrossPolytopeLSH) -> DataFrame:
    def bucket_keys(lists: pa.Array) -> pa.Array:
        vectors = lists.to_numpy(zero_copy_only=False)
        lengths = pc.list_value_length(lists)
        rows = [
            np.flatnonzero(np.equal(lengths, length)) for length in np.unique(lengths)
        ]
        keys = np.concatenate(
            [hashing.buckets(_rescale_vectors(vectors[alike])) for alike in rows]
        )
        return matrix_to_ragged(keys[np.argsort(np.concatenate(rows))]).to_lists()

    is_finite = F.forall("embedding", lambda part: F.abs(part) < math.inf)
    return (
        embeddings.where(is_finite & F.exists("embedding", lambda part: part != 0))
        .groupBy(_vector_digest())
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        .withColumn(
            "buckets", sliced_udf(bucket_keys, "array<long>", 1 << 13)("embedding")
        )
        .withColumns({"node": F.monotonically_increasing_id(), "load": F.lit(1)})
    )


def _angular_distance(one: np.ndarray, other: np.ndarray) -> float:
    a, b = _rescale_vectors((one, other))
    return math.acos(max(-1, min(a @ b / math.sqrt((a @ a) * (b @ b)), 1)))


def _group_by_pivot(
    pivots: DataFrame, nodes: DataFrame, min_cosine: float
) -> DataFrame:
    """The nodes within half the linking angle of their pivot. Any two of a group are linked."""

    def angles(ones: pa.Array, others: pa.Array) -> pa.Array:
        sides = (side.to_numpy(zero_copy_only=False) for side in (ones, others))
        return pa.array(map(_angular_distance, *sides), pa.float64())

    centres = nodes.selectExpr("node AS pivot", "embedding AS centre")
    paired = salted_join(pivots, centres, ["pivot"], ["node"]).join(nodes, "node")
    # The optimizer would otherwise work out each angle twice, for the filter and for the result.
    radius = F.arrow_udf(angles, "double").asNondeterministic()("embedding", "centre")
    measured = paired.select(
        "node", F.col("pivot").alias("group"), radius.alias("radius")
    )
    return measured.where(
        F.col("radius") <= math.acos(min_cosine) / 2 - _ROUNDING_TOLERANCE
    )


def _find_links_in_tile(
    tile: Tile, min_cosine: float
) -> Iterator[tuple[int, int, int]]:
    """Each linked node, a node that stands for its component in the tile, and its new links."""
    nodes = tile.members["node"]
    copies = tile.members["copies"]
    vectors = _rescale_vectors(tile.members["embedding"])
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    products = vectors[tile.left] @ vectors[tile.right].T
    cosines = products / (norms[tile.left, None] * norms[tile.right])
    linked = (cosines >= min_cosine) & tile.open_pairs()
    if linked.any():
        rows, columns = np.nonzero(linked & tile.first_meetings())
        a, b = tile.left[rows], tile.right[columns]
        links = np.bincount(np.append(a, b), np.append(copies[b], copies[a])).astype(
            np.int64
        )
        roots = label_local_components(len(nodes), a, b)
        found = np.flatnonzero(links)
        yield from zip(
            nodes[found].tolist(), nodes[roots[found]].tolist(), links[found].tolist()
        )


def _summarize_links(
    nodes: DataFrame, groups: DataFrame, found: DataFrame, staging: Staging
) -> DataFrame:
    """Per distinct vector, its links inside its group plus those `found`, and its component."""
    grouped = staging.pin(
        nodes.join(groups, "node", "left").selectExpr(
            "node", "digest", "first_id", "copies", "coalesce(group, node) AS group"
        )
    )
    inside = grouped.groupBy("group").agg((F.sum("copies") - 1).alias("inside"))
    outside = found.groupBy("node").agg(F.sum("links").alias("outside"))
    edges = (
        found.select("node", "root")
        .union(groups.drop("radius"))
        .toDF("a", "b")
        .distinct()
    )
    labelled = with_component_min(grouped, edges, F.col("first_id"), staging)
    by_group = SaltedJoin(grouped, ["group"], ["node"])
    return by_group.join(labelled.join(outside, "node", "left"), inside).selectExpr(
        "digest", "inside + coalesce(outside, 0) AS n_links", "least AS component_id"
    )


def link_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    hashing: CrossPolytopeLSH = CrossPolytopeLSH(),
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to rows with `vec_id` and `embedding`.

    `n_links` counts the other rows found with a cosine of `min_cosine` or more, in double
    precision. `component_id` is the least id that links lead to, and `kept` marks that id. The
    default hashing finds over 99.9% of the pairs at a cosine of 0.95, and more of closer ones.

    A vector that is null, empty or zero, or holds a null or non-finite part, links with nothing.
    Nor do vectors of different lengths. Every row is a vector of its own, so repeated rows link
    with each other. A row without an id is linked like any other but never `kept`.
    """
    with Staging(embeddings.sparkSession) as staging:
        nodes = staging.pin(_deduplicate_vectors(embeddings, hashing))
        buckets = Buckets(nodes, staging)
        groups = staging.pin(
            _group_by_pivot(staging.pin(buckets.pivots()), nodes, min_cosine)
        )
        points = nodes.selectExpr("node", "embedding AS point")
        angle = Metric(points, _angular_distance, math.acos(min_cosine))
        found = staging.pin(
            buckets.compare(
                groups,
                buckets.crowds(buckets.loose_members(groups), groups, angle),
                nodes.select("node", "buckets", "copies", "embedding"),
                lambda tile: _find_links_in_tile(tile, min_cosine),
                "node long, root long, links long",
            )
        )
        results = save_result(
            _summarize_links(nodes, groups, found, staging), "embedding-links"
        )
    return (
        join_by_digest(embeddings, results, digest=_vector_digest())
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
        .withColumn("component_id", F.coalesce("component_id", "vec_id"))
        .withColumn("kept", F.expr("(vec_id = component_id) IS TRUE"))
    )
