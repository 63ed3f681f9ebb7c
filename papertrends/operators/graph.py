"""Connected components of nodes that share a link key, such as authors who share a paper."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.operators.skew import SaltedJoin, salted_join
from papertrends.workspace import Staging

FINISH_EDGES = 100_000


def _build_star_edges(memberships: DataFrame, link_columns: Sequence[str]) -> DataFrame:
    """Connect each link key's nodes to its minimum node, preserving connectivity in O(n) edges."""
    hubs = (
        memberships.groupBy(*link_columns)
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .where("hub != last")
    )
    spokes = salted_join(memberships, hubs, link_columns, ["node"]).where("node != hub")
    return spokes.selectExpr("hub AS a", "node AS b").distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a `component`: the lowest-hash node among itself and its neighbours."""
    return (
        edges.selectExpr(
            "stack(2, a, b) AS node",
            f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS choice",
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(choice, xxhash64({seed}, choice)) AS component"))
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint, other_endpoint in ("a", "b"), ("b", "a"):
        mapping = merge_targets.selectExpr(
            f"node AS {endpoint}", f"component AS new_{endpoint}"
        )
        relabelled = SaltedJoin(edges, [endpoint], [other_endpoint]).join(
            relabelled, mapping
        )
    cross_edges = relabelled.where("new_a != new_b")
    return cross_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def label_local_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `count - 1` of an in-memory graph with their component's minimum node."""
    roots = np.arange(count)
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compute_components_in_one_task(edges: DataFrame) -> DataFrame:
    """Compute the components of a graph with at most `FINISH_EDGES` edges in a single task."""

    def label_partition(batches):
        batches = list(batches)
        if batches:
            endpoints = pa.concat_arrays(
                [batch[column] for column in "ab" for batch in batches]
            )
            encoded = endpoints.dictionary_encode()
            nodes = encoded.dictionary
            roots = label_local_components(
                len(nodes), *encoded.indices.to_numpy().reshape(2, -1)
            )
            yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        label_partition, f"node {node_type}, component {node_type}"
    )


def _compose_component_mappings(
    mapping: DataFrame, next_mapping: DataFrame
) -> DataFrame:
    lookup = next_mapping.selectExpr("node AS component", "component AS onward")
    joined = salted_join(mapping, lookup, ["component"], ["node"], "left")
    return joined.selectExpr("node", "coalesce(onward, component) AS component")


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with a representative node of its `component`.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020). Each round removes a constant fraction of the nodes, so even a long chain
    needs only O(log n) rounds, each cheaper than the last.
    """
    edges = staging.pin(edges)
    mappings = []
    while edges.count() > FINISH_EDGES:
        mappings.append(staging.pin(_choose_merge_targets(edges, seed=len(mappings))))
        edges = staging.pin(_contract_edges(edges, mappings[-1]))
    labels = _compute_components_in_one_task(edges)
    for mapping in reversed(mappings):
        labels = _compose_component_mappings(mapping, labels)
    return labels


def with_components(
    nodes: DataFrame,
    memberships: DataFrame,
    link_columns: Sequence[str],
    staging: Staging,
) -> DataFrame:
    """Add a `component` label shared by all nodes that are transitively connected by link keys.

    `nodes` must be distinct. `memberships` must be a materialized DataFrame of distinct rows with
    `node` and the `link_columns`.
    """
    labelled = nodes.join(
        connected_components(_build_star_edges(memberships, link_columns), staging),
        "node",
        "left",
    )
    return staging.pin(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
