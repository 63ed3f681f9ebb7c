"""Groups nodes that share a hash bucket into bounded tiles, without materializing candidate pairs.

A node is a distinct text or vector. It has a fixed-length array of bucket keys, `buckets`, and a
`load` of at least one that gives its relative size in a task.

Near-duplicates collide in the same buckets. Each is first compared with a single pivot, and those
close enough form the pivot's `group`, whose internal pairs need no comparison. All other pairs in a
bucket are compared in tiles of two blocks, spreading a hot bucket over many tasks without missing
any pair.

A looser cluster (a crowd) fills dozens of large buckets with nearly the same members. It is tiled
once as a whole and then treated as a `clique` in those buckets: as with a group, its internal pairs
are skipped.
"""

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrends.llm.batches import Group, per_group
from papertrends.llm.crowds import (
    Metric,
    propagate_cluster_labels,
    mark_separated_members,
)
from papertrends.operators.graph import connected_components
from papertrends.operators.skew import LookupTable, SaltedJoin, salted_join
from papertrends.workspace import Staging

CROWD = 32
BLOCK_LOAD = 512
TILE = ("bucket", "left", "right", "is_crowd")
TILE_SCHEMA = "bucket long, left long, right long, is_crowd int"

# Sentinel group for nodes known not to match each other. It never collides with a node ID.
ALOOF_GROUP = -1

_NO_CLIQUE = 0


def find_duplicate_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the indices of duplicated values, their dense codes, and their distinct count."""
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_duplicate = counts > 1
    indices = np.flatnonzero(is_duplicate[codes])
    return indices, np.cumsum(is_duplicate)[codes[indices]] - 1, int(is_duplicate.sum())


class Tile:
    """The members of two blocks of a bucket, or of one block paired with itself."""

    def __init__(self, members: Group):
        self.members = members
        self.key = tuple(int(members[name][0]) for name in TILE)
        self.left, self.right = (
            np.flatnonzero(members["block"] == block) for block in self.key[1:3]
        )

    def open_pairs(self) -> np.ndarray:
        """Return a mask of the unique left-right pairs that share neither a group nor a clique."""
        groups = self.members["group"]
        cliques = self.members["clique"]
        compare_groups = np.less if self.key[1] == self.key[2] else np.not_equal
        left = cliques[self.left, None]
        right = cliques[self.right]
        same_clique = (left == right) & (left != _NO_CLIQUE)
        return (
            compare_groups(groups[self.left, None], groups[self.right]) & ~same_clique
        )

    def first_meetings(self) -> np.ndarray:
        """Return a mask of the left-right pairs assigned to this tile.

        A crowd tile gets pairs that share any bucket. A bucket tile gets pairs that share no bucket
        with a smaller key, which deduplicates pairs across buckets.
        """
        bucket, _, _, is_crowd = self.key
        keys = np.stack(self.members["buckets"])
        rows, columns = np.nonzero((keys < bucket) | bool(is_crowd))
        indices, codes, num_shared = find_duplicate_values(keys[rows, columns])
        incidence = np.zeros((len(keys), num_shared), np.float32)
        incidence[rows[indices], codes] = 1
        shares_bucket = incidence[self.left] @ incidence[self.right].T > 0
        return shares_bucket if is_crowd else ~shares_bucket


def _with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Add `group`, `radius` and `clique`. An ungrouped node is the pivot of its own group."""
    return members.join(groups, "node", "left").withColumns(
        {
            "group": F.coalesce("group", "node"),
            "radius": F.coalesce("radius", F.lit(0.0)),
            "clique": F.lit(_NO_CLIQUE).cast("long"),
        }
    )


def _linked_set_ids() -> Column:
    return F.array("group", F.nullif("clique", F.lit(_NO_CLIQUE)))


def _plan_bucket_layouts(members: DataFrame) -> DataFrame:
    """Compute each bucket's `core` (largest group or clique) and core and non-core block counts.

    `cost` is the total number of blocks sent to the bucket's tiles.
    """
    total_load = F.sum(F.when(F.col("kind") == 0, F.col("load")))
    return (
        members.select(
            "bucket", "load", F.posexplode(_linked_set_ids()).alias("kind", "label")
        )
        .where("label IS NOT NULL")
        .groupBy("bucket", "kind", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("load", "kind", "label")).alias("core"),
            F.ceil(F.max("load") / BLOCK_LOAD).alias("core_blocks"),
            F.ceil((total_load - F.max("load")) / BLOCK_LOAD).alias("rest_blocks"),
        )
        .withColumn("cost", F.expr("rest_blocks * (rest_blocks + 2 * core_blocks)"))
    )


def _replicate_to_tiles(
    members: DataFrame, bucket_join: SaltedJoin, payloads: DataFrame
) -> DataFrame:
    """Join members to their `payloads` and replicate each to every tile that includes its block."""
    in_core = _linked_set_ids()[F.col("core.kind")].eqNullSafe(F.col("core.label"))
    member_hash = F.xxhash64("node", "bucket")
    core_blocks = F.col("core_blocks")
    rest_blocks = F.col("rest_blocks")
    block = F.when(in_core, rest_blocks + F.pmod(member_hash, core_blocks))
    num_partners = F.when(in_core, rest_blocks).otherwise(rest_blocks + core_blocks)
    return (
        bucket_join.join(
            members, _plan_bucket_layouts(members).where("rest_blocks > 0")
        )
        .join(payloads, "node")
        .withColumn("block", block.otherwise(F.pmod(member_hash, rest_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .select(
            "bucket",
            F.least("block", "partner").alias("left"),
            F.greatest("block", "partner").alias("right"),
            "block",
            "group",
            "clique",
            *payloads.columns,
        )
    )


class Buckets:
    """The hash buckets that contain at least two of the given materialized nodes.

    Buckets with identical members are deduplicated to the smallest key, since a pair is only
    compared in the first bucket it shares.
    """

    def __init__(self, nodes: DataFrame, staging: Staging):
        memberships = nodes.select("node", "load", F.explode("buckets").alias("bucket"))
        shared_buckets = staging.pin(
            memberships.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                F.bit_xor(F.xxhash64("node")).alias("roster"),
            )
            .where("size > 1")
            .groupBy("size", "roster")
            .agg(F.min("bucket").alias("bucket"))
            .drop("roster")
        )
        self.members = staging.pin(
            LookupTable(shared_buckets, ["bucket"]).join(memberships, ["node"])
        )
        (max_size,) = shared_buckets.agg(F.max("size")).first()
        self._nodes = nodes
        self._largest = max_size or 0
        self._staging = staging
        self._by_bucket = SaltedJoin(
            self.members, ["bucket"], ["node"], count=self._largest
        )

    def pivots(self) -> DataFrame:
        """Assign each `node` in a crowd a `pivot`: the most frequent leader of its hot buckets.

        A bucket's leader is the member whose hot buckets have the largest total size, which places
        it near the centre of the cluster.
        """
        hot_members = self.members.where(F.col("size") > CROWD)
        node_stats = hot_members.groupBy("node").agg(
            F.sum("size").alias("company"), F.collect_list("bucket").alias("buckets")
        )
        leaders = (
            node_stats.withColumn("bucket", F.explode("buckets"))
            .groupBy("bucket")
            .agg(F.max(F.struct("company", "node")).alias("leader"))
        )
        leaders_by_node = self._by_bucket.join(hot_members, leaders).groupBy("node")
        votes_expr = "transform(led_by, one -> struct(size(filter(led_by, other -> other = one)), one))"
        return (
            leaders_by_node.agg(F.collect_list("leader").alias("led_by"))
            .selectExpr("node", f"array_max({votes_expr}).one.node AS pivot")
            .where("node != pivot")
        )

    def loose_members(self, groups: DataFrame) -> DataFrame | None:
        """Return the members of large buckets with multiple non-core blocks, or None if none exist.

        Only in these buckets does the tile count grow faster than the member count.
        """
        if self._largest <= BLOCK_LOAD:
            return None
        members = _with_groups(self.members.where(F.col("size") > BLOCK_LOAD), groups)
        loose_buckets = self._staging.pin(
            _plan_bucket_layouts(members).where("rest_blocks > 1").select("bucket")
        )
        return (
            None
            if loose_buckets.isEmpty()
            else self._staging.pin(self._by_bucket.join(members, loose_buckets))
        )

    def excuse(self, memberships: DataFrame) -> None:
        """Remove each given `node` from a `bucket` in which it is known to have no matches."""
        remaining = self.members.join(memberships, ["bucket", "node"], "left_anti")
        self.members = self._staging.pin(remaining)

    def crowds(
        self, loose_members: DataFrame | None, groups: DataFrame, metric: Metric
    ) -> DataFrame | None:
        """Return the clusters in `loose_members` that cost no more to tile whole than per bucket.

        A group joins a cluster as one unit. Members that `metric` marks as separated form a clique.
        """
        if loose_members is None:
            return None
        staging = self._staging
        unit = F.when(F.col("group") == ALOOF_GROUP, F.col("node")).otherwise(
            F.col("group")
        )
        unit_loads = loose_members.groupBy("bucket", "size", unit.alias("unit")).agg(
            F.sum("load").alias("load")
        )
        labels = propagate_cluster_labels(
            staging.pin(unit_loads), staging
        ).withColumnRenamed("crowd", "bucket")
        units = _with_groups(self._nodes.select("node", "load"), groups).withColumn(
            "unit", unit
        )
        members = staging.pin(salted_join(units, labels, ["unit"], ["node"]))
        clique = F.when(F.col("apart"), F.col("bucket")).otherwise(F.col("clique"))
        members = staging.pin(
            mark_separated_members(members, metric, staging).withColumn(
                "clique", clique
            )
        )

        per_bucket = loose_members.join(
            members.selectExpr("node", "bucket AS crowd"), "node"
        )
        per_bucket = _plan_bucket_layouts(
            per_bucket.withColumn("bucket", F.struct("crowd", "bucket"))
        )
        saved_costs = per_bucket.groupBy(F.col("bucket.crowd").alias("crowd")).agg(
            F.sum("cost")
        )
        selected = _plan_bucket_layouts(members).join(
            saved_costs.toDF("bucket", "spared"), "bucket"
        )
        selected = selected.where("cost <= spared").select("bucket")
        return staging.pin(salted_join(members, selected, ["bucket"], ["node"]))

    def compare(
        self,
        groups: DataFrame,
        crowds: DataFrame | None,
        payloads: DataFrame,
        compare_tile: Callable[[Tile], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        """Return the rows `compare_tile` yields for each tile, with `payloads` joined to members.

        `groups` maps some nodes to a `group`, whose internal pairs are skipped, and a `radius`
        from its pivot. Pairs within `crowds` are compared in dedicated crowd tiles. A bucket's
        largest group or clique gets its own blocks, which are paired only with non-core blocks.
        """
        members = _with_groups(self.members, groups)
        if crowds is not None:
            cliques = crowds.selectExpr("node", "bucket AS clique")
            members = members.drop("clique").join(cliques, "node", "left")
            members = members.fillna({"clique": _NO_CLIQUE})
        tiled = _replicate_to_tiles(members, self._by_bucket, payloads).withColumn(
            "is_crowd", F.lit(0)
        )
        if crowds is not None:
            crowd_tiles = _replicate_to_tiles(
                crowds, SaltedJoin(crowds, ["bucket"], ["node"]), payloads
            )
            tiled = tiled.unionByName(crowd_tiles.withColumn("is_crowd", F.lit(1)))
        return per_group(tiled, TILE, lambda tile: compare_tile(Tile(tile)), schema)


def with_component_min(
    nodes: DataFrame, edges: DataFrame, value: Column, staging: Staging
) -> DataFrame:
    """Add `least`: the minimum `value` in each node's connected component over edges (`a`, `b`)."""
    values = nodes.select("node", value.alias("value"))
    components = staging.pin(connected_components(edges, staging).join(values, "node"))
    minimums = SaltedJoin(components, ["component"], ["node"]).with_least(
        components, "least", F.col("value")
    )
    labelled = nodes.join(minimums.select("node", "least"), "node", "left")
    return labelled.withColumn("least", F.coalesce("least", value))
