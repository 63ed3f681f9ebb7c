"""Assigns rows to shards by traversing a weighted tree of regions, racks and shards.

At each level, the row key and each child's path are hashed to an exponential wait time whose rate
is the child's weight, and the child with the shortest wait is selected (the straw buckets of Weil,
Brandt, Miller and Maltzahn, "CRUSH", SC 2006). A child's sample is independent of its siblings, so
no row moves between two subtrees whose weights are both unchanged.

A planned or failed shard keeps its weight. When it would have been selected, its subtree is delayed
by the extra wait until the first in-service shard. Wait times are memoryless, so the proportions
stay exact, and a shard entering or leaving service moves only its own rows.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrends.llm.arrays import bind
from papertrends.llm.corpus import unique_column_name
from papertrends.operators import skew
from papertrends.workspace import save_result

LEVELS = ("region", "rack", "number")
CELLS = skew.KEY_BUCKETS


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. While in service it receives rows in proportion to its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    in_service: bool = True


def regular_tree(
    count: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, filling racks and regions in order.

    The last region is padded with out-of-service shards, so adding a shard only ever moves rows to
    the new shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            i,
            f"region-{i // shards_per_region}",
            f"rack-{i // shards_per_rack}",
            1.0,
            i < count,
        )
        for i in range(math.ceil(count / shards_per_region) * shards_per_region)
    ]


def _subtrees(shards: Sequence[Shard], path: tuple = ()) -> list[dict]:
    """Build the children of the node at `path`, each with its weight and its subtree in `below`."""
    shards_by_child = defaultdict(list)
    for shard in shards:
        shards_by_child[(*path, getattr(shard, LEVELS[len(path)]))].append(shard)
    return [
        {
            "path": json.dumps(child_path),
            "weight": math.fsum(leaf.weight for leaf in leaves),
            "whole": all(leaf.in_service for leaf in leaves),
            "below": (
                _subtrees(leaves, child_path)
                if len(child_path) < len(LEVELS)
                else child_path[-1]
            ),
        }
        for child_path, leaves in sorted(shards_by_child.items())
    ]


def shard_of(key: Column, shards: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Null keys share a shard; a weight of 0 drains a shard."""
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("Shard numbers must be unique.")
    if not all(0 <= shard.weight < math.inf for shard in shards):
        raise ValueError("Weights must be finite and not negative.")
    if not any(shard.weight and shard.in_service for shard in shards):
        raise ValueError("No shard can take rows.")

    def sample_wait_time(node: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), node.path), 12)
        return -F.log((bits + 0.5) / 2.0**52) / node.weight

    def compute_wait_times(nodes: Column, levels_below: int) -> Column:
        """Return each node's wait time until an in-service shard in its subtree is selected."""

        def compute_delay(node: Column) -> Column:
            extra_wait = F.lit(math.inf)
            if levels_below:
                min_wait = F.array_min(F.transform(node.below, sample_wait_time))
                extra_wait = (
                    F.array_min(compute_wait_times(node.below, levels_below - 1))
                    - min_wait
                )
            return F.when(node.whole, 0).otherwise(extra_wait)

        return F.transform(
            nodes, lambda node: sample_wait_time(node) + compute_delay(node)
        )

    def descend(nodes: Column, levels_below: int) -> Column:
        def select_subtree(wait_times: Column) -> Column:
            return nodes[
                F.array_position(wait_times, F.array_min(wait_times)) - 1
            ].below

        subtree = bind(compute_wait_times(nodes, levels_below), select_subtree)
        if not levels_below:
            return subtree
        return bind(subtree, lambda children: descend(children, levels_below - 1))

    tree_schema = "int"
    for _ in LEVELS:
        tree_schema = f"array<struct<path string, weight double, whole boolean, below {tree_schema}>>"
    tree_json = json.dumps(_subtrees([shard for shard in shards if shard.weight]))
    return descend(F.from_json(F.lit(tree_json), tree_schema), len(LEVELS) - 1)


def assign_shards(
    df: DataFrame, shards: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot` columns, where `slot` is a contiguous zero-based index in the shard.

    Slots are ordered by a hash of the key, giving each shard a reproducible pseudorandom order. No
    task processes a whole shard: rows are numbered within small cells, then offset by the
    cumulative cell sizes.

    Rows with duplicate keys, including nulls, share a shard and get distinct slots in unspecified
    order. A cell skewed by such rows is salted by input partition. Other columns are ignored.
    """
    cell_key_col = unique_column_name("place")
    offset_col = unique_column_name("first_slot")
    key_hash = F.xxhash64(F.col(key).cast("string"))
    cell = F.pmod(key_hash, F.lit(max(CELLS // len(shards), 1)))
    sharded_df = df.withColumn("shard", shard_of(F.col(key), shards)).withColumn(
        cell_key_col,
        F.struct(
            (F.col("shard").cast("long") * CELLS + cell).alias("cell"),
            F.spark_partition_id().alias("part"),
        ),
    )
    sharded_df = save_result(sharded_df, "shards")

    cell = F.col(cell_key_col).cell
    large_cells = (
        sharded_df.groupBy(cell).count().where(F.col("count") > skew.MIN_ROWS_PER_SALT)
    )
    is_skewed = cell.isin(list(skew.salts_per_bucket(dict(large_cells.collect()))))
    salt = F.when(is_skewed, F.col(cell_key_col).part).otherwise(0)
    sharded_df = sharded_df.withColumn(
        cell_key_col, F.col(cell_key_col).withField("part", salt)
    )

    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(cell_key_col)
    )
    cell_offsets = sharded_df.groupBy("shard", cell_key_col).count()
    cell_offsets = cell_offsets.select(
        cell_key_col, (running_count - F.col("count")).alias(offset_col)
    )
    cell_row_number = F.row_number().over(
        Window.partitionBy(cell_key_col).orderBy(key_hash, key)
    )
    numbered_df = sharded_df.withColumn("slot", cell_row_number - 1).join(
        cell_offsets, cell_key_col
    )
    return numbered_df.withColumn("slot", F.col("slot") + F.col(offset_col)).drop(
        cell_key_col, offset_col
    )


def write_shards(sharded_df: DataFrame, path: str, rows_per_run: int = 100_000) -> None:
    """Write the result of `assign_shards` to a new Parquet directory, partitioned by shard.

    Each file contains sorted runs of `rows_per_run` consecutive slots.
    """
    run_id = F.floor(F.col("slot") / rows_per_run)
    partitioned_df = sharded_df.repartition("shard", run_id).sortWithinPartitions(
        "shard", "slot"
    )
    partitioned_df.write.partitionBy("shard").parquet(path)
