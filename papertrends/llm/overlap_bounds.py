"""Prunes candidate pairs among similar but non-duplicate texts, with no false negatives.

Pages built from the same template hash to the same buckets, but each has shingles found in no other
page. These exclusive shingles bound its overlap with the other pages, and therefore its `reach`:
the size of the largest shingle set it could match. A text is an outlier (`aloof`) if its reach is
less than its own size. Two outliers never match, as each would have to be smaller than the other.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.llm.batches import Ragged, map_batches
from papertrends.operators.skew import salted_join
from papertrends.workspace import Staging


@dataclass(frozen=True)
class PruningResult:
    """Candidates whose comparisons can be skipped.

    aloof: outlier nodes, which cannot match each other.
    excused: (bucket, node) pairs where the node cannot match any other member of the bucket.
    """

    aloof: DataFrame
    excused: DataFrame


def _count_exclusive_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Count the shingles exclusive to each `node` as `own`, omitting nodes that have none."""

    def count_shingles_per_batch(batches):
        for batch in batches:
            packed = Ragged.of_bytes(batch["shingles"])
            shingles = packed.values.view(np.int64)
            nodes = np.repeat(
                batch["node"].to_numpy(), packed.lengths // shingles.itemsize
            )
            distinct, first_indices, counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {"shingle": distinct, "node": nodes[first_indices], "holders": counts}
            )

    return (
        map_batches(
            shingle_sets,
            count_shingles_per_batch,
            "shingle long, node long, holders long",
        )
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("node").alias("node"))
        .where("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )


def find_prunable_candidates(
    bucket_members: DataFrame,
    shingle_sets: DataFrame,
    min_percent: int,
    staging: Staging,
) -> PruningResult:
    """Find the candidates in `bucket_members` that the overlap bounds rule out.

    `bucket_members` must list every `node` of each bucket it includes. `shingle_sets` holds each
    node's packed `shingles`. The result is valid only while `staging` is open.
    """
    shingle_sets = shingle_sets.join(
        bucket_members.select("node").distinct(), "node", "left_semi"
    )
    node_bounds = (
        shingle_sets.selectExpr("node", "length(shingles) DIV 8 AS size")
        .join(_count_exclusive_shingles(shingle_sets), "node", "left")
        .selectExpr(
            "node",
            "size",
            f"(size - coalesce(own, 0)) * {100 + min_percent} DIV {min_percent} - size AS reach",
        )
    )
    members = staging.pin(bucket_members.join(node_bounds, "node"))
    is_outlier = F.col("reach") < F.col("size")
    outliers = members.where(is_outlier)
    inliers_by_bucket = members.where(~is_outlier).groupBy("bucket")
    bucket_bounds = inliers_by_bucket.agg(
        F.min("size").alias("smallest"), F.max("reach").alias("farthest")
    )
    prunable = salted_join(outliers, bucket_bounds, ["bucket"], ["node"], "left").where(
        "(smallest <= reach AND size <= farthest) IS NOT TRUE"
    )
    return PruningResult(
        outliers.select("node").distinct(), prunable.select("bucket", "node")
    )
