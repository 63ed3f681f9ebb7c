"""Detect dense clusters (`crowd`) spanning many large buckets, and their members that cannot link.

Both steps are optimizations: they affect where pairs are compared, never which pairs are linked.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertrends.llm.batches import Group, per_group
from papertrends.operators.skew import SaltedJoin, salted_join
from papertrends.workspace import Staging

VOTING_ROUNDS = 2
LEADING_GROUPS = 32

_ROUNDING_TOLERANCE = 1e-6


def _majority_vote(votes: DataFrame, key: str) -> DataFrame:
    vote_totals = votes.groupBy(key, "crowd").agg(F.sum("load").alias("load"))
    return vote_totals.groupBy(key).agg(
        F.max(F.struct("load", "crowd"))["crowd"].alias("crowd")
    )


def propagate_cluster_labels(memberships: DataFrame, staging: Staging) -> DataFrame:
    """Assign each `unit` an odd-numbered cluster label (`crowd`) using label propagation.

    `memberships` has the `load` of each `unit` in a `bucket`, and that bucket's `size`. Each unit
    starts with the label of its largest bucket. Buckets and units then alternately adopt each
    other's majority label (Raghavan, Albert and Kumara, 2007). Unlike connected components, this
    does not merge two clusters just because they share an outlier.
    """
    bucket_join = SaltedJoin(memberships, ["bucket"], ["unit"])
    largest_bucket = F.max(F.struct("size", "bucket"))["bucket"]
    labels = memberships.groupBy("unit").agg(
        F.xxhash64(largest_bucket).bitwiseOR(1).alias("crowd")
    )
    for _ in range(VOTING_ROUNDS):
        bucket_labels = _majority_vote(memberships.join(labels, "unit"), "bucket")
        labels = _majority_vote(bucket_join.join(memberships, bucket_labels), "unit")
    return staging.pin(labels)


@dataclass(frozen=True)
class Metric:
    """A `distance` satisfying the triangle inequality, and the maximum link distance (`limit`).

    `points` is a materialized table with each `node` and its `point`, as accepted by `distance`.
    """

    points: DataFrame
    distance: Callable[[Any, Any], float]
    limit: float


def compute_safe_radii(
    groups: Group, distance: Callable[[Any, Any], float], threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Yield radii for selected groups of a cluster, within which no cross-group links are possible.

    Groups are selected greedily, largest first, if their members at the mean radius are too far
    to link with those of the groups already selected. Each pair of selected groups then splits
    the remaining margin evenly.
    """
    points, radii, margins = groups["point"], groups["radius"].tolist(), {}
    for i in groups["rank"].argsort().tolist():
        gaps = {
            j: distance(points[i], points[j]) - radii[i] - radii[j] - threshold
            for j in margins
        }
        if all(gap > _ROUNDING_TOLERANCE for gap in gaps.values()):
            margins = {j: min(margins[j], gap) for j, gap in gaps.items()}
            margins[i] = min(gaps.values(), default=float("inf"))
    for i, gap in margins.items():
        yield groups["bucket"][i], groups["group"][i], radii[i] + (
            gap - _ROUNDING_TOLERANCE
        ) / 2


def mark_separated_members(
    members: DataFrame, metric: Metric, staging: Staging
) -> DataFrame:
    """Add an `apart` flag to materialized cluster members, where each cluster is one `bucket`.

    Two flagged members of a cluster can only link if they are in the same `group`. This follows
    from the distance between the group pivots and each member's distance (`radius`) to its own
    pivot. Only the top `LEADING_GROUPS` groups per cluster are checked; members of the other
    groups still need to be compared.
    """
    distance = metric.distance
    threshold = metric.limit
    load_window = Window.partitionBy("bucket").orderBy(F.desc("load"), "group")
    top_groups = (
        members.groupBy("bucket", "group")
        .agg(F.sum("load").alias("load"), F.avg("radius").alias("radius"))
        .withColumn("rank", F.row_number().over(load_window))
        .where(F.col("rank") <= LEADING_GROUPS)
        .join(metric.points.withColumnRenamed("node", "group"), "group")
    )
    safe_radii = per_group(
        top_groups,
        ["bucket"],
        lambda groups: compute_safe_radii(groups, distance, threshold),
        "bucket long, group long, allowance double",
    )
    joined = salted_join(
        members, staging.pin(safe_radii), ["bucket", "group"], ["node"], "left"
    )
    return joined.withColumn("apart", F.expr("(radius <= allowance) IS TRUE")).drop(
        "allowance"
    )
