"""Top-k ranking per group and colour scaling of the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COLOUR_STEPS = 20

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_PRE_RANK_BUCKETS = 256


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first k rows of each group with a 1-based `rank`. `order_by` must break all ties.

    No task receives a whole group. For small k, Spark limits each group to k rows on the map side
    of the shuffle. Above Spark's threshold, each group is first limited within hash buckets.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def rank_and_limit(
        candidates: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return candidates.withColumn("rank", rank).where(f"rank <= {k}")

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = rank_and_limit(
            df, [*group_by, F.pmod(F.hash(*df.columns), F.lit(_PRE_RANK_BUCKETS))]
        )
    return rank_and_limit(df, group_by)


def top_k_by_count(
    df: DataFrame,
    group_by: Sequence[str],
    tie_breakers: Sequence[str],
    k: int,
    count: str = "count",
) -> DataFrame:
    """Return each group's top k rows by descending count, then ascending `tie_breakers`."""
    return top_k(df, group_by, [F.desc(count), *tie_breakers], k)


def with_colour_buckets(
    ranked: DataFrame, group_by: Sequence[str], count: str = "count"
) -> DataFrame:
    """Add `scaled`, the count min-max scaled to [0, 1] within each top-k group, and `bucket`, its
    colour index from 0 to 19. Both are 0 if all counts in the group are equal.
    """
    group_window = Window.partitionBy(*group_by)
    min_count = F.min(count).over(group_window)
    max_count = F.max(count).over(group_window)
    scale_columns = {
        "above": F.col(count) - min_count,
        "span": F.greatest(max_count - min_count, F.lit(1)),
    }
    return ranked.withColumns(scale_columns).selectExpr(
        *ranked.columns,
        "above / span AS scaled",
        f"int({COLOUR_STEPS - 1} * CAST(above AS decimal(19, 0)) div span) AS bucket",
    )
