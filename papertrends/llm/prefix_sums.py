"""Distributed prefix sums over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrends.workspace import Staging


def with_prefix_sums(
    df: DataFrame,
    group_key: Column,
    order_by: Sequence[Column],
    values: Mapping[str, Column],
    staging: Staging,
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in `values`, grouped by `group_key`.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned
    about evenly and each partition is summed independently. Only a partition's first group can
    start in an earlier partition; its offset comes from a table with up to two rows per partition.
    """
    partitioned = df.withColumn("_group", F.struct(group_key.alias("value")))
    partitioned = partitioned.repartitionByRange("_group", *order_by)
    partitioned = staging.pin(partitioned.withColumn("_range", F.spark_partition_id()))

    def sum_preceding(value: Column, window: Window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))

    totals = partitioned.groupBy("_range", "_group").agg(
        *(F.sum(v).alias(n) for n, v in values.items())
    )
    subtotal = F.struct("_group", *values)
    first_and_last = F.array_distinct(F.array(F.min(subtotal), F.max(subtotal)))
    boundary_totals = (
        totals.groupBy("_range")
        .agg(first_and_last.alias("ends"))
        .select("_range", F.inline("ends"))
    )
    offset_window = Window.partitionBy("_group").orderBy("_range")
    offsets = F.struct(
        *(sum_preceding(F.col(name), offset_window).alias(name) for name in values)
    )
    partition_offsets = boundary_totals.select(
        "_range", "_group", offsets.alias("_carried")
    )

    local_window = Window.partitionBy("_range", "_group").orderBy(*order_by)
    prefix_sums = {
        name: sum_preceding(value, local_window)
        + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name, value in values.items()
    }
    joined = partitioned.join(
        F.broadcast(partition_offsets), ["_range", "_group"], "left"
    )
    return joined.withColumns(prefix_sums).select(*df.columns, *values)
