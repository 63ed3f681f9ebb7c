"""Storage maintenance: compact the small files left by loads and vacuum obsolete files.

Both jobs need only the store's location and work from the files they find there.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrends.operators.skew import spread_by_row_position
from papertrends.sources.inventory import list_data_files, compute_disk_usage
from papertrends.sources.store import Partition, Period, Store
from papertrends.workspace import Staging, save_result

TARGET_FILE_BYTES = 128 * 1024 * 1024


class CompactionGroup(NamedTuple):
    """Partitions of one period that can be compacted into fewer `files`."""

    period: Period
    partitions: list[Partition]
    files: int


def plan_compaction(
    store: Store, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, list[CompactionGroup]]:
    """Return, per table, the compaction groups whose file count would be at least halved.

    Partitions whose average file size is at least half the target are skipped. The cost therefore
    scales with what recent loads added, regardless of the period's total size.
    """
    small_file_partitions = (
        list_data_files(store)
        .where("in_use")
        .groupBy("table_name", "partition")
        .agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
        .where(f"2 * bytes < files * {target_bytes}")
    )
    stats_by_period = defaultdict(dict)
    for row in small_file_partitions.collect():
        partition = Partition.from_path(row.partition)
        stats_by_period[row.table_name, partition.period][partition] = row
    groups = defaultdict(list)
    for (table, period), partition_stats in stats_by_period.items():
        target_files = math.ceil(
            sum(row.bytes for row in partition_stats.values()) / target_bytes
        )
        if 2 * target_files <= sum(row.files for row in partition_stats.values()):
            groups[table].append(
                CompactionGroup(period, list(partition_stats), target_files)
            )
    return dict(groups)


def _read_for_compaction(
    store: Store, table_name: str, groups: Sequence[CompactionGroup]
) -> DataFrame:
    """Read the groups' rows, repartitioning each period into at most one task per target file."""
    table = store.tables[table_name]
    df = store.read_partitions(
        table_name, [partition for group in groups for partition in group.partitions]
    )
    if table.summed:
        key_columns = [
            column for column in table.stored_columns if column != table.summed
        ]
        df = df.groupBy(*key_columns).agg(F.sum(table.summed).alias(table.summed))
    map_entries = ", ".join(
        f"'{group.period}', {group.files}" for group in groups if group.files > 1
    )
    num_files_expr = (
        f"map({map_entries})[coalesce(string({table.period}), 'None')]"
        if map_entries
        else "NULL"
    )
    file_index = F.pmod(
        F.hash(*spread_by_row_position(*table.columns)),
        F.expr(f"coalesce({num_files_expr}, 1)"),
    )
    return df.repartition(table.period, file_index)


def compact(
    spark: SparkSession, location: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the small files of all tables in one commit. Old files remain until `reclaim` runs.

    Readers see either the old files or the new ones, even if the job fails. Nothing is written if
    there is nothing to compact.
    """
    store = Store.existing(spark, location)
    if plan := plan_compaction(store, target_bytes):
        rows_by_table = {
            name: _read_for_compaction(store, name, plan[name]) for name in plan
        }
        replaced_partitions = {
            name: [p for group in plan[name] for p in group.partitions] for name in plan
        }
        store.rearrange(rows_by_table, replaced_partitions)


def reclaim(spark: SparkSession, location: str) -> DataFrame:
    """Vacuum the files of deleted, replaced and uncommitted rows, and report disk usage.

    Returns, per table, the files, bytes and rows `_freed` and the resulting `compute_disk_usage`.
    A DataFrame that references a deleted file fails instead of silently dropping its rows.

    Only files written by this run are deleted. Files from other runs still count as `_obsolete`,
    and `Store.obsolete_folders` lists them for the store's owner to remove.
    """
    store = Store.existing(spark, location)
    metrics = ("files", "bytes", "rows")
    with Staging(spark) as staging:
        before = staging.pin(compute_disk_usage(store))
        store.abandon_attempts()
        store.clean_up()
        after = compute_disk_usage(store)
        freed_exprs = [
            f"before.{metric}_on_disk - after.{metric}_on_disk AS {metric}_freed"
            for metric in metrics
        ]
        report = before.alias("before").join(after.alias("after"), "table_name")
        usage_columns = [f"after.{column}" for column in after.columns[1:]]
        return save_result(
            report.selectExpr("table_name", *freed_exprs, *usage_columns), "reclaimed"
        )
