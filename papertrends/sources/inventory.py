"""Inventory of a store's data files, including those its commit record no longer references.

Sizes come from the file system and row counts from Parquet footers. Only `traces` reads column
data, and it reads just the paper key columns.
"""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F

from papertrends.operators.skew import LookupTable, spread_by_row_position
from papertrends.operators.unions import union_by_name
from papertrends.schemas import PAPER_KEY
from papertrends.sources.store import Store

_PARTITION_PATH_PATTERN = r"/(version=\d+/[^/]+)/[^/]+$"
_KEY_SCHEMA = ", ".join(f"{column} string" for column in PAPER_KEY)


def _scan_table_files(
    store: Store, table: str, reader: DataFrameReader, *select_exprs: str
) -> DataFrame:
    """Scan all of a table's data files, flagging whether each row's `partition` is `in_use`."""
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    partition = F.regexp_extract(
        "_metadata.file_path", _PARTITION_PATH_PATTERN, 1
    ).alias("partition")
    committed_paths = ", ".join(
        f"'{part.path(store.tables[table])}'" for part in store.partitions(table)
    )
    return (
        reader.load(store.folder(table))
        .select(F.lit(table).alias("table_name"), partition, *map(F.expr, select_exprs))
        .withColumn(
            "in_use",
            F.expr(f"partition IN ({committed_paths})" if committed_paths else "false"),
        )
    )


def list_data_files(store: Store) -> DataFrame:
    """Return one row per data file: `table_name`, `partition`, `path`, `bytes` and `in_use`."""
    return union_by_name(
        _scan_table_files(
            store,
            table,
            store.spark.read.format("binaryFile"),
            "path",
            "length AS bytes",
        )
        for table in store.tables
    )


def traces(store: Store, requests: DataFrame) -> DataFrame:
    """Count the `rows` still on disk for each requested key, by `table_name` and `folder`.

    Scans all files of every table that has the paper key columns. A folder that isn't `in_use`
    only needs to be removed; otherwise the paper has yet to be deleted. An empty result confirms
    that erasure is complete. As with `compute_disk_usage`, write the result before the store is
    cleaned up.
    """
    keyed_tables = (
        name
        for name, table in store.tables.items()
        if set(PAPER_KEY) <= set(table.columns)
    )
    stored_keys = union_by_name(
        _scan_table_files(
            store,
            name,
            store.spark.read.format("parquet").schema(_KEY_SCHEMA),
            *PAPER_KEY,
        ).withColumn("folder", F.concat(F.lit(f"{store.folder(name)}/"), "partition"))
        for name in keyed_tables
    )
    requested_keys = LookupTable(requests.select(PAPER_KEY).distinct(), PAPER_KEY)
    return (
        requested_keys.join(stored_keys, spread_by_row_position("folder"), "left_semi")
        .groupBy(*PAPER_KEY, "table_name", "folder", "in_use")
        .agg(F.count("*").alias("rows"))
    )


def compute_disk_usage(store: Store) -> DataFrame:
    """Count files, bytes and rows per table, both total (`_on_disk`) and unreferenced (`_obsolete`).

    Files are listed eagerly, so write the result before the store is cleaned up.
    """
    row_scans = (
        _scan_table_files(
            store,
            name,
            store.spark.read.format("parquet").schema(table.schema),
            "1 AS rows",
        )
        for name, table in store.tables.items()
    )
    table_names = store.spark.range(1).select(
        F.explode(F.lit([*store.tables])).alias("table_name")
    )
    usage = union_by_name(
        [table_names, list_data_files(store).withColumn("files", F.lit(1)), *row_scans]
    )
    return usage.groupBy("table_name").agg(
        *(
            F.expr(
                f"coalesce(sum({metric}) FILTER (WHERE {condition}), 0) AS {metric}_{suffix}"
            )
            for suffix, condition in {
                "on_disk": "true",
                "obsolete": "NOT in_use",
            }.items()
            for metric in ("files", "bytes", "rows")
        )
    )
