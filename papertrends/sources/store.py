"""The store: partitioned Parquet tables in a Spark catalog namespace.

Parquet has no multi-table transactions, but a paper must never be visible without its authors.
Each transaction therefore writes to new partitions, keyed by `version`, and then publishes a small
commit file listing the active partitions. Readers load only those partitions.

Replaced partitions stay on disk for readers of older versions until `Store.clean_up`. Files are
deleted only by the process that wrote them. Obsolete files from other processes stay invisible to
readers and are listed by `Store.obsolete_folders`. Only one writer at a time is supported.
"""

import hashlib
import json
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from papertrends import schemas, workspace
from papertrends.functions.dates import distinct_dates
from papertrends.session import run_concurrently

Period = date | int | None
Periods = Collection[Period]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table definition: logical schema, partition column and extra storage layout columns.

    `period` names the partition column, which holds a date or, for a hash-partitioned table, a
    bucket number. If `summed` is set, rows that match on every other column represent one logical
    row containing the sum of that column.
    """

    name: str
    schema: str
    period: str
    layout: str = ""
    sorted_by: Sequence[str] = ()
    summed: str | None = None

    @property
    def columns(self) -> list[str]:
        return schemas.column_names(self.schema)

    @property
    def stored_schema(self) -> str:
        return f"{self.schema}, {self.layout}" if self.layout else self.schema

    @property
    def stored_columns(self) -> list[str]:
        return schemas.column_names(self.stored_schema)


# Child rows are partitioned by their paper's month. Papers are sorted by date so that a one-week
# read skips the rest of the month. `seq` identifies the source staged work or page record, if known.
AUTHOR = Table("author", schemas.AUTHOR_SCHEMA, "month_start", "month_start date")
JOURNAL = Table("journal", schemas.JOURNAL_SCHEMA, "month_start", "month_start date")
PAPER = Table(
    "paper",
    schemas.PAPER_SCHEMA,
    "month_start",
    "seq bigint, month_start date",
    ("published_date",),
)
KEYWORD = Table("keyword", schemas.KEYWORD_SCHEMA, "week_start_date")

# Listed in drop order: child tables before their parent.
PUBLICATION_TABLES = (AUTHOR, JOURNAL, PAPER, KEYWORD)


class StaleStoreError(RuntimeError):
    """Another writer has changed the store since it was opened."""


def _format_period(period: Period) -> str:
    return _NULL_PARTITION if period is None else str(period)


def _parse_period(value: str) -> Period:
    if value in (_NULL_PARTITION, "null"):
        return None
    return int(value) if value.isdigit() else date.fromisoformat(value)


class Partition(NamedTuple):
    """Identifies the rows written by one transaction for one period."""

    version: int
    period: Period

    @classmethod
    def from_path(cls, path: str) -> Self:
        version, period = (part.split("=")[1] for part in path.split("/"))
        return cls(int(version), _parse_period(period))

    def path(self, table: Table) -> str:
        return f"version={self.version}/{table.period}={_format_period(self.period)}"

    def clause(self, table: Table) -> str:
        period = "NULL" if self.period is None else f"'{self.period}'"
        return f"PARTITION (version = {self.version}, {table.period} = {period})"


@dataclass(frozen=True)
class _Commit:
    """A manifest of the store's state after a transaction.

    Commit numbers are consecutive, whereas versions have gaps left by aborted writes.

    tables: the definition of every table in the store.
    partitions: the active partition paths of each table.
    changed: the version that last modified each table and period.
    progress: the (version, position) that each job last recorded.
    """

    number: int = 0
    version: int = 0
    tables: Mapping[str, Mapping] = field(default_factory=dict)
    partitions: Mapping[str, Sequence[str]] = field(default_factory=dict)
    changed: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    progress: Mapping[str, tuple[int, str]] = field(default_factory=dict)

    def in_use(self, table: str) -> list[Partition]:
        return [Partition.from_path(path) for path in self.partitions.get(table, ())]


class Store:
    """Manages the tables in `<location>/papertrends`. Call `open` before use."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        tables: Sequence[Table] = PUBLICATION_TABLES,
    ):
        self.spark = spark
        self.location = workspace.qualify_path(spark, str(location))
        self.tables = {table.name: table for table in tables}
        self.namespace = (
            f"papers_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        self._home = f"{self.location}/papertrends"
        self._head = _Commit()

    @classmethod
    def existing(
        cls, spark: SparkSession, location: str, extra_tables: Sequence[Table] = ()
    ) -> Self:
        """Open an existing store with its tables plus `extra_tables`, or raise FileNotFoundError."""
        store = cls(spark, location, extra_tables)
        if not store.exists():
            raise FileNotFoundError(f"There is no store at {store.location}.")
        return store.open()

    def open(self) -> Self:
        """Load the latest commit, and create the namespace and tables if they don't exist.

        Tables that other jobs have added to the store are opened too. The catalog is rebuilt from
        the commit, so no persistent metastore is required.
        """
        sql = self.spark.sql
        self._head = self._latest_commit(_Commit())
        for name, definition in self._head.tables.items():
            self.tables.setdefault(name, Table(**definition))
        workspace.make_folder(self.spark, self._home)
        # Dropping a namespace deletes its folder, so point it at an empty one outside the data.
        empty_folder = workspace.generate_unique_path(self.spark, "namespace")
        sql(f"CREATE SCHEMA IF NOT EXISTS {self.namespace} LOCATION ?", [empty_folder])
        for name, table in self.tables.items():
            is_new = workspace.make_folder(self.spark, self.folder(name))
            sql(
                f"CREATE TABLE IF NOT EXISTS {self._catalog_name(name)}"
                f" ({table.stored_schema}, version int) USING parquet"
                f" PARTITIONED BY (version, {table.period}) LOCATION ?",
                [self.folder(name)],
            )
            if not is_new:
                partition_rows = sql(
                    f"SHOW PARTITIONS {self._catalog_name(name)}"
                ).collect()
                self._update_catalog(
                    name, [Partition.from_path(path) for (path,) in partition_rows]
                )
        return self

    def drop(self) -> None:
        """Truncate and drop the tables, then drop the namespace. Safe if the store doesn't exist."""
        if self.exists():
            head = self.open()._head
            self._publish(_Commit(head.number + 1, self._free_version(), head.tables))
            self.clean_up()
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._catalog_name(name)}")
        self.spark.sql(f"DROP SCHEMA IF EXISTS {self.namespace} CASCADE")
        commit_paths = map(self._commit_path, range(1, self._head.number + 1))
        owns_all_paths = all(map(workspace.is_own, [self._home, *commit_paths]))
        if owns_all_paths and not workspace.list_matching_names(
            self.spark, self._home, "*/version=*"
        ):
            workspace.remove_if_owned(self.spark, self._home)

    def exists(self) -> bool:
        """Return whether any commit exists at this location."""
        return self._has_commit(1)

    def has_table(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self._catalog_name(table))

    def folder(self, table: str) -> str:
        """Return a table's data folder, which also holds its uncommitted and obsolete files."""
        return f"{self._home}/{table}"

    @property
    def version(self) -> int:
        """The latest committed version, or 0 for a new store."""
        return self._head.version

    def progress(self, job: str) -> str | None:
        """Return the job's last committed position."""
        return self._head.progress.get(job, (0, None))[1]

    def changed_since(self, table: str, job: str) -> list[Period]:
        """Return the periods modified since the job last recorded progress, or all if it never has."""
        last_seen_version, _ = self._head.progress.get(job, (0, None))
        changes = self._head.changed.get(table, {})
        return [
            _parse_period(period)
            for period, version in changes.items()
            if version > last_seen_version
        ]

    def read(self, table: str, periods: Periods | None = None) -> DataFrame:
        """Read committed rows for `periods` (all by default), with `version` and layout columns.

        The DataFrame is bound to a fixed set of files. Later commits don't affect it, but it fails
        once `clean_up` deletes a file it needs. Raises StaleStoreError if another writer has
        replaced any of the rows since `open`.
        """
        return self.read_partitions(table, self.partitions(table, periods))

    def read_partitions(
        self, table: str, partitions: Collection[Partition]
    ) -> DataFrame:
        """Read specific partitions of a table, with the same semantics as `read`."""
        table_def = self.tables[table]
        if not partitions:
            return self.spark.table(self._catalog_name(table)).where("false")
        paths = [partition.path(table_def) for partition in partitions]
        reader = self.spark.read.schema(f"{table_def.stored_schema}, version int")
        reader = reader.options(basePath=self.folder(table), ignoreMissingFiles=False)
        try:
            return reader.parquet(*(f"{self.folder(table)}/{path}" for path in paths))
        finally:
            # Check after file listing: a partition that is still active can't have lost any files.
            if set(paths) - set(
                self._latest_commit(self._head).partitions.get(table, ())
            ):
                raise self._stale()

    def snapshot(self) -> dict[str, DataFrame]:
        """Return every table's committed rows, without `version` and layout columns."""
        return {
            name: self.read(name).select(table.columns)
            for name, table in self.tables.items()
        }

    def views(self) -> dict[str, DataFrame]:
        """Return the publication tables with their period columns for partition pruning in reports."""
        names = [
            table.name for table in PUBLICATION_TABLES if table.name in self.tables
        ]
        return {name: self.read(name).drop("version", "seq") for name in names}

    def partitions(self, table: str, periods: Periods | None = None) -> list[Partition]:
        """Return a table's active partitions for `periods` (all by default)."""
        requested = None if periods is None else set(periods)
        return [
            p
            for p in self._head.in_use(table)
            if requested is None or p.period in requested
        ]

    def periods(self, table: str) -> set[Period]:
        """Return the periods in which a table has rows."""
        return {partition.period for partition in self.partitions(table)}

    def periods_of(self, dfs: Mapping[str, DataFrame]) -> dict[str, Periods]:
        """Return the distinct periods in each table's DataFrame, omitting empty DataFrames."""
        tasks = [
            partial(distinct_dates, dfs[name], self.tables[name].period) for name in dfs
        ]
        results = zip(dfs, run_concurrently(self.spark, tasks))
        return {name: periods for name, periods in results if periods}

    def commit(
        self,
        dfs: Mapping[str, DataFrame],
        replaced: Mapping[str, Periods] | None = None,
        progress: Mapping[str, str] | None = None,
    ) -> None:
        """Write rows to multiple tables in one atomic transaction.

        `replaced` lists the periods whose existing rows are removed, even if no new rows are
        written to them. `progress` records job positions atomically with the data. A failed or
        interrupted write is rolled back.
        """
        # Rebalancing writes one file per small period and splits large periods across tasks.
        rebalanced_dfs = {
            name: dfs[name].hint("rebalance", self.tables[name].period) for name in dfs
        }
        replaced_partitions = {
            name: self.partitions(name, replaced[name]) for name in replaced or {}
        }
        pending = self._written(rebalanced_dfs, replaced_partitions)
        last_modified = dict(pending.changed)
        for name in rebalanced_dfs.keys() | replaced_partitions.keys():
            changed_partitions = set(pending.in_use(name)) ^ set(self.partitions(name))
            period_versions = {
                _format_period(period): pending.version
                for _, period in changed_partitions
            }
            last_modified[name] = {**last_modified.get(name, {}), **period_versions}
        positions = {
            job: (pending.version, position)
            for job, position in (progress or {}).items()
        }
        self._publish(
            replace(
                pending,
                changed=last_modified,
                progress={**pending.progress, **positions},
            )
        )

    def rearrange(
        self,
        dfs: Mapping[str, DataFrame],
        replaced_partitions: Mapping[str, Collection[Partition]],
    ) -> None:
        """Rewrite the rows of `replaced_partitions` into new files, one per task and period.

        This has the same guarantees as `commit`, but doesn't mark any period as modified.
        """
        self._publish(self._written(dfs, replaced_partitions))

    def abandon_attempts(self) -> None:
        """Abort any pending transactions so that they can never be committed."""
        if self._has_files(self.version + 1):
            self.commit({})

    def obsolete_folders(self) -> list[str]:
        """List the folders of replaced or aborted data that the store's owner may delete."""
        return [folder for _, folder in self._obsolete()]

    def clean_up(self) -> None:
        """Delete the `obsolete_folders` that this process wrote."""
        for version_folder, folder in self._obsolete():
            if workspace.is_own(version_folder):
                workspace.remove_if_owned(self.spark, folder)

    def roll_back(self, version: int) -> None:
        """Delete the files that this process wrote for an uncommitted version."""
        latest_commit = self._latest_commit(self._head)
        for name in self.tables:
            if any(
                partition.version == version for partition in latest_commit.in_use(name)
            ):
                raise StaleStoreError(
                    f"Version {version} of {self.location} is committed."
                )
            if workspace.is_own(folder := self._version_folder(name, version)):
                workspace.remove_if_owned(self.spark, folder)

    def write_version(self, table: str, df: DataFrame, version: int) -> None:
        """Write one table's data for a version. Readers can't see it until it is committed."""
        table_def = self.tables[table]
        folder = self._version_folder(table, version)
        if not workspace.make_folder(self.spark, folder):
            raise StaleStoreError(f"Another writer is at work in {folder}.")
        projected_df = df.select(table_def.stored_columns)
        sorted_df = projected_df.sortWithinPartitions(
            table_def.period, *table_def.sorted_by
        )
        sorted_df.write.mode("append").partitionBy(table_def.period).parquet(folder)

    def _written(
        self,
        dfs: Mapping[str, DataFrame],
        replaced_partitions: Mapping[str, Collection[Partition]],
    ) -> _Commit:
        """Write the data and return an unpublished commit that swaps it for `replaced_partitions`."""
        if self._has_commit(self._head.number + 1):
            raise self._stale()
        version = self._free_version()
        write_tasks = [
            partial(self.write_version, name, dfs[name], version) for name in dfs
        ]
        try:
            run_concurrently(self.spark, write_tasks)
        except BaseException:
            self.roll_back(version)
            raise
        partitions = dict(self._head.partitions)
        for name in dfs.keys() | replaced_partitions.keys():
            retained = set(self.partitions(name)).difference(
                replaced_partitions.get(name, ())
            )
            active = retained.union(self._on_disk(name, version))
            partitions[name] = sorted(
                partition.path(self.tables[name]) for partition in active
            )
        tables = {name: asdict(table) for name, table in self.tables.items()}
        next_commit = replace(self._head, number=self._head.number + 1, version=version)
        return replace(next_commit, tables=tables, partitions=partitions)

    def _publish(self, commit: _Commit) -> None:
        commit_json = json.dumps(vars(commit))
        workspace.write_file_atomically(
            self.spark, self._commit_path(commit.number), commit_json
        )
        previous_commit, self._head = self._head, commit
        for name in self.tables:
            self._update_catalog(name, previous_commit.in_use(name))

    def _update_catalog(self, table: str, registered: Collection[Partition]) -> None:
        active = set(self.partitions(table))
        table_def = self.tables[table]
        actions = {"ADD IF NOT EXISTS": (active - set(registered), " ")}
        actions["DROP IF EXISTS"] = set(registered) - active, ", "
        for action, (partitions, separator) in actions.items():
            if clauses := separator.join(
                partition.clause(table_def) for partition in partitions
            ):
                self.spark.sql(
                    f"ALTER TABLE {self._catalog_name(table)} {action} {clauses}"
                )

    def _obsolete(self) -> Iterator[tuple[str, str]]:
        """Yield (version folder, obsolete folder) for data that the latest commit doesn't reference."""
        latest_commit = self._latest_commit(_Commit())
        for name, table in self.tables.items():
            active = set(latest_commit.in_use(name))
            active_versions = {partition.version for partition in active}
            entries = workspace.list_matching_names(
                self.spark, self.folder(name), "version=*"
            )
            for version in sorted(
                int(entry.removeprefix("version=")) for entry in entries
            ):
                folder = self._version_folder(name, version)
                if version in active_versions:
                    for partition in set(self._on_disk(name, version)) - active:
                        yield folder, f"{self.folder(name)}/{partition.path(table)}"
                elif version <= latest_commit.version:
                    yield folder, folder

    def _stale(self) -> StaleStoreError:
        return StaleStoreError(f"{self.location} has changed; open it again.")

    def _catalog_name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def _version_folder(self, table: str, version: int) -> str:
        return f"{self.folder(table)}/version={version}"

    def _on_disk(self, table: str, version: int) -> list[Partition]:
        folder = self._version_folder(table, version)
        pattern = f"{self.tables[table].period}=*"
        periods = workspace.list_matching_names(self.spark, folder, pattern)
        return [
            Partition.from_path(f"version={version}/{period}") for period in periods
        ]

    def _free_version(self) -> int:
        """Return the next version with no files, rolling back this process's failed writes first."""
        version = self.version + 1
        while self._has_files(version):
            self.roll_back(version)
            if self._has_files(version):
                version += 1
        return version

    def _has_files(self, version: int) -> bool:
        return bool(
            workspace.list_matching_names(
                self.spark, self._home, f"*/version={version}"
            )
        )

    def _commit_path(self, number: int) -> str:
        return f"{self._home}/commits/{number}.json"

    def _has_commit(self, number: int) -> bool:
        return workspace.path_exists(self.spark, self._commit_path(number))

    def _latest_commit(self, base: _Commit) -> _Commit:
        """Find the latest commit by exponential search from `base`, reading only the final file."""
        bound = 1
        while self._has_commit(base.number + bound):
            bound *= 2
        candidates = range(base.number + 1, base.number + bound)
        latest_number = base.number + bisect_left(
            candidates, True, key=lambda n: not self._has_commit(n)
        )
        if latest_number == base.number:
            return base
        commit_json = workspace.read_small_file(
            self.spark, self._commit_path(latest_number)
        )
        return _Commit(**json.loads(commit_json))
