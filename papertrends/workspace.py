"""Working folders on storage shared by all executors.

Intermediate results are materialized as Parquet tables under `spark.checkpoint.dir`. This truncates
lineage, survives executor loss, and gives the optimizer accurate size statistics.

This is the only module that deletes files, and it deletes only those the current process created.
"""

import functools
import tempfile
import uuid
from contextlib import closing
from pathlib import Path
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_made_in_this_run: set[str] = set()


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="papertrends-", ignore_cleanup_errors=True
    )


def get_local_temp_dir() -> Path:
    """Return a local temporary folder that lasts until the process exits. For local sessions only."""
    return Path(_get_process_temp_dir().name)


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return f"file:{get_local_temp_dir()}"


def generate_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI, as other libraries expect."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names of the files and folders under `folder` that match a glob pattern."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, f"{folder}/{pattern}")
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether anything under `folder` matches a glob pattern, without fetching each name."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, f"{folder}/{pattern}")
    return bool(file_system.globStatus(hadoop_path))


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a whole file as text. Intended for small metadata files, not data."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file by renaming a temporary one, so that readers never see a partial write."""
    file_system, target_path = _get_hadoop_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)
    _made_in_this_run.add(path)


def make_folder(spark: SparkSession, path: str) -> bool:
    """Create a folder if it doesn't exist. Only a newly created folder is owned by this process."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        return False
    file_system.mkdirs(hadoop_path)
    _made_in_this_run.add(path)
    return True


def is_own(path: str) -> bool:
    """Return whether this process created the folder or metadata file at this exact path."""
    return path in _made_in_this_run


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Recursively delete a path, but only if this process owns it or one of its ancestors."""
    parts = path.split("/")
    path_prefixes = ("/".join(parts[:depth]) for depth in range(1, len(parts) + 1))
    if ".." in parts or _made_in_this_run.isdisjoint(path_prefixes):
        return False
    _made_in_this_run.discard(path)
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.delete(hadoop_path, True)


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under a path and their total size in bytes."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet folder and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_result(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a result under the shared root so that it survives staging cleanup."""
    return save_table(rows, generate_unique_path(rows.sparkSession, purpose))


class Staging:
    """Context manager for a job's intermediate tables. Deletes them on exit, even after a failure."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = generate_unique_path(spark, "staging")
        self._pinned: list[tuple[DataFrame, str]] = []

    def new_path(self) -> str:
        """Return a unique path that is deleted along with the staging folder."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def pin(self, rows: DataFrame, *partition_columns: str) -> DataFrame:
        """Materialize rows to shared storage and return a DataFrame that reads them back."""
        path = self.new_path()
        rows.write.parquet(path, partitionBy=list(partition_columns) or None)
        staged_df = self._spark.read.schema(rows.schema).parquet(path)
        self._pinned.append((staged_df, path))
        return staged_df

    def pin_and_measure(
        self, rows: DataFrame, aggregate: Column
    ) -> tuple[DataFrame, Any]:
        """Materialize rows with `pin`, computing an aggregate during the write to avoid a scan."""
        observation = Observation()
        staged_df = self.pin(rows.observe(observation, aggregate.alias("measure")))
        return staged_df, observation.get["measure"]

    def release(self, staged_df: DataFrame, **partition_spec: int) -> None:
        """Delete a table created by `pin`, or one of its partitions, to free storage early."""
        (path,) = (path for df, path in self._pinned if df is staged_df)
        partition_folders = (
            f"{column}={value:d}" for column, value in partition_spec.items()
        )
        remove_if_owned(self._spark, "/".join([path, *partition_folders]))

    def __enter__(self) -> Self:
        make_folder(self._spark, self._folder)
        return self

    def __exit__(self, *exc_info) -> None:
        remove_if_owned(self._spark, self._folder)
