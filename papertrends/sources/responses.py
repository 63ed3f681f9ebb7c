"""API responses saved one to a file, laid out as `<source>/run_date=2025-01-12/<page_id>.json`.

Any extension will do. Page ids are unique within a source and rise in landing order.
"""

import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import date
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrends import workspace
from papertrends.functions.dates import published_date
from papertrends.operators.unions import union_by_name
from papertrends.schemas import ATOM_SOURCE, JSON_SOURCE
from papertrends.sources.pages import HTTP_OK, tag_with_source

EXTENSIONS = {JSON_SOURCE: "json", ATOM_SOURCE: "xml"}
READ_TASKS_PER_CORE = 2

_PAGE_PATH_PATTERN = r"/run_date=(\d{4}-\d\d-\d\d)/(-?\d+)(?:\.[^/]*)?$"


def save_responses(pages: DataFrame, base_dir: str) -> int:
    """Save the body of every successful page, byte for byte, and return the number of new files.

    Spark's writers append a separator to each value, so executors write the files through Arrow,
    which supports common file systems and object stores. Each file is written atomically and
    existing files are skipped, so task retries and reruns are idempotent.
    """
    uri = workspace.as_uri(pages.sparkSession, base_dir)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        create_dir = cache(fs.create_dir)
        for batch in batches:
            saved_count = 0
            for source, run_date, page_id, body in zip(*batch.columns):
                run_dir = f"{root}/{source}/run_date={run_date}"
                path = f"{run_dir}/{page_id}.{EXTENSIONS[str(source)]}"
                if fs.get_file_info(path).type == FileType.NotFound:
                    create_dir(run_dir)
                    temp_path = f"{run_dir}/.{uuid.uuid4().hex}"
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(body.as_buffer())
                    fs.move(temp_path, path)
                    saved_count += 1
            yield pa.record_batch({"saved": [saved_count]})

    successful_pages = pages.where(f"http_status = {HTTP_OK} AND body IS NOT NULL")
    responses = successful_pages.selectExpr(
        "api_name", "string(run_date)", "page_id", "body"
    )
    return (
        responses.mapInArrow(write_batches, "saved long").agg(F.sum("saved")).first()[0]
        or 0
    )


def read_page_files(spark: SparkSession, source_dir: str, api_name: str) -> DataFrame:
    """Read the pages in one source's directory, returning no rows if it doesn't exist.

    Files without a valid run date and page id in their path are skipped. A file that isn't valid
    UTF-8 yields a page with a null body.
    """
    paths = [source_dir] if workspace.path_exists(spark, source_dir) else []
    files = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    run_date, page_id = (
        F.regexp_extract("_metadata.file_path", _PAGE_PATH_PATTERN, group)
        for group in (1, 2)
    )
    modified_at = "CAST(_metadata.file_modification_time AS timestamp_ntz)"
    pages = files.select(
        page_id.try_cast("bigint").alias("page_id"),
        published_date(run_date).alias("run_date"),
        F.expr(f"convert_timezone('UTC', {modified_at}) AS fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.try_validate_utf8("value").alias("body"),
    )
    pages = pages.where("page_id IS NOT NULL AND run_date IS NOT NULL")
    # Coalesce because Spark's 4 MB file open cost would reinitialize the parsers every 32 pages.
    num_partitions = READ_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return tag_with_source(pages.coalesce(num_partitions), api_name)


def read_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read and union the pages of both sources, each from the subdirectory named after it."""
    return union_by_name(
        read_page_files(spark, f"{base_dir}/{source}", source) for source in EXTENSIONS
    )


def list_run_dates(spark: SparkSession, base_dir: str) -> set[date]:
    """Return the run dates that have a saved response, counting empty files, which Spark skips."""
    run_dates = set()
    for source in EXTENSIONS:
        for run_dir in workspace.list_matching_names(
            spark, f"{base_dir}/{source}", "run_date=????-??-??"
        ):
            if workspace.has_glob_match(
                spark, f"{base_dir}/{source}/{run_dir}", "{-,}[0-9]*"
            ):
                with suppress(ValueError):
                    run_dates.add(date.fromisoformat(run_dir.removeprefix("run_date=")))
    return run_dates
