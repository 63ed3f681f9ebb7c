"""Queries that scan, validate and filter landed API response pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrends.functions.dates import week_start
from papertrends.functions.missing import length_or_zero
from papertrends.operators import screening
from papertrends.sources.pages import explode_page_records
from papertrends.sources.tables import InputTables
from papertrends.workspace import Staging, generate_unique_path, save_result


def _lengths(*array_cols: str) -> list[Column]:
    return [length_or_zero(name).alias(f"n_{name}") for name in array_cols]


def scan_json_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid JSON search pages into one typed row per hit, without filtering."""
    return explode_page_records(InputTables(spark, data_dir).json_pages).select(
        "page_id",
        "position",
        "id",
        "title",
        "doi",
        "published",
        "publisher",
        F.expr("language IS NOT NULL AS has_language"),
        F.expr("language.code AS language_code"),
        F.concat_ws("; ", "authors").alias("authors"),
        *_lengths("authors", "identifiers", "journals"),
    )


def scan_atom_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid Atom feed pages into one typed row per entry, without filtering."""
    return explode_page_records(InputTables(spark, data_dir).atom_pages).select(
        "page_id",
        "position",
        "id",
        "title",
        "published",
        F.concat_ws("; ", "authors").alias("authors"),
        *_lengths("authors"),
    )


def union_source_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of both sources' works, with sequence numbers in load order.

    Excludes works published outside their run week or with a non-English declared language.
    """
    requested_works = screening.requested_works(InputTables(spark, data_dir).pages)
    with Staging(spark) as staging:
        sequenced_works = screening.with_sequence(
            staging.pin(requested_works), screening.RUN_WEEK_ORDER
        )
        works = save_result(sequenced_works, "works")
    return works.select(
        "api_name",
        "page_id",
        "position",
        "seq",
        "week_start_date",
        "id",
        "title",
        "doi",
        "published_date",
        "publisher",
        *_lengths("authors", "journals"),
    )


def validate_landed_pages(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Validate each page and identify duplicates.

    Failed and unparseable pages are written to the new directory `quarantine` for refetching.
    """
    with Staging(spark) as staging:
        validation_results = staging.pin(
            screening.page_verdicts(InputTables(spark, data_dir).pages)
        )
        invalid_pages = validation_results.where("fetch_again").drop(
            "fetch_again", "digest", "records"
        )
        invalid_pages.write.parquet(
            quarantine or generate_unique_path(spark, "quarantine")
        )
        report = screening.with_first_copy(validation_results).select(
            "api_name",
            "page_id",
            week_start("run_date").alias("week_start_date"),
            "verdict",
            "records",
            "copy_of",
        )
        return save_result(report, "page-verdicts")


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetched records that pass each ingestion filter, per source and run week."""
    inputs = InputTables(spark, data_dir)
    with Staging(spark) as staging:
        funnel = screening.funnel(
            inputs.pages, inputs.stop_words, inputs.papers, staging
        )
        return save_result(funnel, "funnel")


def declared_vs_detected_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared and detected title languages to show what each English filter drops."""
    inputs = InputTables(spark, data_dir)
    return screening.language_agreement(inputs.json_pages, inputs.stop_words)
