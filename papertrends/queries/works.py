"""Queries on staged works: flattening, filtering, deduplication and JSON/CSV round trips."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrends.functions.dates import week_end, week_start
from papertrends.functions.identifiers import last_element
from papertrends.operators import admission
from papertrends.operators.flatten import (
    author_rows,
    union_child_rows,
    journal_rows,
    with_paper_columns,
)
from papertrends.operators.unions import union_by_name
from papertrends.plans.paper_index import PAPER_INDEX, PaperIndex
from papertrends.queries.copies import copy_of_store
from papertrends.schemas import PAPER_KEY
from papertrends.session import run_concurrently
from papertrends.sources import files
from papertrends.sources.store import Store
from papertrends.sources.tables import InputTables
from papertrends.workspace import Staging, generate_unique_path, save_result

_WORK_OF_CLAIM = ["arrival AS seq", "api_name", "api_id AS id"]


def _read_claims(inputs: InputTables) -> DataFrame:
    return admission.prepare_candidates(inputs.works).select(admission.CLAIM)


def build_paper_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one paper row per work, with its source, DOI, publication date and week."""
    return with_paper_columns(InputTables(spark, data_dir).works).select(
        "seq",
        *PAPER_KEY,
        "title",
        "doi",
        "published_date",
        week_start("published_date").alias("week_start_date"),
        week_end("published_date").alias("week_end_date"),
        "publisher",
    )


def build_author_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each work's authors into one row per entry."""
    works = with_paper_columns(InputTables(spark, data_dir).works)
    return author_rows(works, ["seq"]).select("seq", "position", *PAPER_KEY, "name")


def build_journal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each work's journals into one row per entry, with its ISSN."""
    works = with_paper_columns(InputTables(spark, data_dir).works)
    return journal_rows(works, ["seq"]).select(
        "seq", "position", *PAPER_KEY, "issn", "name"
    )


def filter_english_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return works with English titles, detected by stop-word voting (no training required)."""
    inputs = InputTables(spark, data_dir)
    english_works = inputs.stop_words.vote(inputs.works_to_tokenize).where("is_english")
    return english_works.select(
        "seq", "api_name", "id", "title", "english_votes", "other_votes"
    )


def check_stored_duplicates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report whether each work matches a stored paper on key, title, both or neither.

    Queries only the index of the store at `location`, building the index first if it is missing.
    The store defaults to a new copy of the stored papers.
    """
    inputs = InputTables(spark, data_dir)
    location = location or copy_of_store(inputs, "paper").location
    index = PaperIndex(Store.existing(spark, location, [PAPER_INDEX]))
    candidates = _read_claims(inputs)
    with Staging(spark) as staging:
        checked = admission.check_against_store(
            candidates, index.taken(candidates, staging)
        )
        return save_result(checked.selectExpr(*_WORK_OF_CLAIM, "verdict"), "verdicts")


def dedup_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether an empty store would accept each work, or which earlier work it duplicates."""
    with Staging(spark) as staging:
        decisions = admission.outcomes(
            _read_claims(InputTables(spark, data_dir)), staging
        )
        outcomes = decisions.selectExpr(*_WORK_OF_CLAIM, "accepted", "blocked_by")
        return save_result(outcomes, "outcomes")


def children_of_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author and journal rows of the staged works that the store accepts."""
    inputs = InputTables(spark, data_dir)
    with Staging(spark) as staging:
        works = admission.admit_candidates(
            admission.prepare_candidates(inputs.works), inputs.papers, staging
        ).accepted
        child_rows = save_result(
            union_child_rows(author_rows(works), journal_rows(works)), "children"
        )
    return child_rows.select(*PAPER_KEY, "kind", "position", "name", "issn")


def works_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the works through JSON and summarise the result to show it is lossless."""
    path = generate_unique_path(spark, "works-json")
    files.write_works_json(InputTables(spark, data_dir).works, path)
    array_columns = ("authors", "identifiers", "journals")
    return files.read_works_json(spark, path).select(
        "seq",
        "api_name",
        "id",
        "title",
        "doi",
        "published",
        "publisher",
        *(F.array_size(name).alias(f"n_{name}") for name in array_columns),
        last_element("authors").alias("last_author"),
        last_element("identifiers")["identifier"].alias("last_identifier"),
        last_element(last_element("journals")["identifiers"]).alias(
            "last_journal_code"
        ),
    )


def flat_tables_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the paper, author and journal tables through CSV and return their union."""
    works = with_paper_columns(InputTables(spark, data_dir).works)
    id_columns = ["seq", "id"]
    tables = {
        "paper": works.selectExpr(
            *id_columns, "title AS label", "doi AS code", "published", "publisher"
        ),
        "author": author_rows(works, id_columns).selectExpr(
            *id_columns, "name AS label"
        ),
        "journal": journal_rows(works, id_columns).selectExpr(
            *id_columns, "name AS label", "issn AS code"
        ),
    }
    paths = {name: generate_unique_path(spark, f"{name}-csv") for name in tables}
    run_concurrently(
        spark, [partial(files.write_csv, tables[name], paths[name]) for name in tables]
    )
    return union_by_name(
        files.read_csv(spark, paths[name], df.schema).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, df in tables.items()
    )
