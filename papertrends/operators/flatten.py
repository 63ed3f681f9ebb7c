"""Flatten nested work records into paper, author and journal rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.functions.dates import published_date
from papertrends.functions.identifiers import journal_issn, resolve_work_doi
from papertrends.operators.unions import union_by_name
from papertrends.schemas import PAPER_KEY


def with_paper_columns(works: DataFrame) -> DataFrame:
    """Add `api_id` and `published_date`, and fill a missing `doi` from the identifiers."""
    return works.withColumns(
        {
            "api_id": F.col("id"),
            "doi": resolve_work_doi("doi", "identifiers"),
            "published_date": published_date("published"),
        }
    )


def author_rows(works: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Explode `authors` into rows with a `position`, preserving duplicates and null elements."""
    return works.select(
        *extra_columns, *PAPER_KEY, F.posexplode("authors").alias("position", "name")
    )


def journal_rows(works: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Explode `journals` into rows with a `position`, `issn` and `name`."""
    work_columns = [*extra_columns, *PAPER_KEY]
    return works.select(
        *work_columns, F.posexplode("journals").alias("position", "journal")
    ).select(
        *work_columns,
        "position",
        journal_issn("journal.identifiers").alias("issn"),
        F.col("journal.title").alias("name"),
    )


def union_child_rows(authors: DataFrame, journals: DataFrame) -> DataFrame:
    """Union author and journal rows with a `kind` discriminator. Authors have a null `issn`."""
    dfs_by_kind = {"journal": journals, "author": authors}
    return union_by_name(
        df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
    )
