"""Survivorship rules for merging a work's duplicates into one paper with one record's child rows.

Papers in a duplicate group are ordered by precedence, and the first is the lead (surviving) record.
Every rule uses map-side partial aggregation, so groups can be of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.functions.missing import is_non_empty
from papertrends.operators.identity import paper_groups, paper_precedence
from papertrends.operators.skew import salted_join
from papertrends.schemas import PAPER_KEY
from papertrends.workspace import Staging

LEAD_KEY = ["lead_api_name", "lead_api_id"]
INHERITED_COLUMNS = ("title", "doi", "publisher")


def find_duplicates(papers: DataFrame, staging: Staging) -> DataFrame:
    """Return the papers in groups of two or more, with their lead's key and an `is_lead` flag."""
    group_members = (
        paper_groups(papers, staging).where("group_size > 1").drop("group_size")
    )
    is_lead = F.expr("api_name = lead_api_name AND api_id = lead_api_id")
    return staging.pin(
        papers.join(group_members, PAPER_KEY).withColumn("is_lead", is_lead)
    )


def merged_papers(duplicates: DataFrame) -> DataFrame:
    """Return each `find_duplicates` group's lead, with the first non-empty title, DOI and publisher.

    If no paper in the group has a value, the lead keeps its own null, '' or 'NaN'.
    """
    first_values = [
        F.min_by(name, F.when(is_non_empty(name), paper_precedence())).alias(
            f"first_{name}"
        )
        for name in INHERITED_COLUMNS
    ]
    leads = duplicates.where("is_lead").join(
        duplicates.groupBy(*LEAD_KEY).agg(*first_values), LEAD_KEY
    )
    merged = leads.withColumns(
        {name: F.coalesce(f"first_{name}", name) for name in INHERITED_COLUMNS}
    )
    return merged.select(duplicates.columns)


def plan_child_moves(
    duplicates: DataFrame, children: DataFrame, staging: Staging
) -> DataFrame:
    """Return the keys and dates of duplicate papers whose child rows must be reassigned or deleted.

    `passes_on` marks the group's first paper with child rows. Its rows are reassigned to the lead,
    whose key and `lead_date` are included. Child rows of the group's other papers are deleted.
    """
    parents = staging.pin(
        duplicates.join(children.select(PAPER_KEY).distinct(), PAPER_KEY)
    )
    donors = parents.groupBy(*LEAD_KEY).agg(F.min(paper_precedence()).alias("donor"))
    lead_dates = duplicates.where("is_lead").selectExpr(
        *LEAD_KEY, "published_date AS lead_date"
    )
    return (
        salted_join(parents, donors.join(lead_dates, LEAD_KEY), LEAD_KEY, PAPER_KEY)
        .where("NOT is_lead")
        .selectExpr(
            *PAPER_KEY,
            "published_date",
            *LEAD_KEY,
            "lead_date",
            "donor.api_name = api_name AND donor.api_id = api_id AS passes_on",
        )
    )
