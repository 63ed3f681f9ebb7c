"""Entity resolution for works with multiple records and journals with multiple names."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrends.functions.identifiers import normalize_issn, strip_version
from papertrends.functions.missing import is_non_empty, is_present
from papertrends.functions.text import normalized
from papertrends.operators.graph import with_components
from papertrends.operators.ranking import top_k
from papertrends.operators.skew import SaltedJoin, salted_join, spread_by_row_position
from papertrends.schemas import ATOM_SOURCE, JSON_SOURCE, PAPER_KEY
from papertrends.workspace import Staging


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalized_title() -> Column:
    return F.nullif(normalized("title"), F.lit(""))


def preprint_links(
    papers: DataFrame, journals: DataFrame, staging: Staging
) -> DataFrame:
    """Link each preprint to its earliest published match: same normalized title, different id.

    Matches are counted rather than enumerated, which avoids a many-to-many join on titles that are
    common in both sources.
    """
    normalized_papers = staging.pin(
        papers.select(
            *PAPER_KEY, "published_date", _normalized_title().alias("wording")
        )
    )
    published = normalized_papers.where(
        f"api_name = '{JSON_SOURCE}' AND wording IS NOT NULL"
    )
    preprints = normalized_papers.where(
        f"api_name = '{ATOM_SOURCE}' AND wording IS NOT NULL"
    )

    # Keep the two earliest papers, since the first may have the same id as the preprint.
    earliest = (
        top_k(published, ["wording"], [F.asc_nulls_last("published_date"), "api_id"], 2)
        .groupBy("wording")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rank, api_id, published_date))) AS earliest"
            )
        )
    )
    title_matches = earliest.join(published.groupBy("wording").count(), "wording")
    same_id_lookup = published.selectExpr("wording", "api_id", "1 AS own")
    links = (
        salted_join(preprints, title_matches, ["wording"], ["api_id"])
        .join(same_id_lookup, ["wording", "api_id"], "left")
        .withColumn(
            "best", F.expr("get(filter(earliest, paper -> paper.api_id != api_id), 0)")
        )
        .where("best IS NOT NULL")
        .selectExpr(
            "api_id AS preprint_id",
            "best.api_id AS published_id",
            "count - coalesce(own, 0) AS matches",
            "datediff(best.published_date, published_date) AS lag_days",
        )
    )
    first_journal = (
        journals.where(is_present("name") & (F.col("api_name") == JSON_SOURCE))
        .groupBy(F.col("api_id").alias("published_id"))
        .agg(F.min("name").alias("journal"))
    )
    return salted_join(
        staging.pin(links), first_journal, ["published_id"], ["preprint_id"], "left"
    )


def paper_precedence() -> Column:
    """Return a sort key that orders papers by ascending date, nulls last, with ties broken by key."""
    return F.struct(
        F.isnull("published_date").alias("is_undated"), "published_date", *PAPER_KEY
    )


def paper_groups(papers: DataFrame, staging: Staging) -> DataFrame:
    """Return each paper with the size and the earliest paper of its duplicate group.

    Papers are linked if they share a normalized title, a DOI, or an id ignoring its version.
    """
    doi = F.when(is_non_empty("doi"), _ascii_lower("doi"))
    nodes = staging.pin(
        papers.select(
            F.monotonically_increasing_id().alias("node"),
            *PAPER_KEY,
            "published_date",
            F.array(_normalized_title(), doi, strip_version("api_id")).alias("marks"),
        )
    )
    match_keys = nodes.selectExpr("node", "posexplode(marks) AS (kind, mark)").where(
        "mark IS NOT NULL"
    )
    members = with_components(
        nodes.drop("marks"), match_keys, ["kind", "mark"], staging
    )
    groups = members.groupBy("component").agg(
        F.min(paper_precedence()).alias("lead"), F.count("*").alias("group_size")
    )
    duplicate_groups, max_group_size = staging.pin_and_measure(
        groups.where("group_size > 1"), F.max("group_size")
    )
    group_join = SaltedJoin(members, ["component"], ["node"], max_group_size or 0)
    lead_key_exprs = (
        f"if(lead IS NULL, {name}, lead.{name}) AS lead_{name}" for name in PAPER_KEY
    )
    return group_join.join(members, duplicate_groups, "left").selectExpr(
        *PAPER_KEY, *lead_key_exprs, "coalesce(group_size, 1) AS group_size"
    )


def journal_groups(journals: DataFrame, staging: Staging) -> DataFrame:
    """Return each journal name with its group's most frequent name, name count and paper count.

    Names are linked if they differ only in ASCII case or occur with the same ISSN.
    """
    named_journals = journals.where(is_non_empty("name")).withColumnRenamed(
        "name", "node"
    )
    match_key_array = F.array(_ascii_lower("node"), normalize_issn("issn"))
    match_keys = (
        named_journals.select("node", "issn")
        .distinct()
        .select("node", F.posexplode(match_key_array).alias("kind", "mark"))
        .where("mark IS NOT NULL")
        .distinct()
    )
    name_counts = named_journals.groupBy("node").agg(F.count("*").alias("name_rows"))
    members = with_components(
        name_counts, staging.pin(match_keys), ["kind", "mark"], staging
    )
    groups = members.groupBy("component").agg(
        F.expr("min(struct(-name_rows, node)).node AS lead_name"),
        F.count("*").alias("group_names"),
    )
    paper_counts = (
        salted_join(
            named_journals, members, ["node"], spread_by_row_position(*PAPER_KEY)
        )
        .groupBy("component")
        .agg(F.count_distinct(*PAPER_KEY).alias("group_papers"))
    )
    group_stats = groups.join(paper_counts, "component")
    return salted_join(members, group_stats, ["component"], ["node"]).selectExpr(
        "node AS name", "name_rows", "lead_name", "group_names", "group_papers"
    )
