"""Graph and entity resolution queries over papers, journals and authors."""

from pyspark.sql import DataFrame, SparkSession

from papertrends.operators import coauthors, identity, pairs, related
from papertrends.sources.tables import InputTables
from papertrends.workspace import Staging, save_result


def preprint_published_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link preprints to published papers from the other source by normalized title."""
    inputs = InputTables(spark, data_dir)
    with Staging(spark) as staging:
        links = identity.preprint_links(
            inputs.papers_to_tokenize, inputs.journals, staging
        )
        return save_result(links, "preprint-links").select(
            "preprint_id", "published_id", "matches", "lag_days", "journal"
        )


def paper_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate papers across title variants, versions and sources."""
    with Staging(spark) as staging:
        groups = identity.paper_groups(
            InputTables(spark, data_dir).papers_to_tokenize, staging
        )
        return save_result(groups, "paper-groups")


def related_papers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top k related papers for each paper, ranked by title similarity."""
    inputs = InputTables(spark, data_dir)
    with Staging(spark) as staging:
        similar_papers = related.related_papers(
            inputs.papers, inputs.stop_words, k, staging
        )
        return save_result(similar_papers, "related-papers")


def journal_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each journal's name and ISSN variants, which the leaderboards count separately."""
    with Staging(spark) as staging:
        groups = identity.journal_groups(InputTables(spark, data_dir).journals, staging)
        return save_result(groups, "journal-groups")


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of authors who have co-authored more than one paper."""
    inputs = InputTables(spark, data_dir)
    with Staging(spark) as staging:
        author_pairs = pairs.find_repeated_coauthors(
            inputs.authors, inputs.papers, staging
        )
        return save_result(author_pairs, "coauthor-pairs")


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-author graph."""
    with Staging(spark) as staging:
        components = coauthors.communities(
            InputTables(spark, data_dir).authors, staging
        )
        return save_result(components, "communities")


def author_influence(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Score authors by PageRank on the co-author graph rather than by row count."""
    with Staging(spark) as staging:
        scores = coauthors.influence(
            InputTables(spark, data_dir).authors, iterations, staging
        )
        return save_result(scores, "influence")
