"""The co-author network, represented as a bipartite graph of authors and papers.

This needs one edge per authorship, whereas author-to-author edges would be quadratic in the number
of authors per paper.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.functions.missing import is_non_empty
from papertrends.operators.graph import with_components
from papertrends.operators.skew import SaltedJoin, salted_join
from papertrends.schemas import PAPER_KEY
from papertrends.workspace import Staging

DAMPING = 0.85
_ITERATIONS_PER_PLAN = 5


def authorships(authors: DataFrame) -> DataFrame:
    """Return the distinct (paper, name) pairs with a non-empty name."""
    return authors.where(is_non_empty("name")).select(*PAPER_KEY, "name").distinct()


def _build_indexed_graph(
    authors: DataFrame, staging: Staging
) -> tuple[DataFrame, DataFrame]:
    """Return the author nodes (node, name, papers) and the edges (node, paper), with numeric ids.

    Iterations then shuffle, sort and aggregate two integers per edge instead of three strings.
    """
    paper_authors = staging.pin(authorships(authors))
    surrogate_key = F.monotonically_increasing_id()
    paper_counts = paper_authors.groupBy("name").agg(F.count("*").alias("papers"))
    nodes = staging.pin(paper_counts.withColumn("node", surrogate_key))
    papers = staging.pin(
        paper_authors.select(PAPER_KEY).distinct().withColumn("paper", surrogate_key)
    )
    edges = salted_join(paper_authors, nodes, ["name"], PAPER_KEY)
    edges = SaltedJoin(paper_authors, PAPER_KEY, ["name"]).join(edges, papers)
    return nodes, staging.pin(edges.select("node", "paper"))


def communities(authors: DataFrame, staging: Staging) -> DataFrame:
    """Return each author's connected component: its minimum name, author count and paper count."""
    nodes, edges = _build_indexed_graph(authors, staging)
    # All authors of a paper share a community, so attribute it to one to avoid double counting.
    paper_counts = (
        edges.groupBy("paper").agg(F.min("node").alias("node")).groupBy("node").count()
    )
    members = with_components(
        nodes.join(paper_counts, "node", "left"), edges, ["paper"], staging
    )
    community_stats = members.groupBy("component").agg(
        F.min("name").alias("community"),
        F.count("*").alias("community_authors"),
        F.sum("count").alias("community_papers"),
    )
    return salted_join(members, community_stats, ["component"], ["node"]).select(
        "name", "community", "community_authors", "community_papers"
    )


def influence(authors: DataFrame, iterations: int, staging: Staging) -> DataFrame:
    """Return each author's paper count and PageRank `score`. Scores sum to the number of authors.

    Each iteration distributes author scores evenly to their papers, then paper scores evenly to
    their authors. Iterations within one query plan reuse the two shuffles of the edges.
    """
    nodes, edges = _build_indexed_graph(authors, staging)
    author_join = SaltedJoin(edges, ["node"], ["paper"])
    paper_join = SaltedJoin(edges, ["paper"], ["node"])
    scores = nodes.selectExpr("node", "papers", "1D AS score")
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = staging.pin(scores)
        contributions = author_join.join(
            edges, scores.selectExpr("node", "score / papers AS gift")
        )
        shares = contributions.groupBy("paper").agg(F.avg("gift").alias("share"))
        scores = (
            paper_join.join(edges, shares)
            .groupBy("node")
            .agg(
                F.count("*").alias("papers"),
                (1 - DAMPING + DAMPING * F.sum("share")).alias("score"),
            )
        )
    return nodes.join(scores.drop("papers"), "node").select("name", "papers", "score")
