"""Leaderboards of the most active journals, authors and publishers.

Skewed paper keys are salted in joins, and hot names are handled by map-side aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrends.functions.dates import month_start, previous_month
from papertrends.functions.missing import is_non_empty, is_present
from papertrends.functions.text import normalized
from papertrends.operators.ngrams import extract_title_grams
from papertrends.operators.ranking import top_k_by_count
from papertrends.operators.skew import (
    LookupTable,
    SaltedJoin,
    join_children,
    spread_by_row_position,
)
from papertrends.operators.stop_words import StopWords
from papertrends.operators.trends import latest_week, filter_by_week, weekly_top_words
from papertrends.operators.unions import union_by_name
from papertrends.schemas import MONTH_COLUMN, PAPER_KEY

AUTHOR_LABEL = ("name",)
JOURNAL_LABEL = ("name", "issn")
UNKNOWN_PUBLISHER = "(unknown)"
ROWS_PER_TASK = 300_000

_ROLLUP_LEVELS = ["publisher_month", "publisher", "month", "all"]


def last_month(keywords: DataFrame) -> Column:
    """Return the first day of the month preceding the latest keyword week's month."""
    return previous_month(latest_week(keywords))


def previous_month_start(papers: DataFrame, first_day: Column) -> DataFrame:
    """Filter papers to one calendar month, using a range that Parquet statistics can prune on."""
    return papers.where(
        F.col("published_date").between(first_day, F.last_day(first_day))
    )


def monthly_counts(
    children: DataFrame, papers: DataFrame, label: Sequence[str]
) -> DataFrame:
    """Count named author or journal rows per publication month and exact label.

    The paper lookup is sized first. If it can be broadcast, the child rows are scanned only once.

    Child rows read from a store already have their paper's month and are counted without a join.
    Only rows with a null month (they arrived before their paper, or it has no date) are looked up.
    """
    paper_months = papers.where("published_date IS NOT NULL").select(
        *PAPER_KEY, month_start("published_date").alias(MONTH_COLUMN)
    )
    named_children = children.where(is_present("name"))
    if MONTH_COLUMN not in children.columns:
        mentions = named_children.select(*PAPER_KEY, *label)
        dated = LookupTable(paper_months, PAPER_KEY).join(
            mentions, spread_by_row_position("name")
        )
        return dated.groupBy(MONTH_COLUMN, *label).count()
    undated = named_children.where(F.isnull(MONTH_COLUMN)).select(*PAPER_KEY, *label)
    parents = LookupTable(undated.select(PAPER_KEY).distinct(), PAPER_KEY).join(
        paper_months, PAPER_KEY
    )
    dated = union_by_name(
        [
            named_children.where(F.isnotnull(MONTH_COLUMN)),
            join_children(undated, parents),
        ]
    )
    return dated.groupBy(MONTH_COLUMN, *label).count()


def monthly_leaders(
    children: DataFrame, papers: DataFrame, label: Sequence[str], k: int
) -> DataFrame:
    """Return the top k labels by row count for each month of the given papers, with `rank`."""
    return top_k_by_count(
        monthly_counts(children, papers, label), [MONTH_COLUMN], label, k
    )


def top_bigrams_by_journal(
    journals: DataFrame, papers: DataFrame, stop_words: StopWords, k: int
) -> DataFrame:
    """Return the top k title bigrams by paper count per journal name, with `journal_papers`."""
    journal_paper_key = ["name", *PAPER_KEY]
    named_journals = journals.where(is_present("name")).select(journal_paper_key)
    paper_join = SaltedJoin(named_journals, PAPER_KEY, ["name"])
    titles = paper_join.join(
        named_journals.distinct(), papers.select(*PAPER_KEY, "title")
    )
    bigram_counts = (
        extract_title_grams(titles, stop_words, journal_paper_key, sizes=[2])
        .distinct()
        .groupBy("name", "word")
        .agg(F.count("*").alias("papers"))
    )
    journal_totals = titles.groupBy("name").agg(F.count("*").alias("journal_papers"))
    return top_k_by_count(bigram_counts, ["name"], ["word"], k, count="papers").join(
        journal_totals, "name"
    )


def top_authors_by_keyword(
    keywords: DataFrame, papers: DataFrame, authors: DataFrame, words: int, k: int
) -> DataFrame:
    """Return the top k authors by paper count for each of the latest week's top `words` per n."""
    top_words = weekly_top_words(filter_by_week(keywords), words).where("word != ''")
    search_terms = top_words.agg(
        F.expr("collect_list(struct(n, word, concat(' ', word, ' ') AS padded))")
    )
    padded_title = F.concat(F.lit(" "), normalized("title"), F.lit(" "))
    # Pass the few search terms as a single array to avoid a join. The first inline() stops the
    # optimizer from pushing tokenization into the lambda, where it would run once per word.
    search_input = F.struct(
        padded_title.alias("text"), search_terms.scalar().alias("needles")
    )
    matches = papers.select(*PAPER_KEY, F.inline(F.array(search_input))).selectExpr(
        *PAPER_KEY, "inline(filter(needles, needle -> contains(text, needle.padded)))"
    )
    counts = (
        join_children(authors.where(is_present("name")), matches)
        .groupBy("n", "word", "name")
        .agg(F.count_distinct(*PAPER_KEY).alias("papers"))
    )
    return top_k_by_count(counts, ["n", "word"], ["name"], k, count="papers")


def publisher_rollup(
    papers: DataFrame, authors: DataFrame, journals: DataFrame
) -> DataFrame:
    """Compute volume and metadata coverage per publisher and month, with subtotals by `level`.

    Within each subtotal, a name is counted only in the first (publisher, month) group containing
    it. This makes every metric additive. The task count scales with the input to bound task size.
    """
    dimensions = ["publisher", MONTH_COLUMN]
    parallelism = papers.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        max(authors.count(), papers.count()) // ROWS_PER_TASK, parallelism
    )
    dated_papers = papers.where("published_date IS NOT NULL").select(
        *PAPER_KEY,
        F.when(is_non_empty("publisher"), F.col("publisher"))
        .otherwise(UNKNOWN_PUBLISHER)
        .alias("publisher"),
        month_start("published_date").alias(MONTH_COLUMN),
        is_non_empty("doi").alias("has_doi"),
    )
    journal_flags = journals.where(is_present("name")).selectExpr(
        *PAPER_KEY, "true AS listed"
    )
    paper_metrics = (
        dated_papers.repartition(num_partitions, *PAPER_KEY)
        .join(journal_flags.distinct(), PAPER_KEY, "left")
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("papers"),
            F.count_if("has_doi").alias("with_doi"),
            F.count("listed").alias("with_journal"),
        )
    )

    def is_first_in(*partition_columns: str) -> Column:
        order_columns = (
            column for column in dimensions if column not in partition_columns
        )
        return (
            F.row_number().over(
                Window.partitionBy("name", *partition_columns).orderBy(*order_columns)
            )
            == 1
        )

    named_authors = authors.where(is_present("name"))
    count_columns = [f"names_of_{level}" for level in _ROLLUP_LEVELS]
    first_row_flags = (
        F.lit(True),
        is_first_in("publisher"),
        is_first_in(MONTH_COLUMN),
        is_first_in(),
    )
    author_metrics = (
        SaltedJoin(named_authors, PAPER_KEY, spread_by_row_position("name"))
        .join(named_authors, dated_papers, tasks=num_partitions)
        .groupBy(*dimensions, "name")
        .count()
        .repartition(num_partitions, "name")
        .withColumns(dict(zip(count_columns, first_row_flags)))
        .groupBy(*dimensions)
        .agg(
            F.sum("count").alias("author_rows"),
            *(F.count_if(column).alias(column) for column in count_columns),
        )
    )
    metric_columns = ["papers", "with_doi", "with_journal", "author_rows"]
    metric_sums = [F.sum(name).alias(name) for name in metric_columns]
    level = 2 * F.grouping("publisher") + F.grouping(MONTH_COLUMN)
    subtotals = (
        paper_metrics.unionByName(author_metrics, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(
            F.get(F.lit(_ROLLUP_LEVELS), level).alias("level"),
            F.get(F.array(*map(F.sum, count_columns)), level).alias("names"),
            *metric_sums,
        )
    )
    default_grand_total = papers.sparkSession.sql("SELECT 'all' AS level")
    return (
        subtotals.unionByName(default_grand_total, allowMissingColumns=True)
        .groupBy("level", *dimensions)
        .agg(*metric_sums, F.sum("names").alias("distinct_authors"))
        .fillna(0)
    )
