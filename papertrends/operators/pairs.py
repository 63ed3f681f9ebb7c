"""Co-occurrence of authors on papers and of keywords in titles.

Enumerating a group's pairs is quadratic in its size. Both jobs therefore first prune members that
provably can't appear in the result, then distribute the rest of each large group across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrends.functions.text import tokens
from papertrends.operators.coauthors import authorships
from papertrends.operators.keywords import select_dated_titles
from papertrends.operators.ngrams import sliding_windows, window_columns
from papertrends.operators.ranking import top_k_by_count
from papertrends.operators.skew import LookupTable, SaltedJoin, salted_join
from papertrends.operators.stop_words import StopWords
from papertrends.schemas import MONTH_COLUMN, PAPER_KEY
from papertrends.workspace import Staging

TILE_SIDE = 1_000

_SHARED = ["papers", "first_date", "last_date"]
_WORD_PAIR = ["word_a", "word_b"]
_WORDING = ["wording", MONTH_COLUMN, "copies"]


def tiled_join(left: DataFrame, right: DataFrame, group: Sequence[str]) -> DataFrame:
    """Cross join each group's left `member` values (as `a`) with its right ones (as `b`).

    Both sides must provide the group's `size`. Large groups are hashed into blocks, and each pair
    of blocks gets its own join key.
    """
    tile_key = [*group, "row", "col"]
    num_blocks_sql = f"int(ceil(size / {TILE_SIDE}))"
    block_sql = f"pmod(hash(member), {num_blocks_sql})"
    all_blocks_sql = f"explode(sequence(0, {num_blocks_sql} - 1))"
    left_tiles = left.selectExpr(
        *group, "member AS a", f"{block_sql} AS row", f"{all_blocks_sql} AS col"
    )
    right_tiles = right.selectExpr(
        *group, "member AS b", f"{all_blocks_sql} AS row", f"{block_sql} AS col"
    )
    return (
        _repartition_tiles(left_tiles, tile_key)
        .join(right_tiles, tile_key)
        .drop("row", "col")
    )


def _repartition_tiles(tiles: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition to a fixed count so AQE doesn't coalesce the small but compute-heavy tiles."""
    return tiles.repartition(
        int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def _tiled_pairs(members: DataFrame, group: Sequence[str]) -> DataFrame:
    return tiled_join(members, members, group).where("a < b")


def set_digest(*columns: str) -> Column:
    """Return a 128-bit aggregate hash that is equal for groups with the same distinct rows."""
    halves = (
        F.bit_xor(F.xxhash64(F.lit(half), *columns)).alias(half)
        for half in ("high", "low")
    )
    return F.struct(*halves)


def _find_cohort_pairs(cohort_papers: DataFrame) -> DataFrame:
    """Find pairs of distinct cohorts sharing at least two papers, from materialized authorships.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) with papers ordered by size. The
    smaller of two shared papers is neither cohort's largest, so excluding each cohort's largest
    still finds every pair, and a single huge paper generates no pairs. The only shared paper this
    can miss is the smaller of the two cohorts' largest papers, which is looked up afterwards.
    """
    prefixes = cohort_papers.where("paper < largest").selectExpr(
        "paper", "size", "struct(largest, cohort, day) AS member"
    )
    # Members sort by their largest paper, so look up a's largest among b's papers.
    candidates = (
        _tiled_pairs(prefixes, ["paper"])
        .selectExpr("a.largest AS paper", "b.cohort", "a.cohort AS partner", "a.day")
        .groupBy("paper", "cohort", "partner")
        .agg(*_shared_paper_aggregates())
    )
    with_largest = candidates.join(
        cohort_papers.withColumn("more", F.lit(1)), ["paper", "cohort"], "left"
    )
    totals = with_largest.selectExpr(
        "cohort AS cohort_a",
        "partner AS cohort_b",
        "papers + coalesce(more, 0) AS papers",
        "least(first_date, day) AS first_date",
        "greatest(last_date, day) AS last_date",
    )
    return totals.where("papers > 1")


def _shared_paper_aggregates() -> list[Column]:
    return [
        F.count("*").alias("papers"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    ]


def _build_authorships(
    authors: DataFrame, papers: DataFrame, staging: Staging
) -> DataFrame:
    """Return distinct (`name`, `paper`, `size`, `day`) for stored papers with several author rows.

    `size` is only used to order and tile papers, so it is computed from the keys alone and may
    include duplicate and missing names.
    """
    sizes = (
        authors.groupBy(*PAPER_KEY).agg(F.count("*").alias("size")).where("size > 1")
    )
    # Encode the logarithm of the size in the high bits so paper IDs sort by approximate size.
    paper_id = F.expr(
        "shiftleft(bigint(4 * log2(size)), 55) + monotonically_increasing_id()"
    )
    dates = papers.selectExpr(*PAPER_KEY, "published_date AS day")
    # Keys with no matching paper can also be skewed, so keep them until the sizes are measured.
    paper_stats = sizes.join(
        dates.withColumn("is_stored", F.lit(True)), PAPER_KEY, "left"
    )
    teams, max_size = staging.pin_and_measure(
        paper_stats.withColumn("paper", paper_id), F.max("size")
    )
    paper_join = SaltedJoin(authors, PAPER_KEY, ["name"], max_size or 0)
    author_papers = paper_join.join(authorships(authors), teams.where("is_stored"))
    return staging.pin(author_papers.select("name", "paper", "size", "day"))


def find_repeated_coauthors(
    authors: DataFrame, papers: DataFrame, staging: Staging
) -> DataFrame:
    """Find pairs of names that share at least two stored papers, with their first and last date.

    Names with identical paper sets form a cohort. Cohorts are paired and only the final pairs are
    expanded into names, so a large team's pairs are generated once rather than once per paper.
    """
    author_papers = _build_authorships(authors, papers, staging)
    author_stats = author_papers.groupBy("name").agg(
        set_digest("paper").alias("digest"),
        F.max("paper").alias("largest"),
        *_shared_paper_aggregates(),
    )
    author_stats = staging.pin(author_stats.where("papers > 1"))
    cohorts = staging.pin(
        author_stats.groupBy("digest", "largest", *_SHARED)
        .agg(F.min("name").alias("name"), F.count("*").alias("names"))
        .withColumn("cohort", F.monotonically_increasing_id())
    )
    name_join = SaltedJoin.from_counts(author_stats, ["name"], ["paper"], "papers")
    representatives = cohorts.select("name", "cohort", "largest")
    inter_cohort_pairs = _find_cohort_pairs(
        staging.pin(name_join.join(author_papers, representatives).drop("name"))
    )
    intra_cohort_pairs = cohorts.where("names > 1").select("cohort", "cohort", *_SHARED)
    cohort_pairs = staging.pin(inter_cohort_pairs.union(intra_cohort_pairs))

    block = F.expr(f"pmod(hash(name), ceil(names / {TILE_SIDE}))").alias("block")
    # Including the digest in the grouping key lets the aggregation reuse the join's partitioning.
    name_blocks = (
        salted_join(
            author_stats,
            cohorts.select("digest", "cohort", "names"),
            ["digest"],
            ["name"],
        )
        .groupBy("digest", "cohort", block)
        .agg(F.collect_list("name"))
        .drop("digest")
    )
    # Use the same salts for both sides of a pair so the name blocks are built and shuffled once.
    endpoints = cohort_pairs.selectExpr("stack(2, cohort_a, cohort_b) AS cohort")
    cohort_join = SaltedJoin(endpoints, ["cohort"], ["cohort_a", "cohort_b"])
    tiles = cohort_pairs
    for side in "ab":
        side_blocks = name_blocks.toDF("cohort", f"block_{side}", f"names_{side}")
        tiles = cohort_join.join(
            tiles.withColumn("cohort", F.col(f"cohort_{side}")), side_blocks
        )
    return (
        _repartition_tiles(tiles, ["cohort_a", "block_a", "cohort_b", "block_b"])
        .withColumn("a", F.explode("names_a"))
        .withColumn("b", F.explode("names_b"))
        .where("cohort_a != cohort_b OR a < b")
        .selectExpr("least(a, b) AS name_a", "greatest(a, b) AS name_b", *_SHARED)
    )


def _deduplicate_token_lists(papers: DataFrame) -> DataFrame:
    """Deduplicate lists of distinct `tokens` per month, with a `wording` ID and `copies` count."""
    return (
        select_dated_titles(papers)
        .groupBy(MONTH_COLUMN, F.array_distinct(tokens("title")).alias("tokens"))
        .agg(F.count("*").alias("copies"))
        .withColumn("wording", F.monotonically_increasing_id())
    )


def _keyword_windows(
    token_lists: DataFrame, stop_words: StopWords, width: int
) -> DataFrame:
    windows = sliding_windows(token_lists, _WORDING, F.col("tokens"), width)
    return stop_words.blank(windows, window_columns(width)).where("item_0 IS NOT NULL")


def _find_candidate_words(
    token_lists: DataFrame, stop_words: StopWords, k: int, staging: Staging
) -> DataFrame:
    """Find the words frequent enough to appear in each month's top k pairs, with `word_papers`.

    Counting only adjacent keywords takes linear time and never overcounts a pair, so the k-th
    highest such count is a lower bound for the top k. No pair is more frequent than its words.
    """
    word_and_pair_sql = (
        "stack(2, array(item_0), sort_array(array(item_0, item_1))) AS words"
    )
    counts = staging.pin(
        _keyword_windows(token_lists, stop_words, 2)
        .selectExpr(MONTH_COLUMN, "copies", word_and_pair_sql)
        .selectExpr(
            MONTH_COLUMN, "copies", "words[0] AS word_a", "get(words, 1) AS word_b"
        )
        .where("word_a IS NOT NULL")
        .groupBy(MONTH_COLUMN, *_WORD_PAIR)
        .agg(F.sum("copies").alias("count"))
    )
    top_adjacent_pairs = top_k_by_count(
        counts.where("word_b IS NOT NULL"), [MONTH_COLUMN], _WORD_PAIR, k
    )
    # Safe to broadcast: one row per calendar month, regardless of the number of papers.
    monthly_thresholds = top_adjacent_pairs.where(f"rank = {k}").selectExpr(
        MONTH_COLUMN, "count AS floor"
    )
    return staging.pin(
        counts.where("word_b IS NULL")
        .join(F.broadcast(monthly_thresholds), MONTH_COLUMN, "left")
        .where("count >= coalesce(floor, 1)")
        .selectExpr(MONTH_COLUMN, "word_a AS word", "count AS word_papers")
    )


def keyword_pairs(
    papers: DataFrame, stop_words: StopWords, k: int, staging: Staging
) -> DataFrame:
    """Return each month's top k title keyword pairs by paper count (`papers`), with `lift`."""
    token_lists = staging.pin(_deduplicate_token_lists(papers))
    candidate_words = _find_candidate_words(token_lists, stop_words, k, staging)
    mentions = _keyword_windows(token_lists, stop_words, 1).withColumnRenamed(
        "item_0", "word"
    )
    title_window = Window.partitionBy("wording")
    # A pair with a word unique to one token list is no more frequent than any pair in that title.
    # It can only win an alphabetical tie, where the first word's pairs with the next k rank first.
    members = staging.pin(
        LookupTable(candidate_words, [MONTH_COLUMN, "word"])
        .join(mentions, spread_by=["wording"])
        .withColumn("place", F.row_number().over(title_window.orderBy("word")))
        .where(f"word_papers > copies OR place <= {k + 1}")
        .withColumn("size", F.count("*").over(title_window))
        .where("size > 1")
        .selectExpr(*_WORDING, "word AS member", "size")
    )
    pair_counts = (
        _tiled_pairs(members, _WORDING)
        .groupBy(MONTH_COLUMN, F.col("a").alias("word_a"), F.col("b").alias("word_b"))
        .agg(F.sum("copies").alias("papers"))
    )
    top_pairs = top_k_by_count(
        pair_counts, [MONTH_COLUMN], _WORD_PAIR, k, count="papers"
    )
    for column in _WORD_PAIR:
        word_counts = candidate_words.selectExpr(
            MONTH_COLUMN, f"word AS {column}", f"word_papers AS with_{column}"
        )
        top_pairs = top_pairs.join(word_counts, [MONTH_COLUMN, column])
    papers_per_month = token_lists.groupBy(MONTH_COLUMN).agg(
        F.sum("copies").alias("month_papers")
    )
    return top_pairs.join(F.broadcast(papers_per_month), MONTH_COLUMN).selectExpr(
        MONTH_COLUMN,
        "rank",
        *_WORD_PAIR,
        "papers",
        "double(papers) * month_papers / (double(with_word_a) * with_word_b) AS lift",
    )
