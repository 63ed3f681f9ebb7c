"""Mine frequent phrases of any length from titles, excluding fragments of longer phrases.

A phrase is a fragment if a longer phrase containing it has nearly the same support (paper count).
Extending a phrase never increases its support, so checking one-word extensions is sufficient.

Each pass covers a range of phrase lengths, whose upper bound grows fourfold. A start position is
carried to the next pass only if its phrase has a frequent extension and is not always preceded by
the same word, which would make every extension a fragment. A long title shared by several papers is
therefore extended only from its first word, in a few passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.operators.keywords import select_dated_titles
from papertrends.operators.skew import LookupTable
from papertrends.operators.stop_words import StopWords
from papertrends.operators.unions import union_by_name
from papertrends.schemas import WEEK_COLUMN
from papertrends.workspace import Staging

_GROWTH = 4
_CHUNK_WORDS = 128


def _split_at_stop_words(
    papers: DataFrame, stop_words: StopWords, staging: Staging
) -> DataFrame:
    """Split titles at stop words into runs of at least two `words`.

    Papers are deduplicated by title and week, with their count in `copies`.
    """
    titles = (
        select_dated_titles(papers)
        .groupBy("title", WEEK_COLUMN)
        .agg(F.count("*").alias("copies"))
    )
    split_sql = "split(array_join(kept_tokens, ' ', ','), ',')"
    runs = (
        stop_words.tokenize(titles)
        .withColumn("title_id", F.monotonically_increasing_id())
        .selectExpr(
            "title_id", WEEK_COLUMN, "copies", f"posexplode({split_sql}) AS (run, text)"
        )
        .withColumn("words", F.split(F.trim("text"), " "))
    )
    return staging.pin(runs.where("size(words) > 1").drop("text"))


def _occurrences(runs: DataFrame, shortest: int, longest: int) -> DataFrame:
    """Return the n-grams in a length range at each run's `starts`, with their adjacent words.

    The `digest` reuses the hashes of complete chunks to avoid materializing long phrases.
    """
    chunk_size = _CHUNK_WORDS
    chunk_hash = f"md5(array_join(slice(words, start + 1 + at * {chunk_size}, {chunk_size}), ' '))"
    chunk_hashes = (
        f"transform(sequence(0, int(reach / {chunk_size})), at -> {chunk_hash})"
    )
    remainder = f"slice(words, start + 1 + n - n % {chunk_size}, n % {chunk_size})"
    return (
        runs.selectExpr("*", "explode(starts) AS start")
        .withColumn("reach", F.expr(f"least(size(words) - start, {longest})"))
        .where(f"reach >= {shortest}")
        .withColumn(
            "chunks", F.expr(chunk_hashes if longest >= chunk_size else "array('')")
        )
        .selectExpr("*", f"explode(sequence({shortest}, reach)) AS n")
        .selectExpr(
            "title_id",
            "run",
            "start",
            "n",
            WEEK_COLUMN,
            "copies",
            f"unhex(md5(concat_ws(' ', slice(chunks, 1, int(n / {chunk_size})), {remainder}))) AS digest",
            "get(words, start - 1) AS before",
            "get(words, start + n) AS after",
        )
    )


def _aggregate_phrase_history(occurrences: DataFrame) -> DataFrame:
    """Return the paper count and the first, last and peak week for each `digest`."""
    phrase_titles = occurrences.select(
        "digest", "title_id", WEEK_COLUMN, "copies"
    ).distinct()
    weekly = phrase_titles.groupBy("digest", WEEK_COLUMN).agg(
        F.sum("copies").alias("papers")
    )
    return weekly.groupBy("digest").agg(
        F.sum("papers").alias("papers"),
        F.min(WEEK_COLUMN).alias("first_week"),
        F.max(WEEK_COLUMN).alias("last_week"),
        F.expr(
            f"min_by({WEEK_COLUMN}, unix_date({WEEK_COLUMN}) - 10000000BD * papers) AS peak_week"
        ),
        F.max("papers").alias("peak_papers"),
    )


def _aggregate_phrase_context(occurrences: DataFrame) -> DataFrame:
    """Return the maximum support of a one-word left and right extension for each `digest`.

    `always_follows` flags phrases that are always preceded by the same word. `holder` is the ID of
    a title from which the phrase text can be recovered.
    """
    unpivot_sql = "stack(2, true, before, false, after) AS (is_before, word)"
    return (
        occurrences.selectExpr("digest", "title_id", "copies", unpivot_sql)
        .distinct()
        .groupBy("digest", "is_before", "word")
        .agg(F.sum("copies").alias("papers"), F.min("title_id").alias("holder"))
        .groupBy("digest")
        .agg(
            F.expr("max(if(is_before AND word IS NOT NULL, papers, 0)) AS most_before"),
            F.expr(
                "max(if(NOT is_before AND word IS NOT NULL, papers, 0)) AS most_after"
            ),
            F.expr("count_if(is_before) AS kinds_before"),
            F.min("holder").alias("holder"),
        )
        .withColumn("always_follows", F.expr("kinds_before = 1 AND most_before > 0"))
    )


def key_phrases(
    papers: DataFrame,
    stop_words: StopWords,
    staging: Staging,
    min_papers: int = 5,
    fragment_percent: int = 80,
) -> DataFrame:
    """Return frequent phrases with their paper count and first, last and earliest peak week.

    A `phrase` is `n` >= 2 adjacent tokens with no stop words, and is frequent if it occurs in at
    least `min_papers` dated papers. It is excluded if a longer frequent phrase containing it has at
    least `fragment_percent` percent of its support.
    """
    if min_papers < 1 or not 0 <= fragment_percent <= 100:
        raise ValueError(
            "min_papers must be positive, and fragment_percent from 0 to 100."
        )
    extension_support = "greatest(most_before, most_after)"
    is_fragment = f"{extension_support} >= {min_papers} AND 100 * {extension_support} >= {fragment_percent} * papers"
    history_columns = ["papers", "first_week", "last_week", "peak_week", "peak_papers"]

    runs = _split_at_stop_words(papers, stop_words, staging).selectExpr(
        "*", "sequence(0, size(words) - 2) starts"
    )
    results, shortest, longest = [], 2, _GROWTH
    while not (results and runs.isEmpty()):
        occurrences = staging.pin(_occurrences(runs, shortest, longest))
        frequent = staging.pin(
            _aggregate_phrase_history(occurrences).where(f"papers >= {min_papers}")
        )
        frequent_occurrences = LookupTable(frequent.select("digest"), ["digest"]).join(
            occurrences, ["title_id"]
        )
        classified = frequent.join(
            _aggregate_phrase_context(frequent_occurrences), "digest"
        ).selectExpr(
            "digest",
            "holder",
            *history_columns,
            f"NOT ({is_fragment}) AS is_whole",
            f"most_after >= {min_papers} AND NOT always_follows AS can_grow",
        )
        classified = staging.pin(classified.where("is_whole OR can_grow"))
        candidates = LookupTable(classified, ["digest"]).join(occurrences, ["title_id"])

        complete = candidates.where("is_whole AND title_id = holder").dropDuplicates(
            ["digest"]
        )
        phrase_sql = "array_join(slice(words, start + 1, n), ' ') AS phrase"
        results.append(
            complete.join(runs, ["title_id", "run"]).selectExpr(
                phrase_sql, "n", *history_columns
            )
        )
        extendable = candidates.where(
            f"can_grow AND n = {longest} AND after IS NOT NULL"
        )
        starts = extendable.groupBy("title_id", "run").agg(
            F.collect_list("start").alias("starts")
        )
        runs = staging.pin(runs.drop("starts").join(starts, ["title_id", "run"]))
        shortest, longest = longest + 1, longest * _GROWTH
    return union_by_name(results)
