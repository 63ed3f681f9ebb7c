"""Mines collocations: frequent phrases whose parts are strongly associated at every split point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrends.llm.corpus import text_or_empty
from papertrends.llm.phrase_cycles import CountingConfig, find_frequent_phrases
from papertrends.operators.ranking import top_k
from papertrends.operators.skew import LookupTable, salted_join
from papertrends.workspace import Staging, save_result

UNDETERMINED_LANGUAGE = "und"
PERFECT_SCORE = 1_000_000

_PHRASE_KEYS = ["lang", "phrase"]


def _score_weakest_split(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate's `score` at its weakest split, with the part counts `l` and `r`.

    Every subphrase of a frequent phrase is also frequent, so `counts` contains all parts.
    """
    stack_args = "true, slice(words, 1, cut), false, slice(words, cut + 1, size(words))"
    parts = (
        candidates.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
        .selectExpr(
            *_PHRASE_KEYS, "a", "cut", f"stack(2, {stack_args}) AS (is_left, part)"
        )
        .withColumn("part", F.array_join("part", " "))
    )
    dice_expr = f"({2 * PERFECT_SCORE} * CAST(a AS decimal(19, 0))) div (CAST(l AS decimal(20, 0)) + r)"
    return (
        salted_join(
            parts,
            counts.withColumnRenamed("phrase", "part"),
            ["lang", "part"],
            ["phrase"],
        )
        .repartition(*_PHRASE_KEYS)
        .groupBy(*_PHRASE_KEYS, "a", "cut")
        .agg(
            F.expr("max(if(is_left, count, 0)) AS l"),
            F.expr("max(if(is_left, 0, count)) AS r"),
        )
        .groupBy(*_PHRASE_KEYS, "a")
        .agg(F.expr(f"min(struct({dice_expr} AS score, cut, l, r)) AS weakest"))
        .select(*_PHRASE_KEYS, "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _find_nested_phrases(candidates: DataFrame) -> DataFrame:
    """Return phrases nested in longer candidates, with those candidates' max count as `around`."""
    return (
        candidates.where("size(words) > 2")
        .selectExpr("*", "explode(sequence(2, size(words) - 1)) AS length")
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS start")
        .groupBy(
            "lang", F.expr("array_join(slice(words, start, length), ' ') AS phrase")
        )
        .agg(F.max("a").cast("decimal(19, 0)").alias("around"))
    )


def rank_collocations(
    counts: DataFrame, per_language: int, fragment_percent: int
) -> DataFrame:
    """Rank as in `mine_collocations`, given a materialized `count` per `lang` and `phrase`."""
    candidates = counts.selectExpr(
        *_PHRASE_KEYS, "count AS a", "split(phrase, ' ') AS words"
    )
    candidates = candidates.where("size(words) > 1")
    is_fragment = f"100 * around >= {fragment_percent} * CAST(a AS decimal(19, 0))"
    with_enclosing_counts = candidates.join(
        _find_nested_phrases(candidates), _PHRASE_KEYS, "left"
    )
    scored = _score_weakest_split(
        with_enclosing_counts.where(f"({is_fragment}) IS NOT TRUE"), counts
    )
    return top_k(
        scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], per_language
    )


def mine_collocations(
    documents: DataFrame,
    counting_config: CountingConfig = CountingConfig(),
    per_language: int = 2_000,
    fragment_percent: int = 80,
) -> DataFrame:
    """Return the top frequent phrases of two or more words per language, with a 1-based `rank`.

    A `phrase` occurs `a` times among the `n` words of its `lang`. When split in two, its parts
    occur `l` and `r` times, and its `score` is their Dice coefficient 2a / (l + r) in integer
    millionths. The lowest-scoring split is used, or the first one on ties. Equal scores are ordered
    by `a` descending, then by phrase. A phrase is excluded if it is nested in a longer one with at
    least `fragment_percent` percent of its count.

    Null text is treated as empty and a null `lang` as 'und'. Texts are never truncated, rows are
    not deduplicated, other columns are ignored, and empty input yields an empty result.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANGUAGE))
    texts = documents.select(lang.alias("lang"), text_or_empty().alias("text"))
    with Staging(documents.sparkSession) as staging:
        counts, totals = find_frequent_phrases(texts, counting_config, staging)
        ranked = staging.pin(rank_collocations(counts, per_language, fragment_percent))
        columns = "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
        with_totals = (
            LookupTable(totals, ["lang"]).join(ranked, ["rank"]).selectExpr(*columns)
        )
        return save_result(with_totals, "collocations")
