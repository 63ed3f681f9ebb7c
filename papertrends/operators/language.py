"""Naive Bayes language detection over the character 1-, 2- and 3-grams of title tokens.

Training is a count aggregation and inference is a join and a sum, so both are ordinary distributed
queries. Internally, rows have a `model` ID so cross-validation can process all folds in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrends.functions.text import has_letter, tokens
from papertrends.operators.ngrams import windows_to_grams, sliding_windows
from papertrends.operators.skew import LookupTable
from papertrends.operators.stop_words import ENGLISH
from papertrends.workspace import Staging

FEATURE_SIZES = (1, 2, 3)
MAX_LABELS = 1_000

# Weights are summed as fixed-point integers, so scores don't depend on summation order.
_WEIGHT_UNITS = 1_000_000


def _collect_labels(df: DataFrame, column: str) -> list:
    """Collect the distinct languages or folds, limited because each becomes a column or model."""
    values = [row[0] for row in df.select(column).distinct().take(MAX_LABELS + 1)]
    if len(values) > MAX_LABELS:
        raise ValueError(f"`{column}` has more than {MAX_LABELS} different values")
    return sorted(values)


def _features(token_rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    characters = F.expr("split(concat(' ', token, ' '), '')")
    windows = sliding_windows(token_rows, keep, characters, max(FEATURE_SIZES))
    char_grams = windows_to_grams(windows, keep, FEATURE_SIZES, separator="")
    return char_grams.where("word != ' '").selectExpr(*keep, "word AS feature")


def _count_features(labelled: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count features per group, aggregating first so each distinct token is featurized once."""
    token_counts = (
        labelled.where("lang IS NOT NULL")
        .select(*groups, F.explode(tokens("title")).alias("token"))
        .groupBy(*groups, "token")
        .count()
    )
    features = _features(token_counts, [*groups, "count"])
    return features.groupBy(*groups, "feature").agg(F.sum("count").alias("count"))


def _compute_log_weights(counts: DataFrame) -> DataFrame:
    """Compute add-one smoothed log weights from materialized (model, lang, feature) counts."""
    totals = counts.groupBy("model", "lang").agg(F.sum("count").alias("total"))
    vocab_sizes = counts.groupBy("model").agg(
        F.count_distinct("feature").alias("vocabulary")
    )
    return counts.join(totals.join(vocab_sizes, "model"), ["model", "lang"]).selectExpr(
        "model",
        "lang",
        "feature",
        "count",
        "ln((count + 1) / (total + vocabulary)) AS weight",
        "ln(1 / (total + vocabulary)) AS unseen_weight",
    )


def train_profiles(labelled: DataFrame, staging: Staging) -> DataFrame:
    """Train language profiles, with one row per language and observed feature: `count`,
    log `weight`, and the language's `unseen_weight` for unobserved features.
    """
    counts = staging.pin(
        _count_features(labelled, ["lang"]).withColumn("model", F.lit(0))
    )
    return _compute_log_weights(counts).drop("model")


def _predict_languages(
    titles: DataFrame, profiles: DataFrame, staging: Staging
) -> DataFrame:
    """Return `title_key` and `detected_lang` for each (title_key, model, title) row with a token.

    Out-of-vocabulary features are ignored. Ties go to the language with more training data.
    """
    languages = _collect_labels(profiles, "lang")
    if not languages:
        return titles.where("false").selectExpr(
            "title_key", "string(NULL) AS detected_lang"
        )

    def pivot_by_language(prefix: str, value_sql: str) -> list[Column]:
        scaled_value = F.expr(f"bigint(({value_sql}) * {_WEIGHT_UNITS})")
        return [
            F.max(F.when(F.col("lang") == lang, scaled_value)).alias(f"{prefix}_{i}")
            for i, lang in enumerate(languages)
        ]

    lang_indices = range(len(languages))
    gain_over_unseen = pivot_by_language("gain", "weight - unseen_weight")
    gains = profiles.groupBy("model", "feature").agg(*gain_over_unseen)
    unseen_weights = profiles.groupBy("model").agg(
        *pivot_by_language("unseen", "unseen_weight")
    )

    token_key = ["model", "token"]
    gain_columns = [f"gain_{i}" for i in lang_indices]
    token_column = F.explode(tokens("title")).alias("token")
    title_tokens = staging.pin(titles.select("title_key", "model", token_column))
    # Featurize and score each distinct token once, regardless of how many titles contain it.
    token_sums = (
        LookupTable(staging.pin(gains), ["model", "feature"])
        .join(
            _features(title_tokens.select(token_key).distinct(), token_key),
            ["token"],
            "left",
        )
        .groupBy(*token_key)
        .agg(
            F.count(F.coalesce(*gain_columns)).alias("known"),
            *(F.expr(f"coalesce(sum({gain}), 0) AS {gain}") for gain in gain_columns),
        )
    )
    title_sums = (
        LookupTable(staging.pin(token_sums), token_key)
        .join(title_tokens, ["title_key"])
        .groupBy("title_key", "model")
        .agg(*(F.sum(column).alias(column) for column in ("known", *gain_columns)))
    )
    scores_sql = ", ".join(
        f"struct(gain_{i} + known * unseen_{i} AS score, -unseen_{i} AS size, {i} AS slot)"
        for i in lang_indices
    )
    best_lang = F.get(F.lit(languages), F.expr(f"array_max(array({scores_sql})).slot"))
    scored = title_sums.join(F.broadcast(unseen_weights), "model")
    return scored.select("title_key", best_lang.alias("detected_lang"))


def detect(df: DataFrame, key: str, profiles: DataFrame, staging: Staging) -> DataFrame:
    """Add `has_letters`, `detected_lang` and `is_english` based on `title` and stored profiles.

    `key` must name a column that uniquely identifies each row.
    """
    model_column = F.lit(0).alias("model")
    titles = df.select(F.col(key).alias("title_key"), model_column, "title")
    predictions = _predict_languages(
        titles, staging.pin(profiles.select("*", model_column)), staging
    )
    return df.join(
        predictions.withColumnRenamed("title_key", key), key, "left"
    ).withColumns(
        {
            "has_letters": has_letter("title"),
            "is_english": F.col("detected_lang").eqNullSafe(ENGLISH),
        }
    )


def cross_validate(labelled: DataFrame, staging: Staging) -> DataFrame:
    """Add the out-of-fold `predicted_lang` and a `correct` flag to labelled titles."""
    valid_titles = labelled.where(F.col("lang").isNotNull() & has_letter("title"))
    folds = F.lit(_collect_labels(valid_titles, "fold")).cast("array<int>")
    training_counts = (
        _count_features(valid_titles, ["fold", "lang"])
        .withColumn("model", F.explode(folds))
        .where("model != fold")
        .groupBy("model", "lang", "feature")
        .agg(F.sum("count").alias("count"))
    )
    profiles = staging.pin(_compute_log_weights(staging.pin(training_counts)))
    titles = valid_titles.selectExpr("title_id AS title_key", "fold AS model", "title")
    predictions = _predict_languages(titles, profiles, staging).toDF(
        "title_id", "predicted_lang"
    )
    return valid_titles.join(predictions, "title_id", "left").selectExpr(
        "*", "predicted_lang <=> lang correct"
    )
