"""Topic modelling: broad research topics learned from titles as a mixture of term distributions.

Titles are too short to mix topics, so the model assumes one each (Nigam, McCallum, Thrun and
Mitchell, "Text classification from labeled and unlabeled documents using EM", 2000). Every
expectation-maximisation (EM) iteration scans all titles. Feature hashing keeps the broadcast model
at a fixed size without dropping any terms.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertrends.functions.dates import week_start
from papertrends.operators.ranking import top_k
from papertrends.operators.stop_words import StopWords
from papertrends.schemas import PAPER_KEY, WEEK_COLUMN
from papertrends.workspace import Staging

NUM_FEATURES = 1 << 17
NUM_LABEL_TERMS = 5
NUM_ITERATIONS = 12
SMOOTHING = 1.0

# Sum topic responsibilities as fixed-point integers so the model doesn't depend on row order.
_FIXED_POINT_SCALE = 1 << 16
_INIT_NOISE = 0.03


def _log_likelihoods(features: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the log-likelihood for each topic and title, up to a per-title constant."""
    title_indices = features.value_parent_indices().to_numpy()
    feature_indices = features.flatten().to_numpy()
    return np.array(
        [
            np.bincount(title_indices, topic[feature_indices], len(features))
            for topic in weights
        ]
    )


def _expected_counts(titles: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Run one E-step and return the expected count of each feature per topic."""
    broadcast_weights = titles.sparkSession.sparkContext.broadcast(weights)
    topic_cols = [f"topic_{topic}" for topic in range(len(weights))]

    def accumulate_counts(batches):
        sums = np.zeros(broadcast_weights.value.shape, np.int64)
        for features in (batch["features"] for batch in batches):
            scores = _log_likelihoods(features, broadcast_weights.value)
            odds = np.exp(scores - scores.max(axis=0))
            responsibilities = np.rint(
                odds / odds.sum(axis=0) * _FIXED_POINT_SCALE
            ).astype(np.int64)
            for topic_sums, increments in zip(
                sums, responsibilities[:, features.value_parent_indices()]
            ):
                np.add.at(topic_sums, features.flatten().to_numpy(), increments)
        active_features = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [active_features, *sums[:, active_features]], ["feature", *topic_cols]
        )

    schema = ", ".join(f"{name} long" for name in ("feature", *topic_cols))
    totals = (
        titles.select("features")
        .mapInArrow(accumulate_counts, schema)
        .groupBy("feature")
        .sum(*topic_cols)
    )
    active_features, *sums = (column.to_numpy() for column in totals.toArrow().columns)
    broadcast_weights.unpersist()
    counts = np.zeros(weights.shape)
    counts[:, active_features] = sums
    return counts / _FIXED_POINT_SCALE


def _fit(titles: DataFrame, num_topics: int, seed: int) -> np.ndarray:
    """Fit the model with EM and return the log probability of each feature per topic.

    Weights are initialised almost uniformly so that the strongest co-occurrence patterns grow
    fastest. A high-variance initialisation would lock titles into their initial topics.
    """
    weights = np.random.default_rng(seed).normal(
        0, _INIT_NOISE, (num_topics, NUM_FEATURES)
    )
    for _ in range(NUM_ITERATIONS):
        counts = _expected_counts(titles, weights.astype(np.float32))
        topic_totals = counts.sum(axis=1, keepdims=True) + 1
        weights = np.log(counts / topic_totals + SMOOTHING / topic_totals.mean())
    return weights.astype(np.float32)


def _build_topic_labels(assignments: DataFrame) -> DataFrame:
    """Label each topic with terms that are frequent in it and rare in other topics."""
    topic_terms = assignments.select("topic", F.explode("terms").alias("term"))
    typicality = F.col("count") ** 2 / F.sum("count").over(Window.partitionBy("term"))
    scored_terms = (
        topic_terms.groupBy("term", "topic")
        .count()
        .withColumn("typicality", typicality)
    )
    top_terms = top_k(
        scored_terms, ["topic"], [F.desc("typicality"), "term"], NUM_LABEL_TERMS
    )
    label_expr = "array_join(sort_array(collect_list(struct(rank, term))).term, ' ') AS topic_label"
    return top_terms.groupBy("topic").agg(F.expr(label_expr))


def assign_topics(
    papers: DataFrame,
    stop_words: StopWords,
    num_topics: int,
    staging: Staging,
    seed: int = 1,
) -> DataFrame:
    """Return the week, most likely `topic` and `topic_label` of each paper with a non-stop-word term."""
    terms = stop_words.tokenize(papers).select(
        *PAPER_KEY,
        week_start("published_date").alias(WEEK_COLUMN),
        F.array_except("tokens", "stop_tokens").alias("terms"),
    )
    features_expr = (
        f"transform(terms, term -> pmod(hash(term), {NUM_FEATURES})) AS features"
    )
    titles = staging.pin(terms.selectExpr("*", features_expr)).where(
        "size(features) > 0"
    )
    if titles.isEmpty():
        return titles.selectExpr(
            *PAPER_KEY, WEEK_COLUMN, "0 AS topic", "'' AS topic_label"
        )
    weights = papers.sparkSession.sparkContext.broadcast(_fit(titles, num_topics, seed))

    def predict_topics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                _log_likelihoods(batch, weights.value).argmax(axis=0), pa.int32()
            )

    assignments = staging.pin(
        titles.withColumn("topic", F.arrow_udf(predict_topics, "int")("features"))
    )
    topic_labels = F.broadcast(_build_topic_labels(assignments))
    labelled = assignments.join(topic_labels, "topic")
    return labelled.select(*PAPER_KEY, WEEK_COLUMN, "topic", "topic_label")


def weekly_topic_shares(assignments: DataFrame) -> DataFrame:
    """Count `papers` per week and topic, with their `percentage` of the weekly total."""
    dated = assignments.where(f"{WEEK_COLUMN} IS NOT NULL")
    counts = dated.groupBy(WEEK_COLUMN, "topic", "topic_label").agg(
        F.count("*").alias("papers")
    )
    weekly_total = F.sum("papers").over(Window.partitionBy(WEEK_COLUMN))
    return counts.withColumn("percentage", 100 * F.col("papers") / weekly_total)
