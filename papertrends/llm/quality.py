"""A quality classifier: a linear SVM on binary n-gram features with naive Bayes scaling (NBSVM).

The features follow Wang and Manning, "Baselines and bigrams" (ACL 2012), and the solver Hsieh et
al., "A dual coordinate descent method for large-scale linear SVM" (ICML 2008). Margins are
calibrated to probabilities with cross-validated Platt scaling.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrends.llm.batches import Ragged, map_batches, matrix_to_ragged, sliced_udf
from papertrends.llm.corpus import text_or_empty
from papertrends.llm.words import encode_words, hash_ngrams, mix64, hash_words

# Each feature family is hashed into its own index range: word unigrams, word bigrams, shape
# unigrams, shape trigrams and document-level features.
FAMILIES = 5
FAMILY_SIZE = 1 << 17
FEATURES = FAMILIES * FAMILY_SIZE

_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        string.ascii_letters.encode() + string.digits.encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
)
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the classifier.

    max_rows: maximum number of labelled rows, sampled by a hash of the id.
    max_indicators: stop adding rows once the sample has this many active features (4 bytes each).
    smoothing: pseudocount added to each feature, split between the classes in proportion to size.
    cost: weight of the hinge loss relative to the L2 penalty.
    max_epochs, tolerance: stop after `max_epochs` passes, or once no gradient exceeds `tolerance`.
    """

    max_rows: int = 20_000
    max_indicators: int = 32_000_000
    smoothing: float = 20.0
    cost: float = 1.0
    max_epochs: int = 20
    tolerance: float = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios, weights and bias for predicting the log odds of good quality."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, families: Sequence[Ragged]) -> np.ndarray:
        """Return each text's margin, computed from its scaled, L2-normalised feature vector."""
        dot_products = squared_norms = 0.0
        for features in families:
            scaled = self.ratios[features.values]
            dot_products = dot_products + features.sums(
                scaled * self.weights[features.values]
            )
            squared_norms = squared_norms + features.sums(scaled * scaled)
        return dot_products / np.sqrt(np.maximum(squared_norms, 1.0)) + self.bias


def _word_shapes(texts: pa.Array) -> Ragged:
    """Hash word shapes (case, digits and punctuation): "Hello," and "World," both map to "Aa,"."""
    data = Ragged.of_bytes(texts)
    shapes = _SHAPE_OF_BYTE[data.values]
    is_run_start = np.ones(len(shapes) + 1, bool)
    is_run_start[1:-1] = shapes[1:] != shapes[:-1]
    is_run_start[data.offsets] = True
    collapsed = data.with_values(shapes).where(is_run_start[:-1])
    codes, hashes = encode_words(collapsed.to_binary().view(pa.string()))
    return codes.with_values(hashes[codes.values])


def extract_features(texts: pa.Array) -> list[Ragged]:
    """Return each text's active feature indices, as one ragged array per feature family."""

    def to_features(family_index: int, hashes: Ragged) -> Ragged:
        features = (hashes.values & (FAMILY_SIZE - 1)).astype(
            np.int32
        ) + family_index * FAMILY_SIZE
        return hashes.with_values(features).distinct()

    words = hash_words(texts)
    shapes = _word_shapes(texts)
    ngrams = words, hash_ngrams(words, 2), shapes, hash_ngrams(shapes, 3)
    families = [
        to_features(family_index, hashes) for family_index, hashes in enumerate(ngrams)
    ]

    # Binary n-gram features don't capture length or repetition, so add bucketed features for both.
    length_buckets = (2 * np.log2(words.lengths + 1)).astype(int)
    diversity_buckets = [
        10 * family.lengths // np.maximum(words.lengths, 1) for family in families[:2]
    ]
    doc_features = np.column_stack(
        [length_buckets, *diversity_buckets]
    ) * 3 + np.arange(3)
    return [
        *families,
        to_features(len(families), matrix_to_ragged(mix64(doc_features))),
    ]


def log_count_ratios(
    rows: Sequence[np.ndarray], labels: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of good to bad texts, or 0 if never seen."""
    counts = np.zeros((2, FEATURES), np.float32)
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    class_priors = (np.bincount(labels, minlength=2)[:, None] + 1) / (len(labels) + 2)
    rates = counts / class_priors + smoothing
    return np.log(rates[1] / rates[0]).astype(np.float32)


def fit_svm(
    rows: Sequence[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> QualityModel:
    """Fit a linear SVM with hinge loss using dual coordinate descent."""
    ratios = log_count_ratios(rows, labels, config.smoothing)
    weights = np.zeros(FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    signs = np.where(labels, 1.0, -1.0).tolist()
    rng = np.random.default_rng(0)
    for _ in range(config.max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            row = rows[i].astype(np.intp)
            scaled, row_weights = ratios[row], weights[row]
            squared_norm = float(scaled @ scaled)
            scale = max(squared_norm, 1.0) ** -0.5
            gradient = signs[i] * (float(row_weights @ scaled) * scale + bias) - 1
            dual = min(
                max(duals[i] - gradient / (squared_norm * scale**2 + 1), 0.0),
                config.cost,
            )
            if step := (dual - duals[i]) * signs[i]:
                weights[row] = row_weights + step * scale * scaled
                bias += step
                duals[i] = dual
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= config.tolerance:
            break
    return QualityModel(ratios, weights, bias)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log odds, using Platt's smoothed targets.

    A unit-variance normal prior at slope 1 and intercept 0 regularises the fit when data is scarce.
    """
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    coef = prior = np.array([1.0, 0.0])
    for _ in range(500):
        coef = coef + inv_hessian_bound @ (
            inputs.T @ (targets - _sigmoid(inputs @ coef)) + prior - coef
        )
    return coef


def _fit_prior_model(labels: np.ndarray) -> QualityModel:
    """Return a constant model that predicts the smoothed fraction of positive labels."""
    odds = (labels.sum() + 1) / ((~labels).sum() + 1)
    return QualityModel(*np.zeros((2, FEATURES), np.float32), bias=float(np.log(odds)))


def fit_calibrated_svm(
    rows: list[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> QualityModel:
    """Fit an SVM on all rows and calibrate it with Platt scaling on out-of-fold margins."""
    if labels.all() or not labels.any():
        return _fit_prior_model(labels)
    sorted_idx = np.argsort(labels, kind="stable")
    margins = np.zeros(len(rows))
    for fold in range(_CALIBRATION_FOLDS):
        val_idx = sorted_idx[fold::_CALIBRATION_FOLDS]
        train_idx = np.setdiff1d(sorted_idx, val_idx)
        fold_model = fit_svm([rows[i] for i in train_idx], labels[train_idx], config)
        margins[val_idx] = [
            fold_model.margins([matrix_to_ragged(rows[i][None])])[0] for i in val_idx
        ]
    slope, intercept = _fit_platt_scaling(margins, labels).tolist()
    model = fit_svm(rows, labels, config)
    return QualityModel(
        model.ratios, model.weights * slope, model.bias * slope + intercept
    )


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled texts, selecting ids first so that no text is broadcast."""
    majority_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("approval"))
        .where("approval != 0.5")
        .join(documents.select("doc_id").distinct(), "doc_id")
        .selectExpr("doc_id", "approval > 0.5 AS good", "xxhash64(doc_id) AS draw")
    )
    sampled_labels = F.broadcast(majority_labels.orderBy("draw").limit(max_rows))
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return texts.groupBy("draw", "good").agg(F.max("text").alias("text"))


def train_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on a bounded sample of the documents whose `labels.quality` is 1 (good) or 0.

    Multiple labels for a `doc_id` are resolved by majority vote; ties, other values and null ids
    are ignored. If several texts share an id, the lexicographically greatest is used. Unless both
    classes are present, the model predicts the smoothed positive rate, or 0.5 with no labels.
    """

    def serialise_features(texts: pa.Array) -> pa.Array:
        families = [family.to_binary() for family in extract_features(texts)]
        return pc.binary_join_element_wise(*families, b"")

    def fit(batches):
        rows = []
        targets = []
        feature_budget = config.max_indicators
        for batch in batches:
            for row, label in zip(
                batch["present"].to_pylist(), batch["good"].to_pylist()
            ):
                if feature_budget > 0:
                    rows.append(np.frombuffer(row, np.int32))
                    targets.append(label)
                    feature_budget -= len(rows[-1])
        model = fit_calibrated_svm(rows, np.array(targets, bool), config)
        arrays = {
            "ratios": [model.ratios.tobytes()],
            "weights": [model.weights.tobytes()],
        }
        yield pa.record_batch({**arrays, "bias": [model.bias]})

    examples = _sample_labelled_texts(documents, labels, config.max_rows).select(
        "draw",
        "good",
        sliced_udf(serialise_features, "binary")("text").alias("present"),
    )
    sorted_examples = examples.repartition(1).sortWithinPartitions("draw")
    model_rows = map_batches(
        sorted_examples, fit, "ratios binary, weights binary, bias double"
    ).collect()
    if not model_rows:
        return _fit_prior_model(np.empty(0, bool))
    ratios, weights, bias = model_rows[0]
    return QualityModel(
        np.frombuffer(ratios, np.float32), np.frombuffer(weights, np.float32), bias
    )


def _predict_probability(documents: DataFrame, model: QualityModel) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                QualityModel(**broadcast_model.value).margins(extract_features(texts))
            )
        )

    return sliced_udf(score, "double")(text_or_empty())


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the text is of good quality. Requires no shuffle.

    The score depends only on the full text, so duplicate rows get the same score. Null text is
    scored as an empty string, which has only document-level features.
    """
    return documents.withColumn("score", _predict_probability(documents, model))


def filter_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the documents that score at least `min_score`, with the schema unchanged."""
    return documents.where(_predict_probability(documents, model) >= min_score)
