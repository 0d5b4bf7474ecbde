"""A document quality classifier trained with positive-unlabeled (PU) learning, without negative labels.

Trusted documents are the positives, and the unlabeled corpus is a mixture of positives and negatives. Given the class
prior (the fraction of positives), the loss on negatives is estimated as the loss on the unlabeled data minus the prior
times the loss on the positives. This estimate is constrained to be non-negative (Kiryo et al., 2017). The prior is
estimated as the minimum ratio of unlabeled to positive documents among those that an initial classifier scores
highest (Garg et al., 2021).

The features describe text structure rather than vocabulary, so one model works for all languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarcard.llm.arrays import (
    TokenizedTexts,
    run_start_mask,
    hash_ngrams,
    split_batches,
)
from pillarcard.llm.corpus import (
    bounded_sample,
    select_id_and_text,
    doc_id_column,
    materialize_to_parquet,
)
from pillarcard.llm.learning import minimize_with_adam, sigmoid

_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&@^~",
    b"|<>{}[]=_\\/",
    b"!?",
    b".",
    b",;:",
    b"\n",
    b" \t",
)
_N_FEATURES = len(_BYTE_CLASSES) + 5
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over the output of `extract_text_features`, with the class prior used to fit it."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, features: Column) -> Column:
        logit = sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            F.lit(self.bias),
        )
        return 0.5 + 0.5 * F.tanh(logit / 2)


def score_quality(
    docs: DataFrame, trusted: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1, higher for text similar to the `doc_id`s in `trusted`.

    The score depends only on the full text, so duplicate rows get the same score. A null text is scored as empty.
    Null and duplicate ids in `trusted` are ignored. If there are no trusted documents, every score is 0.5.
    See `fit_quality_model` for `max_examples`.
    """
    features_df = materialize_to_parquet(extract_text_features(docs))
    model = fit_quality_model(features_df, trusted, max_examples)
    return features_df.select("doc_id", model.score(F.col("features")).alias("score"))


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `features`: character class frequencies, repetition ratios and text length."""
    return select_id_and_text(docs).mapInArrow(
        _compute_feature_batches, "doc_id long, features array<float>"
    )


def fit_quality_model(
    features_df: DataFrame, trusted: DataFrame, max_examples: int = 50_000
) -> QualityModel:
    """Fit a model on at most `max_examples` trusted and `max_examples` unlabeled documents.

    The prior is estimated from all documents. Examples are deduplicated so that a large group of duplicates cannot
    dominate either set.
    """
    trusted_df = features_df.join(
        trusted.select(doc_id_column(trusted)), "doc_id", "left_semi"
    )
    examples_df = trusted_df.withColumn("trusted", F.lit(True)).unionByName(
        features_df.withColumn("trusted", F.lit(False))
    )
    distinct_df = materialize_to_parquet(
        examples_df.select("trusted", "features").distinct()
    )
    positive, unlabeled = (
        _sample_features(distinct_df.filter(F.col("trusted") == label), max_examples)
        for label in (True, False)
    )
    if not len(positive):
        return QualityModel((0.0,) * _N_FEATURES, 0.0, 0.5)
    mean = unlabeled.mean(axis=0)
    scale = np.maximum(unlabeled.std(axis=0), 0.05)
    positive, unlabeled = (
        np.column_stack([(x - mean) / scale, np.ones(len(x))])
        for x in (positive, unlabeled)
    )

    def build_model(weights: np.ndarray, prior: float) -> QualityModel:
        coefficients = weights[:-1] / scale
        return QualityModel(
            tuple(coefficients.tolist()),
            float(weights[-1] - coefficients @ mean),
            prior,
        )

    def logistic_gradient(weights: np.ndarray) -> np.ndarray:
        loss_grad = sigmoid(unlabeled @ weights) @ unlabeled / len(unlabeled) - sigmoid(
            -positive @ weights
        ) @ positive / len(positive)
        return loss_grad + _regularization_gradient(weights, positive)

    initial_weights = minimize_with_adam(
        logistic_gradient, np.zeros(positive.shape[1]), steps=200, rate=0.1
    )
    prior = _estimate_prior(distinct_df, build_model(initial_weights, 0.5))
    risk_gradient = partial(
        non_negative_risk_gradient, good=positive, mixed=unlabeled, prior=prior
    )
    return build_model(
        minimize_with_adam(risk_gradient, initial_weights, steps=400, rate=0.1), prior
    )


def non_negative_risk_gradient(
    weights: np.ndarray, good: np.ndarray, mixed: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk under the sigmoid loss.

    `good` holds the positive examples and `mixed` the unlabeled ones. If the estimated loss on negatives is below
    zero, the model has overfitted, and the returned gradient makes the next step increase that loss instead.
    """
    positive_scores = sigmoid(good @ weights)
    unlabeled_scores = sigmoid(mixed @ weights)
    positive_grad = prior * (positive_scores * (1 - positive_scores)) @ good / len(good)
    negative_grad = (unlabeled_scores * (1 - unlabeled_scores)) @ mixed / len(
        mixed
    ) - positive_grad
    if unlabeled_scores.mean() < prior * positive_scores.mean():
        return -negative_grad
    return negative_grad - positive_grad + _regularization_gradient(weights, good)


def _regularization_gradient(weights: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Compute the L2 penalty gradient, excluding the bias. The penalty is stronger with fewer trusted documents."""
    return np.append(weights[:-1], 0) / len(good)


def _estimate_prior(examples_df: DataFrame, model: QualityModel) -> float:
    score_bin = F.floor(model.score(F.col("features")) * _SCORE_STEPS)
    histogram = np.zeros((2, _SCORE_STEPS + 1))
    for is_trusted, bin_index, count in (
        examples_df.groupBy("trusted", score_bin).count().collect()
    ):
        histogram[int(is_trusted), bin_index] = count
    totals = histogram.sum(axis=1)
    unlabeled_tail, positive_tail = (
        np.cumsum(histogram[:, ::-1], axis=1) / totals[:, None]
    )
    unlabeled_tail = unlabeled_tail[positive_tail > 0]
    positive_tail = positive_tail[positive_tail > 0]
    # Ratios based on few documents are noisy, so choose the threshold with the lowest upper confidence bound.
    best_index = np.argmin(
        (unlabeled_tail + np.sqrt(np.log(40) / (2 * totals)).sum()) / positive_tail
    )
    return float(
        np.clip(unlabeled_tail[best_index] / positive_tail[best_index], 0.01, 1)
    )


def _sample_features(df: DataFrame, limit: int) -> np.ndarray:
    features = (
        bounded_sample(df.select("features"), limit, "features")
        .toArrow()["features"]
        .combine_chunks()
    )
    return features.flatten().to_numpy().astype(float).reshape(-1, _N_FEATURES)


def _compute_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    class_masks = np.array(
        [np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES], np.int64
    )
    compressor = zstandard.ZstdCompressor(1)
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        hashes = words.hashes()
        feature_matrix = np.empty((len(batch), _N_FEATURES), np.float32)
        trigrams = hash_ngrams(hashes, 3)
        for row in range(len(batch)):
            data, (start, end) = (
                words.data[slice(*words.text_bounds[row : row + 2])],
                words.bounds[row : row + 2],
            )
            doc_trigrams = np.sort(trigrams[start : max(end - 2, start)])
            lines = data.tobytes().splitlines()
            # Additive smoothing avoids extreme ratios for very short texts.
            ratios = [
                *(
                    class_masks
                    @ np.bincount(data[:-1], minlength=256)
                    / (len(data) + 100)
                ),
                np.count_nonzero(~run_start_mask(hashes[start:end]))
                / (end - start + 10),
                np.count_nonzero(~run_start_mask(doc_trigrams)) / (end - start + 10),
                (sum(map(len, lines)) - sum(map(len, set(lines)))) / (len(data) + 100),
                (len(compressor.compress(data)) + 50) / (len(data) + 100),
            ]
            feature_matrix[row] = [*np.sqrt(ratios), np.log10(len(data) + 100)]
        features = pa.FixedSizeListArray.from_arrays(
            feature_matrix.ravel(), _N_FEATURES
        ).cast(pa.list_(pa.float32()))
        yield pa.record_batch([batch["doc_id"], features], ["doc_id", "features"])
