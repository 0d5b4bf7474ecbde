"""Sentence-level toxicity detection from document-level labels, using multiple-instance learning.

A logistic model assigns each sentence a probability of being toxic, and a document is toxic if any of its sentences is
(noisy-OR). Training on document labels lowers the score of every sentence in a non-toxic document, while one sentence
is enough to explain a toxic label. A single toxic sentence in a long text is therefore neither diluted nor attributed
to its neighbours.

The model's features are cues: words and word prefixes that occur significantly more often in toxic documents.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarcard.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    run_start_mask,
    find_segment_indices,
    mix64,
    split_batches,
    to_struct_list_array,
)
from pillarcard.llm.corpus import (
    bounded_sample,
    select_id_and_text,
    doc_id_column,
    temporary_tables,
)
from pillarcard.llm.learning import minimize_with_adam, sigmoid

_SENTENCE_TERMINATORS = ".!?\n"
_STEM_BYTES = (5, 6, 7, 8)
_BIAS = -6.0
# Probability that a document is labelled toxic even though none of its sentences is.
_LEAK_PROBABILITY = 0.002
_MIN_CUE_DOCUMENTS = 2
_MIN_CUE_DEVIATIONS = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """Cue hashes in ascending order, and their weights. A sentence with no cues is treated as non-toxic."""

    cues: np.ndarray
    weights: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_cues: int = 20_000,
    max_cue_occurrences: int = 2_000_000,
    l1_penalty: float = 0.3,
) -> ToxicityModel:
    """Fit a model on the documents that `labels` marks by `doc_id` as `toxic` (1) or non-toxic (0).

    Training size is capped: it uses the full texts of at most `max_documents` labelled ids, selects the top `max_cues`
    cues, and downsamples the documents to about `max_cue_occurrences` cue occurrences. `l1_penalty` is the L1
    regularization strength. Label rows with a null are dropped, an id with conflicting labels counts as toxic, and
    texts are deduplicated. Unless both classes are present, the model has no cues and flags nothing as toxic.
    """
    valid_labels = labels.select(
        doc_id_column(labels), labels["toxic"].cast("int").alias("toxic")
    ).dropna()
    sampled_labels = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        max_documents,
        "doc_id",
    )
    with temporary_tables(docs.sparkSession) as store:
        examples = _select_valid_utf8(docs).join(F.broadcast(sampled_labels), "doc_id")
        examples = store(examples.groupBy("text").agg(F.max("toxic").alias("toxic")))
        cues = _select_cues(examples, max_cues)
        bags = examples.withColumn("draw", F.xxhash64("text")).mapInArrow(
            partial(_build_cue_bags, cues),
            "draw long, toxic int, hits array<struct<sentence: int, cue: int>>",
        )
        bags = store(bags.filter(F.size("hits") > 0))
        sample_fraction = max_cue_occurrences / (
            bags.agg(F.sum(F.size("hits"))).first()[0] or 1
        )
        sampled_bags = (
            bags.filter(F.pmod("draw", F.lit(1 << 30)) < sample_fraction * (1 << 30))
            .toArrow()
            .sort_by("draw")
        )
    weights = _fit_noisy_or(sampled_bags, len(cues), l1_penalty)
    return ToxicityModel(cues[weights > 0], weights[weights > 0])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, document-level toxicity `score` from 0 to 1, and toxic `sentences`.

    Sentences end at `.`, `!`, `?` or a line break. Those scoring at least `min_sentence_score` are listed with their
    `start` and exclusive `end` in code points, and their `score`. Scores depend only on the text, so duplicate rows
    score the same, and null or empty text gets the minimum score. No shuffle is required.
    """
    schema = "doc_id long, score double, sentences array<struct<start: long, end: long, score: double>>"
    return _select_valid_utf8(docs).mapInArrow(
        partial(_score_batches, model, min_sentence_score), schema
    )


def _select_valid_utf8(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))


def _iter_hashed_features(
    words: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and feature hashes, first for whole words and then for each prefix length."""
    word_lengths = words.ends - words.starts
    prefixes = words.heads()
    word_indices = np.arange(len(word_lengths))
    yield word_indices, words.hashes().view(np.int64)
    for length in _STEM_BYTES:
        word_indices = word_indices[word_lengths[word_indices] >= length]
        yield word_indices, mix64(
            prefixes[word_indices] & np.uint64((1 << 8 * length) - 1)
        ).view(np.int64)


def _select_cues(examples: DataFrame, limit: int) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 4 << 20):
            words = TokenizedTexts(batch["text"], folded=True)
            word_indices, hashes = map(
                np.concatenate, zip(*_iter_hashed_features(words), strict=True)
            )
            features = pa.array(hashes).dictionary_encode()
            feature_row_keys = np.sort(
                features.indices.to_numpy() * np.int64(len(batch))
                + find_segment_indices(words.bounds, word_indices)
            )
            feature_ids, rows = np.divmod(
                feature_row_keys[run_start_mask(feature_row_keys)], len(batch)
            )
            n_toxic = np.bincount(feature_ids, batch["toxic"].to_numpy()[rows]).astype(
                np.int64
            )
            yield pa.record_batch(
                [features.dictionary, np.bincount(feature_ids), n_toxic],
                ["cue", "n", "n_toxic"],
            )

    toxic_rate = examples.agg(F.avg("toxic")).first()[0]
    if not toxic_rate or toxic_rate == 1:
        return np.zeros(0, np.int64)
    n_docs, n_toxic = F.sum("n"), F.sum("n_toxic")
    z_score = (n_toxic - n_docs * toxic_rate) / F.sqrt(
        n_docs * toxic_rate * (1 - toxic_rate)
    )
    counts_by_cue = examples.mapInArrow(
        count_document_frequencies, "cue long, n long, n_toxic long"
    ).groupBy("cue")
    cue_stats = counts_by_cue.agg(z_score.alias("excess"), n_toxic.alias("n_toxic"))
    significant_cues = cue_stats.filter(
        (F.col("n_toxic") >= _MIN_CUE_DOCUMENTS)
        & (F.col("excess") >= _MIN_CUE_DEVIATIONS)
    )
    return np.sort(
        significant_cues.orderBy(F.desc("excess"), "cue")
        .limit(limit)
        .toArrow()["cue"]
        .to_numpy()
    )


def _find_cue_hits(
    texts: pa.Array, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, sentence index within the row, and cue index of each distinct hit, sorted in that order."""
    words = TokenizedTexts(texts, folded=True)
    bloom_filter = np.zeros(1 << 20, bool)
    bloom_filter[cues & len(bloom_filter) - 1] = True
    sentence_ends = np.flatnonzero(
        np.logical_or.reduce(
            [words.data == terminator for terminator in _SENTENCE_TERMINATORS.encode()]
        )
    )
    hit_keys = []
    for word_indices, hashes in _iter_hashed_features(words):
        candidates = np.flatnonzero(bloom_filter[hashes & len(bloom_filter) - 1])
        cue_indices = np.minimum(
            np.searchsorted(cues, hashes[candidates]), len(cues) - 1
        )
        keys = (
            np.searchsorted(sentence_ends, words.starts[word_indices[candidates]]) << 32
            | cue_indices
        )
        hit_keys.append(keys[cues[cue_indices] == hashes[candidates]])
    sentence_ids, cue_indices = np.divmod(np.unique(np.concatenate(hit_keys)), 1 << 32)
    row_offsets = np.searchsorted(sentence_ends, words.text_bounds)
    rows = find_segment_indices(row_offsets, sentence_ids)
    return rows, sentence_ids - row_offsets[rows], cue_indices


def _build_cue_bags(
    cues: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows, sentence_indices, cue_indices = _find_cue_hits(batch["text"], cues)
        row_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        hits = to_struct_list_array(
            row_offsets,
            sentence=sentence_indices.astype(np.int32),
            cue=cue_indices.astype(np.int32),
        )
        yield pa.record_batch(
            [batch["draw"], batch["toxic"], hits], ["draw", "toxic", "hits"]
        )


def _fit_noisy_or(bags: pa.Table, n_cues: int, l1_penalty: float) -> np.ndarray:
    """Fit non-negative cue weights by maximizing the L1-penalized log-likelihood of the labels."""
    hits = bags["hits"].combine_chunks()
    is_toxic = bags["toxic"].to_numpy() > 0
    rows, (sentence_indices, cue_indices) = (
        hits.value_parent_indices().to_numpy(),
        hits.flatten().flatten(),
    )
    is_first_hit, cue_indices = run_start_mask(rows) | run_start_mask(
        sentence_indices.to_numpy()
    ), cue_indices.to_numpy().astype(np.int64)
    sentence_ids, rows = np.cumsum(is_first_hit) - 1, rows[is_first_hit]

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        logits = _BIAS + np.bincount(sentence_ids, weights[cue_indices])
        non_toxic_probs = _non_toxic_probability(rows, logits, len(is_toxic))
        logit_gradients = np.where(
            is_toxic, -non_toxic_probs / (1 - non_toxic_probs), 1
        )[rows] * sigmoid(logits)
        return (
            np.bincount(cue_indices, logit_gradients[sentence_ids], n_cues) + l1_penalty
        )

    return minimize_with_adam(
        compute_gradient, np.zeros(n_cues), steps=600, rate=0.3, floor=0
    )


def _non_toxic_probability(
    rows: np.ndarray, logits: np.ndarray, n_rows: int
) -> np.ndarray:
    return (1 - _LEAK_PROBABILITY) * np.exp(
        -np.bincount(rows, np.logaddexp(0, logits), n_rows)
    )


def _score_batches(
    model: ToxicityModel, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows, sentence_indices, cue_indices = _find_cue_hits(batch["text"], model.cues)
        is_first_hit = run_start_mask(rows) | run_start_mask(sentence_indices)
        logits = _BIAS + np.bincount(
            np.cumsum(is_first_hit) - 1, model.weights[cue_indices]
        )
        doc_scores, sentence_scores = 1 - _non_toxic_probability(
            rows[is_first_hit], logits, len(batch)
        ), sigmoid(logits)
        rows, sentence_indices, sentence_scores = (
            values[sentence_scores >= threshold]
            for values in (
                rows[is_first_hit],
                sentence_indices[is_first_hit],
                sentence_scores,
            )
        )
        row_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        starts = np.empty_like(rows)
        ends = np.empty_like(rows)
        for row in rows[run_start_mask(rows)]:
            row_slice, sentence_texts = slice(*row_offsets[row : row + 2]), re.split(
                f"[{_SENTENCE_TERMINATORS}]", batch["text"][row].as_py()
            )
            ends[row_slice] = (
                sizes_to_offsets([len(text) + 1 for text in sentence_texts])[
                    sentence_indices[row_slice] + 1
                ]
                - 1
            )
            starts[row_slice] = ends[row_slice] - [
                len(sentence_texts[i].lstrip()) for i in sentence_indices[row_slice]
            ]
        sentences = to_struct_list_array(
            row_offsets, start=starts, end=ends, score=sentence_scores
        )
        yield pa.record_batch(
            [batch["doc_id"], doc_scores, sentences], ["doc_id", "score", "sentences"]
        )
