"""Filter out repetitive and incompressible text by its Zstandard compression ratio.

The compression ratio of prose of a given length lies in a narrow band. Templates and keyword spam fall below it, and
encoded data and noise above it. Short texts compress worse than long ones, so the band depends on text length.
"""

import math
from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarcard.functions.columns import with_optimizer_barrier
from pillarcard.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    run_start_mask,
    iter_chunk_ranges,
    expand_ranges,
    build_suffix_array,
    get_bytes_and_offsets,
)
from pillarcard.llm.corpus import doc_id_column, text_column

CHUNK_BYTES = 1024

_COMPRESSION_LEVEL = 3
_CLASSES_PER_DOUBLING = 2
_RATIO_STEPS = 1000
# Upper bound on the size of a Spark string.
_MAX_BYTES = 1 << 31
# The compression ratio of prose is approximately constant + slope / sqrt(length).
_PRIOR_SLOPE = 4
# Relative error allowed for the slope when extrapolating ratios to another length.
_SLOPE_UNCERTAINTY = 0.25
_SYMBOLS = b"#*$%&|<>"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class CompressionBands:
    """Accepted compression ratios by text length: wide default limits, narrowed by `fitted` where available."""

    fitted: dict[int, tuple[float, float]] = field(default_factory=dict)

    def limits(self, n_bytes: int) -> tuple[float, float]:
        # The relative overhead of the Zstandard frame and code tables shrinks as the text gets longer.
        overhead = _PRIOR_SLOPE / math.sqrt(n_bytes)
        low, high = self.fitted.get(_length_class(n_bytes), (0, math.inf))
        return max(low, min(0.12 + overhead, 0.5)), min(
            high, 0.62 + overhead + 8 / n_bytes
        )


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. If `bands` is not set, the bands are fitted to the corpus being evaluated."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_odd_chunk_percent: int = 50
    bands: CompressionBands | None = None


def fit_compression_bands(
    docs: DataFrame,
    deviations: float = 4.0,
    min_width: float = 0.09,
    min_texts: int = 50,
) -> CompressionBands:
    """Fit a band around the median compression ratio of each length class, using all distinct texts.

    A band extends `deviations` robust standard deviations below the median, and at least `min_width` times the median.
    It extends twice as far above, since mixed languages and rare words raise the ratio of legitimate prose.

    Only texts within the default limits are used. A class that is empty or has fewer than `min_texts` of them is
    pooled with the nearest classes until it has enough, and their ratios are extrapolated to its length along the
    corpus's fitted curve. The band widens with the extrapolation distance, and when the whole corpus has fewer than
    `min_texts` texts.
    """

    @F.arrow_udf("length_class int, step int")
    def assign_bins(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        bins = []
        for text in texts.cast(pa.binary()):
            data = text.as_py()
            ratio, (low, high) = len(compressor.compress(data)) / len(
                data
            ), CompressionBands().limits(len(data))
            bins.append(
                (
                    _length_class(len(data)),
                    round(ratio * _RATIO_STEPS) if low <= ratio <= high else None,
                )
            )
        return pa.array(
            bins, pa.struct([("length_class", pa.int32()), ("step", pa.int32())])
        )

    # Deduplicate by text hash so that a large group of duplicates cannot skew the band for its length.
    texts_df = docs.select(text_column(docs).alias("text")).filter(F.col("text") != "")
    bins_df = (
        texts_df.select(F.xxhash64("text"), assign_bins("text").alias("cell"))
        .distinct()
        .select("cell.*")
    )
    histogram = bins_df.groupBy("length_class", "step").count().collect()
    if not (histogram := [row for row in histogram if row.step is not None]):
        return CompressionBands()
    classes, ratio_bins, counts = np.array(histogram).T
    ratios, fitted = ratio_bins / _RATIO_STEPS, {}
    slope = _estimate_slope(classes, ratios, counts, min_texts)
    for length_class in range(_length_class(_MAX_BYTES) + 1):
        pool_mask = _nearest_cells_mask(
            np.abs(classes - length_class), counts, min_texts
        )
        shifts = slope * (
            _inverse_sqrt_length(length_class)
            - _inverse_sqrt_length(classes[pool_mask])
        )
        adjusted_ratios = ratios[pool_mask] + shifts
        weights = counts[pool_mask]
        median = _weighted_median(adjusted_ratios, weights)
        width = max(
            deviations
            * 1.4826
            * _weighted_median(np.abs(adjusted_ratios - median), weights),
            min_width * median,
        )
        width *= math.sqrt(max(min_texts / weights.sum(), 1))
        width += _SLOPE_UNCERTAINTY * _weighted_median(np.abs(shifts), weights)
        fitted[length_class] = (median - width, median + 2 * width)
    return CompressionBands(fitted)


def evaluate_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Return each row's `doc_id`, full-text statistics, compression ratio and `kept` flag.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the characters `#*$%&|<>`,
    `n_dup_lines` non-blank lines that duplicate an earlier line, and `n_repeat_words` words in trigrams that occur
    more than once. `base_failed` is true if there are too few words or too many repeated words.
    A document is also rejected if its ratio is outside the band for its length, or if too many of its full 1 KiB
    chunks are outside theirs. Band limits are inclusive. `reason` names the first failed rule, or is null if all pass.

    A null text is treated as empty, so it is too short and has a null ratio. Duplicate rows get the same result.
    """
    return docs.select(
        doc_id_column(docs),
        _apply_quality_rules(docs, rules or QualityRules()).alias("verdict"),
    ).select("doc_id", "verdict.*")


def drop_low_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, with all their columns."""
    is_kept = with_optimizer_barrier(
        _apply_quality_rules(docs, rules or QualityRules())["kept"]
    )
    return (
        docs.select(F.struct("*").alias("row"), is_kept.alias("kept"))
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> Column:
    bands = rules.bands or fit_compression_bands(docs)
    counts_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)

    @F.arrow_udf(
        f"{counts_schema}, base_failed boolean, kept boolean, ratio double, reason string"
    )
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        chunk_counts = [
            _compute_text_counts(texts[start:end])
            for start, end in iter_chunk_ranges(
                get_bytes_and_offsets(texts)[1][:-1], 1 << 18
            )
        ]
        columns = dict(
            zip(_COUNT_COLUMNS, np.concatenate(chunk_counts, axis=1), strict=True)
        )
        too_short = columns["n_words"] < rules.min_words
        too_repetitive = (
            100 * columns["n_repeat_words"]
            > rules.max_repeat_percent * columns["n_words"]
        )
        compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        results = (
            _check_compression_ratio(text.as_py(), compressor, bands, rules)
            for text in texts.cast(pa.binary())
        )
        ratios, reasons = zip(*results, strict=True)
        reasons = np.where(
            too_short,
            "too_short",
            np.where(too_repetitive, "repeated_words", np.array(reasons, object)),
        )
        columns |= {
            "base_failed": too_short | too_repetitive,
            "kept": np.equal(reasons, None),
            "ratio": pa.array(ratios, pa.float64()),
            "reason": pa.array(reasons, pa.string()),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return evaluate_batch(text_column(docs))


def _compute_text_counts(texts: pa.Array) -> np.ndarray:
    words = TokenizedTexts(texts)
    n_words, (data, offsets) = np.diff(words.bounds), words.spaced()

    def count_per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))

    n_windows = np.maximum(n_words - 2, 0)
    windows = expand_ranges(words.bounds[:-1], n_windows)
    rows = np.repeat(np.arange(len(texts)), n_windows)
    order, is_group_start = build_suffix_array(
        to_binary_array(data, offsets).dictionary_encode().indices.to_numpy(),
        windows,
        3,
    )
    duplicate_indices = np.flatnonzero(~(is_group_start | run_start_mask(rows[order])))
    is_repeated = np.zeros(words.bounds[-1], bool)
    is_repeated[
        windows[order[np.concatenate([duplicate_indices - 1, duplicate_indices])], None]
        + np.arange(3)
    ] = True

    byte_bounds = offsets[words.bounds]
    line_counters = (
        Counter(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return np.array(
        [
            n_words,
            np.diff(byte_bounds)
            - n_words
            - count_per_text(data & 0xC0 == 0x80, byte_bounds),
            count_per_text(
                np.logical_or.reduce([data == symbol for symbol in _SYMBOLS]),
                byte_bounds,
            ),
            [counter.total() - len(counter) for counter in line_counters],
            count_per_text(is_repeated, words.bounds),
        ],
        np.int64,
    )


def _check_compression_ratio(
    data: bytes,
    compressor: zstandard.ZstdCompressor,
    bands: CompressionBands,
    rules: QualityRules,
) -> tuple[float | None, str | None]:
    """Return a text's compression ratio and the rejection reason, if any."""
    if not data:
        return None, "too_short"
    ratio, (low, high) = len(compressor.compress(data)) / len(data), bands.limits(
        len(data)
    )
    if not low <= ratio <= high:
        return ratio, "repetitive" if ratio < low else "incompressible"
    # Require at least two full chunks, since a single chunk is less informative than the full-text check above.
    starts = (
        range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)
        if len(data) >= 2 * CHUNK_BYTES
        else ()
    )
    low, high = bands.limits(CHUNK_BYTES)
    n_outliers = sum(
        not low
        <= len(compressor.compress(data[start : start + CHUNK_BYTES])) / CHUNK_BYTES
        <= high
        for start in starts
    )
    return ratio, (
        "odd_chunks"
        if 100 * n_outliers > rules.max_odd_chunk_percent * len(starts)
        else None
    )


def _length_class(n_bytes: int) -> int:
    return round(_CLASSES_PER_DOUBLING * math.log2(n_bytes))


def _inverse_sqrt_length(length_class: int | np.ndarray) -> float | np.ndarray:
    """Return 1 / sqrt(length) at the center of a length class."""
    return np.exp2(-length_class / (2 * _CLASSES_PER_DOUBLING))


def _estimate_slope(
    classes: np.ndarray, ratios: np.ndarray, counts: np.ndarray, min_texts: int
) -> float:
    """Estimate the slope of the compression ratio against `_inverse_sqrt_length`.

    Takes the median of the prior slope and the pairwise slopes between classes with at least `min_texts` texts.
    Sparse classes are excluded so that a single long text cannot skew the curve.
    """
    dense_classes = [
        c for c in np.unique(classes) if counts[classes == c].sum() >= min_texts
    ]
    points = [
        (
            _inverse_sqrt_length(c),
            _weighted_median(ratios[classes == c], counts[classes == c]),
        )
        for c in dense_classes
    ]
    slopes = [(y1 - y0) / (x1 - x0) for (x0, y0), (x1, y1) in combinations(points, 2)]
    return max(float(np.median([_PRIOR_SLOPE, *slopes])), 0.0)


def _nearest_cells_mask(
    distances: np.ndarray, counts: np.ndarray, min_texts: int
) -> np.ndarray:
    """Select the histogram cells within the smallest distance covering `min_texts` texts, or all if there are fewer."""
    cumulative_counts = np.bincount(distances, counts).cumsum()
    return distances <= np.searchsorted(cumulative_counts, max(min_texts, 1))


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=counts, method="inverted_cdf"))
