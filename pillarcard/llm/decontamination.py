"""Detect benchmark items in a corpus, even when reworded, using rare n-gram seeds and Smith-Waterman alignment.

An n-gram's rarity is based on the corpus-wide frequencies of its words. Using the n-gram's own frequency would drop
the seeds of the most frequently leaked items. Rarity also ignores how many items contain the n-gram, since questions
about the same reading passage share most of their words. Such shared spans are looked up and aligned once for all items.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillarcard.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    run_start_mask,
    hash_ngrams,
    find_segment_indices,
    expand_ranges,
    split_batches,
    to_struct_list_array,
)
from pillarcard.llm.corpus import (
    document_key,
    doc_id_column,
    document_join_condition,
    materialize_to_parquet,
    text_hash,
    text_column,
    temporary_tables,
)

MATCH, MISMATCH, GAP = 2, -1, -1

# The two broadcast hash tables take 4 MB and 8 MB, regardless of benchmark size.
_WORD_CELLS, _SEED_CELLS = 1 << 20, 1 << 26
_MIN_SEEDS_PER_ITEM = 8
_MIN_SEEDS_PER_MATCH = 2


@dataclass(frozen=True)
class ContaminationSettings:
    """Seed selection and alignment thresholds. Seeds are an item's n-grams of `seed_words` words with at least
    `min_seed_bits` of information, regardless of how many items contain them. An item's eight rarest and eight least
    shared n-grams are always included. Seeds up to `reach` words apart belong to the same passage.

    An alignment is accepted if it reaches both `min_similarity` of the item's maximum score and the score of
    `min_words` matching words (or a full match, for shorter items). An alignment that reaches the score of
    `sure_words` matching words is accepted regardless of item length.
    """

    seed_words: int = 3
    min_seed_bits: float = 24.0
    reach: int = 32
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13


def find_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings | None = None
) -> DataFrame:
    """Find the passages of `docs` that align with an item in `benchmark`, which has `item_id` and `text` columns.

    Matching ignores case and punctuation. A passage is aligned against each item with which it shares at least two
    seeds. Returns `doc_id`, `text_hash`, `item_id`, the word offsets `start` and `end` (exclusive), `score` (+2 per
    match, -1 per mismatch or gap) and `similarity`. Ties within a passage resolve to the last alignment. Null and
    empty texts, and items with fewer than four words, never match. Null ids are preserved. Duplicate rows produce a
    single result, and items with identical words are deduplicated, keeping the smallest id.
    """
    settings = settings or ContaminationSettings()
    sc = docs.sparkSession.sparkContext
    texts = docs.select(
        doc_id_column(docs),
        text_hash(docs),
        F.make_valid_utf8(text_column(docs)).alias("text"),
    )
    with temporary_tables(docs.sparkSession) as materialize:
        items = benchmark.select(
            "item_id",
            _hash_words(F.make_valid_utf8(text_column(benchmark))).alias("item"),
        )
        # Deduplicate items: duplicates would make their n-grams look common and would each be aligned.
        items = items.groupBy("item").agg(F.min("item_id").alias("item_id"))
        items = materialize(
            items.withColumn("item_no", F.monotonically_increasing_id())
        )
        seeds = materialize(
            _select_rare_seeds(
                items, sc.broadcast(_compute_word_information(texts, items)), settings
            )
        )
        passages = texts.mapInArrow(
            partial(
                _extract_candidate_passages,
                sc.broadcast(_build_seed_filter(seeds)),
                settings,
            ),
            "doc_id long, text_hash long, first long, words array<long>, hits array<struct<seed: long, at: int>>",
        )
        passages = materialize(
            passages.withColumn("passage_no", F.monotonically_increasing_id())
        )

        hits = passages.select("passage_no", F.inline("hits"))
        pairs = _chain_seed_hits(hits, seeds, settings).join(
            passages.drop("hits"), "passage_no"
        )
        pairs = pairs.withColumn(
            "words", F.slice("words", F.col("low") + 1, F.col("high") - F.col("low"))
        )
        # Sort so that a passage's items land in the same batch and can reuse cached alignments.
        pairs = pairs.join(items, "item_no").sortWithinPartitions("passage_no", "low")
        max_score = MATCH * F.size("item")
        offset = F.col("first") + F.col("low")
        base_threshold = F.greatest(
            max_score * settings.min_similarity, F.lit(MATCH * settings.min_words)
        )
        min_score = F.least(
            base_threshold, max_score, F.lit(MATCH * settings.sure_words)
        )
        aligned = pairs.withColumn("best", _align_passage("item", "words", min_score))
        matches = aligned.filter(F.col("best.score") >= min_score).select(
            "doc_id",
            "text_hash",
            "item_id",
            (offset + F.col("best.start")).alias("start"),
            (offset + F.col("best.end")).alias("end"),
            "best.score",
            (F.col("best.score") / max_score).alias("similarity"),
        )
        return materialize_to_parquet(matches.distinct())


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings | None = None
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_leaks` and the best match's `similarity` and `item_id` for each input row.

    Clean documents have similarity 0 and a null `item_id`. Ties are broken by the smallest item id.
    """
    matches_by_doc = find_contaminated_passages(docs, benchmark, settings).groupBy(
        F.struct("doc_id", "text_hash").alias("key")
    )
    best_match = F.min(F.struct(-F.col("similarity"), "item_id", "similarity"))
    doc_keys = docs.select(document_key(docs))
    return doc_keys.join(
        matches_by_doc.agg(F.count("*").alias("n_leaks"), best_match.alias("best")),
        "key",
        "left",
    ).select(
        "key.doc_id",
        F.col("n_leaks").isNotNull().alias("contaminated"),
        F.coalesce("n_leaks", F.lit(0)).alias("n_leaks"),
        F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"),
        "best.item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings | None = None
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contaminated_passages`, preserving all columns."""
    contaminated_keys = find_contaminated_passages(docs, benchmark, settings).select(
        "doc_id", "text_hash"
    )
    return docs.join(
        contaminated_keys, document_join_condition(docs, contaminated_keys), "left_anti"
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment, and its start and exclusive end in the passage."""
    # Each cell encodes score * `scale` + alignment start, so no traceback is needed.
    scale, best_cell, end = len(passage) + 1, 0, 0
    row = initial_row = np.arange(scale)
    gap_penalties = initial_row * (GAP * scale)
    for word in item:
        prev_row = row
        row = np.maximum(row + GAP * scale, initial_row)
        np.maximum(
            row[1:],
            prev_row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale),
            out=row[1:],
        )
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[max_idx := int(row.argmax())] > best_cell:
            best_cell, end = int(row[max_idx]), max_idx
    return best_cell // scale, best_cell % scale, end


def find_best_alignment(
    item: np.ndarray, passage: np.ndarray, min_score: float, cache: dict
) -> tuple[int, int, int]:
    """Return the `smith_waterman` result if it reaches `min_score`, and otherwise a result below that threshold.

    Each item word missing from the passage costs one point, and an optimal alignment never has a negative-scoring
    prefix or suffix. This splits the item into segments that no optimal alignment crosses. Each segment is aligned
    once and memoized in `cache` for other items that contain it.
    """
    in_passage = np.isin(item, passage)
    prefix_sums = np.append(0, np.where(in_passage, MATCH, max(MISMATCH, GAP)).cumsum())
    max_ending_at = prefix_sums[1:] - np.minimum.accumulate(prefix_sums[:-1])
    max_starting_at = np.maximum.accumulate(prefix_sums[:0:-1])[::-1] - prefix_sums[:-1]
    boundaries = np.flatnonzero(
        np.diff(
            (max_ending_at >= 0) & (max_starting_at >= 0), prepend=False, append=False
        )
    )
    passage_cache = cache.setdefault(passage.tobytes(), {})
    alignments = []
    for start, end in boundaries.reshape(-1, 2):
        segment_sums = prefix_sums[start : end + 1]
        if (segment_sums - np.minimum.accumulate(segment_sums)).max() >= min_score:
            segment = item[start:end]
            match_mask = in_passage[start:end]
            if (
                key := (segment[match_mask].tobytes(), match_mask.tobytes())
            ) not in passage_cache:
                passage_cache[key] = smith_waterman(segment, passage)
            alignments.append(passage_cache[key])
    return max(alignments, key=lambda alignment: alignment[:2], default=(0, 0, 0))


def _chain_seed_hits(
    hits: DataFrame, seeds: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Chain each item's seed hits that are within `reach` words, and return the `low` to `high` window around each chain.

    A page that lists an entire benchmark forms one long passage, so each item is aligned only against the windows
    around its own hits. Seeds shared by the same set of items are chained first, so that a shared span produces one
    row per item rather than one per item and seed.
    """
    seed_groups = seeds.groupBy("seed").agg(
        F.bit_xor(F.xxhash64("item_no")).alias("group")
    )
    group_items = seeds.join(seed_groups, "seed").select("group", "item_no").distinct()
    hits = hits.join(seed_groups, "seed").withColumns(
        {"head": F.col("at"), "tail": F.col("at"), "n_seeds": F.lit(1)}
    )
    chains = _merge_seed_spans(
        _merge_seed_spans(hits, "group", settings.reach).join(group_items, "group"),
        "item_no",
        settings.reach,
    )
    return chains.filter(F.col("n_seeds") >= _MIN_SEEDS_PER_MATCH).select(
        "passage_no",
        "item_no",
        F.greatest(F.col("head") - settings.reach, F.lit(0)).alias("low"),
        (F.col("tail") + settings.seed_words + settings.reach).alias("high"),
    )


def _merge_seed_spans(spans: DataFrame, group_col: str, max_gap: int) -> DataFrame:
    """Merge `head` to `tail` spans at most `max_gap` words apart, per passage and `group_col`, summing `n_seeds`."""
    window = Window.partitionBy("passage_no", group_col).orderBy("head")
    prev_max_end = F.max("tail").over(window.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("opens", F.col("head") - prev_max_end > max_gap)
    runs = spans.withColumn("run", F.count_if("opens").over(window)).groupBy(
        "passage_no", group_col, "run"
    )
    merged = runs.agg(
        F.min("head").alias("head"),
        F.max("tail").alias("tail"),
        F.sum("n_seeds").alias("n_seeds"),
    )
    return merged.drop("run")


def _hash_words(text: Column) -> Column:
    @F.arrow_udf("array<long>")
    def hash_words_udf(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, folded=True)
        return pa.ListArray.from_arrays(
            pa.array(words.bounds, pa.int32()), words.hashes().view(np.int64)
        )

    return hash_words_udf(text)


def _align_passage(item_col: str, passage_col: str, min_score: Column) -> Column:
    @F.arrow_udf("score long, start long, end long")
    def align_udf(
        items: pa.Array, passages: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        cache = {}
        rows = zip(items, passages, thresholds.to_pylist(), strict=True)
        alignments = [
            find_best_alignment(
                a.values.to_numpy(), b.values.to_numpy(), threshold, cache
            )
            for a, b, threshold in rows
        ]
        return pa.array(
            alignments,
            pa.struct([(name, pa.int64()) for name in ("score", "start", "end")]),
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it for both the filter and the projection.
    return align_udf.asNondeterministic()(item_col, passage_col, min_score)


def _compute_word_information(texts: DataFrame, items: DataFrame) -> np.ndarray:
    """Compute each benchmark word's self-information from its corpus frequency, as a table indexed by hash bucket."""
    buckets = (
        items.select(F.explode("item").alias("word"))
        .select(F.pmod("word", F.lit(_WORD_CELLS)))
        .distinct()
    )
    buckets_bc = texts.sparkSession.sparkContext.broadcast(
        buckets.toArrow().column(0).to_numpy()
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_WORD_CELLS, np.int64)
        for batch in split_batches(batches):
            np.add.at(
                counts,
                TokenizedTexts(batch["text"], folded=True).hashes().view(np.int64)
                & _WORD_CELLS - 1,
                1,
            )
        seen_buckets = buckets_bc.value[counts[buckets_bc.value] > 0]
        yield pa.record_batch(
            [
                np.append(seen_buckets, _WORD_CELLS),
                np.append(counts[seen_buckets], counts.sum()),
            ],
            ["cell", "n"],
        )

    totals = (
        texts.select("text")
        .mapInArrow(count_words, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(_WORD_CELLS + 1)
    counts[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    return np.log2((counts[-1] + _WORD_CELLS) / (counts[:-1] + 1)).astype(np.float32)


def _select_rare_seeds(
    items: DataFrame, word_bits: Broadcast, settings: ContaminationSettings
) -> DataFrame:
    ngram_size = settings.seed_words

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["item"].flatten().to_numpy()
            sizes = batch["item"].value_lengths().to_numpy()
            ngram_counts = np.maximum(sizes - ngram_size + 1, 0)
            starts = expand_ranges(sizes_to_offsets(sizes)[:-1], ngram_counts)
            columns = {
                "item_no": np.repeat(batch["item_no"].to_numpy(), ngram_counts),
                "seed": hash_ngrams(words.view(np.uint64), ngram_size)[starts].view(
                    np.int64
                ),
                "bits": word_bits.value[
                    words[starts[:, None] + np.arange(ngram_size)] & _WORD_CELLS - 1
                ].sum(axis=1),
            }
            yield pa.record_batch(columns)

    ngrams = (
        items.select("item_no", "item")
        .mapInArrow(extract_ngrams, "item_no long, seed long, bits float")
        .distinct()
    )
    ngrams = ngrams.join(
        ngrams.groupBy("seed").agg(F.count("*").alias("n_items")), "seed"
    )
    item_window = Window.partitionBy("item_no")
    rarity_rank = F.row_number().over(item_window.orderBy(F.desc("bits"), "seed"))
    specificity_rank = F.row_number().over(
        item_window.orderBy("n_items", F.desc("bits"), "seed")
    )
    ngrams = ngrams.withColumn("place", F.least(rarity_rank, specificity_rank))
    seeds = ngrams.filter(
        (F.col("bits") >= settings.min_seed_bits)
        | (F.col("place") <= _MIN_SEEDS_PER_ITEM)
    )
    return seeds.select("seed", "item_no")


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the seeds. It is only a pre-filter that prunes most rows before the seed join."""
    buckets = seeds.select(F.pmod("seed", F.lit(_SEED_CELLS)).alias("cell"))
    bitmasks = (
        buckets.groupBy(F.shiftright("cell", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(cell & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(_SEED_CELLS // 64, "<i8")
    bitmap[bitmasks.column(0).to_numpy()] = bitmasks.column(1).to_numpy()
    return bitmap.view(np.uint8)


def _extract_candidate_passages(
    seed_filter: Broadcast,
    settings: ContaminationSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the passages around clusters of candidate seed hits, as arrays of word hashes."""
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"], folded=True)
        word_hashes = words.hashes()
        ngrams = hash_ngrams(word_hashes, settings.seed_words).view(np.int64)
        hits = np.flatnonzero(
            seed_filter.value[(ngrams & _SEED_CELLS - 1) >> 3] >> (ngrams & 7) & 1
        )
        hits = hits[
            hits + settings.seed_words
            <= words.bounds[find_segment_indices(words.bounds, hits) + 1]
        ]
        row_idx = find_segment_indices(words.bounds, hits)
        cluster_starts = np.flatnonzero(
            run_start_mask(row_idx) | (np.diff(hits, prepend=0) > settings.reach)
        )
        n_hits = np.diff(cluster_starts, append=len(hits))
        cluster_starts = cluster_starts[n_hits >= _MIN_SEEDS_PER_MATCH]
        n_hits = n_hits[n_hits >= _MIN_SEEDS_PER_MATCH]
        row_idx = row_idx[cluster_starts]
        last_hits = hits[cluster_starts + n_hits - 1]
        passage_starts = np.maximum(
            hits[cluster_starts] - settings.reach, words.bounds[row_idx]
        )
        sizes = (
            np.minimum(
                last_hits + settings.seed_words + settings.reach,
                words.bounds[row_idx + 1],
            )
            - passage_starts
        )
        hits = hits[expand_ranges(cluster_starts, n_hits)]
        passage_words = word_hashes[expand_ranges(passage_starts, sizes)].view(np.int64)
        hit_offsets = (hits - np.repeat(passage_starts, n_hits)).astype(np.int32)
        columns = {
            "doc_id": batch["doc_id"].take(row_idx),
            "text_hash": batch["text_hash"].take(row_idx),
            "first": passage_starts - words.bounds[row_idx],
            "words": pa.ListArray.from_arrays(
                pa.array(sizes_to_offsets(sizes), pa.int32()), passage_words
            ),
            "hits": to_struct_list_array(
                sizes_to_offsets(n_hits), seed=ngrams[hits], at=hit_offsets
            ),
        }
        yield pa.record_batch(columns)
