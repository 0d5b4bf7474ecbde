"""Partition documents into small blocks and provide each block with corpus-wide fingerprint counts.

One row per shingle or window would be many times larger than the corpus. Instead, each block pre-aggregates its
fingerprints and shuffles them to the reducers as packed arrays, at about five bytes per fingerprint. Only those that
occur more than once are sent back. A fingerprint is shuffled once per block, regardless of its frequency.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarcard.llm.arrays import (
    to_binary_array,
    run_start_mask,
    sort_with_indices,
    get_bytes_and_offsets,
)
from pillarcard.llm.corpus import document_key, materialize_to_parquet, text_column
from pillarcard.operators.joins import Lookup

BLOCK_BYTES = 8 << 20
ROW_BITS = 24

_ROW_OVERHEAD_BYTES = 64
_TASKS_PER_CORE = _BLOCKS_PER_TASK = 64
_PARTIAL_COUNTS_SCHEMA = "block int, sender int, keys binary, counts binary"
_HALF_WORD_BITS = np.uint64(32)

CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """Rows partitioned by a `block` id in [0, `count`). A task holds one block in memory at a time."""

    rows: DataFrame
    count: int

    @classmethod
    def of_documents(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Partition `doc_id`, `text` and `text_hash` evenly, regardless of source, duplicate texts or duplicate rows."""
        rows = docs.select(
            document_key(docs), text_column(docs).alias("text"), F.lit(0).alias("shift")
        )
        key_sizes = rows.groupBy("key").agg(
            F.count("*").alias("copies"),
            F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES).alias("size"),
        )
        is_skewed = (F.col("copies") > 1) & (F.col("size") > block_bytes)
        total_bytes, n_skewed_keys = key_sizes.agg(
            F.sum("size"), F.count_if(is_skewed)
        ).first()
        count = max(
            -(-(total_bytes or 0) // block_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        if n_skewed_keys:
            rows = _salt_duplicate_rows(
                rows, Lookup(key_sizes.filter(is_skewed).drop("size"), ["key"]), count
            )
        base_block = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(count))
        rows = rows.select("key.doc_id", "text", "key.text_hash", "shift")
        return cls(
            rows.withColumn(
                "block", ((base_block + F.col("shift")) % count).cast("int")
            ).drop("shift"),
            count,
        )

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return self._grouped(self.rows).applyInArrow(lambda block: func(block), schema)

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with `other_df` on `block` and apply `func` to each block and its matching rows."""
        cogrouped = self._grouped(self.rows).cogroup(
            self._grouped(other_df.toDF(*other_df.columns))
        )
        return cogrouped.applyInArrow(
            lambda block, other_rows: func(block, other_rows), schema
        )

    def map_with_counts(
        self,
        fingerprint_func: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, CountLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count 64-bit fingerprints across all blocks, then apply `func` to each block and a lookup of its counts.

        Fingerprints are truncated for the shuffle, so collisions inflate about one count in 3,000. Counts are never
        too low, and every block sees the same count for a given fingerprint.
        """
        count = self.count
        partial_counts = self.map(
            lambda block: _compute_partial_counts(
                block, fingerprint_func(block), count
            ),
            _PARTIAL_COUNTS_SCHEMA,
        )
        totals = Blocks(partial_counts, count).map(
            _merge_partial_counts, _PARTIAL_COUNTS_SCHEMA
        )
        return self.map_with(
            totals,
            lambda block, block_totals: func(
                block, _build_count_lookup(block_totals, count)
            ),
            schema,
        )

    def _grouped(self, rows: DataFrame):
        # Cap the partition count, since additional tasks would only add shuffle overhead.
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        max_partitions = max(_TASKS_PER_CORE * n_cores, self.count // _BLOCKS_PER_TASK)
        return rows.repartitionById(min(self.count, max_partitions), "block").groupBy(
            "block"
        )


def add_serial_numbers(block: pa.Table) -> pa.Table:
    """Add a globally unique `serial` column to a block of documents, independent of input row order."""
    block = block.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    serials = (block["block"].to_numpy().astype(np.int64) << ROW_BITS) + np.arange(
        len(block)
    )
    return block.append_column("serial", pa.array(serials))


def _salt_duplicate_rows(rows: DataFrame, skewed_keys: Lookup, count: int) -> DataFrame:
    """Salt the `copies` of each skewed key by assigning `shift` values in [0, `count`) round-robin.

    Identical rows cannot be distinguished, and a random salt would change on recomputation. The rows are therefore
    deduplicated and exploded back to their original count, in stages so that no single task generates every copy.
    """
    n_partitions = min(count, rows.sparkSession.sparkContext.defaultParallelism)

    def explode_range(start: Column, end: Column, step: int) -> Column:
        return F.explode(F.sequence(start, F.least("copies", end) - 1, F.lit(step)))

    deduplicated = materialize_to_parquet(
        skewed_keys.join(rows).dropDuplicates(["key"])
    )
    partitioned = deduplicated.withColumn(
        "lane", explode_range(F.lit(0), F.lit(n_partitions), 1)
    ).repartition(n_partitions, "key", "lane")
    salted = partitioned.withColumn(
        "shift", explode_range(F.col("lane"), F.lit(count), n_partitions)
    )
    replicated = salted.withColumn(
        "copy", explode_range(F.col("shift"), F.col("copies"), count)
    )
    return skewed_keys.join(rows, "left_anti").unionByName(
        replicated.select(rows.columns)
    )


def _to_partitioned_keys(fingerprints: np.ndarray, count: int) -> np.ndarray:
    """Build keys with the reducer id in the high 32 bits, followed by the fingerprint's low 32 bits."""
    reducer_ids = (fingerprints >> _HALF_WORD_BITS) * np.uint64(
        count
    ) >> _HALF_WORD_BITS
    return reducer_ids << _HALF_WORD_BITS | fingerprints & np.uint64(0xFFFFFFFF)


def _pack_messages(
    sender: pa.Table,
    target_blocks: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    messages = {
        "block": target_blocks.astype(np.int32),
        "sender": np.full(len(target_blocks), sender["block"][0].as_py(), np.int32),
        "keys": to_binary_array(keys.astype(np.uint32), offsets),
        "counts": to_binary_array(
            np.minimum(counts, 0xFFFFFFFF).astype(np.uint32), offsets
        ),
    }
    return pa.table(messages).filter(np.diff(offsets) > 0)


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, offsets = get_bytes_and_offsets(messages["keys"])
    return (
        keys.view(np.uint32),
        get_bytes_and_offsets(messages["counts"])[0].view(np.uint32).astype(np.int64),
        offsets // 4,
    )


def _compute_partial_counts(
    block: pa.Table, fingerprints: np.ndarray, count: int
) -> pa.Table:
    keys, counts = np.unique(
        _to_partitioned_keys(fingerprints, count), return_counts=True
    )
    run_starts = np.flatnonzero(run_start_mask(keys >> _HALF_WORD_BITS))
    return _pack_messages(
        block,
        keys[run_starts] >> _HALF_WORD_BITS,
        np.append(run_starts, len(keys)),
        keys,
        counts,
    )


def _merge_partial_counts(tallies: pa.Table) -> pa.Table:
    keys, counts, offsets = _unpack_messages(tallies)
    sorted_keys, order = sort_with_indices(keys, 32)
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    counts[order] = np.repeat(
        np.add.reduceat(counts[order], run_starts),
        np.diff(run_starts, append=len(keys)),
    )
    duplicate_idx = np.flatnonzero(counts > 1)
    senders = tallies["sender"].to_numpy()
    return _pack_messages(
        tallies,
        senders,
        np.searchsorted(duplicate_idx, offsets),
        keys[duplicate_idx],
        counts[duplicate_idx],
    )


def _build_count_lookup(totals: pa.Table, count: int) -> CountLookup:
    totals = totals.sort_by("sender")
    low_bits, counts, offsets = _unpack_messages(totals)
    keys = (
        np.repeat(
            totals["sender"].to_numpy().astype(np.uint64) << _HALF_WORD_BITS,
            np.diff(offsets),
        )
        | low_bits
    )
    # Most fingerprints are unique, so a single-hash Bloom filter lets them skip the binary search.
    bloom_filter = np.zeros(1 << 22, bool)
    bloom_filter[low_bits % len(bloom_filter)] = True

    def lookup_counts(fingerprints: np.ndarray) -> np.ndarray:
        candidate_idx = np.flatnonzero(
            bloom_filter[fingerprints.view(np.int64) & len(bloom_filter) - 1]
        )
        query_keys = _to_partitioned_keys(fingerprints[candidate_idx], count)
        positions = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
        result = np.ones(len(fingerprints), np.int64)
        result[candidate_idx] = np.where(
            keys[positions] == query_keys, counts[positions], 1
        )
        return result

    return lookup_counts
