"""Exact substring deduplication using suffix arrays and longest previous factors (Crochemore and Ilie, 2008).

The longest previous factor (LPF) at a position is the longest substring starting there that also starts at an earlier
position. The best-matching earlier suffixes are the nearest ones in suffix array order: the previous and the next
smaller position. We only need to know whether the LPF reaches `min_bytes`, so suffixes are sorted to that depth.

No global suffix array is built. `fragments` assigns all suffixes that may share a prefix of `min_bytes` bytes to the
same shard, and one suffix array is built per shard.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarcard.llm.arrays import (
    TextArray,
    to_binary_array,
    sizes_to_offsets,
    merge_ranges,
    uncovered_mask,
    find_segment_indices,
    to_struct_list_array,
    build_suffix_array,
    get_bytes_and_offsets,
)
from pillarcard.llm.blocks import BLOCK_BYTES, Blocks, add_serial_numbers
from pillarcard.llm.fragments import GROUP_SIZE, RepeatSearch, Shard, slice_byte_ranges

# With fewer than 2**16 positions, three ranks and an index fit in one 64-bit sort key.
_SHARD_BYTES = 56_000


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    block_bytes: int = BLOCK_BYTES,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also starts earlier in the corpus.

    If `keep_first` is false, the first occurrence is removed too. Duplicates are detected on the original input; they
    may overlap or occur within one document, but never span documents. Occurrences are ordered by `doc_id`, then by
    start offset. Null ids sort last, rows that share an id are ordered by a hash of their text, and exactly one of a
    set of duplicate rows counts as first. Null text is treated as empty, and long texts are never truncated.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal `removed` byte ranges, the `kept` bytes, and
    those bytes decoded as `text`, where a partially removed character becomes U+FFFD. `block_bytes` and `group_size`
    only affect task size.
    """
    blocks = Blocks.of_documents(docs, block_bytes)
    search = RepeatSearch(
        _ByteSequence,
        min_bytes,
        partial(_find_repeated_ranges, keep_first),
        _SHARD_BYTES,
        group_size,
    )
    repeats = search.run(blocks).select("block", "serial", "start", "length")
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    result = blocks.map_with(repeats, _remove_ranges, schema)
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def find_longest_previous_factors(
    positions: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    """For each suffix array entry, return the entry where its longest previous factor starts, or -1 if it is too short.

    `positions` holds the corpus offset of each suffix. `group_starts` is true where the common prefix with the previous
    entry is below the minimum length, so two entries match to that length if and only if they are in the same group.
    """
    group_ids = np.cumsum(group_starts)
    last_index = len(positions) - 1
    max_distance = int(np.bincount(group_ids).max())
    sources = np.full(len(positions), -1)
    for nearest in (
        last_index - _find_previous_smaller(positions[::-1], max_distance)[::-1],
        _find_previous_smaller(positions, max_distance),
    ):
        nearest = np.clip(nearest, 0, last_index)
        sources = np.where(
            (group_ids[nearest] == group_ids) & (positions[nearest] < positions),
            nearest,
            sources,
        )
    return sources


def _find_previous_smaller(values: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the index of each element's previous smaller value, valid where one is less than `max_distance` away."""
    sparse_table = [values]
    while (width := 1 << len(sparse_table) - 1) * 2 < max_distance:
        sparse_table.append(
            np.concatenate(
                [
                    sparse_table[-1][:width],
                    np.minimum(sparse_table[-1][width:], sparse_table[-1][:-width]),
                ]
            )
        )
    indices = np.arange(-1, len(values) - 1)
    for level in reversed(range(len(sparse_table))):
        indices -= (sparse_table[level].take(indices, mode="clip") > values) * (
            1 << level
        )
    return indices


class _ByteSequence:
    def __init__(self, texts: TextArray):
        self._data, self.bounds = get_bytes_and_offsets(texts)

    def hashes(self) -> np.ndarray:
        return self._data

    codes = hashes

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return slice_byte_ranges(self._data, starts, ends)


def _find_repeated_ranges(
    keep_first: bool, shard: Shard
) -> tuple[pa.Table, np.ndarray]:
    suffix_array, group_starts = build_suffix_array(
        shard.symbols.codes(), shard.windows, shard.window
    )
    sources = find_longest_previous_factors(
        shard.corpus_positions()[suffix_array], group_starts
    )
    has_earlier_match = np.empty(len(suffix_array), bool)
    has_earlier_match[suffix_array] = sources >= 0
    remove_mask = has_earlier_match.copy()
    if not keep_first:
        # A substring's second occurrence always has the first as its source, so this marks every first occurrence.
        remove_mask[suffix_array[sources[sources >= 0]]] = True
    return (
        shard.findings(*shard.covered_by(shard.windows[remove_mask]), with_text=False),
        has_earlier_match,
    )


def _remove_ranges(block: pa.Table, repeats: pa.Table) -> pa.Table:
    block = add_serial_numbers(block)
    data, offsets = get_bytes_and_offsets(block["text"])
    # Pad by one position between documents so that ranges are not merged across document boundaries.
    padded_offsets = offsets + np.arange(len(offsets))
    rows = np.searchsorted(block["serial"].to_numpy(), repeats["serial"].to_numpy())
    starts = padded_offsets[rows] + repeats["start"].to_numpy()
    starts, ends = merge_ranges(starts, starts + repeats["length"].to_numpy())
    rows = find_segment_indices(padded_offsets, starts)
    range_offsets = np.searchsorted(starts, padded_offsets)
    kept_bytes = data[uncovered_mask(starts - rows, ends - rows, len(data))]
    columns = {
        "doc_id": block["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": to_struct_list_array(
            range_offsets,
            start=starts - padded_offsets[rows],
            end=ends - padded_offsets[rows],
        ),
        "kept": to_binary_array(
            kept_bytes, offsets - sizes_to_offsets(ends - starts)[range_offsets]
        ),
    }
    return pa.table(columns)
