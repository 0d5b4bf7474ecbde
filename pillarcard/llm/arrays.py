"""NumPy views of Arrow string arrays, plus vectorized hashing and range utilities for executor tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd 64-bit integer nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

TextArray = pa.Array | pa.ChunkedArray


def get_bytes_and_offsets(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the n + 1 offsets that delimit them."""
    combined = (
        texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    ).cast(pa.large_binary())
    if not len(combined):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = combined.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        combined.offset : combined.offset + len(combined) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` into an Arrow array with one binary value per segment."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def to_struct_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Split parallel arrays at `offsets` into an Arrow array with one list of structs per segment."""
    values = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] > ends[:-1]
    return starts[is_new_range], ends[np.roll(is_new_range, -1)]


def uncovered_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions outside all ranges. The ranges must be sorted and disjoint."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [size]]
    ).astype(np.int64)
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Yield index ranges that group items into chunks of about `chunk_size`, given each item's start offset."""
    return pairwise(
        [*np.flatnonzero(run_start_mask(offsets // chunk_size)).tolist(), len(offsets)]
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` of `text` each, to keep intermediate arrays small."""
    for batch in batches:
        for start, end in iter_chunk_ranges(
            get_bytes_and_offsets(batch["text"])[1][:-1], target_bytes
        ):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = values * np.uint64(HASH_MULTIPLIER)
    values ^= values >> np.uint64(32)
    return values


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of `length` symbols, in O(log length) passes."""
    if len(symbols) < length:
        return np.zeros(0, np.uint64)
    hashes = symbols = symbols.astype(np.uint64, copy=False)
    window_size = 1
    for bit in bin(length)[3:]:
        doubled = hashes[:-window_size] * np.uint64(
            pow(HASH_MULTIPLIER, window_size, 1 << 64)
        )
        doubled += hashes[window_size:]
        hashes, window_size = doubled, 2 * window_size
        if bit == "1":
            hashes = hashes[:-1]
            hashes *= np.uint64(HASH_MULTIPLIER)
            hashes += symbols[window_size:]
            window_size += 1
    return mix64(hashes)


def sort_with_indices(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned keys in ascending order, returning the sorted keys and their original indices."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting values with the index packed into their low bits is several times faster than argsort.
    packed = keys.astype(np.uint64, copy=False) << np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed >> np.uint64(index_bits), (
        packed & np.uint64((1 << index_bits) - 1)
    ).view(np.int64)


def build_suffix_array(
    symbols: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` symbols, using generalized prefix doubling (no hashing).

    Returns the sort order, as indices into `starts`, and a mask that is true wherever a suffix's common prefix with
    the previous suffix is shorter than `depth`. Each suffix must have at least `depth` symbols.
    """
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    ranks, prefix_len = symbols.astype(np.uint64), 1
    while True:
        rank_bits = max(int(ranks.max(initial=0)).bit_length(), 1)
        next_len = min(
            depth, prefix_len * max(2, (64 - len(ranks).bit_length()) // rank_bits)
        )
        offsets = [*range(0, next_len - prefix_len, prefix_len), next_len - prefix_len]
        keys = ranks[: len(ranks) - offsets[-1]].copy()
        for offset in offsets[1:]:
            keys <<= np.uint64(rank_bits)
            keys |= ranks[offset : offset + len(keys)]
        keys, order = sort_with_indices(
            keys[starts] if next_len == depth else keys, rank_bits * len(offsets)
        )
        if next_len == depth:
            return order, run_start_mask(keys)
        ranks, prefix_len = np.empty_like(keys), next_len
        ranks[order] = np.cumsum(run_start_mask(keys)).view(np.uint64)


class TokenizedTexts:
    """A batch of texts tokenized into words, which are maximal runs of bytes other than ASCII whitespace.

    `data` holds the concatenated texts, each followed by a newline. `text_bounds` holds the text offsets into `data`,
    and `starts` and `ends` hold the word offsets. Text i contains the words from `bounds[i]` to `bounds[i + 1]`.

    If `folded` is true, the texts are lowercased and punctuation is also treated as a word delimiter.
    """

    def __init__(self, texts: TextArray, folded: bool = False):
        encoded = (pc.utf8_lower(texts) if folded else texts).cast(pa.binary())
        self.data, self.text_bounds = get_bytes_and_offsets(
            pc.binary_join_element_wise(encoded, b"", b"\n")
        )
        self._in_word = (
            _word_byte_mask(self.data)
            if folded
            else (self.data != 32) & (self.data - np.uint8(9) > 4)
        )
        self.starts, self.ends = find_true_runs(self._in_word)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return (
            self._eight_bytes()[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        sizes = self.ends - self.starts
        hashes = mix64(mix64(self.heads()) + sizes.view(np.uint64))
        medium_idx = np.flatnonzero(sizes > 8)
        long_idx = np.flatnonzero(sizes > 16)
        hashes[medium_idx] = mix64(
            mix64(hashes[medium_idx] + self._eight_bytes()[self.ends[medium_idx] - 8])
        )
        data = memoryview(self.data)
        spans = zip(
            self.starts[long_idx].tolist(), self.ends[long_idx].tolist(), strict=True
        )
        hashes[long_idx] = np.array(
            [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans],
            np.uint64,
        )
        return hashes

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated words, each followed by one space, and the offsets that delimit them."""
        keep_mask = self._in_word.copy()
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = 32
        return data, offsets

    def _eight_bytes(self) -> np.ndarray:
        return np.ndarray(
            len(self.data),
            "<u8",
            np.concatenate([self.data, np.zeros(8, np.uint8)]),
            strides=1,
        )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    is_word_byte = (
        np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8) != 32
    )
    # In UTF-8, Latin-1 symbols start with C2, and typographic spaces, dashes and quotes start with E2 80.
    latin1_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero(data == 0xE2)
    punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
    is_word_byte[
        np.concatenate(
            [latin1_idx, latin1_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return is_word_byte
