"""Group identical windows of a corpus into small groups without shuffling one row per window.

Each window is keyed by an anchor (minimizer): the n-gram within it that has the smallest hash. Identical windows
therefore have the same anchor. Adjacent windows usually share an anchor and are shuffled as a single text fragment.
A fragment whose anchor occurs only once in the corpus cannot contain a duplicate and is not shuffled.

A skewed anchor with too many fragments for one group is salted across several groups. Each group resolves its local
duplicates, and its first occurrences go through another pass with the whole window as the anchor. Each additional
pass divides the number of copies of a window by the group size, and no duplicate is missed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarcard.llm.arrays import (
    TextArray,
    sizes_to_offsets,
    run_start_mask,
    hash_ngrams,
    find_segment_indices,
    iter_chunk_ranges,
    expand_ranges,
    find_true_runs,
    mix64,
    get_bytes_and_offsets,
)
from pillarcard.llm.blocks import ROW_BITS, Blocks, CountLookup, add_serial_numbers
from pillarcard.llm.corpus import materialize_to_parquet

GROUP_SIZE = 1_000

# Columns that identify a position in the corpus and define its sort order (null ids last).
POSITION_COLUMNS = ["doc_id", "text_hash", "serial", "start"]
_POSITION_SCHEMA = ", ".join(f"{name} long" for name in POSITION_COLUMNS)

_FRAGMENT_SCHEMA = (
    f"block int, {_POSITION_SCHEMA}, text binary, route int, salted boolean"
)
_FINDING_SCHEMA = (
    f"block int, {_POSITION_SCHEMA}, length long, text binary, pending boolean"
)
_WINDOWS_PER_PASS = 1 << 15
_WINDOWS_PER_FRAGMENT = 512


class SymbolSequence(Protocol):
    """Texts concatenated into a single sequence of symbols, such as bytes or words."""

    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a hash per symbol that is consistent across tasks."""

    def codes(self) -> np.ndarray:
        """Return a small integer code per symbol, collision-free within these texts."""

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given symbol ranges as binary strings."""


SymbolEncoder = Callable[[TextArray], SymbolSequence]


class Shard:
    """Complete fragment groups, concatenated. `windows` holds the start offset of every full window."""

    def __init__(self, fragments: pa.Table, alphabet: SymbolEncoder, window: int):
        self.fragments, self.window = fragments, window
        self.symbols = alphabet(fragments["text"])
        self._sizes = np.diff(self.symbols.bounds) - window + 1
        self.windows = expand_ranges(self.symbols.bounds[:-1], self._sizes)

    def corpus_positions(self) -> np.ndarray:
        """Return the rank of each window in corpus order."""
        order = np.argsort(rank_positions(self.fragments))
        first_ranks = np.empty(len(order), np.int64)
        first_ranks[order] = sizes_to_offsets(self._sizes[order])[:-1]
        return expand_ranges(first_ranks, self._sizes)

    def covered_by(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol range covered by each run of consecutive windows."""
        mask = np.zeros(self.symbols.bounds[-1], bool)
        mask[windows] = True
        starts, ends = find_true_runs(mask)
        return starts, ends + self.window - 1

    def findings(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        with_text: bool,
        origins: np.ndarray | None = None,
    ) -> pa.Table:
        """Convert ranges to rows keyed by source block, taking positions from `origins` (default: `starts`)."""
        bounds = self.symbols.bounds
        origins = starts if origins is None else origins
        rows = find_segment_indices(bounds, origins)
        positions = self.fragments.select(POSITION_COLUMNS).take(rows)
        columns = {
            "block": (
                self.fragments["serial"].to_numpy()[
                    find_segment_indices(bounds, starts)
                ]
                >> ROW_BITS
            ).astype(np.int32),
            **{name: positions[name] for name in POSITION_COLUMNS},
            "start": positions["start"].to_numpy() + origins - bounds[rows],
            "length": ends - starts,
            "text": (
                self.symbols.cut(starts, ends)
                if with_text
                else pa.nulls(len(starts), pa.binary())
            ),
        }
        return pa.table(columns)


@dataclass(frozen=True)
class RepeatSearch:
    """A search for windows of `window` symbols that occur more than once.

    `examine` is called on shards of about `shard_bytes` bytes. It returns its findings and a mask of the windows that
    have an earlier copy in the shard. If `copies_per_block` is set, each block emits at most that many copies of a
    fragment, keeping the earliest.
    """

    alphabet: SymbolEncoder
    window: int
    examine: Callable[[Shard], tuple[pa.Table, np.ndarray]]
    shard_bytes: int
    group_size: int = GROUP_SIZE
    copies_per_block: int | None = None

    def run(self, documents: Blocks) -> DataFrame:
        """Run the search and return the union of the findings from all shards."""
        if self.window < 2 or self.group_size < 8:
            raise ValueError(
                "A window needs at least two symbols, and a group room for eight fragments"
            )
        pieces = documents
        gram = -(-self.window // 3)
        copies = self.copies_per_block
        pass_results = []
        while True:
            fragments = pieces.map_with_counts(
                partial(_compute_anchors, self.alphabet, self.window, gram),
                partial(
                    _split_into_fragments,
                    self.alphabet,
                    self.window,
                    gram,
                    self.group_size,
                    copies,
                    pieces.count,
                ),
                _FRAGMENT_SCHEMA,
            )
            process_block = partial(
                _process_shards,
                self.alphabet,
                self.window,
                self.examine,
                self.shard_bytes,
            )
            findings = materialize_to_parquet(
                Blocks(fragments, pieces.count).map(process_block, _FINDING_SCHEMA)
            )
            pass_results.append(findings.filter(~F.col("pending")).drop("pending"))
            pending = findings.filter("pending")
            if not (
                pending_bytes := pending.agg(F.sum(F.octet_length("text"))).first()[0]
            ):
                return reduce(DataFrame.unionByName, pass_results)
            # Use small blocks, since individual windows take far more space than their source text.
            n_blocks = max(
                pending_bytes >> 19,
                pending.sparkSession.sparkContext.defaultParallelism,
            )
            block = F.pmod(F.xxhash64("serial", "start"), F.lit(n_blocks)).cast("int")
            pieces = Blocks(
                pending.select(block.alias("block"), *POSITION_COLUMNS, "text"),
                n_blocks,
            )
            gram, copies = self.window, None


def rank_positions(positions: pa.Table) -> np.ndarray:
    """Return the dense rank of each position in corpus order."""
    doc_ids = positions["doc_id"]
    keys = [
        column.to_numpy()
        for column in (
            doc_ids.is_null(),
            doc_ids.fill_null(0),
            *(positions[name] for name in POSITION_COLUMNS[1:]),
        )
    ]
    order = np.lexsort(keys[::-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(
        np.any([run_start_mask(key[order]) for key in keys], axis=0)
    )
    return ranks


def slice_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    buffer = data.tobytes()
    return pa.array(
        [
            buffer[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ],
        pa.binary(),
    )


def _find_anchor_runs(
    symbols: SymbolSequence, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end, anchor and anchor occurrences (capped at 2) of each run of windows sharing an anchor."""
    hashes = symbols.hashes()
    bounds = symbols.bounds
    grams_per_window = window - gram + 1
    offsets = np.arange(_WINDOWS_PER_PASS + window, dtype=np.uint64)
    offset_mask = np.uint64((1 << len(offsets).bit_length()) - 1)
    chunks = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for chunk_start in range(0, len(hashes) - window + 1, _WINDOWS_PER_PASS):
        gram_hashes = hash_ngrams(
            hashes[chunk_start : chunk_start + _WINDOWS_PER_PASS + window - 1], gram
        )
        rolling_min = gram_hashes & ~offset_mask | offsets[: len(gram_hashes)]
        width = 1
        while width < grams_per_window:
            step = min(width, grams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        starts = np.flatnonzero(run_start_mask(rolling_min))
        minimizers = gram_hashes[(rolling_min[starts] & offset_mask).view(np.int64)]
        run_starts = np.flatnonzero(
            run_start_mask(minimizers) | run_start_mask(starts // _WINDOWS_PER_FRAGMENT)
        )
        chunks.append(
            (
                chunk_start + starts[run_starts],
                minimizers[run_starts],
                np.minimum(np.diff(run_starts, append=len(starts)), 2),
            )
        )
    starts, anchors, occurrences = map(np.concatenate, zip(*chunks, strict=True))

    # The texts were processed as one sequence, so drop the windows that cross a text boundary.
    valid_ends = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    splits = np.sort(np.concatenate([starts, bounds, valid_ends]))
    splits = splits[run_start_mask(splits)]
    valid = np.flatnonzero(
        splits[:-1] < valid_ends[find_segment_indices(bounds, splits[:-1])]
    )
    run_indices = find_segment_indices(starts, splits[valid])
    return (
        splits[valid],
        splits[valid + 1],
        mix64(anchors[run_indices]),
        occurrences[run_indices],
    )


def _compute_anchors(
    alphabet: SymbolEncoder, window: int, gram: int, pieces: pa.Table
) -> np.ndarray:
    _, _, anchors, occurrences = _find_anchor_runs(
        alphabet(_sort_by_position(pieces)["text"]), window, gram
    )
    return np.repeat(anchors, occurrences)


def _sort_by_position(pieces: pa.Table) -> pa.Table:
    if "start" not in pieces.column_names:
        return add_serial_numbers(pieces).append_column(
            "start", pa.array(np.zeros(len(pieces), np.int64))
        )
    return pieces.take(np.argsort(rank_positions(pieces)))


def _split_into_fragments(
    alphabet: SymbolEncoder,
    window: int,
    gram: int,
    group_size: int,
    copies: int | None,
    n_blocks: int,
    pieces: pa.Table,
    counts_of: CountLookup,
) -> pa.Table:
    pieces = _sort_by_position(pieces)
    symbols = alphabet(pieces["text"])
    starts, ends, anchors, _ = _find_anchor_runs(symbols, window, gram)
    counts = counts_of(anchors)
    starts, ends, anchors, counts = (
        values[counts > 1] for values in (starts, ends, anchors, counts)
    )
    rows = find_segment_indices(symbols.bounds, starts)
    positions = pieces.select(POSITION_COLUMNS).take(rows)
    offsets = positions["start"].to_numpy() + starts - symbols.bounds[rows]
    salt_hashes = mix64(
        mix64(positions["serial"].to_numpy().view(np.uint64)) + offsets.view(np.uint64)
    )
    partition_keys = mix64(
        anchors + salt_hashes % (-(-counts // group_size)).view(np.uint64)
    )
    columns = {
        "block": (partition_keys % np.uint64(n_blocks)).astype(np.int32),
        **{name: positions[name] for name in POSITION_COLUMNS},
        "start": offsets,
        "text": symbols.cut(starts, ends + window - 1),
        "route": (partition_keys >> np.uint64(48)).astype(np.int32),
        "salted": counts > group_size,
    }
    fragments = pa.table(columns)
    if copies:
        text_codes = columns["text"].dictionary_encode().indices.to_numpy()
        order = np.argsort(text_codes, kind="stable")
        earlier_copies = np.arange(len(order)) - np.searchsorted(
            text_codes[order], text_codes[order]
        )
        fragments = fragments.take(order[earlier_copies < copies])
    return fragments


def _process_shards(
    alphabet: SymbolEncoder,
    window: int,
    examine: Callable,
    shard_bytes: int,
    fragments: pa.Table,
) -> pa.Table:
    fragments = fragments.sort_by("route").combine_chunks()
    group_bounds = np.append(
        np.flatnonzero(run_start_mask(fragments["route"].to_numpy())), len(fragments)
    )
    offsets = get_bytes_and_offsets(fragments["text"])[1]
    results = []
    for start, end in iter_chunk_ranges(offsets[group_bounds[:-1]], shard_bytes):
        shard = Shard(
            fragments.slice(
                group_bounds[start], group_bounds[end] - group_bounds[start]
            ),
            alphabet,
            window,
        )
        findings, has_earlier_copy = examine(shard)
        results.append(
            findings.append_column("pending", pa.repeat(False, len(findings)))
        )
        if (is_salted := shard.fragments["salted"].to_numpy()).any():
            first_copies = shard.windows[~has_earlier_copy]
            pending = shard.findings(
                *shard.covered_by(
                    first_copies[
                        is_salted[
                            find_segment_indices(shard.symbols.bounds, first_copies)
                        ]
                    ]
                ),
                True,
            )
            results.append(
                pending.append_column("pending", pa.repeat(True, len(pending)))
            )
    return pa.concat_tables(results).combine_chunks()
