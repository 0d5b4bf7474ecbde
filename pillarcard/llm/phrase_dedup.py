"""Phrase-level deduplication with Aho-Corasick automata.

The first stage verifies repeated phrases by exact word comparison and records the first occurrence of each. It needs
only two copies of a phrase per document block, regardless of how often the phrase occurs. The phrase dictionary grows
with the corpus, so it is sharded rather than broadcast: each block receives only the repeated phrases it contains.
The block compiles them into automata and scans its full documents to locate every occurrence.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pillarcard.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    sizes_to_offsets,
    run_start_mask,
    merge_ranges,
    uncovered_mask,
    find_segment_indices,
    iter_chunk_ranges,
    to_struct_list_array,
    build_suffix_array,
    get_bytes_and_offsets,
)
from pillarcard.llm.blocks import BLOCK_BYTES, Blocks, add_serial_numbers
from pillarcard.llm.fragments import (
    GROUP_SIZE,
    POSITION_COLUMNS,
    RepeatSearch,
    Shard,
    slice_byte_ranges,
    rank_positions,
)

_SHARD_BYTES = 300_000
# An automaton uses about 80 bytes of memory per byte of phrase text.
_AUTOMATON_BYTES = 1_500_000
_MATCH_BATCH_SIZE = 250_000


def remove_repeated_phrases(
    docs: DataFrame,
    min_words: int = 20,
    keep_spacing: bool = True,
    block_bytes: int = BLOCK_BYTES // 2,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Remove every word covered by a phrase of `min_words` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input; occurrences may overlap and may be in the same document. Occurrences are ordered by `doc_id`, then by start
    position. Null ids sort last, rows with the same id are ordered by text hash, and exactly one of a set of duplicate
    rows counts as first. A null text has no words, and texts are never truncated.

    Returns one row per input row with `doc_id`, `n_words`, the maximal `removed` word ranges and the remaining `text`.
    With `keep_spacing`, the whitespace after each remaining word is preserved; otherwise words are joined by single
    spaces with no leading or trailing whitespace. `block_bytes` and `group_size` only affect task size.
    """
    blocks = Blocks.of_documents(docs, block_bytes)
    search = RepeatSearch(
        _WordSequence,
        min_words,
        _find_repeated_phrases,
        _SHARD_BYTES,
        group_size,
        copies_per_block=2,
    )
    schema = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, text string"
    return blocks.map_with(
        search.run(blocks), partial(_remove_duplicate_ranges, keep_spacing), schema
    )


class _WordSequence(TokenizedTexts):
    @cached_property
    def line(self) -> tuple[np.ndarray, np.ndarray]:
        return self.spaced()

    def codes(self) -> np.ndarray:
        return to_binary_array(*self.line).dictionary_encode().indices.to_numpy()

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        data, offsets = self.line
        return slice_byte_ranges(data, offsets[starts], offsets[ends])


def _find_repeated_phrases(shard: Shard) -> tuple[pa.Table, np.ndarray]:
    """Return a shard's repeated phrases with their first-occurrence positions, and a mask of duplicate windows."""
    windows = shard.windows
    position_order = np.argsort(shard.corpus_positions())
    order, is_group_start = build_suffix_array(
        shard.symbols.codes(), windows[position_order], shard.window
    )
    order = position_order[order]
    origins = np.empty_like(windows)
    origins[order] = windows[order[is_group_start]][np.cumsum(is_group_start) - 1]
    is_duplicate = origins != windows

    # Merge consecutive windows into one longer phrase when their first occurrences are also consecutive.
    duplicates = windows[is_duplicate]
    origins = origins[is_duplicate]
    is_start = run_start_mask(duplicates - np.arange(len(duplicates))) | run_start_mask(
        duplicates - origins
    )
    # Limit the number of distinct phrase lengths, since periodic text matches a phrase of every length at every word.
    is_start = (
        np.arange(len(duplicates)) - np.flatnonzero(is_start)[np.cumsum(is_start) - 1]
    ) % shard.window == 0
    ends = duplicates[np.roll(is_start, -1)] + shard.window
    return (
        shard.findings(
            duplicates[is_start], ends, with_text=True, origins=origins[is_start]
        ),
        is_duplicate,
    )


def _iter_phrase_matches(
    words: _WordSequence, phrases: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the phrase index and end word offset of every match in the concatenated texts, in bounded batches."""
    data, offsets = words.line
    haystack = " " + data.tobytes().decode("latin-1")
    for chunk_start, chunk_end in iter_chunk_ranges(
        get_bytes_and_offsets(phrases["text"])[1][:-1], _AUTOMATON_BYTES
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_id, phrase in enumerate(
            phrases["text"][chunk_start:chunk_end].to_pylist(), chunk_start
        ):
            automaton.add_word(" " + phrase.decode("latin-1"), phrase_id)
        automaton.make_automaton()
        matches = automaton.iter(haystack)
        while len(
            batch := np.fromiter(
                chain.from_iterable(islice(matches, _MATCH_BATCH_SIZE)), np.int64
            )
        ):
            yield batch[1::2], np.searchsorted(offsets, batch[::2])
        del matches, automaton


def _find_duplicate_ranges(
    block: pa.Table, words: _WordSequence, phrases: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged word ranges covering every occurrence of a phrase after its first.

    Offsets include one padding position between documents so that ranges are not merged across documents.
    """
    phrases = phrases.take(np.argsort(rank_positions(phrases))).combine_chunks()
    text_codes = phrases["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    phrases = phrases.take(np.unique(text_codes, return_index=True)[1])
    dup_starts = dup_ends = np.zeros(0, np.int64)
    for phrase_ids, ends in _iter_phrase_matches(words, phrases):
        starts = ends - phrases["length"].to_numpy()[phrase_ids]
        rows = find_segment_indices(words.bounds, starts)
        positions = (
            block.select(POSITION_COLUMNS[:-1])
            .take(rows)
            .append_column("start", pa.array(starts - words.bounds[rows]))
        )
        ranks = rank_positions(
            pa.concat_tables(
                [phrases.select(POSITION_COLUMNS), positions], promote_options="default"
            )
        )
        is_duplicate = (ranks[len(phrases) :] > ranks[phrase_ids]) & (
            ends <= words.bounds[rows + 1]
        )
        dup_starts, dup_ends = merge_ranges(
            np.append(dup_starts, (starts + rows)[is_duplicate]),
            np.append(dup_ends, (ends + rows)[is_duplicate]),
        )
    return dup_starts, dup_ends


def _remove_duplicate_ranges(
    keep_spacing: bool, block: pa.Table, phrases: pa.Table
) -> pa.Table:
    block = add_serial_numbers(block)
    words = _WordSequence(block["text"])
    starts, ends = _find_duplicate_ranges(block, words, phrases)
    padded_bounds = words.bounds + np.arange(len(words.bounds))
    rows = find_segment_indices(padded_bounds, starts)
    range_offsets = np.searchsorted(starts, padded_bounds)

    if keep_spacing:
        data = words.data
        offsets = np.append(words.starts, len(words.data))
        bounds = words.text_bounds
        byte_starts = offsets[starts - rows]
        byte_ends = np.minimum(offsets[ends - rows], bounds[rows + 1] - 1)
    else:
        data, offsets = words.line
        byte_starts = offsets[starts - rows]
        byte_ends = offsets[ends - rows]
        bounds = offsets[words.bounds]
    remaining = data[uncovered_mask(byte_starts, byte_ends, len(data))]
    bounds = bounds - sizes_to_offsets(byte_ends - byte_starts)[range_offsets]
    columns = {
        "doc_id": block["doc_id"],
        "n_words": np.diff(words.bounds),
        "removed": to_struct_list_array(
            range_offsets,
            start=starts - padded_bounds[rows],
            end=ends - padded_bounds[rows],
        ),
        # In both spacing modes, each text ends with one extra separator byte that must be dropped.
        "text": slice_byte_ranges(
            remaining, bounds[:-1], np.maximum(bounds[1:] - 1, bounds[:-1])
        ).view(pa.string()),
    }
    return pa.table(columns)
