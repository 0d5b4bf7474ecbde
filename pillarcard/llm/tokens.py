"""Batch encoding of texts to token ids."""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pillarcard.llm.arrays import (
    TextArray,
    to_binary_array,
    sizes_to_offsets,
    iter_chunk_ranges,
    get_bytes_and_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 400_000
_MERGED_BYTES = 1_000

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]
# Byte-level vocabularies map the space and non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 256 + np.arange(len(_NON_PRINTABLE_BYTES))
_NULL_BYTE = chr(_BYTE_TO_UNICODE[0])
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


class Encoder:
    """Encodes texts using a `tokenizers` JSON definition, without adding special tokens.

    A plain byte-level tokenizer never merges a word with the whitespace or punctuation after it, so texts are split at
    those boundaries and each distinct word is encoded once. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                not token.rstrip and re.fullmatch(r"<[^\s.,]+", token.content)
                for token in added_tokens
            )
            and [token for token in tokenizer.get_vocab() if _NULL_BYTE in token]
            == [_NULL_BYTE]
        )
        self._merger = Tokenizer(tokenizer.model)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids, offsets = get_bytes_and_offsets(self._encoded(texts))
            return ids.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = _find_token_boundaries(data, text_offsets)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        ids, offsets = get_bytes_and_offsets(
            self._looked_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _looked_up(self, words: pa.Array) -> pa.Array:
        cache_indices = np.full(len(words), -1)
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        cache_indices[np.concatenate([misses[is_plain], misses[~is_plain]])] = len(
            self._words
        ) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids, self._merged(plain_words), self._encoded(other_words)]
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, plain_words, other_words])[
                :_WORD_CACHE_SIZE
            ],
            ids[:_WORD_CACHE_SIZE],
        )
        return ids.take(cache_indices)

    def _encoded(self, texts: TextArray) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
            sizes_to_offsets(list(map(len, ids))),
        )

    def _merged(self, words: pa.Array) -> pa.Array:
        """Encode words that the pre-tokenizer would not split, at a third of the cost of the full pipeline.

        The words are passed directly to the BPE model in chunks, separated by a null byte, which is never merged.
        """
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(words, "", "\0")
        )
        mapped_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        chunks = [
            mapped_text[offsets[start] : offsets[end]]
            for start, end in iter_chunk_ranges(offsets[:-1], _MERGED_BYTES)
        ]
        ids = np.fromiter(
            chain.from_iterable(
                self._merger.encode_batch_fast([chunk])[0].ids for chunk in chunks
            ),
            TOKEN_ID_DTYPE,
        )
        separators = np.flatnonzero(ids == self._merger.token_to_id(_NULL_BYTE))
        return to_binary_array(
            np.delete(ids, separators),
            np.append(0, separators - np.arange(len(separators))),
        )


def _find_token_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus offsets within the texts that are guaranteed to be token boundaries."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 32) - np.uint8(97) < 26
    space_starts = (
        np.flatnonzero(((data[2:] == 32) | (data[2:] == 10)) & (data[1:-1] > 32)) + 2
    )
    is_boundary[space_starts], after_multibyte = (
        True,
        space_starts[data[space_starts - 1] > 127],
    )
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1],
        _MULTIBYTE_SPACE_SUFFIXES,
    )
    after_line_feed = is_boundary[:-2] & (data[:-1] == 10) & is_letter[1:]
    before_punctuation = is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[1:-1] |= after_line_feed | before_punctuation
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
