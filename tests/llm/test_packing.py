import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pillarcard.llm import queries
from pillarcard.llm.packing import pack_documents
from pillarcard.llm.packing_plan import non_negative_least_squares, plan_sequences
from pillarcard.llm.tokens import Encoder
from tests.llm.corpora import make_documents_df, make_edge_case_documents, generate_text


def read_tokenizer_file(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return Encoder(read_tokenizer_file(request.param)), Tokenizer.from_str(
        read_tokenizer_file(request.param)
    )


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *"abZíà×1.,'sé😀  \n\t\r\x1c\x85\xa0\u2003\u2028\u3000\u180e",
        "<|endoftext|>",
        "'ll",
    ]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_sequences_contain_every_token_exactly_once(spark, encode, at_both_scales):
    documents = [
        (n, generate_text(n, n % 70)) for n in range(200)
    ] + make_edge_case_documents()
    sequences = (
        pack_documents(make_documents_df(spark, documents), window=96)
        .sequences(pad_id=7)
        .collect()
    )
    piece_counts = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            piece_counts[
                piece.doc_id, piece.start, tuple(ids[offset : offset + piece.length])
            ] += 1
            offset += piece.length
        assert offset == sequence.n_tokens <= 96
        assert ids[offset:] == ([] if offset.bit_count() == 1 else [7] * (96 - offset))
    encoded = [(doc_id, encode(text)) for doc_id, text in documents]
    assert piece_counts == Counter(
        (doc_id, start, tuple(ids[start : start + 96]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 96)
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(make_documents_df(spark, [])).sequences().collect() == []


def test_report_has_correct_checksums_and_low_padding(spark, medium_folder, encode):
    tokens_by_doc = {
        row.doc_id: encode(row.text)
        for row in queries.table(spark, medium_folder, "documents").collect()
    }
    sequence_lengths = defaultdict(int)
    covered_positions = defaultdict(list)
    for piece in sorted(
        queries.packed_pieces(spark, medium_folder).collect(),
        key=lambda row: row.offset,
    ):
        ids = tokens_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start :][: piece.length], "<u4")
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(ids),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
        covered_positions[piece.doc_id] += range(
            piece.start, piece.start + piece.length
        )
    assert all(
        sorted(covered_positions[doc_id]) == list(range(len(ids)))
        for doc_id, ids in tokens_by_doc.items()
    )
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) > 0.98 * 2048 * len(sequence_lengths)


def test_plan_finds_combinations_missed_by_greedy_packing():
    histogram = np.bincount([6] * 300 + [5] * 600, minlength=17)
    assert plan_sequences(histogram) == [([6, 5, 5], 300)]


@settings(deadline=None, max_examples=40)
@given(st.sampled_from([1, 7, 64, 301]), st.data())
def test_plan_uses_each_piece_exactly_once(window, data):
    histogram = np.zeros(window + 1, np.int64)
    for length, count in data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 10**11))
    ).items():
        histogram[length] = count
    used_counts = np.zeros_like(histogram)
    for lengths, repeats in plan_sequences(histogram):
        assert 0 < sum(lengths) <= window
        np.add.at(used_counts, lengths, repeats)
    assert (used_counts == histogram).all()


def test_non_negative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    matrix = rng.random((20, 50))
    target = rng.normal(1, 1, 20)
    solution = non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-6
        and np.abs(gradient[solution > 0]).max() < 1e-6
    )
