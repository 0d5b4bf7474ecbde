import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pillarcard.llm import blocks, queries
from pillarcard.llm.arrays import build_suffix_array
from pillarcard.llm.phrase_dedup import remove_repeated_phrases
from pillarcard.llm.suffix_dedup import (
    find_longest_previous_factors,
    remove_repeated_bytes,
)
from tests.comparison import to_tuples
from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    collect_in_corpus_order,
    make_edge_case_documents,
    generate_text,
)


def brute_force_remove_repeats(documents, window, keep_first):
    """Yield the ID, length, removed ranges and retained symbols of each document."""
    counts = Counter(
        text[start : start + window]
        for _, text in documents
        for start in range(len(text) - window + 1)
    )
    seen = set()
    for doc_id, text in documents:
        removal_mask = [False] * len(text)
        for start in range(len(text) - window + 1):
            ngram = text[start : start + window]
            if ngram in seen or (counts[ngram] > 1 and not keep_first):
                removal_mask[start : start + window] = [True] * window
            seen.add(ngram)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = [
            symbol
            for symbol, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        ]
        yield doc_id, len(text), tuple((run[0], run[-1] + 1) for run in runs), retained


def tokenize_documents(docs):
    return [
        (doc_id, tuple(text.split())) for doc_id, text in collect_in_corpus_order(docs)
    ]


def collect_results(result, content_column):
    return Counter(
        (row[0], row[1], tuple(map(tuple, row.removed)), row[content_column])
        for row in result.collect()
    )


@pytest.fixture(scope="module")
def docs(spark):
    passage = generate_text(1, 60)
    original = generate_text(2, 300)
    rows = [
        (n, f"{generate_text(10 + n, n % 9)} {passage} {generate_text(200 + n, 25)}")
        for n in range(60)
    ]
    rows += [(100 + n, apply_random_edits(original, n, n)) for n in range(12)] + [
        (200 + n, generate_text(3, 45)) for n in range(40)
    ]
    return make_documents_df(spark, rows + make_edge_case_documents())


@pytest.mark.parametrize(
    ("keep_first", "group_size"), [(True, 1_000), (True, 16), (False, 16)]
)
def test_repeated_bytes_match_brute_force(docs, keep_first, group_size):
    result = remove_repeated_bytes(
        docs, keep_first=keep_first, block_bytes=50_000, group_size=group_size
    )
    expected = brute_force_remove_repeats(
        collect_in_corpus_order(docs), 200, keep_first
    )
    assert collect_results(result, "kept") == Counter(
        (*row[:3], bytes(row[3])) for row in expected
    )


@pytest.mark.parametrize("group_size", [1_000, 16])
def test_repeated_phrases_match_brute_force(docs, group_size):
    result = remove_repeated_phrases(
        docs, keep_spacing=False, block_bytes=50_000, group_size=group_size
    )
    expected = brute_force_remove_repeats(tokenize_documents(docs), 20, keep_first=True)
    assert collect_results(result, "text") == Counter(
        (*row[:3], b" ".join(row[3]).decode()) for row in expected
    )


def test_task_can_process_multiple_blocks(docs, monkeypatch):
    monkeypatch.setattr(blocks, "_TASKS_PER_CORE", 1)
    expected = brute_force_remove_repeats(
        collect_in_corpus_order(docs), 200, keep_first=True
    )
    result = remove_repeated_bytes(docs, block_bytes=5_000)
    assert collect_results(result, "kept") == Counter(
        (*row[:3], bytes(row[3])) for row in expected
    )


def test_two_letter_alphabet_with_frequent_collisions_matches_brute_force(spark):
    rng = random.Random(5)
    docs = make_documents_df(
        spark,
        [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(80)],
    )
    expected = brute_force_remove_repeats(
        collect_in_corpus_order(docs), 23, keep_first=True
    )
    result = remove_repeated_bytes(docs, 23, group_size=40)
    assert collect_results(result, "kept") == Counter(
        (*row[:3], bytes(row[3])) for row in expected
    )
    expected = brute_force_remove_repeats(tokenize_documents(docs), 12, keep_first=True)
    result = remove_repeated_phrases(docs, 12, keep_spacing=False, group_size=40)
    assert collect_results(result, "text") == Counter(
        (*row[:3], b" ".join(row[3]).decode()) for row in expected
    )


def test_periodic_texts_of_varying_length_keep_only_first_occurrence(spark):
    docs = make_documents_df(spark, [(n, "la " * (20 + n)) for n in range(500)])
    result = remove_repeated_phrases(docs, keep_spacing=False)
    assert to_tuples(result.filter("text != ''").select("doc_id", "text")) == [
        (0, " ".join(["la"] * 20))
    ]


def test_deduplicated_text_preserves_spacing_and_replaces_invalid_utf8(spark):
    docs = make_documents_df(
        spark,
        [
            (1, "one two three é"),
            (2, " new\n\none  two\tthree end\n"),
            (3, "x\none two three è"),
        ],
    )
    assert dict(
        to_tuples(remove_repeated_phrases(docs, 3).select("doc_id", "text"))
    ) == {
        1: "one two three é",
        2: " new\n\nend\n",
        3: "x\nè",
    }
    assert (
        remove_repeated_bytes(docs, 10).filter("doc_id = 3").first().text == "x\n\ufffd"
    )


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_phrases])
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_reports_match_brute_force(spark, small_folder):
    docs = queries.table(spark, small_folder, "documents")
    assert Counter(to_tuples(queries.repeated_bytes(spark, small_folder))) == Counter(
        (
            doc_id,
            size,
            size - len(retained),
            len(runs),
            hashlib.sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, size, runs, retained in brute_force_remove_repeats(
            collect_in_corpus_order(docs), 200, keep_first=False
        )
    )
    assert Counter(to_tuples(queries.repeated_phrases(spark, small_folder))) == Counter(
        (
            doc_id,
            size,
            size - len(retained),
            hashlib.sha256(b" ".join(retained)).hexdigest(),
        )
        for doc_id, size, _, retained in brute_force_remove_repeats(
            tokenize_documents(docs), 20, keep_first=True
        )
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=200),
    st.integers(1, 20),
    st.randoms(),
)
def test_suffix_order_and_previous_factors(symbols, depth, rng):
    starts = np.arange(len(symbols) - depth + 1)
    suffix_array, boundaries = build_suffix_array(np.array(symbols), starts, depth)
    prefixes = [symbols[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    positions = np.array(rng.sample(range(len(starts)), len(starts)))
    for index, source in enumerate(
        find_longest_previous_factors(positions, boundaries)
    ):
        earlier_matches = [
            n
            for n in starts
            if prefixes[n] == prefixes[index] and positions[n] < positions[index]
        ]
        assert source in (earlier_matches or [-1])
