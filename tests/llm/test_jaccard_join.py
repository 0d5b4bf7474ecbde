import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from pillarcard.llm import queries
from pillarcard.llm.components import connected_components
from pillarcard.llm.corpus import materialize_to_parquet
from pillarcard.llm.jaccard_join import JoinSettings, near_duplicates
from tests.comparison import to_tuples
from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    collect_in_corpus_order,
    make_edge_case_documents,
    generate_text,
)


def brute_force_jaccard_join(docs_df, shingle_size=5, threshold_pct=80):
    """Return a Counter of (doc_id, n_shingles, component_id, kept) and the edge count between distinct shingle sets."""
    ids, texts = zip(*collect_in_corpus_order(docs_df), strict=True)
    shingle_sets = [
        frozenset(
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        )
        for words in (text.lower().split() for text in texts)
    ]
    components, edges = list(range(len(ids))), set()
    for a, b in combinations(range(len(ids)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            edges.add(frozenset({shingle_sets[a], shingle_sets[b]}))
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    rows = [
        (ids[n], len(shingle_sets[n]), ids[component], n == component)
        for n, component in enumerate(components)
    ]
    return Counter(rows), sum(len(edge) == 2 for edge in edges)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    base_words = generate_text(1, 400).split()
    texts = [apply_random_edits(generate_text(2, 150), n, n % 6) for n in range(90)] + [
        generate_text(3, 40)
    ] * 30
    texts += [" ".join(base_words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [
        f"{generate_text(4, 60)} {generate_text(100 + n, n % 15)}" for n in range(45)
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "b c d e f g h i j",
        "É b c",
        "é b c",
        "é B\nC",
    ]
    rng.shuffle(texts)
    return make_documents_df(spark, list(enumerate(texts)) + make_edge_case_documents())


def test_groups_match_brute_force(docs):
    result_df = near_duplicates(docs).documents.select(
        "doc_id", "n_shingles", "component_id", "kept"
    )
    assert Counter(to_tuples(result_df)) == brute_force_jaccard_join(docs)[0]


@pytest.mark.parametrize(("length", "percent"), [(5, 80), (2, 60)])
def test_finds_all_edges_with_combinations_and_small_tiles(
    docs, scaled_out, length, percent
):
    settings = JoinSettings(
        length,
        percent / 100,
        class_limits=(3, 8),
        tile_tokens=3_000,
        block_bytes=60_000,
    )
    result, (expected_rows, n_edges) = near_duplicates(
        docs, settings, every_link=True
    ), brute_force_jaccard_join(docs, length, percent)
    assert (
        Counter(
            to_tuples(
                result.documents.select("doc_id", "n_shingles", "component_id", "kept")
            )
        )
        == expected_rows
    )
    assert result.links.count() == n_edges


def test_large_near_duplicate_group_avoids_quadratic_edge_count(spark):
    result = near_duplicates(
        make_documents_df(
            spark, [(n, f"{generate_text(1, 200)} {n}") for n in range(1_500)]
        )
    )
    assert result.links.count() == 1_499
    assert to_tuples(result.documents.select("component_id").distinct()) == [(0,)]


def test_empty_input_returns_empty_result(spark):
    assert near_duplicates(make_documents_df(spark, [])).documents.collect() == []


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(2).sample(range(60), 60)
    edges_df = spark.createDataFrame([*pairwise(nodes), (70, 71)], "a long, b long")
    assert dict(
        to_tuples(connected_components(edges_df, materialize_to_parquet))
    ) == dict.fromkeys(range(1, 60), 0) | {71: 70}


def test_report_matches_brute_force(spark, small_folder):
    expected, _ = brute_force_jaccard_join(
        queries.table(spark, small_folder, "documents")
    )
    assert sorted(
        to_tuples(queries.near_duplicate_groups(spark, small_folder))
    ) == sorted(row[:3] for row in expected)
