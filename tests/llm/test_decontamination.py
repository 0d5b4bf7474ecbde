import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pillarcard.llm import decontamination, queries
from pillarcard.llm.decontamination import (
    build_contamination_report,
    find_contaminated_passages,
    smith_waterman,
)
from tests.comparison import to_tuples
from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_score(item, passage):
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if item_word == passage_word else -1),
                    prev_row[i + 1] - 1,
                    row[i] - 1,
                )
            )
        best_score = max(best_score, *row)
    return best_score


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 5), max_size=30)
)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


def test_flags_edited_copies_but_not_clean_documents(spark, at_both_scales):
    item = generate_text(500, 40)
    short_item = generate_text(501, 16)
    reworded = " ".join(
        "else" if n % 4 == 3 else word for n, word in enumerate(item.split())
    )
    leaks = [
        item,
        f"“{item.upper().replace(' ', ' – ')}”",
        apply_random_edits(item, 1, 6),
        reworded,
        short_item,
    ]
    documents = [
        (n, f"{generate_text(n, 50)} {leak} {generate_text(n + 20, 50)}")
        for n, leak in enumerate(leaks)
    ]
    documents += [
        (5, f"{generate_text(5, 40_000)} {item}"),
        (None, item),
        (6, item),
        (6, item),
        (6, generate_text(6, 50)),
    ]
    documents += [(7, " ".join(item.split()[:6])), (8, " ".join(item.split()[::-1]))]
    documents += [
        (n, generate_text(n, 200)) for n in range(50, 90)
    ] + make_edge_case_documents()
    benchmark_df = make_benchmark_df(
        spark,
        [(1, item), (1, item), (2, short_item), (3, None), (4, ""), (None, "word")],
    )
    report = build_contamination_report(
        make_documents_df(spark, documents), benchmark_df
    ).collect()
    assert len(report) == len(documents)
    flagged = sorted(
        ((row.doc_id, row.item_id, row.n_leaks) for row in report if row.contaminated),
        key=str,
    )
    assert flagged == [
        (n, 2 if n == 4 else 1, 1) for n in (0, 1, 2, 3, 4, 5, 6, 6, None)
    ]


def test_finds_frequent_item_in_every_document(spark):
    item = generate_text(500, 20)
    docs_df = make_documents_df(
        spark, [(n, f"{generate_text(n, 10)} {item}") for n in range(400)]
    )
    leaks_df = find_contaminated_passages(
        docs_df, make_benchmark_df(spark, [(1, item)])
    )
    assert to_tuples(
        leaks_df.groupBy("start", "end", "score", "similarity").count()
    ) == [(10, 30, 40, 1.0, 400)]


def test_duplicated_benchmark_item_retains_all_seeds(spark):
    item = generate_text(500, 300)
    docs_df = make_documents_df(
        spark, [(n, " ".join(item.split()[15 * n : 15 * n + 15])) for n in range(20)]
    )
    leaks_df = find_contaminated_passages(
        docs_df,
        make_benchmark_df(
            spark, [(n, item.upper() if n % 2 else item) for n in range(7, 47)]
        ),
    )
    assert sorted(to_tuples(leaks_df.select("doc_id", "item_id"))) == [
        (n, 7) for n in range(20)
    ]


@pytest.mark.parametrize("n_items", [17, 300])
def test_reports_shared_passage_for_every_item(spark, n_items):
    passage = generate_text(500, 59)
    items = [
        (n, " ".join([passage, *(f"q{n}w{i}" for i in range(12))]))
        for n in range(n_items)
    ]
    reworded = " ".join(f"q5w{i}" if i % 2 else "else" for i in range(12))
    excerpts = [
        passage,
        f"{passage} {reworded}",
        items[9][1],
        " ".join(passage.split()[:6]),
    ]
    docs_df = make_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 50)} {excerpt} {generate_text(n + 20, 50)}")
            for n, excerpt in enumerate(excerpts)
        ],
    )
    expected = {
        (doc_id, n): (50, 109, 118) for doc_id in range(3) for n in range(n_items)
    }
    expected |= {(1, 5): (50, 121, 124), (2, 9): (50, 121, 142)}
    leaks_df = find_contaminated_passages(
        docs_df, make_benchmark_df(spark, items)
    ).select("doc_id", "item_id", "start", "end", "score")
    assert sorted(to_tuples(leaks_df)) == [
        (*pair, *alignment) for pair, alignment in expected.items()
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), max_size=5),
    st.lists(st.integers(0, 3), max_size=30),
    st.integers(1, 10),
)
def test_segmented_alignment_matches_full_alignment(items, passage, min_score):
    cache, passage = {}, np.array(passage)
    for item in map(np.array, items):
        expected = smith_waterman(item, passage)
        actual = decontamination.find_best_alignment(item, passage, min_score, cache)
        assert actual == expected if expected[0] >= min_score else actual[0] < min_score


def test_caches_alignment_of_shared_segment(monkeypatch):
    calls, cache = [], {}
    monkeypatch.setattr(
        decontamination,
        "smith_waterman",
        lambda *args: calls.append(args) or smith_waterman(*args),
    )
    items = [
        np.array([-n] * n + [*range(10, 40)] + [-n] * 5 + [n]) for n in range(1, 30)
    ]
    assert {
        decontamination.find_best_alignment(item, np.arange(50), 26, cache)
        for item in items
    } == {(60, 10, 40)}
    assert len(calls) == 1


def test_reports_every_occurrence_of_items_repeated_in_one_document(spark):
    items = [(n, generate_text(500 + n, 20)) for n in range(200)]
    doc_text = " ".join(text for _, text in items * 2)
    leaks_df = find_contaminated_passages(
        make_documents_df(spark, [(1, doc_text)]), make_benchmark_df(spark, items)
    )
    expected = [(20 * i, 20 * i + 20, i % 200) for i in range(400)]
    assert sorted(to_tuples(leaks_df.select("start", "end", "item_id"))) == expected


def test_empty_inputs_report_no_contamination(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        build_contamination_report(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert to_tuples(
        build_contamination_report(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        )
    ) == [(1, False, 0, 0.0, None)]


def test_report_flags_every_document_containing_benchmark_item(spark, medium_folder):
    items, documents = (
        queries.table(spark, medium_folder, name).collect()
        for name in ("benchmark", "documents")
    )

    def extract_ngrams(text):
        words = text.split()
        return {tuple(words[i : i + 8]) for i in range(len(words) - 7)}

    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    report = queries.benchmark_contamination(spark, medium_folder).collect()
    flagged = {row.doc_id for row in report if row.contaminated}
    assert flagged and flagged == {
        row.doc_id for row in documents if extract_ngrams(row.text) & benchmark_ngrams
    }
