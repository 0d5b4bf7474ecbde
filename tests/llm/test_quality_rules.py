import base64
import random
from collections import Counter

import pytest

from pillarcard.llm import queries
from pillarcard.llm.quality_rules import (
    CompressionBands,
    QualityRules,
    fit_compression_bands,
    evaluate_quality,
)
from tests.comparison import to_tuples
from tests.llm.corpora import (
    make_documents_df,
    collect_in_corpus_order,
    make_edge_case_documents,
    generate_text,
)


def brute_force_quality_metrics(doc_id, text):
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split()]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    metrics = (
        len(words),
        len(b"".join(words).decode()),
        sum(map(text.count, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *metrics,
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_match_brute_force(spark):
    half_repeated = " ".join([*map(str, range(15))] * 2 + [f"w{n}" for n in range(30)])
    docs = make_documents_df(
        spark,
        [
            (1, "a b\na b\n \n \na b \n<#>"),
            (2, "x x x x"),
            (3, half_repeated),
            *make_edge_case_documents(),
        ],
    )
    expected = Counter(
        brute_force_quality_metrics(*document)
        for document in collect_in_corpus_order(docs)
    )
    result = evaluate_quality(docs).collect()
    assert Counter(tuple(row)[:7] for row in result) == expected
    assert not any(row.kept for row in result if row.base_failed)


def test_each_rule_rejects_text_with_expected_reason(spark):
    noise = base64.b85encode(random.Random(1).randbytes(3_000)).decode()
    texts = {
        None: generate_text(1, 900),
        "too_short": generate_text(2, 49),
        "repeated_words": "buy it now " * 40,
        "repetitive": " ".join(
            f"item-of-the-long-catalogue-{n:05d}" for n in range(400)
        ),
        "incompressible": " ".join(
            noise[start : start + 40] for start in range(0, len(noise), 40)
        ),
        "odd_chunks": generate_text(3, 2_000)
        + " ".join(f"item-of-the-long-catalogue-{n:05d}" for n in range(600)),
    }
    result = evaluate_quality(
        make_documents_df(spark, list(enumerate(texts.values()))),
        QualityRules(bands=CompressionBands()),
    ).orderBy("doc_id")
    assert to_tuples(result.select("reason", "kept")) == [
        (reason, reason is None) for reason in texts
    ]


def test_compression_bands_vary_by_length_and_ignore_duplicates(spark):
    documents = [
        (n, generate_text(n, size)) for size in (150, 1_200) for n in range(60)
    ]
    bands = fit_compression_bands(make_documents_df(spark, documents))
    assert CompressionBands().limits(1_024)[0] < bands.limits(1_024)[0]
    assert bands.limits(8_192)[0] < bands.limits(1_024)[0]
    assert (
        fit_compression_bands(make_documents_df(spark, documents + documents[:1] * 500))
        == bands
    )
    assert (
        evaluate_quality(make_documents_df(spark, documents), QualityRules(bands=bands))
        .filter("NOT kept")
        .count()
        == 0
    )


@pytest.mark.parametrize(
    "sizes",
    [
        [150] * 60 + [1_200] * 60,
        [150] * 60,
        range(100, 2_100, 25),
        range(300, 1_500, 30),
    ],
    ids=[
        "two filled classes",
        "one filled class",
        "only thin classes",
        "a small corpus",
    ],
)
def test_length_outlier_is_rejected_only_if_repetitive(spark, sizes):
    # Synthetic text: the repeats are too far apart to be detected within a chunk and cover under half of the words.
    repetitive_text = " ".join(
        f"{generate_text(300 + n, 600)} {generate_text(299, 400)}" for n in range(20)
    )
    documents = [(n, generate_text(n, size)) for n, size in enumerate(sizes)] + [
        (-1, repetitive_text),
        (-2, generate_text(298, 40_000)),
    ]
    rejected_df = evaluate_quality(make_documents_df(spark, documents)).filter(
        "NOT kept"
    )
    assert to_tuples(rejected_df.select("doc_id", "reason")) == [(-1, "repetitive")]


def test_empty_input_returns_empty_result(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_report_keeps_documents_labelled_high_quality(spark, medium_folder):
    result = queries.quality_verdicts(spark, medium_folder).collect()
    documents = collect_in_corpus_order(
        queries.table(spark, medium_folder, "documents")
    )
    assert sorted(tuple(row)[:7] for row in result) == [
        brute_force_quality_metrics(*document) for document in documents
    ]
    high_quality_ids = {
        row.doc_id
        for row in queries.table(spark, medium_folder, "labels").collect()
        if row.quality
    }
    kept_flags = [
        row.kept
        for row in result
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags)
