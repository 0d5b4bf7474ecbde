import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pillarcard.llm import queries
from pillarcard.llm.corpus import materialize_to_parquet
from pillarcard.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from pillarcard.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import make_documents_df, make_edge_case_documents, generate_text


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_quality_model_estimates_prior_and_classifies_without_negative_examples(spark):
    # Deliberately corrupt 30% of the documents.
    corruptions = {
        0: lambda text: text.upper(),
        1: lambda text: text.replace(" ", " ## "),
        2: lambda text: text[:40] * 30,
    }
    docs_df = make_documents_df(
        spark,
        [
            (n, corruptions.get(n % 10, str)(generate_text(n, 60 + n % 90)))
            for n in range(1_500)
        ],
    )
    features_df = materialize_to_parquet(extract_text_features(docs_df))
    model = fit_quality_model(
        features_df,
        docs_df.filter("doc_id % 10 > 2 AND doc_id < 700"),
        max_examples=1_000,
    )
    assert model.prior == pytest.approx(0.7, abs=0.05)
    scores = to_tuples(
        features_df.filter("doc_id >= 700").select(
            "doc_id", model.score(F.col("features"))
        )
    )
    assert (
        np.mean([(score >= 0.7) == (doc_id % 10 > 2) for doc_id, score in scores])
        > 0.98
    )


def test_score_quality_handles_edge_cases(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    scores = to_tuples(
        score_quality(
            docs_df,
            make_documents_df(spark, [(1005, ""), (1005, ""), (1006, ""), (None, "")]),
        )
    )
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len({score for doc_id, score in scores if doc_id in (1000, 1001)}) == 1
    assert {
        score
        for _, score in to_tuples(score_quality(docs_df, make_documents_df(spark, [])))
    } == {0.5}
    assert score_quality(make_documents_df(spark, []), docs_df).collect() == []


def test_locates_toxic_sentences_from_document_labels(spark):
    # Nonsense words stand in for toxic terms.
    toxic_words = ["grobnik", "zwurfle", "fjaxed"]
    rng = random.Random(1)
    documents = []
    toxic_sentences = {}
    for n in range(500):
        sentences = [
            generate_text(100 * n + k, 6).replace(".", "").replace("\n", " ")
            for k in range(3_000 if n > 497 else 8)
        ]
        if n % 3 == 0:
            toxic_sentences[n] = sentences[-2] = (
                f"İ😀 {rng.choice(toxic_words).upper()}, {sentences[-2]}"
            )
        documents.append((n, "! ".join(sentences)))
    docs_df = make_documents_df(spark, documents + make_edge_case_documents())
    labels_df = make_labels_df(
        spark,
        [(n, int(n in toxic_sentences)) for n in range(350)]
        + [(0, 0), (None, 1), (1000, None)],
    )
    result = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels_df, max_documents=300)
    ).collect()
    assert len(result) == len(documents) + len(make_edge_case_documents())
    assert {row.doc_id for row in result if row.score >= 0.5} == toxic_sentences.keys()
    flagged_sentences = [
        (row.doc_id, documents[row.doc_id][1][s.start : s.end])
        for row in result
        for s in row.sentences
    ]
    assert sorted(flagged_sentences) == sorted(toxic_sentences.items())


def test_toxicity_model_flags_nothing_without_labels(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    model = fit_toxicity_model(docs_df, make_labels_df(spark, []))
    assert all(
        0 <= row.score < 0.01 and not row.sentences
        for row in score_toxicity(docs_df, model).collect()
    )
    empty_df = make_documents_df(spark, [])
    assert (
        score_toxicity(
            empty_df, fit_toxicity_model(empty_df, make_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("report", "label", "fold", "n_folds", "accuracy"),
    [
        (queries.quality_scores, "quality", 2, 4, 0.95),
        (queries.toxicity_scores, "toxic", 0, 5, 0.9),
    ],
)
def test_reports_meet_holdout_accuracy_without_label_leakage(
    spark, medium_folder, tmp_path, report, label, fold, n_folds, accuracy
):
    labels_df = queries.table(spark, medium_folder, "labels")
    result = report(spark, medium_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        for row in result
    )
    true_labels = dict(to_tuples(labels_df.select("doc_id", label)))
    held_out = [row for row in result if row.held_out]
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in held_out
                if row.doc_id in true_labels
            ]
        )
        >= accuracy
    )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out])
    labels_df.withColumn(
        label, F.abs(F.col(label) - is_held_out.cast("int"))
    ).write.parquet(f"{tmp_path}/labels.parquet")
    queries.table(spark, medium_folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(report(spark, str(tmp_path)), result)
