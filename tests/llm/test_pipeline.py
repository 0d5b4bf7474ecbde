from collections import Counter

import pytest

import corpus_pipeline
from pillarcard.llm.corpus import materialize_to_parquet
from tests.comparison import to_tuples
from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_ITEM = generate_text(500, 30)
# Synthetic credential for testing.
SECRET = "9f27c1e04ab8d35c6e71"
SEEDED_DOCUMENTS = [
    (1, generate_text(1, 200)),
    (2, apply_random_edits(generate_text(1, 200), 1, 1)),
    (3, "spam and eggs " * 50),
    (4, f"{generate_text(4, 80)} {BENCHMARK_ITEM}"),
    (5, f"{generate_text(5, 80)} password={SECRET}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, [(1, BENCHMARK_ITEM)]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{path}/benchmark.parquet")
    make_documents_df(spark, [*SEEDED_DOCUMENTS, (6, None)]).write.parquet(
        f"{path}/documents.parquet"
    )
    return str(path)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_rules", [3, 1000, 1001, 1002, 1003, 1004, None, -7, 1007, 1008]),
        ("near_duplicates", [2, 1004, 1005]),
        ("decontamination", [4]),
        ("secret_scan", []),
    ],
)
def test_stage_drops_only_expected_rows_and_preserves_schema(
    spark, folder, stage, dropped
):
    docs = materialize_to_parquet(
        make_documents_df(spark, SEEDED_DOCUMENTS + make_edge_case_documents())
    )
    result = materialize_to_parquet(
        dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    )
    assert result.dtypes == docs.dtypes
    input_ids, output_ids = (
        Counter(row.doc_id for row in df.select("doc_id").collect())
        for df in (docs, result)
    )
    assert output_ids + Counter(dropped) == input_ids
    changed_texts = to_tuples(
        result.drop("n_chars").exceptAll(docs.drop("n_chars")).select("text")
    )
    assert changed_texts == (
        [(SEEDED_DOCUMENTS[-1][1].replace(SECRET, "[SECRET]"),)]
        if stage == "secret_scan"
        else []
    )


def test_full_pipeline_packs_remaining_documents(spark, folder):
    segments = corpus_pipeline.run(spark, folder).collect()
    assert sorted((segment.doc_id, segment.sequence_id) for segment in segments) == [
        (1, 0),
        (5, 0),
    ]
    assert all(len(segment.ids) == 4 * segment.doc_tokens for segment in segments)


def test_every_stage_handles_empty_input(spark, folder):
    docs = make_documents_df(spark, [])
    for _, run_stage in corpus_pipeline.STAGES:
        docs = materialize_to_parquet(run_stage(spark, docs, folder))
        assert docs.count() == 0
