"""All credentials here are synthetic test data from a seeded random generator."""

import random
import re
import string
from collections import Counter

import pytest

from pillarcard.llm.secret_examples import generate_synthetic_findings
from pillarcard.llm.secret_scan import mask_secrets, scan_secrets, train_forest
from tests.comparison import to_tuples
from tests.llm.corpora import make_documents_df, make_edge_case_documents, generate_text

HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits
UPPER = string.ascii_uppercase + "234567"


@pytest.fixture(scope="module")
def forest(spark):
    return train_forest(generate_synthetic_findings(spark))


def random_string(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_masks_unseen_secrets_but_not_false_positives(spark, forest):
    secrets = [
        ("{}", "AKIA", UPPER, 16),
        ("{}", "ghp_", MIXED, 36),
        ('token = "{}"', "", HEX, 40),
        ("password={}", "", HEX, 18),
        ("client_secret: '{}'", "", MIXED, 30),
        ("Authorization: Bearer {}", "", MIXED, 44),
        ("postgres://app:{}@db.example.com", "", MIXED, 14),
    ]
    non_secrets = [
        ("commit {}", "", HEX, 40),
        ("sha256={}", "", HEX, 64),
        ("https://example.com/{}", "news/2024/article-", string.digits, 6),
        ("password={}", "your_password_here", HEX, 0),
        ('api_key = "{}"', "${API_KEY}", HEX, 0),
        ("token = {}", "config.get(name)", HEX, 0),
        ("secret: {}", "", "x", 24),
    ]
    cases = []
    for seed in range(20):
        for spec in secrets + non_secrets:
            template = (
                f"😀 {generate_text(seed, 9)} {spec[0]} {generate_text(seed + 1, 9)}"
            )
            value = spec[1] + random_string(seed, *spec[2:])
            cases.append(
                (
                    template.format(value),
                    template.format("[SECRET]" if spec in secrets else value),
                )
            )
    docs = make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    result = scan_secrets(docs, forest).collect()
    assert all(row.n_candidates == 1 for row in result)
    misclassified = [row.text for row in result if row.text != cases[row.doc_id][1]]
    assert len(misclassified) <= 0.02 * len(cases), misclassified


def test_masks_entire_private_key_block(spark, forest):
    body = "\n".join(random_string(seed, MIXED, 64) for seed in range(9))
    text = f"before\n-----BEGIN RSA PRIVATE KEY-----\n{body}\nab==\n-----END RSA PRIVATE KEY-----\nafter"
    assert (
        scan_secrets(make_documents_df(spark, [(1, text)]), forest).first().text
        == "before\n[SECRET]\nafter"
    )


def test_forest_learns_path_features_from_labelled_findings(spark):
    path_labels = {"config/app.yaml": True, "tests/data.py": False}
    findings = [
        (random_string(n, HEX, 24), "token=", None, path, is_secret)
        for n in range(60)
        for path, is_secret in path_labels.items()
    ]
    schema = "value string, before string, after string, path string, is_secret boolean"
    forest = train_forest(spark.createDataFrame([*findings, (None,) * 5], schema))
    docs = spark.createDataFrame(
        [
            (n, f"token={random_string(99, HEX, 24)}", path)
            for n, path in enumerate(path_labels)
        ]
    )
    result = (
        scan_secrets(docs.toDF("doc_id", "text", "source"), forest)
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.secrets) for row in result] == [1, 0]
    with pytest.raises(ValueError, match="both"):
        train_forest(spark.createDataFrame(findings[:1], schema))


def test_edge_case_rows_pass_through_unchanged(spark, forest):
    docs = make_documents_df(
        spark, [*make_edge_case_documents(), (5, "x" * 200_000), (6, "=:" * 50_000)]
    )
    assert Counter(to_tuples(mask_secrets(docs, forest))) == Counter(to_tuples(docs))
    assert (
        scan_secrets(make_documents_df(spark, []).drop("source"), forest).collect()
        == []
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark, forest, small_folder, capsys):
    scan_secrets(
        spark.read.parquet(f"{small_folder}/documents.parquet"), forest
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
