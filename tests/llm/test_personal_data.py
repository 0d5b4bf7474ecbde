"""All addresses and numbers here are synthetic test data or published examples of their formats."""

import hashlib
import random
import re
from collections import Counter

from pillarcard.llm import queries
from pillarcard.llm.personal_data import find_personal_data
from tests.llm.corpora import make_documents_df, make_edge_case_documents


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(text):
    return (
        sum(
            sum(divmod(digit * (n % 2 + 1), 10))
            for n, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force_pii_scan(doc_id, text):
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def test_report_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        *"@@..--  +_()😀é\n",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "25",
        "0000007",
        "256",
        "1.2.3",
    ]
    fragments += ["4111 1111 1111 1111", "+55 11"]
    documents = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(600)
    ] + make_edge_case_documents()
    documents += [
        (700, "7 " * 60_000),
        (701, "a@b" + ".c" * 60_000),
        (702, "é 10.0.0.1, " * 8_000),
    ]
    make_documents_df(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.personal_data_spans(spark, str(tmp_path)).collect()
    assert Counter(tuple(row)[:6] for row in result) == Counter(
        brute_force_pii_scan(*document) for document in documents
    )
    assert all(sum(row[n] for row in result) > 20 for n in range(1, 5))


def test_additional_pii_types_are_validated_by_checksum_or_context(spark):
    expected = {
        "IBAN GB82 WEST 1234 5698 7654 32 or DE89370400440532013000.": "IBAN [IBAN] or [IBAN].",
        "IBAN GB83 WEST 1234 5698 7654 32": None,
        "529.982.247-25 but not 529.982.247-26": "[CPF] but not 529.982.247-26",
        "my SSN is 078-05-1120": "my SSN is [SSN]",
        "see 078-05-1120": None,
        "call (212) 555-0142 or 212-555-0143, mobile": "call [LOCAL_PHONE] or [LOCAL_PHONE], mobile",
        "call about order 212-555-0142": None,
        "\ufeff😀 a@10.0.0.1\ufeff!": "\ufeff😀 [EMAIL][IP]\ufeff!",
    }
    result = (
        find_personal_data(make_documents_df(spark, list(enumerate(expected))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        masked or text for text, masked in expected.items()
    ]


def test_context_adjusts_score_without_dropping_definite_matches(spark):
    texts = ["host 10.1.2.3", "see 10.1.2.3", "version 10.1.2.3"]
    result = (
        find_personal_data(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans[0].score for row in result] == [0.9, 0.6, 0.3]


def test_scan_plan_has_no_python_udf_or_shuffle(spark, small_folder, capsys):
    queries.personal_data_spans(spark, small_folder).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_empty_input_returns_empty_result(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_context_keyword_applies_across_adjacent_numbers_within_40_characters(spark):
    # These numbers are synthetic.
    cases = {
        "Phone: 415-555-0100 or 415-555-0101": "Phone: [LOCAL_PHONE] or [LOCAL_PHONE]",
        "219-09-9999, 078-05-1120 (SSN)": "[SSN], [SSN] (SSN)",
        "SSN" + " 219-09-9999" * 5: "SSN" + " [SSN]" * 4 + " 219-09-9999",
    }
    result = find_personal_data(
        make_documents_df(spark, list(enumerate(cases)))
    ).collect()
    assert {row.doc_id: row.text for row in result} == dict(enumerate(cases.values()))


def test_spaced_iban_span_excludes_trailing_uppercase_or_digits(spark):
    # These are published sample numbers, not real accounts.
    ibans = (
        "BE68 5390 0754 7034",
        "ES91 2100 0418 4502 0005 1332",
        "GB82 WEST 1234 5698 7654 32",
    )
    suffixes = ("", " BIC", " 2025", " 100 EUR")
    text = "; ".join(iban + suffix for iban in ibans for suffix in suffixes)
    spans = find_personal_data(make_documents_df(spark, [(1, text)])).first().spans
    detected = [text[span.start : span.end] for span in spans if span.kind == "iban"]
    assert detected == [iban for iban in ibans for _ in suffixes]
