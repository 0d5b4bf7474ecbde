"""Test the column functions against equivalent plain Python logic."""

import re
import sys
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pillarcard.functions import filenames
from pillarcard.functions.numbers import (
    parse_amount,
    round_for_ranking,
    equal_share,
    parse_localized_amount,
    parse_number,
)
from pillarcard.functions.status import is_unidentified, status_class
from pillarcard.functions.text import (
    WHITESPACE,
    display_label,
    equals_normalized,
    normalize_text,
    strip_whitespace,
)
from pillarcard.runtime import evaluate_constants, create_literal_df
from tests.comparison import to_tuples

hypothesis_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


def apply_expressions(spark, texts, *expressions):
    return to_tuples(
        create_literal_df(spark, [(text,) for text in texts], "x string").select(
            *expressions
        )
    )


def assert_maps(spark, expression, expected: dict):
    assert dict(apply_expressions(spark, expected, "x", expression)) == expected


def test_whitespace_matches_python_definition(spark):
    characters = [chr(code) for code in range(0x10000) if not 0xD800 <= code <= 0xDFFF]
    expected = {
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    }
    for clean_fn in (strip_whitespace, normalize_text):
        assert {
            text
            for text, is_empty in apply_expressions(
                spark, characters, "x", clean_fn("x") == ""
            )
            if is_empty
        } == expected


@hypothesis_settings
@given(
    st.lists(
        st.text(WHITESPACE + "   aBçßﬁ😀\N{ZERO WIDTH SPACE}", max_size=8),
        min_size=30,
        max_size=30,
    )
)
def test_cleaning_matches_python_and_is_idempotent(spark, texts):
    cleaned_once = [
        clean_fn("x") for clean_fn in (strip_whitespace, normalize_text, display_label)
    ]
    cleaned_twice = [
        clean_fn(column)
        for clean_fn, column in zip(
            (strip_whitespace, normalize_text, display_label), cleaned_once, strict=True
        )
    ]
    for text, results in zip(
        texts,
        apply_expressions(
            spark,
            texts,
            *cleaned_once,
            *cleaned_twice,
            equals_normalized("x", texts[0]),
        ),
        strict=True,
    ):
        normalized = " ".join(text.split()).upper()
        expected = (text.strip(), normalized, text.strip().replace("\xa0", " "))
        assert results == (
            *expected,
            *expected,
            normalized == " ".join(texts[0].split()).upper(),
        )


def test_null_is_cleaned_to_empty_string(spark):
    expressions = (
        strip_whitespace("x"),
        normalize_text("x"),
        display_label("x"),
        equals_normalized("x", " "),
        equals_normalized("x", "a"),
    )
    assert apply_expressions(spark, [None], *expressions) == [("", "", "", True, False)]


def test_parses_numbers(spark):
    valid = {
        "7": 7,
        "007": 7,
        " -2.5\xa0": -2.5,
        "+.5": 0.5,
        "5.": 5,
        "1E-2": 0.01,
        "9" * 25: 1e25,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "85,5",
        "85%",
        "NaN",
        "inf",
        "3d",
        "2f",
        "0x1A",
        "1_000",
        "1e",
        "1e999",
        "1 2",
        "٣",
    ]
    assert_maps(spark, parse_number("x"), {**valid, **dict.fromkeys(invalid)})
    assert_maps(spark, parse_amount("x"), {**valid, **dict.fromkeys(invalid, 0)})


def test_parses_localized_numbers(spark):
    expected = {
        "85,5": 85.5,
        " 85,5% ": 85.5,
        "7%": 7,
        "-1.204,00": -1204,
        "1.204": 1.204,
        "12.04,0": 0,
        "1,2,3": 0,
    }
    assert_maps(spark, parse_localized_amount("x"), {**expected, None: 0})


def test_equal_share_rounds_half_to_even(spark):
    count = F.col("id")
    for n, *shares in to_tuples(
        spark.range(1, 20_001).select(
            count, equal_share(count, 2), equal_share(count, 4)
        )
    ):
        assert shares == [
            float(round(Fraction(100, n), decimals)) for decimals in (2, 4)
        ]


def test_scores_at_rounding_midpoint_are_equal_despite_floating_point_error(spark):
    scores = (round_for_ranking(F.lit(2.0247975 + noise)) for noise in (-4e-16, 4e-16))
    assert evaluate_constants(spark, *scores) == (2.024798, 2.024798)


def test_status_ignores_case_and_padding_but_not_inner_spacing(spark):
    known = {
        " passed\xa0": "PASSED",
        "Failed": "FAILED",
        "PERCENTUAL OBTIDO": "Percentual obtido",
    }
    unknown = [None, "", "PASS", "Percentual  obtido", "Percentual\xa0obtido"]
    assert_maps(spark, status_class("x"), {**known, **dict.fromkeys(unknown)})


def test_is_unidentified_matches_only_the_placeholder(spark):
    non_placeholders = [
        None,
        "",
        "SQUAD NAO IDENTIFICADA",
        "SQUAD NÃOIDENTIFICADA",
        "X SQUAD NAOIDENTIFICADA",
    ]
    assert_maps(
        spark,
        is_unidentified("x"),
        {" squad\xa0 naoidentificada": True, **dict.fromkeys(non_placeholders, False)},
    )


def test_directorate_is_parsed_from_filename(spark):
    expected = {
        "a.b/DIR A.xlsx": "DIR A",
        "DIR A_squads_atualizadas.xlsx": "DIR A",
        "DIR A+B ç%.v2.xlsx": "DIR A+B ç%.v2",
        "X_squads_atualizadas_squads_atualizadas.csv": "X_squads_atualizadas",
        "X_SQUADS_ATUALIZADAS.xlsx": "X_SQUADS_ATUALIZADAS",
        "X_squads_atualizadas": "X",
        "X_squads_atualizadas\n.xlsx": "X_squads_atualizadas\n",
        "in/.xlsx": ".xlsx",
        "in/a.b.": "a.b.",
        "in/": "",
    }
    assert_maps(spark, filenames.directorate("x"), expected)


def test_storage_keys_are_path_safe_and_unique_ignoring_case(spark):
    texts = ["RT A", "rt a", "RT A ", "RT/A", "", "..", "_x", "é" * 400, "A" * 400]
    keys = [
        key for (key,) in apply_expressions(spark, texts, filenames.storage_key("x"))
    ]
    assert len({key.lower() for key in keys}) == len(texts)
    assert all(re.fullmatch("[A-Za-z0-9][A-Za-z0-9-]{31,90}", key) for key in keys)
