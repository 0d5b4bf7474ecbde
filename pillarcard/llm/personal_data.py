"""Detect personal data (PII) with built-in Spark functions: regex matching, checksum validation and context scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarcard.functions.columns import with_optimizer_barrier
from pillarcard.llm.corpus import select_id_and_text
from pillarcard.llm.spans import let, mask_spans, find_matches, get_match_context

_CONTEXT_WEIGHT = 0.3
# Keywords suggesting that a number is not personal data.
_NEGATIVE_CONTEXT_PATTERN = (
    "version|build|release|order|invoice|tracking|serial|isbn|sku|part|ticket"
)
# Countries whose IBANs end in a full group of four characters, keyed by IBAN length. The length is the only way to
# tell where such an IBAN ends and a following word or number begins.
_FULL_GROUP_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_ACCOUNT_PATTERNS = (
    *(
        f"(?<=(?:{countries})..)(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        for length, countries in _FULL_GROUP_IBAN_COUNTRIES.items()
    ),
    "[A-Z0-9]{11,30}",
    "(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    A match validated by `confirms` gets the base `score`, which nearby `context` keywords increase. `hint` is a cheap
    prefilter pattern that every match must contain. If `certain` is set, validated matches are reported regardless
    of their score.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str
    certain: bool = False
    hint: str = "[0-9]"


def passes_luhn(number: Column) -> Column:
    """Check whether the digits in a string pass the Luhn checksum."""
    weighted_digits = F.transform(
        F.reverse(_extract_digits(number)), lambda digit, i: digit * (i % 2 + 1)
    )
    return (
        F.aggregate(
            weighted_digits,
            F.lit(0),
            lambda total, term: total + term - F.when(term > 9, 9).otherwise(0),
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Check whether an IBAN, with or without spaces, passes the ISO 7064 mod-97 checksum."""
    rotated = F.regexp_replace(F.translate(account, " ", ""), "^(.{4})(.*)$", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda remainder, n: (remainder * F.when(n > 9, 100).otherwise(10) + n)
            % 97,
        )
        == 1
    )


def passes_mod_11(number: Column) -> Column:
    """Check whether an 11-digit Brazilian taxpayer number (CPF) ends in two valid check digits."""

    def has_valid_check_digit(digits: Column, n: int) -> Column:
        terms = F.transform(F.slice(digits, 1, n), lambda digit, i: digit * (n + 1 - i))
        return F.aggregate(
            terms, F.lit(0), lambda total, term: total + term
        ) * 10 % 11 % 10 == F.get(digits, n)

    return let(
        _extract_digits(number),
        lambda d: has_valid_check_digit(d, 9)
        & has_valid_check_digit(d, 10)
        & (F.size(F.array_distinct(d)) > 1),
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _has_digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.regexp_count(value, F.lit("[0-9]")).between(min_digits, max_digits)


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


# The possessive quantifiers, and anchoring matches to a run boundary or the end of the previous match, do not change
# the results. They stop the Java regex engine from recursing or restarting at every character of a long run.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.7,
        "e-?mail|mailto|contact|write|reach",
        certain=True,
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_valid_ipv4,
        0.6,
        "ip|address|host|client|login",
        True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        lambda value: _has_digit_count_between(value, 13, 19) & passes_luhn(value),
        0.7,
        "card|credit|debit|visa|mastercard|amex|payment",
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _has_digit_count_between(value, 9, 15),
        0.6,
        "phone|telephone|tel|mobile|call|fax",
        certain=True,
    ),
    Recognizer(
        "iban",
        rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{'|'.join(_IBAN_ACCOUNT_PATTERNS)})(?!\w)",
        passes_mod_97,
        0.8,
        "iban|account|bank|transfer",
    ),
    Recognizer(
        "cpf",
        r"[0-9](?<![\w.].)[0-9]{2}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}(?!\w)",
        passes_mod_11,
        0.7,
        "cpf|taxpayer",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        0.3,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+().-].)(?<![0-9] .)(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        lambda value: value.rlike(r"^\(?[2-9]"),
        0.3,
        "phone|telephone|tel|mobile|call|fax",
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return each row's `doc_id`, the `spans` of personal data in its full text, and the `text` with them masked.

    Each span has a `kind`, a `start` and exclusive `end` in code points, a `score` and a `certain` flag. Spans are
    ordered by recognizer, then by start. Each kind is matched independently, leftmost first and without overlap, and
    substrings of a match that fails validation are not retried. The score increases by 0.3 if one of the recognizer's
    context keywords is within 40 characters, and decreases by 0.3 after a keyword such as "version" or "order".
    `min_score` is inclusive. Null text is treated as empty, and duplicate rows are processed independently. No shuffle
    is required.
    """
    hints = list(dict.fromkeys(recognizer.hint for recognizer in recognizers))
    text = F.col("text")
    spans = let(
        F.array(*(F.when(text.rlike(hint), text).otherwise("") for hint in hints)),
        lambda texts: F.concat(
            *(
                _detect_spans(
                    texts[hints.index(recognizer.hint)], recognizer, min_score
                )
                for recognizer in recognizers
            )
        ),
    )
    docs_with_spans = select_id_and_text(docs).select(
        "doc_id", "text", with_optimizer_barrier(spans).alias("spans")
    )
    return docs_with_spans.select(
        "doc_id", "spans", mask_spans(text, F.col("spans")).alias("text")
    )


def _detect_spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    def compute_score(context: Column) -> Column:
        has_positive_context = F.concat_ws(
            " ", context["before"], context["after"]
        ).rlike(rf"(?i)\b(?:{recognizer.context})\b")
        has_negative_context = context["before"].rlike(
            rf"(?i)\b(?:{_NEGATIVE_CONTEXT_PATTERN})\b(?:\W+\w+)?\W*$"
        )
        return recognizer.score + _CONTEXT_WEIGHT * (
            has_positive_context.cast("int") - has_negative_context.cast("int")
        )

    def build_span_if_valid(matches: Column, i: Column) -> Column:
        span = F.struct(
            F.lit(recognizer.kind).alias("kind"),
            matches[i]["start"].alias("start"),
            matches[i]["end"].alias("end"),
            F.least(
                F.round(let(get_match_context(matches, i), compute_score), 2),
                F.lit(1.0),
            ).alias("score"),
            F.lit(recognizer.certain).alias("certain"),
        )
        return F.when(recognizer.confirms(matches[i]["value"]), span)

    spans = let(
        find_matches(text, recognizer.pattern),
        lambda matches: F.transform(
            matches, lambda _, i: build_span_if_valid(matches, i)
        ),
    )
    return F.filter(spans, lambda span: span["certain"] | (span["score"] >= min_score))
