"""Numeric parsing of manually entered text, and shared scoring arithmetic."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from pillarcard.functions.columns import as_column
from pillarcard.functions.text import strip_whitespace

# A plain cast would also accept '3d', '0x1p3', 'NaN' and 'Infinity'.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DECIMAL_COMMA_PATTERN = r"\A[+-]?(?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+),[0-9]+\z"
_COUNT_PATTERN = r"\A[0-9]{1,15}+\z"


def parse_number(value: Column | str) -> Column:
    """Parse a value as a finite decimal number, or return null. Leading and trailing whitespace is ignored."""
    text = as_column(value).cast("string")
    parsed = F.regexp_extract(strip_whitespace(text), _DECIMAL_PATTERN, 0).try_cast(
        "double"
    )
    # Fast path: most quantities are plain counts, which parse much faster as integers.
    count = text.try_cast("long").cast("double")
    return F.when(text.rlike(_COUNT_PATTERN), count).when(
        F.abs(parsed) <= sys.float_info.max, parsed
    )


def parse_amount(value: Column | str) -> Column:
    """Parse a quantity or weight, defaulting to 0 if it is not a valid number."""
    return F.coalesce(parse_number(value), F.lit(0.0))


def parse_localized_amount(value: Column | str) -> Column:
    """Like `parse_amount`, but also accept a trailing percent sign and a decimal comma, as in '85,5' or '1.204,00'."""
    text = F.regexp_replace(strip_whitespace(value), r"%\z", "")
    normalized = F.when(
        text.rlike(_DECIMAL_COMMA_PATTERN), F.translate(text, ",.", ".")
    ).otherwise(text)
    return F.coalesce(parse_number(value), parse_amount(normalized))


def pass_rate(
    passed: Column | str = "passed", failed: Column | str = "failed"
) -> Column:
    """Return the pass rate as a percentage, or 0 if `passed + failed` is not positive."""
    total = as_column(passed) + as_column(failed)
    return F.when(total > 0, as_column(passed) / total * 100).otherwise(0.0)


def result_pct() -> Column:
    """Return a summary row's reported percentage if it is positive, otherwise its pass rate."""
    return F.when(F.col("pct_obtained") > 0, F.col("pct_obtained")).otherwise(
        pass_rate()
    )


def apply_weight(value: Column | str, weight: Column | str) -> Column:
    """Scale a value by a weight expressed as a percentage."""
    return as_column(value) * as_column(weight) / 100


def clamp_pct(value: Column | str) -> Column:
    """Clamp a percentage to the range 0 to 100."""
    return F.least(F.greatest(as_column(value), F.lit(0.0)), F.lit(100.0))


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to 6 decimal places for ranking.

    Rounding to 10 places first removes floating-point error caused by summation order, which could otherwise make
    two equal scores on a rounding midpoint round in different directions.
    """
    return F.round(F.round(as_column(score), 10), 6)


def equal_share(count: Column, decimals: int) -> Column:
    """Divide 100 points by `count`, using half-even rounding."""
    return F.bround(F.lit(100.0) / count, decimals)
