"""Label cleaning: stripping for listings, normalization for matching, and formatting for diagnostics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pillarcard.functions.columns import as_column

# All characters treated as whitespace. The zero-width space U+200B is excluded.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same characters as a regex character class, which the JVM matches several times faster than the explicit list.
_WHITESPACE_RUN_PATTERN = r"[[^!-~]&&[\p{Z}\t-\r\x1C-\x1F\x85]]+"
_NON_PRINTABLE_ASCII_PATTERN = "[^ -~]"


def as_text(value: Column | str) -> Column:
    """Cast a value to string, replacing null with ''."""
    return F.coalesce(as_column(value).cast("string"), F.lit(""))


def strip_whitespace(value: Column | str) -> Column:
    """Strip leading and trailing whitespace, preserving case and internal whitespace."""
    return F.btrim(as_text(value), F.lit(WHITESPACE))


def normalize_text(value: Column | str) -> Column:
    """Normalize text for matching: strip it, collapse whitespace runs to one space, and convert to uppercase."""
    text = as_text(value)
    needs_regex = text.rlike(_NON_PRINTABLE_ASCII_PATTERN) | text.contains("  ")
    return F.upper(
        F.trim(
            F.when(
                needs_regex, F.regexp_replace(text, _WHITESPACE_RUN_PATTERN, " ")
            ).otherwise(text)
        )
    )


def display_label(value: Column | str) -> Column:
    """Format a label for diagnostics: strip it and replace non-breaking spaces with regular spaces."""
    return F.replace(strip_whitespace(value), F.lit("\xa0"), F.lit(" "))


def equals_normalized(value: Column | str, expected: str) -> Column:
    """Check whether a value equals `expected` after both are normalized. Never returns null.

    Two cheap checks short-circuit almost every row, so only near matches are fully normalized.
    """
    text = as_text(value)
    target = normalize_text(F.lit(expected))
    has_last_word = F.upper(text).contains(F.substring_index(target, " ", -1))
    return (text == target) | (has_last_word & (normalize_text(value) == target))
