"""Regex matching with character offsets, using only built-in Spark functions, in time linear in the text length."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTEXT_CHARS = 40
_UTF32_MARK = codecs.BOM_UTF32_BE


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once where Spark would re-evaluate it for each array element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each match has a `start` and exclusive `end` in code points, its `value`, and up to 40 characters of context
    `before` and `after` it. The context stops at adjacent matches.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        ends = _prefix_sums(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        return let(
            F.split(F.when(F.size(values) > 0, text), pattern, -1),
            lambda gaps: build_match_structs(values, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def get_match_context(matches: Column, i: Column) -> Column:
    """Return the 40 characters `before` and `after` match `i` of a `find_matches` result, including adjacent matches."""
    # Matches are never empty, so _CONTEXT_CHARS neighbours on each side always supply enough characters.
    first_index = F.greatest(i - _CONTEXT_CHARS, F.lit(0))
    preceding = F.transform(
        F.slice(matches, first_index + 1, i - first_index),
        lambda m: F.concat(m["before"], m["value"]),
    )
    following = F.transform(
        F.slice(matches, i + 2, _CONTEXT_CHARS),
        lambda m: F.concat(m["value"], m["after"]),
    )
    return F.struct(
        F.right(
            F.concat_ws("", preceding, matches[i]["before"]), F.lit(_CONTEXT_CHARS)
        ).alias("before"),
        F.left(
            F.concat_ws("", matches[i]["after"], following), F.lit(_CONTEXT_CHARS)
        ).alias("after"),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with `[KIND]`. Spans may overlap and need not be sorted."""
    sorted_spans = F.array_sort(
        F.transform(spans, lambda span: F.struct(span["start"], span["kind"]))
    )
    # UTF-32 is fixed-width, so it can be sliced without scanning from the start of the text each time.
    mask_inputs = F.struct(
        F.encode(text, "UTF-32").alias("wide"),
        sorted_spans.alias("spans"),
        F.concat(F.array(F.lit(0)), F.array_sort(spans["end"])).alias("resumes"),
    )

    def build_segment(inputs: Column, offset: Column, i: Column) -> Column:
        span = F.get(inputs["spans"], i)
        n_bytes = F.coalesce(span["start"] * 4, F.length(inputs["wide"])) - offset * 4
        unmasked = F.decode(
            F.concat(
                F.lit(_UTF32_MARK), F.substring(inputs["wide"], offset * 4 + 1, n_bytes)
            ),
            "UTF-32",
        )
        return F.concat_ws(
            "", unmasked, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        )

    segments = let(
        mask_inputs,
        lambda inputs: F.transform(
            inputs["resumes"], lambda offset, i: build_segment(inputs, offset, i)
        ),
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, "")).otherwise(text)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending one sum at a time would be quadratic."""
    levels = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(levels, values, scan_step)
