"""Column expressions that render values as spreadsheet cells in XML."""

import sys
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from pillarcard.functions.columns import map_lookup
from pillarcard.kernels.pack import DATE_STYLE, SHORT_TEXT_CELL_TAGS
from pillarcard.kernels.unpack import BOOLEAN, DATE, ERROR, NUMBER, TEXT
from pillarcard.sources.workbooks import SECONDS_PER_DAY, SERIAL_EPOCH

# What goes before and after a value of each kind.
_CELL_TAGS = {
    TEXT: SHORT_TEXT_CELL_TAGS,
    NUMBER: ("<c><v>", "</v></c>"),
    DATE: (f'<c s="{DATE_STYLE}"><v>', "</v></c>"),
    BOOLEAN: ('<c t="b"><v>', "</v></c>"),
    ERROR: ('<c t="e"><v>', "</v></c>"),
}
_EMPTY_CELL = "<c/>"
_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


def build_cell(content: Column, kind: Column | str) -> Column:
    """The cell for content of a kind; an empty cell for null."""
    text = content.cast("string")
    return _wrap_in_cell_tags(
        _escape_xml(text) if not isinstance(kind, str) or kind == TEXT else text, kind
    )


def build_text_cell(content: Column) -> Column:
    return build_cell(content, TEXT)


def build_typed_cell(value: Column, data_type: DataType) -> Column:
    """The cell for a value of a table column."""
    if isinstance(data_type, BooleanType):
        return build_cell(value.cast("int"), BOOLEAN)
    if isinstance(data_type, _TIME_TYPES):
        elapsed = value.cast("timestamp_ntz") - F.lit(SERIAL_EPOCH).cast(
            "timestamp_ntz"
        )
        return build_cell(
            elapsed.cast("decimal(18, 6)").cast("double") / SECONDS_PER_DAY, DATE
        )
    if not isinstance(data_type, NumericType):
        # Few cells hold any markup, and looking for a character takes a fraction of the time of replacing it.
        text = value.cast("string")
        has_markup = reduce(or_, map(text.contains, _XML_ESCAPES))
        return _wrap_in_cell_tags(
            F.when(has_markup, _escape_xml(text)).otherwise(text), TEXT
        )
    overflow = F.abs(value.cast("double")) > sys.float_info.max
    return F.when(overflow, "#NUM!".join(_CELL_TAGS[ERROR])).otherwise(
        build_cell(value, NUMBER)
    )


def _escape_xml(text: Column) -> Column:
    for character, entity in _XML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _wrap_in_cell_tags(text: Column, kind: Column | str) -> Column:
    if isinstance(kind, str):
        opening, closing = map(F.lit, _CELL_TAGS[kind])
    else:
        opening, closing = (
            map_lookup(kind, {key: ends[side] for key, ends in _CELL_TAGS.items()})
            for side in (0, 1)
        )
    return F.coalesce(F.concat(opening, text, closing), F.lit(_EMPTY_CELL))
