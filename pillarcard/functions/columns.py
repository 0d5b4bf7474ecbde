"""Small helpers for building column expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark reads it literally. Spreadsheet headers may contain dots."""
    return "`" + name.replace("`", "``") + "`"


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a key in a small literal map, returning null if it is not found."""
    return F.try_element_at(
        F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry)), key
    )


def nested_literal(values: Sequence, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts. `lit` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that the optimizer does not inline it.

    Predicate pushdown copies a regular column's expression into every filter that references it. Generator output
    is not inlined, and exploding a single-element array yields exactly one row.
    """
    return F.explode(F.array(expr))
