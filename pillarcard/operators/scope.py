"""Filter rows by directorate and community, and diagnose filters that match no rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarcard.functions import filenames
from pillarcard.functions.text import (
    display_label,
    equals_normalized,
    normalize_text,
    strip_whitespace,
)
from pillarcard.operators.joins import join_lookup
from pillarcard.operators.ordering import get_top_values
from pillarcard.schema import DEFAULT_COMMUNITY

TOP_VALUES_LIMIT = 20
SCOPE_COUNT_KEYS = ("source_path", "community")

# Join key for a disabled filter. Normalized text is uppercase, so it cannot collide with this value.
_WILDCARD_KEY = "any"


@dataclass(frozen=True)
class Scope:
    """A run's directorate and community filters. Only '' disables one; other values are compared normalized."""

    directorate: str = ""
    community: str = DEFAULT_COMMUNITY

    def keeps_directorate(self) -> Column:
        return (
            equals_normalized(filenames.directorate(), self.directorate)
            if self.directorate
            else F.lit(True)
        )

    def keeps(self) -> Column:
        matches_community = (
            equals_normalized("community", self.community)
            if self.community
            else F.lit(True)
        )
        return matches_community & self.keeps_directorate()


DEFAULT_SCOPE = Scope()


def filter_to_scope(df: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the rows that match both filters, leaving their raw values unchanged."""
    return df.filter(scope.keeps())


def with_provenance(df: DataFrame) -> DataFrame:
    """Add `source_file` and `directorate` columns derived from the source path, overwriting existing ones."""
    return df.withColumns(
        {"source_file": filenames.file_name(), "directorate": filenames.directorate()}
    )


def summarize_file_provenance(df: DataFrame) -> DataFrame:
    """Return each input file's derived names, row count and number of rows that declare another directorate."""
    declared_counts = df.groupBy("source_path", "directorate_declared").count()
    is_mismatch = normalize_text("directorate_declared") != normalize_text(
        filenames.directorate()
    )
    files = declared_counts.groupBy("source_path").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(is_mismatch, F.col("count")).otherwise(0)).alias(
            "n_other_declared"
        ),
    )
    return with_provenance(files).select(
        "source_path",
        "source_file",
        "directorate",
        filenames.repaired_file_name().alias("repaired_name"),
        filenames.report_file_name().alias("report_name"),
        "n_rows",
        "n_other_declared",
    )


def count_by_file_and_community(df: DataFrame) -> DataFrame:
    """Count rows per file and raw community. The filter diagnostics need only these counts."""
    return df.groupBy(*SCOPE_COUNT_KEYS).agg(F.count("*").alias("n_rows"))


def get_top_communities(census: DataFrame, limit: int = TOP_VALUES_LIMIT) -> DataFrame:
    """Return the top community labels by row count. Labels that normalize to the same value stay separate."""
    return _get_top_labels(census, display_label("community"), "community", limit)


def get_top_directorates(census: DataFrame, limit: int = TOP_VALUES_LIMIT) -> DataFrame:
    """Return the top directorates by row count, as spelled in the file names."""
    return _get_top_labels(
        census, strip_whitespace(filenames.directorate()), "directorate", limit
    )


def match_requests(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each row to the `request_id` of every request whose filters it matches.

    A matching filter is either disabled or equal to the row's value, so each row has only four possible join
    keys. This allows an equi-join, whose cost does not grow with the number of non-matching requests.
    """
    join_keys = ["_directorate", "_community"]
    request_keys = requests.select(
        "request_id",
        _filter_key(F.coalesce("directorate", F.lit(""))).alias(join_keys[0]),
        _filter_key(F.coalesce("community", F.lit(DEFAULT_COMMUNITY))).alias(
            join_keys[1]
        ),
    )
    for key, value in zip(
        join_keys, (filenames.directorate(), "community"), strict=True
    ):
        df = df.withColumn(
            key, F.explode(F.array(normalize_text(value), F.lit(_WILDCARD_KEY)))
        )
    return join_lookup(df, request_keys, join_keys).drop(*join_keys)


def diagnose_requests(census: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, count the rows remaining after each filter and flag empty results."""
    stages = (
        ("n_after_directorate", requests.withColumn("community", F.lit(""))),
        ("n_after_community", requests),
    )
    result = requests.select("request_id")
    for name, filters in stages:
        match_counts = (
            match_requests(census, filters)
            .groupBy("request_id")
            .agg(F.sum("n_rows").alias(name))
        )
        result = result.join(match_counts, "request_id", "left").fillna(0, name)
    return result.withColumns(
        {
            "directorate_warning": F.col("n_after_directorate") == 0,
            "community_warning": F.col("n_after_community") == 0,
        }
    )


def _filter_key(value: Column) -> Column:
    return F.when(value == "", _WILDCARD_KEY).otherwise(normalize_text(value))


def _get_top_labels(
    census: DataFrame, label: Column, column_name: str, limit: int
) -> DataFrame:
    return get_top_values(
        census.groupBy(label.alias(column_name)).agg(F.sum("n_rows").alias("n_rows")),
        column_name,
        limit,
    )
