"""Filter diagnostics: count the rows that match a job's filters and list the available values when none do."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarcard.operators.scope import (
    Scope,
    diagnose_requests,
    count_by_file_and_community,
    get_top_communities,
    get_top_directorates,
)
from pillarcard.runtime import materialize, run_concurrently
from pillarcard.sinks.tables import write_table

log = logging.getLogger(__name__)

LOGGED_ROWS = 20
_TOP_VALUES_BY_FILTER = {
    "directorate": get_top_directorates,
    "community": get_top_communities,
}


@dataclass(frozen=True)
class ScopeWarning:
    """A filter that left no rows, with the most frequent values in the unfiltered input and their row counts."""

    filter_name: str
    value: str
    available: list[tuple[str, int]]

    def __str__(self) -> str:
        available_text = (
            ", ".join(f"{value!r} ({n_rows})" for value, n_rows in self.available)
            or "none"
        )
        return f"No rows are left for {self.filter_name} {self.value!r}. Available values: {available_text}"


@dataclass(frozen=True)
class ScopeCheck:
    n_files: int
    n_filtered: int
    warnings: list[ScopeWarning]


def check_scope(measurements_df: DataFrame, scope: Scope) -> ScopeCheck:
    """Count the input files and the rows in scope, and log a warning for each filter after which no rows remain."""
    return check_scope_from_counts(
        materialize(count_by_file_and_community(measurements_df)), scope
    )


def check_scope_from_counts(counts_df: DataFrame, scope: Scope) -> ScopeCheck:
    """Like `check_scope`, but using precomputed row counts per file and community."""
    predicates = {"directorate": scope.keeps_directorate(), "community": scope.keeps()}
    totals = counts_df.agg(
        F.count_distinct("source_path").alias("files"),
        *(
            F.sum(F.when(predicate, F.col("n_rows"))).alias(name)
            for name, predicate in predicates.items()
        ),
    ).first()
    warnings = [
        ScopeWarning(
            name, getattr(scope, name), _collect_available_values(counts_df, name)
        )
        for name in predicates
        if not totals[name]
    ]
    for warning in warnings:
        log.warning("%s", warning)
    return ScopeCheck(totals.files, totals.community or 0, warnings)


def check_requests(
    measurements_df: DataFrame, requests_df: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Check the filters of a batch of requests and write the `warnings` table, listing the available values in each row.

    Returns the diagnostics, with one row per request, and the warnings.
    """
    counts_df = materialize(count_by_file_and_community(measurements_df))
    diagnostics_df, *available_values = run_concurrently(
        measurements_df.sparkSession,
        lambda: materialize(diagnose_requests(counts_df, requests_df)),
        *(
            lambda name=name: _collect_available_values(counts_df, name)
            for name in _TOP_VALUES_BY_FILTER
        ),
    )
    warning_dfs = []
    for name, values in zip(_TOP_VALUES_BY_FILTER, available_values, strict=True):
        values_array = F.array(
            *(
                F.struct(F.lit(value), F.lit(n_rows).cast("long"))
                for value, n_rows in values
            )
        )
        available_col = values_array.cast(
            "array<struct<value: string, n_rows: bigint>>"
        ).alias("available")
        warning_dfs.append(
            diagnostics_df.filter(f"{name}_warning").select(
                "request_id", F.lit(name).alias("filter"), available_col
            )
        )
    warnings_df = write_table(
        warning_dfs[0].union(warning_dfs[1]), f"{output}/warnings"
    )
    log_findings(
        warnings_df, "A filter of a request leaves no rows", f"{output}/warnings"
    )
    return diagnostics_df, warnings_df


def log_findings(findings_df: DataFrame, message: str, table_path: str) -> None:
    """Log up to `LOGGED_ROWS` findings as warnings, and point to the full table if there are more."""
    sample_rows = findings_df.take(LOGGED_ROWS + 1)
    for row in sample_rows[:LOGGED_ROWS]:
        log.warning("%s: %s", message, row.asDict(recursive=True))
    if len(sample_rows) > LOGGED_ROWS:
        log.warning("%s: more are listed in %s", message, table_path)


def _collect_available_values(
    counts_df: DataFrame, filter_name: str
) -> list[tuple[str, int]]:
    return [
        (row[filter_name], row.n_rows)
        for row in _TOP_VALUES_BY_FILTER[filter_name](counts_df).collect()
    ]
