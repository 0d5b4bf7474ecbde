"""Inventory job: list the measured requirements and write an initial weight hierarchy."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarcard.operators.inventory import (
    equal_pillars,
    suggest_hierarchy,
    take_inventory,
)
from pillarcard.operators.scope import Scope, filter_to_scope
from pillarcard.plans.diagnostics import ScopeCheck, ScopeWarning, check_scope
from pillarcard.runtime import run_concurrently
from pillarcard.schema import DEFAULT_COMMUNITY, DEFAULT_PILLAR_COUNT, REQUIREMENT_KEY
from pillarcard.sinks.tables import check_inputs_not_overwritten, write_csv, write_table
from pillarcard.sinks.weight_files import save_outline
from pillarcard.sources.files import Source
from pillarcard.sources.tables import load_measurements
from pillarcard.sources.weight_files import read_outline

log = logging.getLogger(__name__)

INVENTORY, INVENTORY_CSV, SUGGESTION = SUGGESTION_TABLES = (
    "inventory",
    "inventory_csv",
    "suggested_weights",
)


@dataclass(frozen=True)
class SuggestionRun:
    """The weight hierarchy read back from `path`, the inventory ordered by `list_no`, and summary counts."""

    path: str
    outline: DataFrame
    inventory: DataFrame
    n_files: int
    n_indicators: int
    n_pairs: int
    warnings: list[ScopeWarning]


def suggest_weights(
    spark: SparkSession,
    inputs: Source,
    output: str,
    directorate: str = "",
    community: str = DEFAULT_COMMUNITY,
    pillar_count: int = DEFAULT_PILLAR_COUNT,
) -> SuggestionRun:
    """Write the `inventory` of measurement tables, its CSV export, and `suggested_weights` JSON for the scoring job."""
    check_inputs_not_overwritten(spark, output, SUGGESTION_TABLES, inputs)
    pillars = equal_pillars(spark, pillar_count)
    measurements = load_measurements(spark, inputs, ["inventory"])
    return run_suggestion(measurements, pillars, Scope(directorate, community), output)


def run_suggestion(
    df: DataFrame,
    pillars: DataFrame,
    scope: Scope,
    output: str,
    n_files: int | None = None,
) -> SuggestionRun:
    """Build the inventory of `df` and assign it to `pillars`. Pass `n_files` if some files have no rows."""
    scope_check, inventory = run_concurrently(
        df.sparkSession,
        lambda: check_scope(df, scope),
        lambda: write_inventory(df, scope, output),
    )
    return publish_suggestion(
        inventory,
        replace(scope_check, n_files=n_files or scope_check.n_files),
        pillars,
        output,
    )


def write_inventory(df: DataFrame, scope: Scope, output: str) -> DataFrame:
    return write_table(
        take_inventory(filter_to_scope(df, scope)), f"{output}/{INVENTORY}"
    )


def export_inventory(inventory: DataFrame, output: str) -> DataFrame:
    """Export the (indicator, requirement) pairs as sorted CSV for manual weighting, and read the export back."""
    return write_csv(
        inventory.select(*REQUIREMENT_KEY, "n_rows").orderBy(*REQUIREMENT_KEY),
        f"{output}/{INVENTORY_CSV}",
    )


def publish_suggestion(
    inventory: DataFrame, scope_check: ScopeCheck, pillars: DataFrame, output: str
) -> SuggestionRun:
    """Write the suggested weight hierarchy and the CSV export for an inventory."""
    spark = inventory.sparkSession
    path = f"{output}/{SUGGESTION}"
    *_, counts = run_concurrently(
        spark,
        lambda: save_outline(suggest_hierarchy(inventory, pillars), path),
        lambda: export_inventory(inventory, output),
        inventory.agg(F.count_if(F.col("requirement_no") == 1), F.count("*")).first,
    )
    log.info(
        "Took inventory of %d files: %d indicators, %d pairs",
        scope_check.n_files,
        *counts,
    )
    outline = read_outline(spark, path)
    return SuggestionRun(
        path,
        outline,
        inventory.orderBy("list_no"),
        scope_check.n_files,
        *counts,
        scope_check.warnings,
    )
