"""End-to-end pipelines that run repair, inventory and scoring."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from pillarcard.operators import ownership
from pillarcard.operators.inventory import equal_pillars, outline_weights
from pillarcard.operators.scope import Scope
from pillarcard.plans.intake import ingest_workbooks
from pillarcard.plans.score import ScoreRun, publish_scores, summarize
from pillarcard.plans.spreadsheets import (
    WorkbookRepairRun,
    repair_sheets,
    score_sheets,
    suggest_from_sheets,
)
from pillarcard.plans.suggest import (
    SUGGESTION_TABLES,
    SuggestionRun,
    publish_suggestion,
    write_inventory,
)
from pillarcard.runtime import materialize, run_concurrently
from pillarcard.schema import (
    DEFAULT_COMMUNITY,
    DEFAULT_PILLAR_COUNT,
    REPORT_SHEETS,
    REQUIRED_COLUMNS,
)
from pillarcard.sinks.tables import check_inputs_not_overwritten, write_report
from pillarcard.sinks.workbooks import MAX_DATA_ROWS
from pillarcard.sources.files import Source, find_common_dir
from pillarcard.sources.headers import raise_on_rejected
from pillarcard.sources.tables import load_lookup, load_measurements
from pillarcard.sources.weight_files import load_weights
from pillarcard.sources.workbooks import FIRST_SHEET, Sheets

_ALL_JOB_NAMES = tuple(REQUIRED_COLUMNS)


@dataclass(frozen=True)
class WorkflowRun:
    suggestion: SuggestionRun
    scoring: ScoreRun
    repair: WorkbookRepairRun | None = None


def build_initial_scorecard(
    spark: SparkSession,
    inputs: Source,
    owners: Source,
    output: str,
    directorate: str = "",
    community: str = DEFAULT_COMMUNITY,
    pillar_count: int = DEFAULT_PILLAR_COUNT,
) -> WorkflowRun:
    """Build a scorecard without configured weights: repair the rows, suggest weights and score with them.

    Repair changes only the team columns, so the inventory is built from the raw rows. The repaired rows are
    persisted only as part of the report.
    """
    check_inputs_not_overwritten(
        spark, output, [*SUGGESTION_TABLES, *REPORT_SHEETS], inputs, owners
    )
    measurements = load_measurements(spark, inputs, _ALL_JOB_NAMES)
    lookup = load_lookup(spark, owners)
    scope = Scope(directorate, community)
    pillars = equal_pillars(spark, pillar_count)
    repaired = ownership.repair_teams(measurements, lookup).drop("repaired")
    inventory, summary = run_concurrently(
        spark,
        lambda: write_inventory(measurements, scope, output),
        lambda: summarize(repaired, scope),
    )
    suggestion = publish_suggestion(inventory, summary.check, pillars, output)
    weights = materialize(outline_weights(suggestion.outline))
    scoring = publish_scores(
        summary, weights, lambda report: write_report(report, output)
    )
    return WorkflowRun(suggestion, scoring)


def run_workbook_workflow(
    spark: SparkSession,
    workbooks: Source,
    owners: Source,
    weights: Source,
    output: str,
    sheet: str | int = FIRST_SHEET,
    directorate: str = "",
    community: str = DEFAULT_COMMUNITY,
    pillar_count: int = DEFAULT_PILLAR_COUNT,
    skip_invalid: bool = False,
    rows_per_sheet: int = MAX_DATA_ROWS,
) -> WorkflowRun:
    """Write `repaired` workbooks, then build the suggested weights and the `report` from the repaired copies."""
    check_inputs_not_overwritten(
        spark,
        output,
        [*SUGGESTION_TABLES, "repaired", "report"],
        workbooks,
        owners,
        weights,
    )
    lookup = load_lookup(spark, owners)
    flat_weights = load_weights(spark, weights)
    scope = Scope(directorate, community)
    pillars = equal_pillars(spark, pillar_count)
    raw_sheets = ingest_workbooks(
        spark, workbooks, output, _ALL_JOB_NAMES, sheet, skip_invalid
    )
    repair = repair_sheets(
        raw_sheets, lookup, f"{output}/repaired", find_common_dir(spark, workbooks)
    )
    repaired_sheets = Sheets.open(repair.workbooks.bodies(), _ALL_JOB_NAMES).staged()
    raise_on_rejected(repaired_sheets.files())
    suggestion, scoring = run_concurrently(
        spark,
        lambda: suggest_from_sheets(repaired_sheets, pillars, scope, output),
        lambda: score_sheets(
            repaired_sheets,
            flat_weights,
            scope,
            f"{output}/report",
            rows_per_sheet=rows_per_sheet,
        ),
    )
    return WorkflowRun(suggestion, scoring, repair)
