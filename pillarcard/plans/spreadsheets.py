"""Repair, inventory and scoring jobs for Excel workbooks."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarcard.functions import filenames
from pillarcard.functions.status import is_unidentified
from pillarcard.kernels import unpack
from pillarcard.operators import ownership
from pillarcard.operators.inventory import equal_pillars
from pillarcard.operators.joins import Lookup
from pillarcard.operators.scope import Scope
from pillarcard.plans.intake import ingest_workbooks
from pillarcard.plans.repair import FINDINGS_OUTPUTS, report_findings
from pillarcard.plans.score import ScoreRun, run_scoring
from pillarcard.plans.suggest import SuggestionRun, run_suggestion
from pillarcard.runtime import materialize, run_concurrently
from pillarcard.schema import (
    DEFAULT_COMMUNITY,
    DEFAULT_PILLAR_COUNT,
    FILE_LIST,
    TEAM_KEY,
)
from pillarcard.sinks import cells
from pillarcard.sinks.report_workbooks import build_filtered_sheet, write_single_report
from pillarcard.sinks.tables import check_inputs_not_overwritten
from pillarcard.sinks.workbooks import (
    MAX_DATA_ROWS,
    Layout,
    WorkbookWriteResult,
    with_xml_and_sort_keys,
    write_workbook_output,
)
from pillarcard.sources.files import Source, find_common_dir
from pillarcard.sources.tables import load_lookup
from pillarcard.sources.weight_files import load_weights
from pillarcard.sources.workbooks import FIRST_SHEET, Sheets, cell_kind

COMBINED_REPORT_NAME = "scorecard"
REPAIRED_SHEET_NAME = "Sheet1"


@dataclass(frozen=True)
class WorkbookRepairRun:
    """The repaired workbooks, with repair counts and sorted unmatched acronyms for each input file."""

    workbooks: WorkbookWriteResult
    counts: DataFrame
    unmatched: DataFrame


def repair_workbooks(
    spark: SparkSession,
    workbooks: Source,
    owners: Source,
    output: str,
    sheet: str | int = FIRST_SHEET,
    skip_invalid: bool = False,
) -> WorkbookRepairRun:
    """Write a repaired copy of each workbook's sheet, changing only the squad and release train columns.

    Each copy is named after its input and keeps its path relative to the inputs' common directory under `output`.
    Workbooks passed as a DataFrame each get their own directory. In both cases, identical file names cannot collide.
    """
    check_inputs_not_overwritten(
        spark, output, [FILE_LIST, *FINDINGS_OUTPUTS], workbooks, owners
    )
    lookup = load_lookup(spark, owners)
    sheets = ingest_workbooks(spark, workbooks, output, ["repair"], sheet, skip_invalid)
    return repair_sheets(sheets, lookup, output, find_common_dir(spark, workbooks))


def suggest_weights_from_workbooks(
    spark: SparkSession,
    workbooks: Source,
    output: str,
    sheet: str | int = FIRST_SHEET,
    directorate: str = "",
    community: str = DEFAULT_COMMUNITY,
    pillar_count: int = DEFAULT_PILLAR_COUNT,
    skip_invalid: bool = False,
) -> SuggestionRun:
    """Build the requirement inventory across all workbooks and write a single initial weight hierarchy."""
    pillars = equal_pillars(spark, pillar_count)
    sheets = ingest_workbooks(
        spark, workbooks, output, ["inventory"], sheet, skip_invalid
    )
    return suggest_from_sheets(sheets, pillars, Scope(directorate, community), output)


def score_workbooks(
    spark: SparkSession,
    workbooks: Source,
    weights: Source,
    output: str,
    sheet: str | int = FIRST_SHEET,
    directorate: str = "",
    community: str = DEFAULT_COMMUNITY,
    skip_invalid: bool = False,
    name: str | None = None,
    rows_per_sheet: int = MAX_DATA_ROWS,
) -> ScoreRun:
    """Score workbooks together and write the five-sheet report as `<name>_filtrado.xlsx` under `output`.

    `name` defaults to the input's file stem, or to 'scorecard' if there are multiple inputs.
    """
    check_inputs_not_overwritten(spark, output, [FILE_LIST], workbooks, weights)
    flat_weights = load_weights(spark, weights)
    sheets = ingest_workbooks(spark, workbooks, output, ["score"], sheet, skip_invalid)
    return score_sheets(
        sheets,
        flat_weights,
        Scope(directorate, community),
        output,
        name,
        rows_per_sheet,
    )


def repair_sheets(
    sheets: Sheets, lookup: DataFrame, output: str, base_dir: str | None = None
) -> WorkbookRepairRun:
    """Repair already parsed sheets. `base_dir` is the common directory of their source files, if any."""
    subdir = F.concat(filenames.file_key(), F.lit("/"))
    if base_dir:
        # Names that differ only by extension would collide in the output, so only .xlsx files keep their relative path.
        relative_dir = F.regexp_replace(
            F.substr("source_path", F.lit(len(base_dir) + 1)), r"[^/]+\z", ""
        )
        subdir = F.when(
            filenames.file_name().rlike(r"(?s).\.xlsx\z"), relative_dir
        ).otherwise(subdir)
    files = sheets.header_rows().select(
        F.concat(subdir, filenames.repaired_file_name()).alias("file"), "source_path"
    )
    write_fn = partial(write_workbook_output, files=files, folder=output)
    return WorkbookRepairRun(*write_repaired(sheets, lookup, files, write_fn, output))


def write_repaired[Written](
    sheets: Sheets,
    lookup: DataFrame,
    files: DataFrame,
    write_fn: Callable[[DataFrame, Layout], Written],
    output: str,
) -> tuple[Written, DataFrame, DataFrame]:
    """Write the repaired rows with `write_fn` and report the findings.

    `files` maps each `source_path` to its output `file`. Returns the result of `write_fn`, the repair counts and the
    unmatched acronyms.
    """
    owner_lookup = ownership.prepare_lookup(lookup)
    file_lookup = Lookup(files, ["source_path"])

    def write_copies() -> Written:
        enriched = ownership.with_owner(
            file_lookup.join(sheets.accepted()), owner_lookup, is_unidentified()
        )
        # Pad to the header length, because a short row may end before the columns being repaired.
        padded = F.zip_with("cells", "headers", lambda cell, _: cell)
        xml = F.array_join(F.transform(padded, _repaired_cell), "")
        xml_rows = with_xml_and_sort_keys(
            enriched, xml, ([], ["source_row"])
        ).withColumn("sheet_no", F.lit(0))
        return write_fn(xml_rows, [(REPAIRED_SHEET_NAME, "")])

    def write_findings() -> list[DataFrame]:
        repair_stats = materialize(
            file_lookup.join(
                ownership.aggregate_repairs(sheets.rows(), owner_lookup), "left_semi"
            )
        )
        counts = (
            files.select("source_path")
            .join(ownership.compute_repair_counts(repair_stats), "source_path", "left")
            .fillna(0)
        )
        return report_findings(counts, repair_stats, output)

    write_result, findings = run_concurrently(
        lookup.sparkSession, write_copies, write_findings
    )
    return write_result, *findings


def suggest_from_sheets(
    sheets: Sheets, pillars: DataFrame, scope: Scope, output: str
) -> SuggestionRun:
    """Build the inventory and suggest weights from already parsed sheets."""
    return run_suggestion(
        sheets.rows(), pillars, scope, output, sheets.header_rows().count()
    )


def score_sheets(
    sheets: Sheets,
    weights: DataFrame,
    scope: Scope,
    output: str,
    name: str | None = None,
    rows_per_sheet: int = MAX_DATA_ROWS,
) -> ScoreRun:
    """Score already parsed sheets."""
    n_files, first_stem = (
        sheets.header_rows().agg(F.count("*"), F.min(filenames.stem())).first()
    )
    name = name or (first_stem if n_files == 1 else COMBINED_REPORT_NAME)

    def publish(report):
        return write_single_report(
            report, output, name, build_filtered_sheet(sheets, scope), rows_per_sheet
        )

    return run_scoring(sheets.rows(), weights, scope, publish, n_files)


def _repaired_cell(text: Column, index: Column) -> Column:
    owner_value = F.coalesce(
        *(
            F.when(index == F.col(f"at.{name}"), F.col(f"owner_{name}"))
            for name in TEAM_KEY
        )
    )
    cell_type = F.when(owner_value.isNull(), cell_kind(index)).otherwise(unpack.TEXT)
    return cells.build_cell(F.coalesce(owner_value, text), cell_type)
