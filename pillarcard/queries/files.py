"""Queries that read and write workbooks and CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pillarcard.functions.filenames import repaired_file_name
from pillarcard.operators import ownership
from pillarcard.operators.inventory import take_inventory
from pillarcard.operators.ordering import add_row_number
from pillarcard.operators.scope import filter_to_scope
from pillarcard.operators.scoring import summarize_statuses
from pillarcard.plans import (
    deliveries,
    intake,
    repair,
    score,
    spreadsheets,
    suggest,
    workflow,
)
from pillarcard.queries.tables import Tables
from pillarcard.runtime import create_scratch_dir, run_concurrently, new_scratch_path
from pillarcard.schema import CELL_HEADERS, REPORT_SHEETS, SOURCE_ROW_KEY
from pillarcard.sinks.workbooks import (
    MAX_DATA_ROWS,
    WorkbookWriteResult,
    write_binary_files,
)
from pillarcard.sources import workbooks

# Keep sheets well below the XLSX row limit so that many tasks can write a large report in parallel.
_REPORT_OPTIONS = {"skip_invalid": True, "rows_per_sheet": 100_000}

_PILLAR_SHEET = (
    "release_train string, squad string, pillar string, pillar_weight double, passed double, failed double, "
    "pct_obtained double, total double, pillar_result_pct double, pillar_score double"
)
_SCORE_SHEETS = (
    "squad string, pillar string, indicator string, requirement string, "
    "requirement_score double, indicator_score double, pillar_score double"
)


def workbook_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each workbook against each job's required headers, listing the missing and available ones."""
    return workbooks.validate_workbooks(Tables(spark, folder)["workbooks"])


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the measurement rows from the first sheet of every workbook that is valid for scoring."""
    return _ingest_sheets(spark, folder).rows()


def workbook_extra_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values and cell types of the extra columns in every workbook that is valid for scoring."""
    return _ingest_sheets(spark, folder).extra_cells()


def workbook_sheet_select(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each requested sheet index or name in each workbook, and return the sheet and its size."""
    tables = Tables(spark, folder)
    selector = F.coalesce("sheet", F.lit(workbooks.FIRST_SHEET)).alias("selector")
    return workbooks.resolve_sheets(
        tables["workbooks"], tables["run_requests"].select(selector).distinct()
    )


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the measurement rows from every CSV export that is valid for scoring."""
    output = new_scratch_path(spark, "csv-intake")
    return intake.ingest_exports(
        spark, Tables(spark, folder)["csv_exports"], output, skip_invalid=True
    ).rows()


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Union landed rows, workbooks and CSV exports into one table, and summarize it with counts per source."""
    tables = Tables(spark, folder)
    output = new_scratch_path(spark, "combined")
    sources = (tables[name] for name in ("measurements", "workbooks", "csv_exports"))
    combined = intake.combine_sources(spark, output, *sources, skip_invalid=True)
    source_counts = [
        F.count_if(F.col("source") == name).alias(f"n_{name}")
        for name in ("landed", "workbook", "csv")
    ]
    return summarize_statuses(filter_to_scope(combined), extras=source_counts)


def repair_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Write a repaired copy of each workbook and read back the non-empty rows."""
    tables = Tables(spark, folder)
    output = new_scratch_path(spark, "repaired-workbooks")
    run = spreadsheets.repair_workbooks(
        spark, tables["workbooks"], tables["acronym_owners"], output, skip_invalid=True
    )
    repaired = workbooks.Sheets.open(
        run.workbooks.bodies(known_as="source_path"), ["repair"]
    ).rows()
    selected = repaired.select(
        *SOURCE_ROW_KEY, repaired_file_name().alias("output_name"), *CELL_HEADERS
    )
    return selected.dropna(how="all", subset=list(CELL_HEADERS))


def suggest_weights_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Write an initial weight hierarchy for the workbooks' (indicator, requirement) pairs and read it back."""
    inputs = Tables(spark, folder)["workbooks"]
    output = new_scratch_path(spark, "suggestion")
    return spreadsheets.suggest_weights_from_workbooks(
        spark, inputs, output, skip_invalid=True
    ).outline


def score_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Score the workbooks, write the five-sheet report and read back its pillar sheet."""
    tables = Tables(spark, folder)
    output = new_scratch_path(spark, "workbook-report")
    inputs = (tables[name] for name in ("workbooks", "pillar_config"))
    return _read_pillar_sheet(
        spreadsheets.score_workbooks(spark, *inputs, output, **_REPORT_OPTIONS).output
    )


def workbook_workflow(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the workbooks, run inventory and scoring on the repaired copies, and return the pillar sheet."""
    tables = Tables(spark, folder)
    output = new_scratch_path(spark, "workbook-workflow")
    inputs = (tables[name] for name in ("workbooks", "acronym_owners", "pillar_config"))
    return _read_pillar_sheet(
        workflow.run_workbook_workflow(
            spark, *inputs, output, **_REPORT_OPTIONS
        ).scoring.output
    )


def report_workbooks_by_train(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sorted report workbook per release train and read back the three score sheets."""
    tables = Tables(spark, folder)
    output = new_scratch_path(spark, "train-reports")
    write_result = score.score_to_train_workbooks(
        spark, tables["measurements"], tables["pillar_config"], output
    ).output
    sheet_names = [
        REPORT_SHEETS[table] for table in ("requirements", "indicators", "pillars")
    ]
    scores = write_result.read(sheet_names, StructType.fromDDL(_SCORE_SHEETS)).join(
        write_result.files, "file"
    )
    return scores.select(
        "release_train",
        "sheet",
        ((F.col("part") - 1) * MAX_DATA_ROWS + F.col("source_row") - 1).alias("row_no"),
        "squad",
        "pillar",
        "indicator",
        "requirement",
        F.coalesce("requirement_score", "indicator_score", "pillar_score").alias(
            "score"
        ),
    )


def delivery_folder_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Write the workbooks and CSV exports to a delivery folder, and return the validation status of every file in it."""
    tables = Tables(spark, folder)
    root = create_scratch_dir(spark, "delivery")
    write_binary_files(tables["workbooks"], f"{root}/xlsx")
    write_binary_files(tables["csv_exports"], f"{root}/_csv")
    manifest = deliveries.validate_delivery(
        spark,
        root,
        new_scratch_path(spark, "gate"),
        skip_invalid=True,
        csv_folder="_csv",
    )
    return manifest.drop("missing", "available")


def repair_beside_originals(spark: SparkSession, folder: str) -> DataFrame:
    """Write the workbooks to a delivery folder, save a repaired copy next to each, and return each file's outcome."""
    tables = Tables(spark, folder)
    root = create_scratch_dir(spark, "delivery")
    output = new_scratch_path(spark, "findings")
    write_binary_files(tables["workbooks"], root)
    owners = tables["acronym_owners"]
    return deliveries.repair_in_place(
        spark, root, owners, output, skip_invalid=True, any_extension=True
    )


def findings_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the unmatched acronyms and the inventory as sorted CSV, and return the records numbered in file order."""
    tables = Tables(spark, folder)
    output = new_scratch_path(spark, "findings")
    repair_stats = ownership.aggregate_repairs(tables["measurements"], tables.lookup())
    exports = run_concurrently(
        spark,
        lambda: _number_csv_records(
            "unmatched_acronyms",
            repair.export_unmatched(
                ownership.list_unmatched_acronyms(repair_stats), output
            ),
        ),
        lambda: _number_csv_records(
            "requirement_inventory",
            suggest.export_inventory(take_inventory(tables.scoped()), output),
        ),
    )
    combined = exports[0].unionByName(exports[1], allowMissingColumns=True)
    return combined.select(
        "list_name",
        "record_no",
        "source_path",
        "acronym",
        "indicator",
        "requirement",
        "n_rows",
    )


def _number_csv_records(list_name: str, csv_df: DataFrame) -> DataFrame:
    indexed = csv_df.withColumns(
        {"file": F.input_file_name(), "place": F.monotonically_increasing_id()}
    )
    return add_row_number(indexed, [], ["file", "place"], "record_no").withColumn(
        "list_name", F.lit(list_name)
    )


def _ingest_sheets(spark: SparkSession, folder: str) -> workbooks.Sheets:
    output = new_scratch_path(spark, "workbook-intake")
    return intake.ingest_workbooks(
        spark, Tables(spark, folder)["workbooks"], output, skip_invalid=True
    )


def _read_pillar_sheet(write_result: WorkbookWriteResult) -> DataFrame:
    schema = StructType.fromDDL(_PILLAR_SHEET)
    return write_result.read([REPORT_SHEETS["pillars"]], schema).select(*schema.names)
