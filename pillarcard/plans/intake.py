"""Ingest delivered files: validate each file, record the rejected ones and combine the rest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarcard.errors import InputError
from pillarcard.operators.scope import with_provenance
from pillarcard.plans.diagnostics import log_findings
from pillarcard.runtime import run_concurrently
from pillarcard.sinks.tables import check_inputs_not_overwritten, write_table
from pillarcard.sources.csv_exports import Exports
from pillarcard.sources.files import Source, load_binary_files
from pillarcard.sources.headers import OK, raise_on_rejected
from pillarcard.sources.tables import load_measurements, union_sources
from pillarcard.sources.workbooks import FIRST_SHEET, Sheets

REJECTED_WORKBOOKS = "rejected_workbooks"
REJECTED_EXPORTS = "rejected_exports"


def ingest_workbooks(
    spark: SparkSession,
    workbooks: Source,
    output: str,
    jobs: Sequence[str] = ("score",),
    sheet: str | int = FIRST_SHEET,
    skip_invalid: bool = False,
) -> Sheets:
    """Parse workbooks once for the given jobs, from .xlsx files, directories or a (source_path, body) DataFrame.

    Raises if there are no files, or if a file is unreadable or is missing a header. With `skip_invalid`, invalid files
    are instead recorded with the reason in the `rejected_workbooks` table under `output`.
    """
    sheets = Sheets.open(
        load_binary_files(spark, workbooks, "xlsx"), jobs, sheet
    ).staged()
    _handle_rejected_files(
        sheets.files(), f"{output}/{REJECTED_WORKBOOKS}", skip_invalid
    )
    return sheets


def ingest_exports(
    spark: SparkSession,
    exports: Source,
    output: str,
    jobs: Sequence[str] = ("score",),
    skip_invalid: bool = False,
) -> Exports:
    """Like `ingest_workbooks`, but for CSV files. Rejected files are recorded in `rejected_exports`."""
    parsed = Exports.open(load_binary_files(spark, exports, "csv"), jobs).staged()
    _handle_rejected_files(parsed.files(), f"{output}/{REJECTED_EXPORTS}", skip_invalid)
    return parsed


def combine_sources(
    spark: SparkSession,
    output: str,
    tables: Source | None = None,
    workbooks: Source | None = None,
    exports: Source | None = None,
    sheet: str | int = FIRST_SHEET,
    skip_invalid: bool = False,
) -> DataFrame:
    """Union the given inputs and write them to `measurements`, tagging each row with its source, file and directorate."""
    sources = {"landed": tables, "workbook": workbooks, "csv": exports}
    source_names = [name for name, source in sources.items() if source is not None]
    if not source_names:
        raise InputError("At least one input is required")
    check_inputs_not_overwritten(
        spark, output, ["measurements"], *(sources[name] for name in source_names)
    )
    loaders = {
        "landed": lambda: with_provenance(load_measurements(spark, tables, ["score"])),
        "workbook": lambda: ingest_workbooks(
            spark, workbooks, output, ["score"], sheet, skip_invalid
        ).rows(),
        "csv": lambda: ingest_exports(
            spark, exports, output, ["score"], skip_invalid
        ).rows(),
    }
    source_dfs = run_concurrently(spark, *(loaders[name] for name in source_names))
    return write_table(
        union_sources(dict(zip(source_names, source_dfs, strict=True))),
        f"{output}/measurements",
    )


def _handle_rejected_files(
    files: DataFrame, rejected_path: str, skip_invalid: bool
) -> None:
    if not skip_invalid:
        if files.isEmpty():
            raise InputError("The inputs hold no file")
        raise_on_rejected(files)
    log_findings(
        write_table(files.filter(F.col("verdict") != OK), rejected_path),
        "File left out",
        rejected_path,
    )
