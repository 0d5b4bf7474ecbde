"""Jobs that run directly on delivery folders: validating every file and repairing workbooks in place."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarcard import filesystem
from pillarcard.errors import InputError
from pillarcard.functions import filenames
from pillarcard.plans.diagnostics import log_findings
from pillarcard.plans.intake import ingest_workbooks
from pillarcard.plans.repair import FINDINGS_OUTPUTS
from pillarcard.plans.spreadsheets import write_repaired
from pillarcard.runtime import materialize
from pillarcard.schema import CELL_HEADERS
from pillarcard.sinks.tables import (
    append_table,
    check_inputs_not_overwritten,
    read_table,
    write_table,
)
from pillarcard.sinks.workbooks import write_xlsx_files
from pillarcard.sources.csv_exports import Exports
from pillarcard.sources.files import (
    Source,
    find_common_dir,
    has_extension,
    list_files,
    read_listed_files,
)
from pillarcard.sources.headers import OK
from pillarcard.sources.tables import load_lookup
from pillarcard.sources.workbooks import FIRST_SHEET, Sheets

DELIVERED_FILES = "delivered_files"
OUTCOMES = "outcomes"
SAVED_COPIES = "saved_copies"
WRITTEN, NAME_CLASH = "written", "name_clash"


def validate_delivery(
    spark: SparkSession,
    deliveries: Source,
    output: str,
    sheet: str | int = FIRST_SHEET,
    skip_invalid: bool = False,
    csv_folder: str | None = None,
) -> DataFrame:
    """Report each delivered file's size, row count and whether it can be scored, then raise if any cannot.

    Empty and hidden files are included. CSV files are identified by the .csv extension or, if `csv_folder` is given,
    by being in that subfolder; all other files are read as workbooks. The report is written to `delivered_files`,
    with a `reason` and the missing and available headers for each unusable file. With `skip_invalid`, unusable files
    or an empty delivery do not raise.
    """
    check_inputs_not_overwritten(spark, output, [DELIVERED_FILES], deliveries)
    files_df = list_files(spark, deliveries)
    if not skip_invalid and files_df.isEmpty():
        raise InputError("The inputs hold no file")
    is_csv = (
        F.col("file").startswith(f"{csv_folder}/")
        if csv_folder
        else has_extension("csv")
    )
    validation_cols = ["source_path", "verdict", "missing", "available", "problem"]
    csv_rows_df = Exports.open(read_listed_files(files_df.filter(is_csv))).table.select(
        validation_cols
    )
    sheet_rows_df = Sheets.open(
        read_listed_files(files_df.filter(~is_csv)), sheet=sheet
    ).table.select(validation_cols)
    validation_df = (
        csv_rows_df.union(sheet_rows_df)
        .groupBy(validation_cols)
        .agg((F.count("*") - 1).alias("n_rows"))
    )
    is_usable = F.col("verdict") == OK
    report_df = files_df.join(validation_df, "source_path").select(
        _relative_path(find_common_dir(spark, deliveries) or "").alias("file_path"),
        "n_bytes",
        is_usable.alias("usable"),
        "n_rows",
        F.when(
            ~is_usable, F.coalesce("problem", F.concat(F.lit("it lacks "), "missing"))
        ).alias("reason"),
        "missing",
        "available",
    )
    report_df = write_table(report_df, report_path := f"{output}/{DELIVERED_FILES}")
    log_findings(report_df.filter("NOT usable"), "Unusable file", report_path)
    if not skip_invalid and (n_unusable := report_df.filter("NOT usable").count()):
        raise InputError(
            f"{n_unusable} of the delivered files cannot be used; see {report_path}"
        )
    return report_df


def repair_in_place(
    spark: SparkSession,
    workbooks: Source,
    owners: Source,
    output: str,
    copies_to: str | None = None,
    sheet: str | int = FIRST_SHEET,
    skip_invalid: bool = False,
    any_extension: bool = False,
) -> DataFrame:
    """Write a repaired copy of each workbook next to it, or directly in `copies_to`, and the findings under `output`.

    A copy whose path collides with an input or another copy is skipped and reported as 'name_clash'. The returned
    `outcomes` table has one row per input, with paths relative to the inputs' common directory or to `copies_to`.
    Copies from earlier runs with the same `output` are overwritten and are not treated as new deliveries.
    Only .xlsx files are read from directories, unless `any_extension` is set.
    """
    check_inputs_not_overwritten(
        spark, output, [OUTCOMES, *FINDINGS_OUTPUTS], workbooks, owners
    )
    if not (input_root := find_common_dir(spark, workbooks)):
        raise InputError("The workbooks must be files on one file system")
    target_dir = (
        filesystem.qualify_path(spark, copies_to).rstrip("/") + "/"
        if copies_to
        else input_root
    )
    owner_lookup = load_lookup(spark, owners)
    files_df = list_files(spark, workbooks)
    discovered_df = files_df.filter(
        ~F.col("named") & (has_extension("xlsx") | F.lit(any_extension))
    )
    if filesystem.exists(spark, manifest_path := f"{output}/{SAVED_COPIES}"):
        discovered_df = discovered_df.join(
            read_table(spark, manifest_path, files_df.select("source_path").schema),
            "source_path",
            "left_anti",
        )
    inputs_df = read_listed_files(files_df.filter("named").unionByName(discovered_df))
    sheets = ingest_workbooks(spark, inputs_df, output, ["repair"], sheet, skip_invalid)

    subfolder = (
        F.lit("")
        if copies_to
        else F.regexp_replace(_relative_path(input_root), r"[^/]+\z", "")
    )
    copy_plan_df = materialize(
        _plan_copies(
            sheets.files(),
            F.concat(subfolder, filenames.repaired_file_name()),
            target_dir,
        )
    )
    copies_df = copy_plan_df.filter(F.col("outcome") == WRITTEN).select(
        "source_path", "file"
    )
    append_table(
        copies_df.select(F.concat(F.lit(target_dir), "file").alias("source_path")),
        manifest_path,
    )
    _, repair_counts_df, _ = write_repaired(
        sheets,
        owner_lookup,
        copies_df,
        lambda df, layout: write_xlsx_files(df, layout, target_dir),
        output,
    )

    non_empty_counts_df = (
        sheets.rows()
        .dropna(how="all", subset=list(CELL_HEADERS))
        .groupBy("source_path")
        .count()
    )
    file_stats_df = (
        repair_counts_df.select("source_path", "n_repaired")
        .join(non_empty_counts_df, "source_path", "left")
        .fillna(0)
    )
    outcomes_df = copy_plan_df.join(file_stats_df, "source_path", "left").select(
        _relative_path(input_root).alias("source_path"),
        "outcome",
        F.when(F.col("outcome") == WRITTEN, F.col("file")).alias("output_path"),
        F.col("count").alias("n_rows"),
        "n_repaired",
    )
    return write_table(outcomes_df, f"{output}/{OUTCOMES}")


def _relative_path(folder: str) -> Column:
    return F.substr("source_path", F.lit(len(folder) + 1))


def _plan_copies(validation_df: DataFrame, copy_path: Column, folder: str) -> DataFrame:
    """Return each input's `outcome` and the path of its copy (`file`), relative to `folder`."""
    is_valid = F.col("verdict") == OK
    inputs_df = validation_df.withColumn("file", copy_path).withColumn(
        "target", F.concat(F.lit(folder), "file")
    )
    path_counts_df = (
        inputs_df.filter(is_valid)
        .select("target")
        .union(inputs_df.select("source_path"))
        .groupBy("target")
        .count()
    )
    outcome = (
        F.when(~is_valid, F.col("verdict"))
        .when(F.col("count") > 1, NAME_CLASH)
        .otherwise(WRITTEN)
    )
    return inputs_df.join(path_counts_df, "target", "left").select(
        "source_path", "file", outcome.alias("outcome")
    )
