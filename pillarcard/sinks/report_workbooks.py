"""Write the five-sheet report as a single workbook or as one workbook per release train."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarcard.errors import InputError
from pillarcard.functions.filenames import storage_key
from pillarcard.kernels import unpack
from pillarcard.operators.catalogs import copy_for_each
from pillarcard.operators.joins import Lookup
from pillarcard.operators.scope import Scope, filter_to_scope
from pillarcard.operators.scoring import REPORT_SORT_ORDER, Report
from pillarcard.runtime import materialize, run_concurrently
from pillarcard.schema import HEADERS, REPORT_SHEETS
from pillarcard.sinks import cells
from pillarcard.sinks.workbooks import (
    WORKBOOK_COLUMN,
    MAX_DATA_ROWS,
    Sheet,
    WorkbookWriteResult,
    write_report_workbooks,
)
from pillarcard.sources.headers import nullify_null_tokens
from pillarcard.sources.workbooks import DAYS_1900_TO_1904, Sheets, cell_kind

_DERIVED_COLUMNS = ("source_file", "directorate")


def write_single_report(
    report: Report,
    folder: str,
    name: str,
    filtered_sheet: Sheet | None = None,
    rows_per_sheet: int = MAX_DATA_ROWS,
) -> WorkbookWriteResult:
    """Write the report as `<name>_filtrado.xlsx`. If given, `filtered_sheet` replaces the first sheet."""
    sheets = [
        replace(sheet, rows=sheet.rows.withColumn(WORKBOOK_COLUMN, F.lit(name)))
        for sheet in _build_report_sheets(report, filtered_sheet)
    ]
    workbooks_df = report.pillars.sparkSession.range(1, numPartitions=1).select(
        F.lit(name).alias(WORKBOOK_COLUMN)
    )
    return write_report_workbooks(workbooks_df, sheets, folder, rows_per_sheet)


def write_train_reports(
    report: Report, folder: str, rows_per_sheet: int = MAX_DATA_ROWS
) -> WorkbookWriteResult:
    """Write one report per raw release train that has scores, containing that train's rows and all weights."""
    trains_df = report.requirements.select("release_train").distinct()
    workbook_lookup = Lookup(
        trains_df.withColumn(WORKBOOK_COLUMN, storage_key("release_train")),
        ["release_train"],
    )
    filtered_sheet, *score_sheets, weights_sheet = _build_report_sheets(report)
    sheets = [
        replace(filtered_sheet, rows=workbook_lookup.join(filtered_sheet.rows)),
        *(
            replace(
                sheet,
                rows=sheet.rows.withColumn(
                    WORKBOOK_COLUMN, storage_key("release_train")
                ),
            )
            for sheet in score_sheets
        ),
        replace(
            weights_sheet, rows=copy_for_each(workbook_lookup.table, weights_sheet.rows)
        ),
    ]
    return write_report_workbooks(workbook_lookup.table, sheets, folder, rows_per_sheet)


def build_filtered_sheet(sheets: Sheets, scope: Scope) -> Sheet:
    """Build the sheet of in-scope rows with all input columns, aligned by header and with cell types preserved."""
    derived_headers = [HEADERS[name] for name in _DERIVED_COLUMNS]
    headers = _collect_distinct_headers(sheets.header_rows(), without=derived_headers)
    header_array = F.lit(headers).cast("array<string>")
    source_indices = F.transform(
        header_array,
        lambda header: (F.array_position("headers", header) - 1).cast("int"),
    )
    scoped_df = filter_to_scope(sheets.data_rows(), scope)
    row_xml = F.concat_ws(
        "",
        F.transform(source_indices, _copy_source_cell),
        *(cells.build_text_cell(F.col(name)) for name in _DERIVED_COLUMNS),
    )
    return Sheet(
        REPORT_SHEETS["filtered"],
        headers + derived_headers,
        scoped_df,
        row_xml,
        REPORT_SORT_ORDER["filtered"],
        in_blocks=True,
    )


def _build_report_sheets(
    report: Report, filtered_sheet: Sheet | None = None
) -> list[Sheet]:
    """Build the five sheets. The four small tables are materialized because they are both counted and written."""
    tables = report.tables()
    output_tables = report.unnumbered().tables()

    def build_sheet(name: str) -> Sheet:
        if name == "filtered" and filtered_sheet:
            return filtered_sheet
        df = tables[name] if name == "filtered" else materialize(tables[name])
        text_keys, numeric_keys = (
            [key for key in keys if key in df.columns]
            for keys in REPORT_SORT_ORDER[name]
        )
        sheet = Sheet.of_table(
            REPORT_SHEETS[name],
            df,
            output_tables[name].columns,
            (text_keys, numeric_keys),
        )
        return replace(sheet, in_blocks="source_row" in numeric_keys)

    return run_concurrently(
        report.pillars.sparkSession, *(partial(build_sheet, name) for name in tables)
    )


def _collect_distinct_headers(headers_df: DataFrame, without: list[str]) -> list[str]:
    """Return the distinct headers across files in first-seen order. Raise if they exceed the sheet column limit."""
    max_headers = unpack.MAX_COLUMNS - len(without)
    distinct_headers = (
        headers_df.select(
            "source_path", F.posexplode("headers").alias("index", "header")
        )
        .filter(~F.col("header").isin(without))
        .groupBy("header")
        .agg(F.min(F.struct("source_path", "index")).alias("first_seen"))
        .orderBy("first_seen")
        .take(max_headers + 1)
    )
    if len(distinct_headers) > max_headers:
        raise InputError(
            f"The workbooks have more than {max_headers} different headers, which one sheet cannot hold"
        )
    return [row.header for row in distinct_headers]


def _copy_source_cell(index: Column) -> Column:
    content = F.get("cells", index)
    cell_type = cell_kind(index)
    serial_date_1900 = (content.cast("double") + DAYS_1900_TO_1904).cast("string")
    has_value = (cell_type != unpack.ERROR) & nullify_null_tokens(content).isNotNull()
    return cells.build_cell(
        F.when(F.col("date1904") & (cell_type == unpack.DATE), serial_date_1900).when(
            has_value, content
        ),
        cell_type,
    )
