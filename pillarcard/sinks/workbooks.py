"""Write .xlsx workbooks in parallel and read them back.

Spark renders the rows as XML, repartitions them by file and sorts them; a task then streams each file's rows into a
zip archive. The per-sheet row limit caps the size of each file, which bounds the work per task.

Workbooks with the same name are overwritten, but none are deleted. Two manifest tables list the files of the latest
run and of all runs, so that downstream jobs can skip stale workbooks.
"""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pillarcard import filesystem
from pillarcard.errors import InputError
from pillarcard.functions.columns import quote_identifier
from pillarcard.kernels import pack, storage, unpack
from pillarcard.operators.catalogs import counting_up
from pillarcard.operators.joins import Lookup, join_lookup
from pillarcard.operators.ordering import add_row_number, add_running_aggregates
from pillarcard.runtime import (
    evaluate_constants,
    materialize,
    run_concurrently,
    override_session_conf,
    get_max_task_rows,
)
from pillarcard.schema import FILE_HISTORY, FILE_LIST, HEADERS, REPORT_SUFFIX
from pillarcard.sinks import cells
from pillarcard.sinks.tables import (
    append_table,
    claim_output_path,
    read_table,
    write_table,
)
from pillarcard.sources.files import repartition_for_decoding
from pillarcard.sources.headers import with_column_positions
from pillarcard.sources.workbooks import decode

log = logging.getLogger(__name__)

MAX_DATA_ROWS = unpack.MAX_ROWS - 1
WORKBOOK_COLUMN = "_book"

_MAX_LOGGED_STALE_FILES = 20
_BLOCK_ROWS = 4096

# The JVM does not JIT-compile methods above this size. Rendering a wide sheet can exceed it; Spark then splits the code.
_CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Sort keys: string columns first, then numeric columns. Rendered rows store them as two
# arrays, so that rows from different sheets share one schema.
SortOrder = tuple[Sequence[str], Sequence[str]]
_SORT_COLUMNS = ("sort_texts", "sort_numbers")

# The name and the header XML of each sheet.
Layout = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class Sheet:
    """A sheet of one or more workbooks: its `rows`, the `xml` expression that renders a row, and the sort order.

    `in_blocks` means the numeric sort keys are row numbers, so adjacent rows can be paginated in blocks.
    """

    name: str
    headers: Sequence[str]
    rows: DataFrame
    xml: Column
    order: SortOrder
    in_blocks: bool = False

    @classmethod
    def of_table(
        cls, name: str, df: DataFrame, columns: Sequence[str], order: SortOrder
    ) -> "Sheet":
        """Build a sheet from the given DataFrame columns, using their spreadsheet headers."""
        xml = F.concat(
            *(
                cells.build_typed_cell(
                    F.col(quote_identifier(col)), df.schema[col].dataType
                )
                for col in columns
            )
        )
        return cls(name, [HEADERS.get(col, col) for col in columns], df, xml, order)


@dataclass(frozen=True)
class WorkbookWriteResult:
    """Workbooks written to `folder`. `files` has one row per workbook, with its relative path in `file`."""

    folder: str
    files: DataFrame

    def bodies(self, known_as: str = "file") -> DataFrame:
        """Load the workbooks as binary, using the `known_as` column of `files` as their `source_path`."""
        spark = self.files.sparkSession
        n_partitions = max(
            spark.sparkContext.defaultParallelism,
            filesystem.count_input_files(self.files),
        )
        root = F.lit(filesystem.to_uri(spark, self.folder)).alias("root")
        files_to_read = self.files.select(
            root, "file", F.col(known_as).alias("source_path")
        ).repartition(n_partitions, "file")
        return files_to_read.mapInArrow(
            storage.read_files, "source_path string, body binary"
        )

    def read(self, sheet_names: Sequence[str], schema: StructType) -> DataFrame:
        """Read the exact values of the given sheets, with each row's `file`, `sheet` and `source_row`."""
        blocks = with_column_positions(
            decode(self.bodies(), sheet_names),
            {name: HEADERS[name] for name in schema.names},
        )
        read_error = F.raise_error(F.concat_ws(": ", "source_path", "problem"))
        rows = blocks.select(
            "*",
            F.inline(
                F.when(F.col("problem").isNull(), F.col("rows")).otherwise(read_error)
            ),
        )
        values = (
            F.get("cells", F.col(f"at.{field.name}"))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
        return rows.filter(F.col("source_row") > 1).select(
            F.col("source_path").alias("file"),
            F.col("sheet_name").alias("sheet"),
            "source_row",
            *values,
        )


def with_xml_and_sort_keys(rows: DataFrame, xml: Column, order: SortOrder) -> DataFrame:
    """Add the `xml` and sort key columns that `write_workbook_output` expects."""
    text_cols, numeric_cols = order
    sort_keys = (
        F.array(*text_cols).cast("array<string>"),
        F.array(*numeric_cols).cast("array<double>"),
    )
    return rows.withColumns(
        {"xml": xml, **dict(zip(_SORT_COLUMNS, sort_keys, strict=True))}
    )


def write_report_workbooks(
    workbooks: DataFrame,
    sheets: Sequence[Sheet],
    folder: str,
    rows_per_sheet: int = MAX_DATA_ROWS,
) -> WorkbookWriteResult:
    """Write one report per row of `workbooks`, from the sheet rows that match it on `WORKBOOK_COLUMN`.

    A sheet with more than `rows_per_sheet` rows overflows, in order, into additional part files. These go in a
    per-run directory, so they never mix with stale parts from an earlier, longer report.
    """
    if not 1 <= rows_per_sheet <= MAX_DATA_ROWS:
        raise InputError(
            f"A sheet holds between 1 and {MAX_DATA_ROWS} rows below its header"
        )
    pagination_tasks = (
        partial(_paginate_sheet, sheet, sheet_no, rows_per_sheet)
        for sheet_no, sheet in enumerate(sheets)
    )
    paginated_sheets = run_concurrently(workbooks.sparkSession, *pagination_tasks)
    rows, sheet_sizes = (
        reduce(DataFrame.union, dfs) for dfs in zip(*paginated_sheets, strict=True)
    )

    run_dirs = [
        name
        for name in filesystem.list_names(workbooks.sparkSession, folder)
        if re.fullmatch(r"continued_\d+", name)
    ]
    run_no = max((int(name.partition("_")[2]) for name in run_dirs), default=0) + 1
    overflow_stem = F.concat(
        F.lit(f"continued_{run_no}/"),
        WORKBOOK_COLUMN,
        F.lit("_part"),
        F.col("part").cast("string"),
    )
    file_path = F.concat(
        F.when(F.col("part") > 1, overflow_stem).otherwise(F.col(WORKBOOK_COLUMN)),
        F.lit(f"{REPORT_SUFFIX}.xlsx"),
    )
    with_part_counts = workbooks.join(
        sheet_sizes.groupBy(WORKBOOK_COLUMN).agg(F.max("n_parts").alias("n_parts")),
        WORKBOOK_COLUMN,
        "left",
    )
    files = (
        counting_up(with_part_counts, F.coalesce("n_parts", F.lit(1)), "part")
        .withColumn("file", file_path)
        .drop(WORKBOOK_COLUMN, "n_parts")
    )
    # Add a placeholder row per workbook so that empty workbooks are still written.
    placeholders = workbooks.select(
        WORKBOOK_COLUMN, F.lit(1).alias("part"), F.lit(0).alias("sheet_no")
    )
    rows = rows.unionByName(placeholders, allowMissingColumns=True)
    header_rows = evaluate_constants(
        workbooks.sparkSession, *(_build_header_xml(sheet.headers) for sheet in sheets)
    )
    layout = [(sheet.name, xml) for sheet, xml in zip(sheets, header_rows, strict=True)]
    n_rows = sheet_sizes.agg(F.sum("n_rows")).first()[0] or 0
    return write_workbook_output(
        rows.withColumns({"file": file_path, "date1904": F.lit(False)}),
        layout,
        files,
        folder,
        n_rows,
    )


def write_workbook_output(
    rows: DataFrame, layout: Layout, files: DataFrame, folder: str, n_rows: int = 0
) -> WorkbookWriteResult:
    """Write rendered rows to the workbooks named in their `file` column and update the output manifests.

    `files` holds per-workbook metadata. It is saved as the manifest along with `sheet_rows`, the data row count per sheet.
    """
    spark = rows.sparkSession
    file_names = files.select("file")
    claim_output_path(spark, f"{folder}/{FILE_LIST}")
    append_table(file_names, f"{folder}/{FILE_HISTORY}")
    manifest = write_table(
        write_xlsx_files(rows, layout, folder, n_rows).join(files, "file"),
        f"{folder}/{FILE_LIST}",
    )
    history = read_table(spark, f"{folder}/{FILE_HISTORY}", file_names.schema)
    if stale_files := history.subtract(manifest.select("file")).take(
        _MAX_LOGGED_STALE_FILES
    ):
        log.warning(
            "In %s, workbooks of earlier runs are out of date: %s",
            folder,
            ", ".join(row.file for row in stale_files),
        )
    return WorkbookWriteResult(folder, manifest)


def write_xlsx_files(
    rows: DataFrame, layout: Layout, folder: str, n_rows: int = 0
) -> DataFrame:
    """Write rendered rows to the workbooks named in their `file` column and return `sheet_rows` for each workbook.

    If `n_rows` is given, the partition count scales with it so that each partition can be sorted in memory.
    """
    spark = rows.sparkSession
    write_partition = partial(
        pack.write_workbooks, folder=filesystem.to_uri(spark, folder), sheets=layout
    )
    n_partitions = n_rows // get_max_task_rows(spark)
    needs_more_partitions = n_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_rows = (
        rows.repartition(n_partitions, "file")
        if needs_more_partitions
        else rows.repartition("file")
    )
    # Store the hash in a column so it is computed once per row rather than once per comparison.
    sorted_rows = partitioned_rows.withColumn(
        "_hash", F.xxhash64("file")
    ).sortWithinPartitions("_hash", "file", "sheet_no", *_SORT_COLUMNS)
    with override_session_conf(spark, _CODEGEN_LIMIT_CONF):
        return materialize(
            sorted_rows.select("file", "sheet_no", "xml", "date1904").mapInArrow(
                write_partition, pack.MANIFEST_SCHEMA
            )
        )


def write_binary_files(binary_files: DataFrame, folder: str) -> None:
    """Write (source_path, body) rows as files under `folder`. Raise unless every path is normalized and relative."""
    if (
        invalid_row := binary_files.filter(
            F.col("source_path").rlike(r"(?:\A|/)\.{0,2}(?:/|\z)|\x00")
        )
        .select("source_path")
        .first()
    ):
        raise InputError(f"{invalid_row.source_path!r} is no plain path below {folder}")
    root = F.lit(filesystem.to_uri(binary_files.sparkSession, folder)).alias("root")
    files = repartition_for_decoding(binary_files).select(
        root, "source_path", F.col("body").cast("binary")
    )
    files.mapInArrow(storage.write_file_contents, "file string").count()


def _paginate_sheet(
    sheet: Sheet, sheet_no: int, rows_per_sheet: int
) -> tuple[DataFrame, DataFrame]:
    """Return a sheet's rendered rows with their part numbers, and its row and part counts per workbook."""
    row_counts = sheet.rows.groupBy(WORKBOOK_COLUMN).agg(F.count("*").alias("n_rows"))
    sheet_sizes = materialize(
        row_counts.withColumn("n_parts", F.ceil(F.col("n_rows") / rows_per_sheet))
    )
    rows = sheet.rows.withColumn("_row_no", F.lit(1))
    if not (
        long_books := sheet_sizes.filter(F.col("n_parts") > 1).select(
            WORKBOOK_COLUMN, F.lit(True).alias("_long")
        )
    ).isEmpty():
        assign_parts = (
            partial(_assign_parts_by_block, rows_per_sheet=rows_per_sheet)
            if sheet.in_blocks
            else _assign_parts_by_row
        )
        rows = assign_parts(
            sheet.rows, sheet.order, Lookup(long_books, [WORKBOOK_COLUMN])
        )
    part = F.ceil(F.col("_row_no") / rows_per_sheet).alias("part")
    paginated_rows = with_xml_and_sort_keys(rows, sheet.xml, sheet.order).select(
        WORKBOOK_COLUMN, part, F.lit(sheet_no).alias("sheet_no"), *_SORT_COLUMNS, "xml"
    )
    return paginated_rows, sheet_sizes


def _assign_parts_by_row(
    rows: DataFrame, order: SortOrder, long_books: Lookup
) -> DataFrame:
    numbered_rows = add_row_number(
        long_books.join(rows, "left_semi"),
        [WORKBOOK_COLUMN],
        list(chain(*order)),
        "_row_no",
    )
    return (
        long_books.join(rows, "left_anti")
        .withColumn("_row_no", F.lit(1))
        .unionByName(numbered_rows)
    )


def _assign_parts_by_block(
    rows: DataFrame, order: SortOrder, long_books: Lookup, rows_per_sheet: int
) -> DataFrame:
    """Assign each row a `_row_no` that falls in its part's range, sorting block counts instead of the wide rows."""
    text_cols, numeric_cols = order
    block_key = F.struct(
        *text_cols,
        *(F.floor(F.col(col) / _BLOCK_ROWS).alias(col) for col in numeric_cols),
    )
    # Rows of single-part workbooks get a null block, so they skip the shuffle if the lookup is too large to broadcast.
    rows = long_books.join(rows, "left").withColumn(
        "_block", F.when(F.col("_long"), block_key)
    )
    join_keys = [WORKBOOK_COLUMN, "_block"]
    block_sizes = (
        rows.filter("_long").groupBy(join_keys).agg(F.count("*").alias("_size"))
    )
    block_lookup = Lookup(
        add_running_aggregates(
            block_sizes, [WORKBOOK_COLUMN], ["_block"], {"_last": F.col("_size")}
        ),
        join_keys,
    )
    block_offset = F.col("_last") - F.col("_size")
    spans_parts = F.ceil((block_offset + 1) / rows_per_sheet) != F.ceil(
        F.col("_last") / rows_per_sheet
    )
    unsplit_rows = block_lookup.join(rows, "left").filter(~spans_parts.eqNullSafe(True))
    # At most one block spans each part boundary, and only the rows of those blocks are numbered individually.
    row_no_in_block = F.row_number().over(
        Window.partitionBy(join_keys).orderBy(*numeric_cols)
    )
    split_rows = join_lookup(
        rows, block_lookup.table.filter(spans_parts), join_keys
    ).withColumn("_row_no", block_offset + row_no_in_block)
    return unsplit_rows.withColumn(
        "_row_no", F.coalesce("_last", F.lit(1))
    ).unionByName(split_rows)


def _build_header_xml(headers: Sequence[str]) -> Column:
    return F.array_join(F.transform(F.lit(list(headers)), cells.build_text_cell), "")
