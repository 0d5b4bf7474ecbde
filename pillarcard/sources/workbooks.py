"""Read multiple .xlsx workbooks into a single DataFrame.

A task unzips each file into blocks of raw cells, each including its sheet's header row. Headers, null tokens and
dates are then resolved by column expressions, once per block where possible, without a join or shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pillarcard.functions.columns import with_optimizer_barrier, map_lookup
from pillarcard.functions.text import strip_whitespace
from pillarcard.kernels import unpack
from pillarcard.operators.catalogs import absent_entries
from pillarcard.operators.scope import with_provenance
from pillarcard.runtime import materialize, stage_as_parquet
from pillarcard.schema import CELL_HEADERS, REQUIRED_COLUMNS, SOURCE_ROW_KEY
from pillarcard.sources import headers
from pillarcard.sources.files import repartition_for_decoding

FIRST_SHEET = "0"

# Serial day numbers in the 1900 date system: day 0 of the 1904 system, and the first day past year 9999.
DAYS_1900_TO_1904 = 1462
_DATE_SERIAL_LIMIT = 2_958_466
SECONDS_PER_DAY = 86_400
SERIAL_EPOCH = "1899-12-30"

_KIND_NAMES = {
    unpack.TEXT: "text",
    unpack.NUMBER: "number",
    unpack.DATE: "date",
    unpack.BOOLEAN: "boolean",
}


def sheet_key(selector: Column) -> Column:
    """Convert a sheet selector to a lookup key: '#n' for an integer (an index in tab order), otherwise '=name'."""
    trimmed = strip_whitespace(selector)
    index_key = F.concat(
        F.lit("#"), F.coalesce(trimmed.try_cast("long").cast("string"), trimmed)
    )
    return F.when(trimmed.rlike(r"\A[+-]?[0-9]+\z"), index_key).otherwise(
        F.concat(F.lit("="), selector)
    )


def decode(
    workbooks: DataFrame, selectors: Sequence[str | int] = (FIRST_SHEET,)
) -> DataFrame:
    """Decode the selected sheets of (source_path, body) rows into blocks with their `headers`."""
    sheet_keys = F.array(*(sheet_key(F.lit(str(selector))) for selector in selectors))
    files_to_decode = workbooks.select(
        "source_path", "body", sheet_keys.alias("sheet_keys")
    )
    blocks = files_to_decode.mapInArrow(
        unpack.read_blocks, from_arrow_schema(unpack.BLOCK_SCHEMA)
    )
    missing_sheet_error = F.when(
        F.col("sheet_name").isNull(), "the requested sheet does not exist"
    )
    formatted_header = F.transform(
        "header.cells",
        lambda text, index: _format_cell(text, cell_kind(index, "header.kinds")),
    )
    return (
        blocks.withColumn("header", formatted_header)
        .withColumn("headers", headers.deduplicate_headers(F.col("header")))
        .withColumn("problem", F.coalesce("problem", missing_sheet_error))
        .drop("header")
    )


def cell_kind(index: Column, kinds_col: str = "kinds") -> Column:
    return F.substring(kinds_col, index + 1, F.lit(1))


def cell_value(index: Column) -> Column:
    """Return the cell at `index` as a string, or null if it is empty, an error or a null token."""
    kind = cell_kind(index)
    return _format_cell(
        F.when(
            kind != unpack.ERROR, headers.nullify_null_tokens(F.get("cells", index))
        ),
        kind,
    )


@dataclass(frozen=True)
class Sheets:
    """One decoded sheet per workbook, validated against the headers required by the given jobs.

    `table` has one row per sheet row, with its raw `cells` and `kinds`, its nine measurement values and its file
    metadata. Every file has a row 1; only accepted files have data rows.
    """

    table: DataFrame

    @classmethod
    def open(
        cls,
        workbooks: DataFrame,
        jobs: Sequence[str] = ("score",),
        sheet: str | int = FIRST_SHEET,
    ) -> "Sheets":
        """Decode (source_path, body) rows and validate their headers."""
        blocks = decode(
            repartition_for_decoding(workbooks.select("source_path", "body")), [sheet]
        )
        validated_blocks = headers.validate_headers(
            blocks, headers.get_required_headers(*jobs)
        )
        retained_rows = F.when(F.col("verdict") == headers.OK, F.col("rows")).when(
            F.col("rows")[0]["source_row"] == 1, F.slice("rows", 1, 1)
        )
        rows = (
            headers.with_column_positions(
                with_provenance(validated_blocks), CELL_HEADERS
            )
            .select("*", F.inline(retained_rows))
            .drop("rows")
            .withColumn(
                "values",
                with_optimizer_barrier(F.transform(F.array("at.*"), cell_value)),
            )
        )
        values = {
            name: F.col("values")[index] for index, name in enumerate(CELL_HEADERS)
        }
        return cls(rows.withColumns(values).drop("values"))

    def staged(self) -> "Sheets":
        """Stage the sheets as Parquet so that a job that reads them repeatedly decodes them only once."""
        return Sheets(stage_as_parquet(self.table, "sheets"))

    def files(self) -> DataFrame:
        """Return each workbook's validation result, with its missing and available headers or its read error."""
        return headers.select_validation_results(
            self.table.where(F.col("source_row") == 1)
        )

    def rejected(self) -> DataFrame:
        return self.files().where(F.col("verdict") != headers.OK)

    def accepted(self) -> DataFrame:
        return self.table.where(F.col("verdict") == headers.OK)

    def header_rows(self) -> DataFrame:
        return self.accepted().where(F.col("source_row") == 1)

    def data_rows(self) -> DataFrame:
        return self.table.where(F.col("source_row") > 1)

    def rows(self) -> DataFrame:
        """Return the measurement rows of the accepted workbooks, tagged with file and directorate."""
        return self.data_rows().select(
            *SOURCE_ROW_KEY, "source_file", "directorate", *CELL_HEADERS
        )

    def extra_cells(self) -> DataFrame:
        """Unpivot all columns other than the nine measurement columns into one row per non-null value."""
        exploded_df = self.data_rows().select(
            "*", F.posexplode("headers").alias("index", "header")
        )
        index = F.col("index")
        kind = map_lookup(cell_kind(index), _KIND_NAMES)
        return (
            exploded_df.where(~F.col("header").isin(*CELL_HEADERS.values()))
            .select(
                *SOURCE_ROW_KEY,
                "header",
                kind.alias("cell_kind"),
                with_optimizer_barrier(cell_value(index)).alias("cell_value"),
            )
            .where(F.col("cell_value").isNotNull())
        )


def validate_workbooks(
    workbooks: DataFrame, sheet: str | int = FIRST_SHEET
) -> DataFrame:
    """The verdict on every workbook for every job. A file that cannot be read stops nothing."""
    job_requirements = (
        F.struct(
            F.lit(job).alias("job"), headers.get_required_headers(job).alias("required")
        )
        for job in REQUIRED_COLUMNS
    )
    blocks = decode(
        repartition_for_decoding(workbooks.select("source_path", "body")), [sheet]
    )
    files = blocks.where(F.col("rows")[0]["source_row"] == 1)
    file_job_pairs = files.select(
        "source_path", "problem", "headers", F.inline(F.array(*job_requirements))
    )
    return headers.validate_headers(file_job_pairs, F.col("required")).select(
        "source_path", "job", "verdict", "missing", "available"
    )


def resolve_sheets(workbooks: DataFrame, selectors: DataFrame) -> DataFrame:
    """Return the matching sheet and its size for each readable workbook and distinct `selector`, or nulls if unmatched."""
    sheet_sizes = materialize(_get_sheet_sizes(workbooks))
    matched_df = (
        sheet_sizes.withColumn("key", F.explode("keys"))
        .join(selectors.withColumn("key", sheet_key(F.col("selector"))), "key")
        .select("source_path", "selector", "sheet_name", "n_headers", "n_rows")
    )
    unmatched_df = absent_entries(
        sheet_sizes.select("source_path").distinct(), selectors, matched_df
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def _get_sheet_sizes(workbooks: DataFrame) -> DataFrame:
    """Return each sheet's `keys`, `sheet_name`, `n_headers` and `n_rows`, once per occurrence of its file.

    A corrupt sheet has a name but null counts. A file whose first sheet is corrupt is unreadable and yields no rows.
    """
    hashed_files = repartition_for_decoding(
        workbooks.select("source_path", "body")
    ).select("source_path", F.xxhash64("body"), "body")
    blocks = hashed_files.mapInArrow(
        unpack.read_tabs, from_arrow_schema(unpack.TAB_SCHEMA)
    )
    first_row = F.element_at("rows", 1)
    last_row = F.element_at("rows", -1)
    has_header = first_row["source_row"] == 1
    n_headers = F.when(
        has_header, F.size(F.filter(first_row["cells"], lambda text: text != ""))
    )
    n_corrupt = F.count_if(F.col("rows").isNull())
    sheet_sizes = blocks.groupBy("source_path", "body_hash", "keys", "sheet_name").agg(
        F.when(n_corrupt == 0, F.max(n_headers)).alias("n_headers"),
        F.when(n_corrupt == 0, F.max(last_row["source_row"]) - 1).alias("n_rows"),
        F.greatest(F.count_if(has_header), n_corrupt).alias("n_copies"),
    )
    is_readable_first_sheet = (
        F.array_contains("keys", "#0") & F.col("n_rows").isNotNull()
    )
    sheet_sizes = sheet_sizes.withColumn(
        "readable",
        F.bool_or(is_readable_first_sheet).over(
            Window.partitionBy("source_path", "body_hash")
        ),
    )
    sheet_copies = sheet_sizes.where("readable").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_copies"))
    )
    return sheet_copies.select(
        "source_path", "keys", "sheet_name", "n_headers", "n_rows"
    )


def _format_cell(text: Column, kind: Column) -> Column:
    """Format date and boolean cells as readable strings, leaving other cells unchanged."""
    boolean_text = (text == "1").cast("string")
    return (
        F.when(kind == unpack.DATE, _format_serial_date(text))
        .when(kind == unpack.BOOLEAN, boolean_text)
        .otherwise(text)
    )


def _format_serial_date(serial_text: Column) -> Column:
    """Format an Excel serial date as 'YYYY-MM-DD HH:MM:SS', rounded to the nearest second, or null if out of range."""
    serial = serial_text.cast("double")
    # The 1900 date system wrongly treats 1900 as a leap year, so dates before 1 March 1900 are off by one.
    offset_days = (
        F.when(F.col("date1904"), DAYS_1900_TO_1904)
        .when((serial >= 1) & (serial < 60), 1)
        .otherwise(0)
    )
    valid_serial = F.when(F.abs(serial) < _DATE_SERIAL_LIMIT, serial)
    seconds = (
        F.floor(valid_serial * SECONDS_PER_DAY + 0.5) + offset_days * SECONDS_PER_DAY
    )
    return F.timestamp_add(
        "SECOND", seconds, F.lit(SERIAL_EPOCH).cast("timestamp_ntz")
    ).cast("string")
