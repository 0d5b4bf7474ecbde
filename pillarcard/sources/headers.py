"""Header resolution and null token handling shared by the workbook and CSV export readers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarcard.errors import InputError, MissingColumnsError
from pillarcard.schema import CELL_HEADERS, get_required_columns

OK = "ok"
MISSING_COLUMNS = "missing_columns"
UNREADABLE = "unreadable"

# Strings that spreadsheet and DataFrame tools write for missing values.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def nullify_null_tokens(text: Column) -> Column:
    return F.when(~text.isin("", *NULL_TOKENS), text)


def deduplicate_headers(cells: Column) -> Column:
    """Make headers unique by suffixing duplicates with '.1', '.2' and so on. Empty cells become null.

    A suffix is skipped if the result would collide with another column's name.
    """

    def append_header(acc: Column, cell: Column) -> Column:
        candidates = F.transform(
            F.sequence(F.lit(1), F.size(cells)), lambda n: F.concat_ws(".", cell, n)
        )
        first_unused = F.get(F.array_except(candidates, F.concat(acc, cells)), 0)
        header = F.when(F.array_contains(acc, cell), first_unused).when(
            cell != "", cell
        )
        return F.concat(acc, F.array(header))

    return F.aggregate(cells, F.array().cast("array<string>"), append_header)


def get_required_headers(*jobs: str) -> Column:
    return F.lit([CELL_HEADERS[name] for name in get_required_columns(*jobs)])


def validate_headers(files: DataFrame, required_headers: Column) -> DataFrame:
    """Add validation result columns based on each file's `headers` and its read error, if any, in `problem`."""
    is_readable = F.col("problem").isNull()
    missing_headers = F.array_except(required_headers, "headers")
    return files.withColumns(
        {
            "verdict": F.when(~is_readable, UNREADABLE)
            .when(F.size(missing_headers) > 0, MISSING_COLUMNS)
            .otherwise(OK),
            "missing": F.when(is_readable, F.array_join(missing_headers, ", ")),
            "available": F.when(is_readable, F.array_join("headers", ", ")),
        }
    )


def select_validation_results(files: DataFrame) -> DataFrame:
    return files.select("source_path", "verdict", "missing", "available", "problem")


def with_column_positions(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Add `at`, a struct with each given column's zero-based index in its file, or -1 if the column is missing."""
    positions = (
        (F.array_position("headers", header) - 1).cast("int").alias(name)
        for name, header in headers.items()
    )
    return files.withColumn("at", F.struct(*positions))


def raise_on_rejected(files: DataFrame) -> None:
    """Raise an error describing the first file that failed validation, if any."""
    rejected = files.filter(F.col("verdict") != OK).orderBy("source_path").first()
    if rejected is None:
        return
    if rejected.verdict == MISSING_COLUMNS:
        raise MissingColumnsError(
            rejected.source_path,
            _split_names(rejected.missing),
            _split_names(rejected.available),
        )
    raise InputError(f"{rejected.source_path} cannot be read: {rejected.problem}")


def _split_names(names: str) -> Sequence[str]:
    return names.split(", ") if names else []
