"""Load measurement tables and the owner list."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pillarcard import filesystem
from pillarcard.errors import InputError, MissingColumnsError
from pillarcard.functions.columns import quote_identifier
from pillarcard.operators.ownership import build_ownership_lookup
from pillarcard.schema import CELL_HEADERS, HEADERS, TEAM_KEY, get_required_columns
from pillarcard.sources.csv_exports import Exports
from pillarcard.sources.files import (
    Source,
    decode_body,
    require_existing_paths,
    to_spark_path,
    load_binary_files,
    require_single_path,
)
from pillarcard.sources.headers import raise_on_rejected
from pillarcard.sources.workbooks import Sheets

_INPUT_COLUMNS = (*CELL_HEADERS, "note", "measured_at", "source_file", "directorate")


def load_measurements(
    spark: SparkSession, inputs: Source, jobs: Sequence[str]
) -> DataFrame:
    """Load measurements for the given jobs from a DataFrame or one or more Parquet tables.

    Spreadsheet headers are accepted as column names. Each input is checked for required columns before the
    union. If a table has no `source_path` column, it is set to the path of each row's Parquet file.
    """
    if isinstance(inputs, DataFrame):
        return _conform_to_schema(inputs, "The input", jobs)
    # Files with the same schema share a scan, so the query plan does not grow with the file count.
    paths_by_schema: dict[StructType, list[str]] = {}
    for path in require_existing_paths(spark, inputs):
        paths_by_schema.setdefault(
            spark.read.parquet(to_spark_path(spark, path)).schema, []
        ).append(path)
    scans = (
        scan
        for schema, paths in paths_by_schema.items()
        for scan in _scan_parquet_paths(spark, schema, paths)
    )
    return union_by_name(
        [_conform_to_schema(_with_source_path(df), path, jobs) for path, df in scans]
    )


def require_columns(df: DataFrame, columns: Sequence[str], source_name: str) -> None:
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(source_name, missing_columns, df.columns)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates. Missing columns are null; conflicting types are cast to string."""
    types_by_column: dict[str, set[str]] = {}
    for df in dfs:
        for name, data_type in df.dtypes:
            types_by_column.setdefault(name, set()).add(data_type)
    aligned_dfs = [
        _cast_to_string(
            df, [name for name in df.columns if len(types_by_column[name]) > 1]
        )
        for df in dfs
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aligned_dfs,
    )


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union several sources, tagging each row with its `source` name."""
    return union_by_name(
        [df.withColumn("source", F.lit(name)) for name, df in sources.items()]
    )


def load_lookup(spark: SparkSession, owners: Source) -> DataFrame:
    """Load the owner list as a lookup table.

    Accepts a DataFrame or Parquet table with `entry_id`, a .csv or .xlsx file with the headers Sigla, Squad and Release
    Train, or a .json object mapping acronyms to objects with the latter two keys. Later entries override earlier ones.
    """
    entries = (
        owners
        if isinstance(owners, DataFrame)
        else _read_owner_list(spark, require_single_path(spark, owners))
    )
    require_columns(entries, ["entry_id", "acronym", *TEAM_KEY], "The owner list")
    return build_ownership_lookup(entries)


def _read_owner_list(spark: SparkSession, path: str) -> DataFrame:
    extension = path.rpartition(".")[2].lower()
    if reader_cls := {"csv": Exports, "xlsx": Sheets}.get(extension):
        sheet = reader_cls.open(load_binary_files(spark, path, extension), ["repair"])
        raise_on_rejected(sheet.files())
        return sheet.rows().withColumnRenamed("source_row", "entry_id")
    if extension == "json":
        team_fields = ", ".join(
            f"{quote_identifier(HEADERS[name])}: string" for name in TEAM_KEY
        )
        owners = F.from_json(decode_body(), f"map<string, struct<{team_fields}>>")
        file_df = load_binary_files(spark, path, extension)
        if file_df.filter(owners.isNotNull()).isEmpty():
            raise InputError(f"{path} does not hold a JSON object of owners")
        return (
            file_df.select(F.posexplode(owners))
            .select("pos", "key", "value.*")
            .toDF("entry_id", "acronym", *TEAM_KEY)
        )
    return spark.read.parquet(to_spark_path(spark, path))


def _scan_parquet_paths(
    spark: SparkSession, schema: StructType, paths: list[str]
) -> Iterator[tuple[str, DataFrame]]:
    """Yield one scan for all individual files and one per directory, since each may have its own partitioning."""
    files, folders = [], []
    for path in paths:
        (folders if filesystem.is_directory(spark, path) else files).append(path)
    for path_group in filter(None, [files, *([folder] for folder in folders)]):
        yield path_group[0], spark.read.schema(schema).parquet(
            *map(filesystem.escape_glob, path_group)
        )


def _with_source_path(df: DataFrame) -> DataFrame:
    if "source_path" in df.columns:
        return df
    # The path is percent-encoded except for '+', so escape it first or URL decoding would turn it into a space.
    return df.withColumn(
        "source_path",
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))),
    )


def _conform_to_schema(
    df: DataFrame, source_name: str, jobs: Sequence[str]
) -> DataFrame:
    renames = {HEADERS[name]: name for name in _INPUT_COLUMNS if name not in df.columns}
    df = df.toDF(*(renames.get(name, name) for name in df.columns))
    require_columns(df, ["source_path", *get_required_columns(*jobs)], source_name)
    return _cast_to_string(
        df,
        [
            name
            for name, data_type in df.dtypes
            if name in CELL_HEADERS and data_type != "string"
        ],
    )


def _cast_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.withColumns(
            {name: F.col(quote_identifier(name)).cast("string") for name in columns}
        )
        if columns
        else df
    )
