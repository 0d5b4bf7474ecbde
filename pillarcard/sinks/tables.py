"""Write named tables to a job's output directory as Parquet or CSV.

Each table has its own directory, which Spark overwrites; the rest of the output directory is left untouched. A hidden
marker file next to the table marks it as job output, and directories without a marker are never overwritten.
"""

import re
import uuid
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pillarcard import filesystem
from pillarcard.errors import InputError
from pillarcard.operators.scoring import Report
from pillarcard.runtime import run_concurrently, get_max_task_rows
from pillarcard.schema import HEADERS
from pillarcard.sources.files import Source, get_source_paths

# Matches data files, partition directories and hidden metadata files.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-\d|\w+=|[_.]")

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def check_inputs_not_overwritten(
    spark: SparkSession, output_dir: str, table_names: Iterable[str], *sources: Source
) -> None:
    """Raise InputError if writing the given output tables would overwrite one of the job's inputs."""
    target_uris = tuple(
        f"{filesystem.to_uri(spark, f'{output_dir}/{name}')}/" for name in table_names
    )
    for source in sources:
        if isinstance(source, DataFrame):
            path = filesystem.find_input_file_under(source, target_uris)
        else:
            path = next(
                (
                    p
                    for p in get_source_paths(source)
                    if f"{filesystem.to_uri(spark, p)}/".startswith(target_uris)
                ),
                None,
            )
        if path:
            raise InputError(
                f"The input {path} lies in a table that this job writes; choose another output"
            )


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Mark a table, or a partition's parent table, as job output. Raise if it contains anything but previous output."""
    path = re.sub(r"/\w+=[^/]*\Z", "", path)
    parent, _, table_name = filesystem.qualify_path(spark, path).rpartition("/")
    has_marker = filesystem.exists(
        spark, marker_path := f"{parent}/.{table_name}.pillarcard"
    )
    for name in filesystem.list_names(spark, path):
        if not (has_marker and _SPARK_OUTPUT_PATTERN.match(name)):
            raise InputError(
                f"{path} holds {name}, which is no earlier output; choose another output folder"
            )
    if not has_marker:
        filesystem.touch(spark, marker_path)


def get_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Claim `path` and return a writer that overwrites any previous output there."""
    claim_output_path(frame.sparkSession, path)
    return frame.write.mode("overwrite").option("partitionOverwriteMode", "static")


def overwrite_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Write a Parquet table, overwriting any previous output."""
    get_overwrite_writer(frame, path).parquet(path, partitionBy=partition_by)


def append_table(frame: DataFrame, path: str) -> None:
    """Append to a Parquet table that retains history across runs."""
    claim_output_path(frame.sparkSession, path)
    frame.write.parquet(path, mode="append")


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    overwrite_table(frame, path, partition_by)
    return read_table(frame.sparkSession, path, frame.schema)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(filesystem.escape_glob(path))


def write_csv(frame: DataFrame, path: str) -> DataFrame:
    """Write a UTF-8 CSV table with spreadsheet headers and return a DataFrame that reads it back.

    Nulls are written as empty fields and empty strings are quoted, so they stay distinct. Fields may contain line
    breaks, which makes the files non-splittable, so each file is capped at the per-task row limit.
    """
    renamed_df = frame.toDF(*(HEADERS.get(name, name) for name in frame.columns))
    get_overwrite_writer(renamed_df, path).options(
        **_CSV_OPTIONS, maxRecordsPerFile=get_max_task_rows(frame.sparkSession)
    ).csv(path)
    return read_csv(frame.sparkSession, path, frame.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by `write_csv`, restoring the internal column names."""
    csv_schema = StructType()
    for field in schema:
        csv_schema.add(HEADERS.get(field.name, field.name), field.dataType)
    # Spark also reads quoted empty strings as null unless nullValue is a sentinel that never occurs in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex
    )
    return (
        reader.schema(csv_schema).csv(filesystem.escape_glob(path)).toDF(*schema.names)
    )


def write_report(
    report: Report,
    output_dir: str,
    write_fn: Callable[[DataFrame, str], DataFrame] = write_table,
) -> Report:
    """Write the five report tables concurrently and return a Report that reads them back."""
    write_tasks = (
        partial(write_fn, df, f"{output_dir}/{name}")
        for name, df in report.unnumbered().tables().items()
    )
    return Report(*run_concurrently(report.pillars.sparkSession, *write_tasks))


def write_csv_report(report: Report, output_dir: str) -> Report:
    """Write the five report tables as CSV, with scores in display order, and return a Report that reads them back."""
    return write_report(report.with_sorted_scores(), output_dir, write_csv)


def cluster_by_key(scan_df: DataFrame, key: str) -> DataFrame:
    """Cluster scanned rows so that a write partitioned by `key` avoids producing many small files.

    Ingested tables are usually clustered by key already. Scanning only the key column detects this and avoids
    shuffling the full rows. Otherwise the rows are rebalanced, which also splits skewed keys.
    """
    with_split_id = scan_df.withColumn("_split", F.spark_partition_id())
    distinct_counts = (
        F.approx_count_distinct(col)
        for col in (F.xxhash64(key, "_split"), key, "_split")
    )
    n_output_files, n_keys, n_splits = with_split_id.agg(*distinct_counts).first()
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    if n_splits < parallelism:
        return with_split_id.repartition(parallelism, key, "_split").drop("_split")
    return (
        scan_df
        if n_output_files <= 2 * (n_keys + n_splits)
        else scan_df.hint("rebalance", key)
    )
