"""Discover input files and load whole files as (source_path, body) rows.

Spark's built-in file source skips empty files and names that start with '_' or '.'. Dropping an input this way would
silently lower scores, so custom tasks list the directories and read the files without skipping any.
"""

import logging
import os
import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pillarcard import filesystem
from pillarcard.errors import InputError
from pillarcard.kernels import storage
from pillarcard.runtime import create_literal_df, materialize
from pillarcard.schema import FILE_HISTORY, FILE_LIST

log = logging.getLogger(__name__)

# A job input: a DataFrame, a single path or a sequence of paths.
Source = DataFrame | str | os.PathLike | Sequence[str | os.PathLike]

_TASK_BYTES = 32 << 20
_OPEN_COST_BYTES = 64 << 10


def get_source_paths(source: Source) -> list[str]:
    """Return the paths of a non-DataFrame source."""
    return [
        os.fspath(path)
        for path in ([source] if isinstance(source, (str, os.PathLike)) else source)
    ]


def require_existing_paths(spark: SparkSession, source: Source) -> list[str]:
    """Return the paths of a source. Raise InputError if there are none or any does not exist."""
    paths = get_source_paths(source)
    if not paths:
        raise InputError("At least one input is required")
    for path in paths:
        if not filesystem.exists(spark, path):
            raise InputError(f"Input not found: {path}")
    return paths


def to_spark_path(spark: SparkSession, path: str) -> str:
    """Escape glob characters in a path for Spark's readers. Raise InputError if they would skip the file."""
    if path.rpartition("/")[2].startswith(("_", ".")) and not filesystem.is_directory(
        spark, path
    ):
        raise InputError(
            f"Spark would skip {path}, since its name starts with '_' or '.'"
        )
    return filesystem.escape_glob(path)


def require_single_path(spark: SparkSession, source: Source) -> str:
    """Return the path of a source that must be a single file or directory."""
    path, *extra_paths = require_existing_paths(spark, source)
    if extra_paths:
        raise InputError(
            f"Only one path can be used here, but {extra_paths[0]} was given besides {path}"
        )
    return path


def decode_body() -> Column:
    """Decode a file's `body` as UTF-8 and strip any byte order mark."""
    return F.regexp_replace(F.col("body").cast("string"), r"\A\x{FEFF}", "")


def select_path_and_body(binary_files: DataFrame) -> DataFrame:
    return binary_files.select("path", "content").toDF("source_path", "body")


def has_extension(extension: str) -> Column:
    return F.lower("source_path").endswith(f".{extension}")


def find_common_dir(spark: SparkSession, source: Source) -> str | None:
    """Return the deepest directory containing all source files, or None for a DataFrame or multiple file systems."""
    if isinstance(source, DataFrame):
        return None
    folders = [
        posixpath.join(folder, "") for folder, _ in _split_source_paths(spark, source)
    ]
    prefix = os.path.commonprefix(folders)
    prefix = prefix[: prefix.rfind("/") + 1]
    return prefix if ":/" in prefix and not prefix.endswith("://") else None


def list_files(spark: SparkSession, source: Source) -> DataFrame:
    """Recursively list the distinct files of a source, with their `source_path` and `n_bytes`.

    `named` flags files that were passed explicitly. `file` is the path relative to `root`, the URI of the input
    directory or of an explicit file's parent directory.
    """
    initial_entries = [
        (filesystem.to_uri(spark, folder), name, posixpath.join(folder, name))
        for folder, name in _split_source_paths(spark, source)
    ]
    pending = create_literal_df(
        spark, initial_entries, "root string, file string, source_path string"
    )
    files_by_depth = []
    explicit_paths = pending.select("source_path", F.lit(True).alias("named"))
    while not pending.isEmpty():
        partitioned_paths = (
            pending.repartition(spark.sparkContext.defaultParallelism, "source_path")
            if files_by_depth
            else pending
        )
        entries = materialize(
            partitioned_paths.mapInArrow(
                storage.list_entries, from_arrow_schema(storage.ENTRY_SCHEMA)
            )
        )
        files_by_depth.append(entries.where(F.col("n_bytes").isNotNull()))
        pending = entries.where(F.col("n_bytes").isNull()).drop("n_bytes")
    files = (
        reduce(DataFrame.union, files_by_depth)
        .join(explicit_paths, "source_path", "left")
        .fillna(False)
    )
    return materialize(files.dropDuplicates(["source_path"]))


def read_listed_files(files: DataFrame) -> DataFrame:
    """Read files from `list_files` as (source_path, body) rows, scaling the partition count with their total size."""
    total_bytes = files.agg(F.sum(F.col("n_bytes") + _OPEN_COST_BYTES)).first()[0] or 0
    n_partitions = max(
        total_bytes // _TASK_BYTES, files.sparkSession.sparkContext.defaultParallelism
    )
    files_to_read = files.select("root", "file", "source_path").repartition(
        n_partitions, "source_path"
    )
    return files_to_read.mapInArrow(
        storage.read_files, "source_path string, body binary"
    )


def load_binary_files(spark: SparkSession, source: Source, extension: str) -> DataFrame:
    """Load explicitly passed files, plus all files with the given extension under the input directories.

    In a job's workbook output directory, stale workbooks that the latest run did not write are skipped.
    """
    if isinstance(source, DataFrame):
        return source.select("source_path", "body")
    files = list_files(spark, source)
    history_suffix = f"/{FILE_HISTORY}/_SUCCESS"
    discovered_files = files.where(~F.col("named") & has_extension(extension))
    for (path,) in (
        files.where(F.col("source_path").endswith(history_suffix))
        .select("source_path")
        .collect()
    ):
        discovered_files = discovered_files.join(
            _find_stale_files(spark, path.removesuffix(history_suffix)),
            "source_path",
            "left_anti",
        )
    return read_listed_files(files.where("named").unionByName(discovered_files))


def repartition_for_decoding(binary_files: DataFrame) -> DataFrame:
    """Repartition files across all cores if there are too few partitions; decoding costs far more than the shuffle."""
    parallelism = binary_files.sparkSession.sparkContext.defaultParallelism
    return (
        binary_files.repartition(parallelism, "source_path")
        if binary_files.rdd.getNumPartitions() < parallelism
        else binary_files
    )


def _split_source_paths(spark: SparkSession, source: Source) -> list[tuple[str, str]]:
    """Split each path into (directory, file name). The file name is '' if the path is a directory."""
    paths = [
        filesystem.qualify_path(spark, path)
        for path in require_existing_paths(spark, source)
    ]
    return [
        (path, "") if filesystem.is_directory(spark, path) else posixpath.split(path)
        for path in paths
    ]


def _find_stale_files(spark: SparkSession, folder: str) -> DataFrame:
    if not filesystem.exists(spark, f"{folder}/{FILE_LIST}/_SUCCESS"):
        raise InputError(f"The job that writes workbooks to {folder} has not finished")
    reader = spark.read.schema("file string")
    history, manifest = (
        reader.parquet(filesystem.escape_glob(f"{folder}/{name}"))
        for name in (FILE_HISTORY, FILE_LIST)
    )
    log.info(
        "Of the workbooks that were written to %s, only those of the latest run are read",
        folder,
    )
    return history.subtract(manifest).select(
        F.concat(F.lit(f"{folder}/"), "file").alias("source_path")
    )
