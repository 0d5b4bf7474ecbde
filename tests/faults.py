"""Helpers for injecting failures around commits and measuring a job's reads and shuffles."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import count
from pathlib import Path
from unittest.mock import patch

from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from pillarcard import filesystem


class InjectedFailure(Exception):
    pass


@contextmanager
def fail_at_commit(after: int = 0) -> Iterator[None]:
    """Allow the first `after` commits to succeed, then raise InjectedFailure on later commits."""
    original_publish = filesystem.publish_text
    call_counter = count()

    def publish_or_fail(*args):
        if next(call_counter) >= after:
            raise InjectedFailure
        original_publish(*args)

    with patch.object(filesystem, "publish_text", publish_or_fail):
        yield


@contextmanager
def fail_after_commit() -> Iterator[None]:
    """Raise InjectedFailure after a commit is published but before the stream checkpoints the batch as complete."""
    original_publish = filesystem.publish_text

    def publish_then_fail(*args):
        original_publish(*args)
        raise InjectedFailure

    with patch.object(filesystem, "publish_text", publish_then_fail):
        yield


@contextmanager
def record_parquet_reads() -> Iterator[list[str]]:
    """Yield a list that records the paths passed to `DataFrameReader.parquet` within the context."""
    original_read = DataFrameReader.parquet
    recorded_paths = []

    def record_read(reader, *paths, **options):
        recorded_paths.extend(paths)
        return original_read(reader, *paths, **options)

    with patch.object(DataFrameReader, "parquet", record_read):
        yield recorded_paths


def get_bucket_names(paths: Iterable[str], table: str) -> set[str]:
    return {path.rpartition("/")[2] for path in paths if f"/{table}/" in path}


def with_read_count(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the size in bytes of the shuffle files it leaves on disk. Local mode only."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes
