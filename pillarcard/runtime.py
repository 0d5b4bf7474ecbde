"""Spark session setup, shared scratch storage and tuning settings for large inputs."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pillarcard import filesystem

SHARED_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
TASK_ROWS_KEY = "spark.pillarcard.taskRows"
DEFAULT_TASK_ROWS = 250_000
MAX_OPEN_FILES = 32

_TASK_BYTES = 16 << 20
_SORTED_TASK_BYTES = 4 << 20
_ROWS_PER_PARTITION = 1_000_000
_ADVISORY_PARTITION_BYTES = 4 << 20
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_TASK_SIZE_KEYS = ("spark.sql.files.maxPartitionBytes", _ADVISORY_PARTITION_SIZE_KEY)

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries that share generated code, and their plans are never displayed.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the job defaults. These are optional; the library works with any session."""
    builder = SparkSession.builder.appName("pillarcard").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_DIR_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="pillarcard-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the shared directory and return its path."""
    scratch_dir = new_scratch_path(spark, purpose)
    fs, hadoop_path = filesystem.get_filesystem_and_path(spark, scratch_dir)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {scratch_dir}")
    return scratch_dir


@contextmanager
def temporary_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a directory from `create_scratch_dir` and delete it recursively on exit."""
    scratch_dir = create_scratch_dir(spark, purpose)
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = filesystem.get_filesystem_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to storage that survives executor loss, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    # Re-aliasing gives the columns new expression IDs, so the result can be joined to its source without ambiguity.
    return df.toDF(*df.columns).checkpoint()


def stage_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Like `materialize`, but write Parquet so that readers of a wide DataFrame benefit from column pruning."""
    staging_path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate_constants(spark: SparkSession, *constants: Column) -> tuple:
    """Evaluate expressions that have no column references, without running a Spark job."""
    return tuple(spark.sql("VALUES (0)").select(*constants).first())


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task; larger keys are split across tasks."""
    return int(spark.conf.get(TASK_ROWS_KEY, str(DEFAULT_TASK_ROWS)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, which is negative when broadcasting is disabled."""
    return _get_conf_bytes(spark, BROADCAST_THRESHOLD_KEY)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that one action's straggler tasks overlap with the other actions."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def limit_task_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition sizes so that each task fits in memory, regardless of input size.

    Measurements are over 20 times larger in memory than in Parquet, so tasks spill at Spark's default sizes.
    Each task also writes up to `MAX_OPEN_FILES` output partitions concurrently instead of sorting its rows first.
    """
    settings = {
        key: str(min(_get_conf_bytes(spark, key), _TASK_BYTES))
        for key in _TASK_SIZE_KEYS
    }
    # Each open file buffers one row group in memory.
    settings |= {
        "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
        "parquet.block.size": str(_TASK_BYTES),
    }
    with override_session_conf(spark, settings):
        yield


@contextmanager
def limit_task_size_for_sort(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition sizes so that each task can sort its full-width rows in memory.

    A partitioned write needs this sort when a task has more partition keys than it can keep files open for.
    Parquet row groups cannot be split, so a task holds at least one.
    """
    settings = {
        key: str(min(_get_conf_bytes(spark, key), _SORTED_TASK_BYTES))
        for key in _TASK_SIZE_KEYS
    }
    with override_session_conf(spark, settings):
        yield


@contextmanager
def scale_shuffle_partitions(
    rows: DataFrame, n_rows: int | None = None
) -> Iterator[None]:
    """Temporarily use at least one shuffle partition per million rows. Counts `rows` unless `n_rows` is given.

    AQE coalesces small partitions but does not split those of an aggregation. With a fixed partition count,
    each task's sort grows with the input until it spills. Coalescing is based on compressed size, so the
    advisory size is capped to coalesce only very small partitions.
    """
    spark = rows.sparkSession
    n_rows = rows.count() if n_rows is None else n_rows
    n_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), n_rows // _ROWS_PER_PARTITION
    )
    advisory_bytes = min(
        _get_conf_bytes(spark, _ADVISORY_PARTITION_SIZE_KEY), _ADVISORY_PARTITION_BYTES
    )
    with override_session_conf(
        spark,
        {
            _SHUFFLE_PARTITIONS_KEY: str(n_partitions),
            _ADVISORY_PARTITION_SIZE_KEY: str(advisory_bytes),
        },
    ):
        yield


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)\s*([kmgtp]?)b?", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)
