"""Streaming file sources and helpers that commit each micro-batch to a store exactly once."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pillarcard import filesystem
from pillarcard.runtime import is_local_mode, new_scratch_path, override_session_conf
from pillarcard.schema import MEASUREMENT_SCHEMA
from pillarcard.sinks.store import Store, Transaction
from pillarcard.sources.files import select_path_and_body, has_extension, list_files

FILES_PER_BATCH = 1000
BYTES_PER_BATCH = 64 << 30

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# These streams accept arbitrarily late data, so no watermark bounds their state. Keep it on disk in RocksDB.
_STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class WatchedFolder:
    """A folder monitored recursively for new .xlsx files."""

    spark: SparkSession
    folder: str
    files_per_batch: int = FILES_PER_BATCH

    def feed(self) -> DataFrame:
        """Stream the files discovered by Spark's file source as (source_path, body) rows."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        options = {
            "recursiveFileLookup": "true",
            "pathGlobFilter": "*.[xX][lL][sS][xX]",
        }
        folder = filesystem.escape_glob(str(self.folder))
        return select_path_and_body(
            reader.load(folder, maxFilesPerTrigger=self.files_per_batch, **options)
        )

    def passed_over(self) -> DataFrame:
        """List the files that Spark's file source skips: empty files and those with a hidden path component."""
        is_hidden = F.col("file").rlike(
            r"(?:\A|/)(?:\.|_(?!metadata|common_metadata)[^/=]*+(?:/|\z))"
        )
        return list_files(self.spark, self.folder).filter(
            has_extension("xlsx") & (is_hidden | (F.col("n_bytes") == 0))
        )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str = MEASUREMENT_SCHEMA,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files in a folder. Each batch has at least one file, even if it exceeds `bytes_per_batch`."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(filesystem.escape_glob(str(folder)))


def replay_table(
    spark: SparkSession,
    path: str,
    schema: str = MEASUREMENT_SCHEMA,
    min_batches: int = 3,
) -> DataFrame:
    """Replay a Parquet table as several size-limited micro-batches to backfill a streaming job.

    The file source reads whole files, so a table with fewer than `min_batches` files is first copied into that many.
    """
    df = spark.read.schema(schema).parquet(filesystem.escape_glob(path))
    if filesystem.count_input_files(df) < min_batches:
        path = new_scratch_path(spark, "feed")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / min_batches)
        ).parquet(path)
    return read_parquet_stream(
        spark,
        path,
        schema,
        min(filesystem.get_size_bytes(spark, path) // min_batches + 1, BYTES_PER_BATCH),
    )


def start_transactional_stream(
    stream_df: DataFrame,
    output_path: str,
    process_batch: Callable[[DataFrame, Transaction], object],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` in one transaction per batch on the store at `output_path`.

    Each commit records its batch ID, so a batch replayed after a restart leaves the store unchanged.
    """
    store = Store(stream_df.sparkSession, output_path)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.properties.get("batch_id", -1):
            # An already committed batch must still be evaluated so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction() as txn:
            process_batch(batch_df, txn)
            txn.properties["batch_id"] = batch_id

    return start(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
        output_path,
        trigger_interval,
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query with its checkpoint under `output_path`.

    Poll for files every `trigger_interval` (e.g. '5 minutes'). If None, process the available files and stop.
    """
    defaults = dict(_STATE_DEFAULTS)
    if is_local_mode(spark):
        defaults[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with override_session_conf(spark, missing_conf):
        return configured_writer.option(
            "checkpointLocation", f"{output_path}/progress"
        ).start()
