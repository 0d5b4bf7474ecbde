"""Shared Spark helpers for corpus operators: input columns, intermediate tables and training samples."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarcard.runtime import new_scratch_path, override_session_conf, temporary_dir

Materializer = Callable[[DataFrame], DataFrame]

_MATERIALIZE_CONF = {
    # Upstream shuffle files are never read again once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def text_column(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def doc_id_column(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("long").alias("doc_id")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id_column(docs), text_column(docs).alias("text"))


def text_hash(docs: DataFrame) -> Column:
    """Hash the text to distinguish documents with duplicate or null ids."""
    return F.xxhash64(text_column(docs)).alias("text_hash")


def document_key(docs: DataFrame) -> Column:
    """Combine `doc_id` and `text_hash` into a null-safe join `key`. Only duplicate rows share a key."""
    return F.struct(doc_id_column(docs), text_hash(docs)).alias("key")


def document_join_condition(docs: DataFrame, other_df: DataFrame) -> Column:
    """Build a null-safe condition for joining `docs` to `other_df` on `doc_id` and `text_hash`."""
    return docs["doc_id"].eqNullSafe(other_df["doc_id"]) & (
        text_hash(docs) == other_df["text_hash"]
    )


def materialize_to_parquet(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed once and survives executor loss."""
    spark = frame.sparkSession
    folder = folder or new_scratch_path(spark, "corpus")
    with override_session_conf(spark, _MATERIALIZE_CONF):
        frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize_to_parquet` wrapper whose tables are deleted when the context exits."""
    table_ids = count()
    with temporary_dir(spark, "corpus") as folder:
        yield lambda frame: materialize_to_parquet(frame, f"{folder}/{next(table_ids)}")


def bounded_sample(frame: DataFrame, limit: int, *keys: Column | str) -> DataFrame:
    """Sample up to `limit` rows by a hash of `keys`. All rows are returned if there are no more than `limit`."""
    uniform_hash = F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(1 << 53)) / (
        1 << 53
    )
    # Pre-filter so that each task does not send its own top `limit` rows to the final merge.
    return (
        frame.filter(uniform_hash < (1.1 * limit + 100) / max(frame.count(), 1))
        .orderBy(uniform_hash)
        .limit(limit)
    )
