"""Streaming ingestion jobs that deduplicate rows, repair team assignments or parse workbooks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pillarcard.functions import filenames
from pillarcard.functions.numbers import parse_amount
from pillarcard.operators import ownership
from pillarcard.operators.joins import join_lookup
from pillarcard.operators.scope import DEFAULT_SCOPE, Scope
from pillarcard.runtime import materialize, run_concurrently
from pillarcard.schema import SOURCE_ROW_KEY
from pillarcard.sinks.store import Store, Transaction
from pillarcard.sources.files import read_listed_files
from pillarcard.sources.workbooks import FIRST_SHEET, Sheets
from pillarcard.streaming.feeds import WatchedFolder, start_transactional_stream


def ingest_deduplicated(
    stream_df: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append rows to the store's `landed` table, deduplicated by source path and row number.

    Duplicates can arrive arbitrarily late, so state never expires. The `seen` table tracks ingested rows with one
    bitmap per 64 rows of a file. Each batch reads only the buckets for its own files.
    """
    # Wrap the join keys in structs so that null paths and row numbers compare equal.
    bitmap_keys = {
        "_file": F.struct("source_path"),
        "_word": F.struct(F.shiftright("source_row", 6).alias("number")),
    }
    row_mask = F.expr("shiftleft(1L, int(coalesce(source_row & 63, 0)))")

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        keyed_df = batch_df.withColumns(bitmap_keys)
        bitmaps_df = materialize(
            keyed_df.groupBy(*bitmap_keys).agg(F.bit_or(row_mask).alias("_bits"))
        )
        if txn.has("seen"):
            seen_df = materialize(
                txn.look_up("seen", bitmaps_df).join(
                    bitmaps_df, list(bitmap_keys), "left_semi"
                )
            )
            keyed_df = join_lookup(keyed_df, seen_df, bitmap_keys, "left").filter(
                F.coalesce("_bits", F.lit(0)).bitwiseAND(row_mask) == 0
            )
            bitmaps_df = (
                bitmaps_df.unionByName(seen_df)
                .groupBy(*bitmap_keys)
                .agg(F.bit_or("_bits").alias("_bits"))
            )
        run_concurrently(
            batch_df.sparkSession,
            partial(
                txn.append,
                "landed",
                keyed_df.drop(*bitmap_keys, "_bits").dropDuplicates(
                    list(SOURCE_ROW_KEY)
                ),
            ),
            partial(txn.upsert, "seen", bitmaps_df, bitmap_keys, bucket_by=["_file"]),
        )

    return start_transactional_stream(
        stream_df, output_path, process_batch, trigger_interval
    )


def ingest_repaired(
    stream_df: DataFrame,
    lookup_df: DataFrame,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Repair teams and append every row with its `outcome` to `repaired`. Also append unresolved rows to `review`."""
    owners = ownership.prepare_lookup(lookup_df)

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        repaired_df = ownership.repair_teams(batch_df, owners).withColumn(
            "outcome", ownership.repair_outcome()
        )
        landed_df = txn.append("repaired", repaired_df.drop("repaired"))
        txn.append("review", landed_df.filter(F.col("outcome") == "unresolved"))

    return start_transactional_stream(
        stream_df, output_path, process_batch, trigger_interval
    )


def ingest_workbooks(
    source: DataFrame | WatchedFolder,
    output_path: str,
    sheet: str | int = FIRST_SHEET,
    scope: Scope = DEFAULT_SCOPE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Parse incoming workbooks into the store's `landed` table and write one `log` row per file.

    Files that are unreadable or missing a header add no rows and are recorded in `quarantine` with the reason. In a
    watched folder, empty and hidden files do not trigger a batch; they are ingested at startup and with each batch.
    """

    def ingest_files(batch_df: DataFrame, txn: Transaction) -> None:
        sheets = Sheets(materialize(Sheets.open(batch_df, ["score"], sheet).table))
        landed_df, _ = run_concurrently(
            batch_df.sparkSession,
            partial(txn.append, "landed", sheets.rows()),
            partial(txn.append, "quarantine", sheets.rejected()),
        )
        totals_df = landed_df.groupBy("source_path").agg(
            F.count("*").alias("n_rows"),
            F.count_if(scope.keeps()).alias("n_in_scope"),
            F.sum(parse_amount("quantity")).alias("amount_sum"),
        )
        files_df = sheets.files().select(
            "source_path", "verdict", filenames.directorate().alias("directorate")
        )
        txn.append("log", files_df.join(totals_df, "source_path", "left").fillna(0))

    if isinstance(source, DataFrame):
        return start_transactional_stream(
            source, output_path, ingest_files, trigger_interval
        )

    def ingest_skipped_files(txn: Transaction) -> None:
        skipped_df = source.passed_over()
        if txn.has("passed_over"):
            skipped_df = skipped_df.join(
                txn.look_up("passed_over", skipped_df), "source_path", "left_anti"
            )
        if not skipped_df.isEmpty():
            ingest_files(
                read_listed_files(
                    txn.upsert("passed_over", skipped_df, ["source_path"])
                ),
                txn,
            )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        ingest_files(batch_df, txn)
        ingest_skipped_files(txn)

    with Store(source.spark, output_path).transaction() as txn:
        ingest_skipped_files(txn)
    return start_transactional_stream(
        source.feed(), output_path, process_batch, trigger_interval
    )
