"""Repair job for measurement tables, with resume after a failure and backfill after the owner lookup changes.

The output folder contains `rows`, a Parquet table with one partition per input file, and `log`, a commit log of the
completed files and their assigned owners. Files are written in waves (groups committed together), one directory per
wave. A wave is logged only after its rows are committed, so partial output is never treated as complete.
The job also writes per-file `repair_counts` and sorted `unmatched_acronyms` tables, and exports the latter as CSV.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarcard import filesystem
from pillarcard.errors import InputError
from pillarcard.functions.columns import map_lookup
from pillarcard.functions.filenames import file_key
from pillarcard.functions.status import is_unidentified
from pillarcard.functions.text import normalize_text
from pillarcard.operators import ownership
from pillarcard.operators.joins import Lookup, join_lookup
from pillarcard.runtime import (
    limit_task_size,
    evaluate_constants,
    materialize,
    run_concurrently,
    override_session_conf,
    get_max_task_rows,
    temporary_dir,
)
from pillarcard.schema import SOURCE_ROW_KEY, TEAM_KEY
from pillarcard.sinks.store import Store, Transaction
from pillarcard.sinks.tables import (
    check_inputs_not_overwritten,
    read_table,
    get_overwrite_writer,
    write_csv,
    write_table,
)
from pillarcard.sources.files import Source
from pillarcard.sources.tables import load_lookup, load_measurements

log = logging.getLogger(__name__)

UNMATCHED_CSV = "unmatched_acronyms_csv"
FINDINGS_OUTPUTS = ("repair_counts", "unmatched_acronyms", UNMATCHED_CSV)

_FILE_KEYS = ["source_path"]
_WAVE_COLUMN = "repair_wave"
_DEFAULT_WAVES = 16
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Files are hashed into batches before row counts are known. Each wave writes one or more batches.
_BATCH_COLUMN = "_repair_lot"
_AWAITING_OWNER_BATCH = -1

# The commit log determines what is complete, so tasks can safely commit their own files in parallel.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


@dataclass(frozen=True)
class RepairRun:
    """The state of an output folder after a repair job."""

    read_rows: Callable[[], DataFrame]
    ledger: Store

    def files(self) -> DataFrame:
        """Return the attempt, wave, and repaired and unresolved row counts for each completed file."""
        return self.ledger.read("files")

    def unmatched(self) -> DataFrame:
        """Return the sorted acronyms with no matching owner for each file."""
        return ownership.list_unmatched_acronyms(self.ledger.read("tally"))


def run_repair(
    spark: SparkSession,
    inputs: Source,
    owners: Source,
    output: str,
    waves: int | None = None,
) -> RepairRun:
    """Repair measurement tables into one partition per input file, overwriting any existing output.

    Files are committed in `waves` steps, so a failure loses at most one wave. The default is 16, or one wave per
    task's worth of rows if that is fewer. The input is scanned once regardless of the number of waves.
    """
    job = _RepairJob(spark, inputs, load_lookup(spark, owners), output, waves)
    if job.ledger.version:
        with job.ledger.transaction() as txn:
            txn.start_afresh()
    return job.complete()


def resume_repair(
    spark: SparkSession,
    inputs: Source,
    owners: Source,
    output: str,
    waves: int | None = None,
) -> RepairRun:
    """Repair only the files that are not marked complete in the commit log."""
    return _RepairJob(
        spark, inputs, load_lookup(spark, owners), output, waves
    ).complete()


def backfill(
    spark: SparkSession, inputs: Source, lookup: DataFrame, output: str
) -> DataFrame:
    """Apply an updated lookup to the repaired output and return the source rows that changed.

    Affected files are identified from the commit log, and only those are rewritten from the raw `inputs`. They are
    marked as reopened first, so any later run completes them if this one fails.
    """
    job = _RepairJob(spark, inputs, lookup, output)
    changed_owners = materialize(
        _find_changed_owners(job.ledger.read("tally"), job.lookup)
    )
    if not changed_owners.isEmpty():
        with job.ledger.transaction() as txn:
            files = txn.read("files")
            txn.append(
                "reopened",
                files.join(changed_owners, _FILE_KEYS, "left_semi").select(
                    *_FILE_KEYS, _WAVE_COLUMN
                ),
            )
            txn.replace("files", files.join(changed_owners, _FILE_KEYS, "left_anti"))
    candidates = (
        job.complete().read_rows().filter(F.col("repaired") | is_unidentified())
    )
    normalized = candidates.select(
        *SOURCE_ROW_KEY, *TEAM_KEY, normalize_text("acronym").alias("acronym")
    )
    return (
        join_lookup(normalized, changed_owners, [*_FILE_KEYS, "acronym"])
        .drop("acronym")
        .distinct()
    )


def read_repaired_file(spark: SparkSession, output: str, source_path: str) -> DataFrame:
    """Read the repaired rows of one input file directly from its partition directory."""
    (key,) = evaluate_constants(spark, file_key(F.lit(source_path)))
    return spark.read.parquet(
        f"{filesystem.escape_glob(output)}/rows/{_WAVE_COLUMN}=*/file_key={key}"
    )


def report_findings(
    counts: DataFrame, repair_stats: DataFrame, output: str
) -> list[DataFrame]:
    """Write the repair counts and the sorted unmatched acronyms of each file, and log their totals."""
    counts_path, unmatched_path, csv_path = (
        f"{output}/{name}" for name in FINDINGS_OUTPUTS
    )
    *tables, totals = run_concurrently(
        counts.sparkSession,
        lambda: write_table(counts, counts_path),
        lambda: write_table(
            ownership.list_unmatched_acronyms(repair_stats), unmatched_path
        ),
        counts.agg(F.count("*"), F.sum("n_repaired"), F.sum("n_unresolved"))
        .fillna(0)
        .first,
    )
    export_unmatched(tables[1], output)
    log.info(
        "In %d files, %d rows are repaired and %d unresolved; see %s", *totals, csv_path
    )
    return tables


def export_unmatched(unmatched: DataFrame, output: str) -> DataFrame:
    """Export the unmatched acronyms as sorted CSV for the owner lookup's maintainers, and read the export back."""
    sorted_df = unmatched.select(*_FILE_KEYS, "acronym", "n_rows").orderBy(
        *_FILE_KEYS, "acronym"
    )
    return write_csv(sorted_df, f"{output}/{UNMATCHED_CSV}")


class _RepairJob:
    """The loaded inputs and output state of a repair job."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: Source,
        lookup: DataFrame,
        output: str,
        waves: int | None = None,
    ):
        if waves is not None and waves < 1:
            raise InputError(f"There must be at least 1 wave, not {waves}")
        check_inputs_not_overwritten(spark, output, ["rows", *FINDINGS_OUTPUTS], inputs)
        self.spark = spark
        self.waves = waves
        self.lot = F.pmod(F.xxhash64(*_FILE_KEYS), F.lit(waves or _DEFAULT_WAVES))
        self.rows = load_measurements(spark, inputs, ["repair"]).drop(
            "repaired", "file_key", _WAVE_COLUMN
        )
        self.lookup = ownership.prepare_lookup(lookup)
        self.output = output
        self.table = f"{output}/rows"
        self.ledger = Store(spark, f"{output}/log")

    def complete(self) -> RepairRun:
        """Repair and write all pending files."""
        attempt = self.ledger.properties.get("attempts", 0) + 1
        pending = self.rows
        if self.ledger.has("reopened") and not self.ledger.read("reopened").isEmpty():
            self._rewrite_reopened(attempt)
        if attempt > 1:
            pending = join_lookup(
                pending,
                self.ledger.read("files").select(*_FILE_KEYS),
                _FILE_KEYS,
                "left_anti",
            )
        with temporary_dir(self.spark, "waves") as folder:
            with limit_task_size(self.spark):
                repaired, repair_stats = self._repair_in_lots(pending, folder)
            self._write_waves(repaired, repair_stats, attempt)
        return RepairRun(
            partial(self._read_rows, self.ledger.properties["waves"]), self.ledger
        )

    def _read_rows(self, last_wave: int) -> DataFrame:
        schema = self.rows.withColumns(
            {"repaired": F.lit(False), "file_key": file_key(), _WAVE_COLUMN: F.lit(0)}
        ).schema
        # Cap listing parallelism: by default, Spark launches one listing task per partition directory.
        with override_session_conf(
            self.spark,
            {_LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)},
        ):
            df = read_table(self.spark, self.table, schema)
        return df.filter(F.col(_WAVE_COLUMN) <= last_wave).drop(
            _WAVE_COLUMN, "file_key"
        )

    def _repair_in_lots(
        self, pending: DataFrame, folder: str
    ) -> tuple[DataFrame, DataFrame]:
        """Stage `pending` in `folder` in one scan, and return the repaired rows by batch and their repair statistics.

        Unidentified rows are staged in a separate partition, because joining a large owner lookup scans the input
        three times. They are joined once for all waves and then appended to their files' batches.
        """
        initial_batch = F.when(is_unidentified(), _AWAITING_OWNER_BATCH).otherwise(
            self.lot
        )
        staged = _append_to_batches(
            pending.withColumn("repaired", F.lit(False)), initial_batch, folder
        )
        repair_stats = materialize(ownership.aggregate_repairs(staged, self.lookup))
        repaired = ownership.repair_teams(
            staged.filter(F.col(_BATCH_COLUMN) == _AWAITING_OWNER_BATCH), self.lookup
        )
        return _append_to_batches(repaired, self.lot, folder), repair_stats

    def _lots_per_wave(self, repair_stats: DataFrame) -> list[list[int]]:
        """Assign the non-empty batches to waves in round-robin order."""
        batch_sizes = dict(repair_stats.groupBy(self.lot).sum("n_rows").collect())
        n_waves = min(
            self.waves
            or -(-sum(batch_sizes.values()) // get_max_task_rows(self.spark)),
            len(batch_sizes),
        )
        return [sorted(batch_sizes)[start::n_waves] for start in range(n_waves)]

    def _write_waves(
        self, df: DataFrame, repair_stats: DataFrame, attempt: int
    ) -> None:
        batch_groups = self._lots_per_wave(repair_stats)
        if not batch_groups and attempt > 1:
            return
        # An empty input still writes one wave, so that any existing output is overwritten.
        waves = dict(
            enumerate(
                batch_groups or [[0]], start=self.ledger.properties.get("waves", 0) + 1
            )
        )
        wave_expr = map_lookup(
            self.lot,
            {batch: wave for wave, batches in waves.items() for batch in batches},
        )
        files = ownership.compute_repair_counts(repair_stats).withColumns(
            {"attempt": F.lit(attempt), _WAVE_COLUMN: wave_expr}
        )
        log_tables = {"tally": repair_stats, "files": files}
        with limit_task_size(self.spark):
            staged_dirs = {
                name: self.ledger.write_ahead(name, table, wave_expr)
                for name, table in log_tables.items()
            }

        def write_log(txn: Transaction, wave: int) -> None:
            for name, table in log_tables.items():
                txn.append(
                    name, table.filter(wave_expr == wave), staged_dirs[name].get(wave)
                )
            txn.properties.update(attempts=attempt, waves=wave)
            if wave == max(waves):
                report_findings(txn.read("files"), txn.read("tally"), self.output)

        for wave, batches in waves.items():
            wave_df = df.filter(F.col(_BATCH_COLUMN).isin(batches)).drop(_BATCH_COLUMN)
            with self.ledger.transaction() as txn:
                run_concurrently(
                    self.spark,
                    partial(self._write_wave, wave_df, wave),
                    partial(write_log, txn, wave),
                )

    def _write_wave(self, df: DataFrame, wave: int) -> None:
        # The first wave overwrites the whole table. Later waves overwrite only their own partition, which may hold
        # output from a failed attempt.
        if wave == 1:
            output_df = df.withColumn(_WAVE_COLUMN, F.lit(1))
            path = self.table
            partition_cols = [_WAVE_COLUMN, "file_key"]
        else:
            output_df = df
            path = f"{self.table}/{_WAVE_COLUMN}={wave}"
            partition_cols = ["file_key"]
        get_overwrite_writer(_repartition_by_file(output_df), path).options(
            **_TASK_COMMIT_OPTIONS
        ).parquet(path, partitionBy=partition_cols)

    def _rewrite_reopened(self, attempt: int) -> None:
        reopened = Lookup(self.ledger.read("reopened"), _FILE_KEYS)
        reopened_rows = reopened.join(self.rows)
        writer = get_overwrite_writer(
            _repartition_by_file(ownership.repair_teams(reopened_rows, self.lookup)),
            self.table,
        )
        writer = writer.options(
            **_TASK_COMMIT_OPTIONS, partitionOverwriteMode="dynamic"
        )

        def write_log(txn: Transaction) -> None:
            repair_stats = materialize(
                ownership.aggregate_repairs(reopened_rows, self.lookup)
            )
            counts = reopened.join(
                ownership.compute_repair_counts(repair_stats)
            ).withColumn("attempt", F.lit(attempt))
            completed = txn.append("files", counts)
            txn.replace(
                "tally",
                txn.read("tally")
                .join(completed, _FILE_KEYS, "left_anti")
                .unionByName(repair_stats),
            )
            txn.replace(
                "reopened", reopened.table.join(completed, _FILE_KEYS, "left_anti")
            )
            txn.properties["attempts"] = attempt
            report_findings(txn.read("files"), txn.read("tally"), self.output)

        with self.ledger.transaction() as txn:
            run_concurrently(
                self.spark,
                lambda: writer.parquet(
                    self.table, partitionBy=[_WAVE_COLUMN, "file_key"]
                ),
                lambda: write_log(txn),
            )


def _append_to_batches(df: DataFrame, batch_expr: Column, path: str) -> DataFrame:
    """Append rows to a staging table partitioned by batch, and return the full table."""
    batched = df.withColumn(_BATCH_COLUMN, batch_expr)
    batched.write.parquet(path, mode="append", partitionBy=_BATCH_COLUMN)
    return read_table(df.sparkSession, path, batched.schema)


def _repartition_by_file(repaired: DataFrame) -> DataFrame:
    """Add `file_key` and rebalance so that each file's rows go to one task, unless the file is too large.

    Joining a large owner lookup shuffles the rows. Without a rebalance, every task would write to every partition.
    """
    return repaired.hint("rebalance", *_FILE_KEYS).withColumn("file_key", file_key())


def _find_changed_owners(repair_stats: DataFrame, lookup: Lookup) -> DataFrame:
    """Return each (file, normalized acronym) whose logged owner differs from the lookup, with its `outcome`."""
    new_owner = F.when(ownership.has_owner(), F.struct(*ownership.OWNER_COLUMNS))
    logged = repair_stats.filter("unidentified").select(
        *_FILE_KEYS,
        normalize_text("acronym").alias("acronym"),
        new_owner.alias("before"),
    )
    joined = ownership.with_owner(logged.distinct(), lookup, F.lit(True))
    old_owner = F.col("before")
    outcome = (
        F.when(old_owner.isNull(), "newly_repaired")
        .when(new_owner.isNull(), "reverted")
        .otherwise("reassigned")
    )
    return joined.filter(~old_owner.eqNullSafe(new_owner)).select(
        *_FILE_KEYS, "acronym", outcome.alias("outcome")
    )
