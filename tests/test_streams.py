"""Tests for streaming jobs across failures and restarts. Full-table results are compared with SQL elsewhere."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from pillarcard.operators.ownership import build_ownership_lookup
from pillarcard.operators.weights import flatten
from pillarcard.queries import streams
from pillarcard.queries.tables_sql import IN_SCOPE, amount_sql
from pillarcard.sinks.store import Store
from pillarcard.streaming import landing, live
from pillarcard.streaming.feeds import WatchedFolder, replay_table, read_parquet_stream
from tests import plain_readers
from tests.comparison import (
    insert_measurements,
    assert_same_rows,
    connect_duckdb,
    to_tuples,
)
from tests.faults import (
    get_bucket_names,
    record_parquet_reads,
    fail_after_commit,
    fail_at_commit,
)
from tests.samples import (
    ALL_HEADERS,
    UNIDENTIFIED,
    make_row_cells,
    make_hierarchy_df,
    make_measurements_df,
    make_owners_df,
    save_files,
    make_simple_workbook,
)


class StreamHarness:
    """Writes measurement files to a streaming job's source folder and reads its output tables."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder / "inbox"
        self.output = str(folder / "output")
        self.folder.mkdir()
        self.feed = read_parquet_stream(spark, self.folder)

    def deliver(self, *rows: dict) -> None:
        make_measurements_df(self.spark, *rows).coalesce(1).write.mode(
            "append"
        ).parquet(str(self.folder))

    def read(self, table: str, *columns: str):
        return Store(self.spark, self.output).read(table).select(*columns)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize("stop", [fail_at_commit, fail_after_commit])
def test_scores_count_rows_exactly_once_after_failure(spark, inbox, stop):
    def run_stream():
        live.maintain_pillar_scores(
            inbox.feed, flatten(make_hierarchy_df(spark)), inbox.output
        ).awaitTermination()

    inbox.deliver({"quantity": "3"}, {"squad": "S2"})
    with stop(), pytest.raises(StreamingQueryException):
        run_stream()
    inbox.deliver({"quantity": "2"}, {"status": "Percentual obtido", "quantity": "50"})
    run_stream()
    assert_same_rows(
        inbox.read("pillars", "squad", "passed", "pillar_score"),
        [("S1", 5, 10.5), ("S2", 1, 21)],
    )


def test_replayed_batch_is_not_appended_twice(spark, inbox):
    def run_stream():
        lookup = build_ownership_lookup(make_owners_df(spark, ("AAA", "Owner", "RT")))
        landing.ingest_repaired(inbox.feed, lookup, inbox.output).awaitTermination()

    inbox.deliver({"squad": UNIDENTIFIED}, {"squad": UNIDENTIFIED, "acronym": None})
    with fail_after_commit(), pytest.raises(StreamingQueryException):
        run_stream()
    inbox.deliver({})
    run_stream()
    assert_same_rows(
        inbox.read("repaired", "outcome"),
        [("repaired",), ("unresolved",), ("untouched",)],
    )
    assert to_tuples(inbox.read("review", "source_row")) == [(3,)]


def test_deduplicates_rows_across_restarts(spark, inbox):
    row_numbers = [2, 3, 63, 64, 66, 2**40, None]
    for batch in (row_numbers[::2], row_numbers * 2):
        inbox.deliver(*({"source_row": number} for number in batch))
        landing.ingest_deduplicated(inbox.feed, inbox.output).awaitTermination()
    assert_same_rows(
        inbox.read("landed", "source_row"), [(number,) for number in row_numbers]
    )
    assert inbox.read("seen", "*").count() == 4


def test_batch_reads_only_bucket_of_affected_team(spark, inbox):
    for squads in (range(40), [7]):
        inbox.deliver(*({"squad": str(squad)} for squad in squads))
        with record_parquet_reads() as paths:
            live.maintain_pillar_scores(
                inbox.feed, flatten(make_hierarchy_df(spark)), inbox.output
            ).awaitTermination()
    assert len(get_bucket_names(paths, "summary")) == 1
    assert_same_rows(
        inbox.read("pillars", "squad", "passed"),
        [(str(n), 1 + (n == 7)) for n in range(40)],
    )


def test_unconfigured_requirement_alerts_only_once(spark, inbox):
    for _ in range(2):
        inbox.deliver({}, {"requirement": " new"})
        live.maintain_inventory(
            inbox.feed, flatten(make_hierarchy_df(spark)), inbox.output
        ).awaitTermination()
    assert to_tuples(inbox.read("alerts", "requirement")) == [("new",)]
    assert_same_rows(
        inbox.read("inventory", "requirement", "n_rows", "configured"),
        [("R1", 2, True), ("new", 2, False)],
    )


def test_open_failures_use_latest_check_by_event_time(inbox):
    def make_check(acronym, day, status):
        return {
            "acronym": acronym,
            "measured_at": datetime(2025, 1, day),
            "status": status,
        }

    first_batch = [
        make_check("CLOSED", 1, "FAILED"),
        make_check("STAYS", 5, "FAILED"),
        make_check("LATE", 5, "PASSED"),
        make_check("SPLIT", 5, "PASSED"),
    ]
    second_batch = [
        make_check("CLOSED", 2, "PASSED"),
        make_check("STAYS", 1, "PASSED"),
        make_check("LATE", 1, "FAILED"),
        make_check("SPLIT", 5, "FAILED"),
    ]
    for rows in (first_batch, second_batch):
        inbox.deliver(*rows)
        live.maintain_open_failures(inbox.feed, inbox.output).awaitTermination()
    assert_same_rows(
        inbox.read("open_failures", "acronym", "passed", "failed"),
        [("STAYS", 0, 1), ("SPLIT", 1, 1)],
    )


def test_workbooks_in_watched_folder_are_ingested_exactly_once(spark, inbox):
    valid_workbook = make_simple_workbook(
        ALL_HEADERS, make_row_cells(quantity=2.5), make_row_cells(community="other")
    )
    for new_files in (
        {"a/A.xlsx": valid_workbook, "B.xlsx": b"made up, and no workbook"},
        {"C.xlsx": make_simple_workbook(ALL_HEADERS), "EMPTY.xlsx": b""},
        {"_old/D.xlsx": valid_workbook},
    ):
        save_files(inbox.folder, new_files)
        landing.ingest_workbooks(
            WatchedFolder(spark, inbox.folder), inbox.output
        ).awaitTermination()
    assert_same_rows(
        inbox.read(
            "log", "directorate", "verdict", "n_rows", "n_in_scope", "amount_sum"
        ),
        [
            ("A", "ok", 2, 1, 3.5),
            ("B", "unreadable", 0, 0, 0),
            ("C", "ok", 0, 0, 0),
            ("D", "ok", 2, 1, 3.5),
            ("EMPTY", "unreadable", 0, 0, 0),
        ],
    )
    assert inbox.read("landed", "source_row").count() == 4
    assert (
        to_tuples(inbox.read("quarantine", "problem"))
        == [("BadZipFile: File is not a zip file",)] * 2
    )


def test_table_is_replayed_in_multiple_batches(spark, small_folder, inbox):
    live.maintain_weekly_pass_rates(
        replay_table(spark, f"{small_folder}/measurements.parquet"), inbox.output
    ).awaitTermination()
    assert Store(spark, inbox.output).version == 3


def test_workbook_ingestion_log_matches_sql(
    spark, medium_folder, delivered_books, first_sheets
):
    conn = connect_duckdb(medium_folder)
    conn.execute("DELETE FROM measurements")
    insert_measurements(conn, plain_readers.extract_measurement_rows(first_sheets))
    aggregates = (
        f"count(*), count(*) FILTER ({IN_SCOPE}), sum({amount_sql('quantity')})"
    )
    file_stats = conn.execute(
        f"SELECT source_path, {aggregates} FROM measurements GROUP BY source_path"
    ).fetchall()
    zero_row_stats = [
        (path, 0, 0, 0)
        for path in delivered_books.keys() - {row[0] for row in file_stats}
    ]
    assert_same_rows(
        streams.stream_workbook_intake(spark, medium_folder).drop(
            "verdict", "directorate"
        ),
        file_stats + zero_row_stats,
    )
