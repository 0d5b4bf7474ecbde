"""Tests for shuffle volume, sorting and per-task data size."""

from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pillarcard import runtime
from pillarcard.models.likely_owners import infer_owners
from pillarcard.operators import ownership, quality, sieve
from pillarcard.operators.weights import flatten
from pillarcard.plans import history, revisions
from pillarcard.runtime import (
    BROADCAST_THRESHOLD_KEY,
    TASK_ROWS_KEY,
    override_session_conf,
)
from pillarcard.sinks.store import Store
from pillarcard.sinks.tables import write_csv
from tests.comparison import assert_same_rows, to_tuples
from tests.faults import measure_shuffle_bytes
from tests.samples import (
    UNIDENTIFIED,
    make_hierarchy_df,
    make_measurements_df,
    make_owners_df,
)

N_ROWS, TEXT_BYTES = 500, 4000
TOTAL_TEXT_BYTES = N_ROWS * TEXT_BYTES


def incompressible_text(seed):
    """Return a seeded random string that compresses poorly."""
    return Random(seed).randbytes(TEXT_BYTES // 2).hex()


@pytest.fixture(scope="module")
def wide_rows(spark):
    """Return rows that each contain a long unique string, plus a duplicate of the first row."""
    return make_measurements_df(
        spark,
        *(
            {"acronym": incompressible_text(n), "source_row": n + 2}
            for n in [*range(N_ROWS), 0]
        ),
    )


def test_large_csv_output_is_split_across_files_in_order(spark, output):
    df = make_measurements_df(spark, *({"note": f"line\nbreak {n}"} for n in range(10)))
    with override_session_conf(spark, {TASK_ROWS_KEY: "4"}):
        written_df = write_csv(df.coalesce(1), output)
    assert_same_rows(written_df, df)
    file_ranges_df = written_df.groupBy(F.input_file_name().alias("file")).agg(
        F.min("source_row"), F.max("source_row")
    )
    assert [row[1:] for row in sorted(to_tuples(file_ranges_df))] == [
        (2, 5),
        (6, 9),
        (10, 11),
    ]


def test_store_report_shuffles_only_duplicate_candidates(spark, wide_rows, output):
    store = Store(spark, output)
    weights_df = flatten(make_hierarchy_df(spark))
    assert (
        measure_shuffle_bytes(
            spark, lambda: revisions.store_report(store, wide_rows, weights_df)
        )
        < TOTAL_TEXT_BYTES / 4
    )
    assert_same_rows(
        store.read("filtered").select(wide_rows.columns), wide_rows.distinct()
    )


@pytest.mark.parametrize("keys", [["source_path", "source_row"], ["absent"]])
def test_deduplication_keeps_distinct_rows_with_same_key(spark, keys):
    records = [
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (None, None),
        (None, None),
        (None, ""),
        (3, "a"),
    ]
    df = make_measurements_df(
        spark,
        *({"source_row": row_number, "note": note} for row_number, note in records),
    )
    assert_same_rows(sieve.deduplicate_rows(df, keys), df.distinct())


def test_deduplication_loses_no_rows_when_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_MAX_WORDS", 16)
    assert_same_rows(
        sieve.deduplicate_rows(spark.range(1000).union(spark.range(300)), ["id"]),
        spark.range(1000),
    )


def test_finding_duplicates_does_not_shuffle_unique_rows(spark, wide_rows, scaled_out):
    groups = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: groups.extend(quality.find_duplicate_groups(wide_rows).collect())
    )
    assert [
        (group.first_row, group.n_rows, group.n_sheet_rows, group.n_files)
        for group in groups
    ] == [(2, 2, 1, 1)]
    assert shuffle_bytes < TOTAL_TEXT_BYTES / 4


def test_store_measurements_shuffles_only_duplicate_candidates(
    spark, wide_rows, output
):
    store = Store(spark, output)
    assert (
        measure_shuffle_bytes(
            spark, lambda: revisions.store_measurements(store, wide_rows)
        )
        < TOTAL_TEXT_BYTES / 4
    )
    assert_same_rows(store.read("measurements").drop("revision"), wide_rows.distinct())


def test_votes_for_checks_without_unresolved_rows_are_not_shuffled(spark):
    n_rows, id_col = 200_000, F.col("id")
    resolved_df = spark.range(n_rows).join(
        F.broadcast(make_measurements_df(spark, {"source_path": "in/DIR B.xlsx"}))
    )
    resolved_df = resolved_df.withColumns(
        {"source_row": id_col, "requirement": id_col.cast("string")}
    ).drop("id")
    shared_fields = {"acronym": "LONE", "release_train": "RT-L"}
    df = make_measurements_df(
        spark,
        {**shared_fields, "squad": UNIDENTIFIED},
        {**shared_fields, "squad": "Lone"},
    ).unionByName(resolved_df)
    lookup = ownership.build_ownership_lookup(make_owners_df(spark))
    predictions = []
    with override_session_conf(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: predictions.extend(infer_owners(df, lookup).collect())
        )
    assert [(row.source_row, row.release_train, row.squad) for row in predictions] == [
        (2, "RT-L", "Lone")
    ]
    assert shuffle_bytes < 8 * n_rows


def test_totals_are_not_reshuffled_per_monthly_close(spark, output):
    january_records = (
        {"squad": incompressible_text(n), "delivered_at": datetime(2025, 1, 1)}
        for n in range(N_ROWS)
    )
    df = make_measurements_df(
        spark,
        *january_records,
        *({"delivered_at": datetime(2025, month, 1)} for month in range(2, 13)),
    )
    revisions_df = df.limit(0).withColumn("revision", F.lit(1))
    store = Store(spark, output)
    weights_df = flatten(make_hierarchy_df(spark))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: history.close_months(store, df, revisions_df, weights_df)
    )
    assert (
        history.read_score_history(store)
        .filter("valid_from = '2025-01' AND valid_to IS NULL")
        .count()
        == N_ROWS
    )
    assert shuffle_bytes < 2.5 * TOTAL_TEXT_BYTES


def test_team_indicator_votes_are_not_shuffled_per_system(spark):
    n_rows = 200_000
    n_systems = 500
    id_col = F.col("id")
    resolved_df = spark.range(n_rows).join(
        F.broadcast(
            make_measurements_df(spark, {"release_train": "RT-W", "squad": "Wide"})
        )
    )
    labels = {
        "acronym": (id_col % n_systems).cast("string"),
        "indicator": F.floor(id_col / n_systems).cast("string"),
    }
    resolved_df = resolved_df.withColumns({"source_row": id_col + 10, **labels}).drop(
        "id"
    )
    unresolved_df = make_measurements_df(
        spark,
        {"acronym": None, "indicator": "7", "squad": UNIDENTIFIED, "measured_at": None},
    )
    lookup = ownership.build_ownership_lookup(make_owners_df(spark))
    predictions = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: predictions.extend(
            infer_owners(unresolved_df.unionByName(resolved_df), lookup).collect()
        ),
    )
    assert [(row.source_row, row.release_train, row.squad) for row in predictions] == [
        (2, "RT-W", "Wide")
    ]
    assert shuffle_bytes < n_rows


@pytest.mark.parametrize("label", ["indicator", "acronym"])
def test_team_name_is_not_reshuffled_per_label(spark, label):
    n_teams = 1000
    n_labels = 200
    name_bytes = 128
    id_col = F.col("id")
    resolved_df = spark.range(n_teams * n_labels).join(
        F.broadcast(make_measurements_df(spark, {"measured_at": None}))
    )
    # Use hash digests as synthetic names because they compress poorly.
    labels = {
        "squad": F.sha2((id_col % n_teams).cast("string"), 512),
        label: F.floor(id_col / n_teams).cast("string"),
    }
    resolved_df = resolved_df.withColumns({"source_row": id_col + 10, **labels}).drop(
        "id"
    )
    unresolved_df = make_measurements_df(
        spark, {"acronym": None, "squad": UNIDENTIFIED}
    )
    lookup = ownership.build_ownership_lookup(make_owners_df(spark))
    predictions = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: predictions.extend(
            infer_owners(unresolved_df.unionByName(resolved_df), lookup).collect()
        ),
    )
    assert [(row.source_row, row.squad) for row in predictions] == [
        (2, resolved_df.agg(F.max("squad")).first()[0])
    ]
    assert shuffle_bytes < n_teams * n_labels * name_bytes / 4


def test_unresolved_row_path_is_not_reshuffled_per_signal(spark):
    unresolved_records = [
        {"source_path": f"{incompressible_text(n)}/DIR A.xlsx", "squad": UNIDENTIFIED}
        for n in range(N_ROWS)
    ]
    df = make_measurements_df(spark, *unresolved_records, {})
    lookup = ownership.build_ownership_lookup(make_owners_df(spark))
    predictions = []
    with override_session_conf(spark, {BROADCAST_THRESHOLD_KEY: "0"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: predictions.extend(infer_owners(df, lookup).collect())
        )
    assert sorted((row.source_path, row.squad) for row in predictions) == sorted(
        (record["source_path"], "S1") for record in unresolved_records
    )
    assert shuffle_bytes < 2.5 * TOTAL_TEXT_BYTES


@pytest.mark.parametrize(("n_rows", "n_partitions"), [(10, 4), (9_000_000, 9)])
def test_shuffle_partitions_scale_with_row_count(spark, n_rows, n_partitions):
    conf_key = "spark.sql.shuffle.partitions"
    with override_session_conf(
        spark, {conf_key: "4", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with runtime.scale_shuffle_partitions(spark.range(n_rows)):
            assert (
                spark.range(100)
                .groupBy(F.col("id") % 50)
                .count()
                .rdd.getNumPartitions()
                == n_partitions
            )
        assert spark.conf.get(conf_key) == "4"
