"""Tests for the table store and the jobs that merge corrected files into it."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pillarcard.filesystem import escape_glob
from pillarcard.operators.corrections import compare_revisions
from pillarcard.operators.weights import flatten
from pillarcard.plans import history, revisions
from pillarcard.runtime import create_literal_df
from pillarcard.sinks import store as store_module
from pillarcard.sinks.store import Store
from tests.comparison import assert_same_rows
from tests.faults import (
    InjectedFailure,
    get_bucket_names,
    record_parquet_reads,
    fail_at_commit,
)
from tests.samples import get_parquet_mtimes, make_hierarchy_df, make_measurements_df


def make_resent_df(spark, revision, *rows):
    return make_measurements_df(spark, *rows).withColumn("revision", F.lit(revision))


def test_upserts_deletes_and_compaction_match_dict_semantics(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_BUCKET", 2)
    store, expected = Store(spark, output), {}
    for step, (upserted, deleted) in enumerate(
        [("abc", ""), ("b", "c"), ("", "a"), ("cd", "d"), ("a", "b")]
    ):
        updates_df = create_literal_df(
            spark, [(key, step) for key in upserted * 2], "key string, step int"
        )
        with store.transaction() as txn:
            txn.upsert(
                "t",
                updates_df,
                ["key"],
                create_literal_df(spark, [(key,) for key in deleted], "key string"),
            )
        expected = {
            key: n for key, n in expected.items() if key not in deleted
        } | dict.fromkeys(upserted, step)
        assert_same_rows(Store(spark, output).read("t"), list(expected.items()) * 2)
    assert len(store.live_folders()) <= 2 * len(
        get_bucket_names(store.live_folders(), "t")
    )


def test_repeated_upserts_of_one_key_touch_only_its_bucket(spark, output):
    store = Store(spark, output)
    with store.transaction() as txn:
        txn.replace("t", spark.range(300).withColumn("step", F.lit(0)), ["id"])
    initial_folders = set(store.live_folders())
    with record_parquet_reads() as paths:
        for step in range(1, 41):
            with store.transaction() as txn:
                txn.upsert(
                    "t",
                    create_literal_df(spark, [(7, step)], "id int, step int"),
                    ["id"],
                )
    assert (
        len(get_bucket_names(paths, "t"))
        == len(initial_folders - set(store.live_folders()))
        == 1
    )
    assert (
        len(store.live_folders())
        < len(initial_folders) + store_module.FOLDERS_PER_BUCKET
    )
    assert_same_rows(
        Store(spark, output).read("t"), [(n, 40 * (n == 7)) for n in range(300)]
    )


def test_commit_file_size_stays_bounded_across_appends(spark, output, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_COMMIT", 2)
    for n in range(7):
        with Store(spark, output).transaction() as txn:
            txn.append("t", create_literal_df(spark, [(n,)], "n int"))
    sizes = [
        path.stat().st_size for path in sorted(Path(output, "commits").glob("*.json"))
    ]
    assert max(sizes) == sizes[1]
    assert_same_rows(Store(spark, output).read("t"), [(n,) for n in range(7)])


def test_append_supports_schema_evolution(spark, output):
    store = Store(spark, output)
    with store.transaction() as txn:
        txn.append("t", create_literal_df(spark, [(1, "x")], "n bigint, old string"))
        txn.append("t", create_literal_df(spark, [("y", 2)], "new string, n int"))
    assert_same_rows(store.read("t"), [(1, "x", None), (2, None, "y")])


def test_staged_rows_are_visible_only_after_their_partition_is_appended(spark, output):
    store, df = Store(spark, output), spark.range(4)
    folders = store.write_ahead("t", df, F.col("id") % 2)
    assert not Store(spark, output).has("t")
    for partition, visible_ids in ((0, [0, 2]), (1, range(4))):
        with store.transaction() as txn:
            txn.append("t", df.filter(F.col("id") % 2 == partition), folders[partition])
        assert_same_rows(Store(spark, output).read("t"), [(n,) for n in visible_ids])
    assert store.live_folders() == [
        f"{output}/{folders[partition]}" for partition in (0, 1)
    ]


def test_second_concurrent_writer_fails_on_commit_conflict(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    with first_writer.transaction() as txn:
        txn.replace("t", spark.range(1))
    with pytest.raises(FileExistsError), second_writer.transaction() as txn:
        txn.replace("t", spark.range(5))
    assert Store(spark, output).read("t").count() == 1


def test_older_revision_does_not_overwrite_newer_revision(spark, output):
    revisions.store_measurements(
        Store(spark, output),
        make_measurements_df(spark, {}, {}, {"source_path": "other"}),
    )
    latest_df = make_resent_df(
        spark, 3, {"quantity": "3"}, {"quantity": "3", "source_row": 2}
    )
    with fail_at_commit(), pytest.raises(InjectedFailure):
        revisions.merge_resent_files(Store(spark, output), latest_df)
    assert Store(spark, output).read("measurements").count() == 3

    for resent_df in (
        latest_df,
        make_resent_df(spark, 2, {}, {}, {"source_path": "new"}),
        latest_df,
    ):
        revisions.merge_resent_files(Store(spark, output), resent_df)
    assert_same_rows(
        Store(spark, output)
        .read("measurements")
        .select("source_path", "quantity", "revision"),
        [("in/DIR A.xlsx", "3", 3), ("other", "1", 0), ("new", "1", 2)],
    )


def test_refresh_rescores_only_affected_teams_and_is_idempotent(spark, output):
    measurements_df = make_measurements_df(
        spark,
        {"status": "Percentual obtido", "quantity": "10.1"},
        {"squad": "gone"},
        {"source_path": "kept"},
        {"source_path": "kept", "squad": "untouched"},
        {"source_path": "emptied", "squad": "moved out"},
    )
    corrected_df = make_resent_df(
        spark,
        1,
        {"squad": "new"},
        {"source_path": "emptied", "squad": "moved out", "community": "X"},
    )
    revisions.store_report(
        Store(spark, output), measurements_df, flatten(make_hierarchy_df(spark))
    )
    with fail_at_commit(), pytest.raises(InjectedFailure):
        revisions.refresh_report(Store(spark, output), corrected_df)

    store = Store(spark, output)
    initial_folders = {
        name: [path for path in store.live_folders() if f"/{name}/" in path]
        for name in ("filtered", "file_summaries")
    }
    with record_parquet_reads() as paths:
        revisions.refresh_report(store, corrected_df)
    assert not {escape_glob(folder) for folder in initial_folders["filtered"]} & set(
        paths
    )
    updated_buckets = get_bucket_names(
        set(store.live_folders()) - set(initial_folders["file_summaries"]),
        "file_summaries",
    )
    assert (
        get_bucket_names(paths, "file_summaries")
        == updated_buckets
        < get_bucket_names(store.live_folders(), "file_summaries")
    )
    expected = [("S1", True, 21), ("new", True, 21), ("untouched", False, 21)]
    assert_same_rows(
        store.read("pillars").select("squad", "refreshed", "pillar_score"), expected
    )
    assert [
        store.read(name).count() for name in ("filtered", "requirements", "indicators")
    ] == [3, 3, 3]

    mtimes_before = get_parquet_mtimes(output)
    revisions.refresh_report(store, corrected_df)
    assert get_parquet_mtimes(output) == mtimes_before


def test_each_revision_is_compared_with_previous_revision(spark):
    first_df = make_measurements_df(
        spark,
        {"quantity": "5"},
        {"squad": None},
        {"squad": "gone"},
        {"source_path": "other"},
    )
    second_df = make_resent_df(
        spark, 2, {"squad": None, "note": "moved up"}, {"quantity": "5.0"}
    )
    third_df = make_resent_df(
        spark, 7, {"squad": "", "quantity": "2"}, {"quantity": "5.0"}
    )
    diff_df = compare_revisions(
        first_df.union(first_df), third_df.union(second_df).union(third_df)
    )
    assert_same_rows(
        diff_df.select("revision", "squad", *diff_df.columns[-5:]),
        [
            (2, "S1", "changed", 1, 1, 5, 5),
            (2, "gone", "removed", 1, 0, 1, 0),
            (7, None, "removed", 1, 0, 1, 0),
            (7, "", "added", 0, 1, 0, 2),
        ],
    )


def test_monthly_closes_extend_score_history_incrementally(spark, output):
    def make_row(month, path, squad, status="PASSED"):
        return {
            "delivered_at": datetime(2025, month, 9),
            "source_path": path,
            "squad": squad,
            "status": status,
        }

    measurements_df = make_measurements_df(
        spark,
        make_row(1, "a", "steady"),
        make_row(1, "b", "gap"),
        make_row(2, "c", "steady"),
    )
    corrected_df = make_resent_df(spark, 1, make_row(4, "b", "steady", "FAILED")).union(
        make_resent_df(spark, 2, make_row(5, "b", "gap"))
    )
    store = Store(spark, output)
    for end_month in ("2025-01", "2025-04", None):
        history.close_months(
            store,
            measurements_df,
            corrected_df,
            flatten(make_hierarchy_df(spark)),
            end_month,
        )
    assert_same_rows(
        history.read_score_history(store).select(
            "squad", "valid_from", "valid_to", "pillar_score"
        ),
        [
            ("steady", "2025-01", "2025-04", 21),
            ("steady", "2025-04", "2025-05", 14),
            ("steady", "2025-05", None, 21),
            ("gap", "2025-01", "2025-04", 21),
            ("gap", "2025-05", None, 21),
        ],
    )
    assert_same_rows(
        history.read_scores_as_of(store, "2025-04").select("squad", "pillar_score"),
        [("steady", 14)],
    )
    history.close_months(
        store,
        measurements_df,
        corrected_df,
        flatten(make_hierarchy_df(spark)),
        "2025-05",
    )
    assert store.version == 3
