"""Tests for the physical plans that matter at scale and for the location of scratch data."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pillarcard.operators import ownership
from pillarcard.operators.ordering import add_row_number
from pillarcard.queries import files, insights, scores
from pillarcard.queries.tables import Tables
from pillarcard.runtime import SHARED_DIR_KEY, new_scratch_path, get_shared_dir
from pillarcard.sinks.tables import cluster_by_key


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_pillar_scores_prune_columns_and_shuffle_only_partial_aggregates(
    spark, small_folder
):
    pillars_df = Tables(spark, small_folder).pillars()
    columns_read = re.search(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(pillars_df)
    )[1]
    assert (
        re.sub(r"#\d+", "", columns_read)
        == "community,release_train,squad,indicator,requirement,status,quantity"
    )
    assert (
        count_shuffles(pillars_df)
        == len(
            re.findall(
                r"\bExchange .*\n.*HashAggregate.*partial_sum",
                get_physical_plan(pillars_df),
            )
        )
        == 2
    )


def test_filtering_and_repairing_do_not_shuffle(spark, small_folder):
    tables = Tables(spark, small_folder)
    assert count_shuffles(scores.scope_filter(spark, small_folder)) == 0
    assert (
        count_shuffles(ownership.repair_teams(tables["measurements"], tables.lookup()))
        == 0
    )


def test_cluster_by_key_shuffles_only_when_keys_are_spread_across_partitions(spark):
    df = spark.range(4000, numPartitions=8)
    assert (
        count_shuffles(
            cluster_by_key(df.withColumn("file", F.floor(F.col("id") / 100)), "file")
        )
        == 0
    )
    assert (
        count_shuffles(cluster_by_key(df.withColumn("file", F.col("id") % 40), "file"))
        == 1
    )


def test_skewed_group_partitions_are_not_reshuffled_for_window(spark, scaled_out):
    plan = get_physical_plan(add_row_number(spark.range(100), [], ["id"], "n"))
    assert (
        re.search(r"\bExchange (\w+)", plan)[1].lower()
        == "shufflepartitionidpassthrough"
    )


@pytest.mark.parametrize(
    "query", [files.csv_scan, insights.coverage_gaps, scores.run_counts]
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_folder, query):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        get_physical_plan(query(spark, small_folder)),
    )


def test_scratch_path_uses_configured_shared_dir(spark, tmp_path):
    stub_session = SimpleNamespace(
        conf={SHARED_DIR_KEY: f"{tmp_path}/"}, sparkContext=spark.sparkContext
    )
    assert new_scratch_path(stub_session, "x").startswith(f"{tmp_path}/x-")


def test_shared_dir_is_required_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_KEY):
        get_shared_dir(cluster_session)
