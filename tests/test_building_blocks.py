"""Test the generic operators against brute-force results on both the small-data and hot-key code paths."""

import random
from collections import Counter
from itertools import combinations_with_replacement, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pillarcard.operators.components import connected_components
from pillarcard.operators.cooccurrence import compute_cooccurrence
from pillarcard.operators.joins import join_lookup
from pillarcard.operators.ordering import (
    add_row_number,
    add_ranks,
    add_running_aggregates,
    get_top_values,
)
from pillarcard.runtime import (
    BROADCAST_THRESHOLD_KEY,
    get_broadcast_threshold,
    create_literal_df,
    override_session_conf,
)
from tests.comparison import assert_same_rows, to_tuples


@pytest.fixture
def skewed(spark):
    """Return 600 rows in 12 partitions, where half have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 97)
    return spark.range(600, numPartitions=12).select(
        key.alias("key"), "id", (F.col("id") * 31 % 11).alias("value")
    )


def largest_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in to_tuples(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, skewed, at_both_scales, how):
    lookup_df = create_literal_df(
        spark,
        [(0, "a"), (0, "b"), (5, "c"), (None, "d"), (1000, "e")],
        "key bigint, name string",
    )
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed, scaled_out):
    joined_df = join_lookup(
        skewed, create_literal_df(spark, [(0, "a")], "key bigint, name string"), ["key"]
    )
    assert largest_partition_fraction(joined_df) < 0.6


def test_running_aggregates_match_window_functions(skewed, at_both_scales):
    key_window = Window.partitionBy("key")
    value = F.col("value")
    running_window = key_window.orderBy(F.desc("value"), "id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    expected = skewed.withColumns(
        {
            "so_far": F.sum(value).over(running_window),
            "all": F.sum(value).over(key_window),
        }
    )
    assert_same_rows(
        add_running_aggregates(
            skewed, ["key"], [F.desc("value"), "id"], {"so_far": value}, {"all": value}
        ),
        expected,
    )


def test_row_numbering_spreads_identical_rows_across_partitions(spark, scaled_out):
    numbered_df = add_row_number(
        spark.range(400, numPartitions=8).select(F.lit("same").alias("x")),
        [],
        ["x"],
        "n",
    )
    row_partitions = to_tuples(numbered_df.select("n", F.spark_partition_id()))
    assert sorted(n for n, _ in row_partitions) == list(range(1, 401))
    assert (
        max(Counter(partition_id for _, partition_id in row_partitions).values()) <= 150
    )


def test_ranks_match_window_ranks(skewed, at_both_scales):
    df, value_desc = skewed.dropna(), F.desc("value")
    windows = {
        "all": Window.orderBy(value_desc),
        "own": Window.partitionBy("key").orderBy(value_desc),
    }
    expected = df.withColumns(
        {name: F.rank().over(window) for name, window in windows.items()}
    )
    assert_same_rows(
        add_ranks(df, F.col("value"), {"all": [], "own": ["key"]}), expected
    )


def test_top_values_break_ties_by_code_point(spark):
    counts_df = create_literal_df(
        spark,
        [("b", 2), ("Z", 2), ("a", 5), ("c", 2), ("", 1)],
        "x string, n_rows bigint",
    )
    assert to_tuples(get_top_values(counts_df, "x", 3)) == [
        ("a", 5, 1),
        ("Z", 2, 2),
        ("b", 2, 3),
    ]


def test_cooccurrence_matches_brute_force_pair_counts(spark, at_both_scales):
    rng = random.Random(3)
    baskets = [
        list(range(14)),
        *({0, *rng.sample(range(14), rng.randint(0, 4))} for _ in range(60)),
    ]
    rows = [(n, item, 1.0 + n % 2) for n, items in enumerate(baskets) for item in items]
    expected = Counter()
    for n, items in enumerate(baskets):
        expected.update(
            dict.fromkeys(combinations_with_replacement(sorted(items), 2), 1 + n % 2)
        )
    df = create_literal_df(spark, rows, "basket int, item bigint, weight double")
    assert_same_rows(
        compute_cooccurrence(df, ["basket"], 4, tile_size=4),
        [(*pair, n) for pair, n in expected.items() if n >= 4],
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = [
        *((n, n + 1) for n in range(199)),
        *((500, n) for n in range(501, 600)),
        (701, 700),
        (700, 701),
        (9000, 9000),
    ]
    nodes_by_component = {}
    for node, component in to_tuples(
        connected_components(create_literal_df(spark, edges, "a bigint, b bigint"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(200)),
        list(range(500, 600)),
        [700, 701],
    ]
    assert all(label in nodes for label, nodes in nodes_by_component.items())


@pytest.mark.parametrize(
    ("setting", "expected"),
    [("-1", -1), ("123", 123), ("10b", 10), ("64MB", 64 << 20), ("1g", 1 << 30)],
)
def test_broadcast_threshold_is_read_from_session_conf(spark, setting, expected):
    with override_session_conf(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert get_broadcast_threshold(spark) == expected
