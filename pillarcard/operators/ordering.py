"""Skew-resistant running aggregates, row numbers, ranks and exact quantiles.

A window function sorts each group in a single task. To avoid this for large groups, group sizes are counted
first and oversized groups are range-partitioned into slices. Each slice gets two summary rows that aggregate
the preceding and following slices, so a window over the slice gives the same result as one over the whole group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillarcard.operators.joins import Lookup, join_lookup
from pillarcard.runtime import materialize, get_max_task_rows

Order = Sequence[Column | str]
Aggregate = Callable[[str], Column]

_BEFORE, _OWN, _AFTER = -1, 0, 1


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    cumulative: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
    aggregate: Aggregate = F.sum,
) -> DataFrame:
    """Add aggregates over the ordered rows of each group.

    `cumulative` maps output names to values aggregated up to and including the current row, and `overall` to values
    aggregated over the whole group. `aggregate` must be able to merge its own partial results, like sum, min and max.
    """
    value_cols = {**cumulative, **(overall or {})}
    helper_cols = {
        "_group": _group_hash(keys),
        "_slice": F.lit(0),
        "_side": F.lit(_OWN),
        "_origin": F.spark_partition_id(),
    }
    rows = materialize(df.withColumns({**value_cols, **helper_cols}))
    if not (skewed_groups := _find_skewed_groups(rows, keys)).isEmpty():
        skewed_lookup = Lookup(skewed_groups, ["_group"])
        sliced_rows = _aggregate_in_slices(
            skewed_lookup.join(rows, "left_semi"),
            keys,
            order_by,
            list(value_cols),
            aggregate,
        )
        # Partition by slice ID, since hash partitioning could put several large slices in the same task.
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        unskewed_rows = skewed_lookup.join(rows, "left_anti").withColumn(
            "_slice", F.pmod("_group", F.lit(n_partitions)).cast("int")
        )
        rows = unskewed_rows.unionByName(sliced_rows).repartitionById(
            n_partitions, "_slice"
        )
    window = Window.partitionBy(*keys, "_slice").orderBy("_side", *order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result_cols = {
        name: aggregate(name).over(
            cumulative_window if name in cumulative else full_window
        )
        for name in value_cols
    }
    return (
        rows.withColumns(result_cols).filter(F.col("_side") == _OWN).drop(*helper_cols)
    )


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return add_running_aggregates(df, keys, order_by, {output_col: F.lit(1)})


def add_ranks(
    df: DataFrame, score: Column, rank_specs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a rank column for each entry of `rank_specs`, which maps output column names to partition keys.

    The highest score ranks first; ties share a rank and leave a gap. Keys and scores must not be null.
    """
    rows = materialize(df.withColumns({"_score": score, "_whole": F.lit(0)}))
    result = rows
    for name, keys in rank_specs.items():
        if not _find_skewed_groups(rows, keys).isEmpty():
            score_counts = rows.groupBy(*keys, "_score").agg(
                F.count("*").alias("_ties")
            )
            cumulative_counts = add_running_aggregates(
                score_counts, keys, [F.desc("_score")], {name: F.col("_ties")}
            )
            score_ranks = cumulative_counts.withColumn(
                name, F.col(name) - F.col("_ties") + 1
            ).drop("_ties")
            result = join_lookup(result, score_ranks, [*keys, "_score"])
        else:
            window = Window.partitionBy(*keys, "_whole").orderBy(F.desc("_score"))
            result = result.withColumn(name, F.rank().over(window).cast("long"))
    return result.drop("_score", "_whole")


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each group's size `n`, its `mean`, and the exact values at the given positions in ascending order.

    Each entry of `positions` computes a 1-based position from the group size. Values are aggregated into a
    histogram before sorting.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("_times"))
    frequency = F.col("_times")
    cumulative_counts = add_running_aggregates(
        histogram,
        keys,
        [value_col],
        {"_reached": frequency},
        overall={"_size": frequency},
    )
    order_stats = (
        F.min(
            F.when(F.col("_reached") >= position_fn(F.col("_size")), F.col(value_col))
        ).alias(name)
        for name, position_fn in positions.items()
    )
    mean = F.sum(F.col(value_col) * frequency) / F.sum(frequency)
    return cumulative_counts.groupBy(*keys).agg(
        F.sum(frequency).alias("n"), mean.alias("mean"), *order_stats
    )


def get_top_values(counts: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the top `limit` values of `column` by `n_rows`, with their 1-based position in `place`."""
    top_rows = counts.orderBy(F.desc("n_rows"), column).limit(limit)
    sorted_values = F.sort_array(
        F.collect_list(F.struct((-F.col("n_rows")).alias("fewer"), column, "n_rows"))
    )
    return (
        top_rows.agg(sorted_values.alias("leaders"))
        .select(F.posexplode("leaders").alias("index", "leader"))
        .select(
            f"leader.{column}", "leader.n_rows", (F.col("index") + 1).alias("place")
        )
    )


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash the keys into a compact group ID. Collisions are harmless: the groups are just sliced together."""
    return F.xxhash64(F.lit(0), *keys)


def _find_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_sizes = rows.groupBy(_group_hash(keys).alias("_group")).count()
    return group_sizes.filter(
        F.col("count") > get_max_task_rows(rows.sparkSession)
    ).drop("count")


def _aggregate_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_cols: list[str],
    aggregate: Aggregate,
) -> DataFrame:
    # `_origin` acts as a tiebreaker so that long runs of equal rows can be split too. Materialize because the
    # range boundaries are sampled, and both consumers below must see the same slices.
    rows = materialize(
        rows.repartitionByRange(*keys, *order_by, "_origin").withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_totals = rows.groupBy(*keys, "_slice").agg(
        *(aggregate(name).alias(name) for name in value_cols)
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    side_windows = {
        _BEFORE: slice_window.rowsBetween(Window.unboundedPreceding, -1),
        _AFTER: slice_window.orderBy(F.desc("_slice")).rowsBetween(
            Window.unboundedPreceding, -1
        ),
    }
    for side, window in side_windows.items():
        summary_cols = (aggregate(name).over(window).alias(name) for name in value_cols)
        summary = slice_totals.select(
            *keys, "_slice", F.lit(side).alias("_side"), *summary_cols
        )
        rows = rows.unionByName(summary, allowMissingColumns=True)
    return rows
