"""Compute item co-occurrence counts by tiled matrix multiplication instead of a pairwise self-join.

For a binary basket-by-item matrix B, the counts are the entries of B'B. Items are split into tiles, and each
task multiplies the columns of two tiles for a bounded shard of the baskets. A basket of k items is therefore
shuffled as a few short arrays rather than k * k rows, and a frequent item is spread across tasks in
proportion to its basket count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarcard.kernels import matrices
from pillarcard.operators.joins import join_lookup
from pillarcard.runtime import materialize, get_max_task_rows

TILE_SIZE = 128
_MAX_SHARD_BASKETS = 8192


def compute_cooccurrence(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    min_count: int = 0,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (a, b, together) for item pairs a <= b, summing the `weight` of the baskets that contain both.

    `basket_items` must have the `basket_keys` columns, an integer `item` and a positive `weight` that is constant
    within a basket. Totals below `min_count` are dropped. Assigning the lowest IDs to frequent items keeps most
    baskets within one tile.
    """
    basket_keys = list(basket_keys)
    tile = F.floor(F.col("item") / tile_size).alias("tile_a")
    basket_tiles = materialize(
        basket_items.groupBy(*basket_keys, "weight", tile).agg(
            F.collect_set("item").alias("items_a")
        )
    )
    # Include the second tile in the join key, so that even one very large basket is spread across many tasks.
    tile_lists = basket_tiles.groupBy(*basket_keys).agg(
        F.collect_list("tile_a").alias("own_tiles")
    )
    with_tile_lists = materialize(
        basket_tiles.join(tile_lists, basket_keys).repartition(*basket_keys, "tile_a")
    )
    upper_triangle_tiles = F.filter(
        "own_tiles", lambda other_tile: other_tile >= F.col("tile_a")
    )
    tile_pairs = with_tile_lists.withColumn(
        "tile_b", F.explode(upper_triangle_tiles)
    ).drop("own_tiles")
    right_tiles = basket_tiles.select(
        *basket_keys, F.col("tile_a").alias("tile_b"), F.col("items_a").alias("items_b")
    )
    blocks = tile_pairs.join(right_tiles, [*basket_keys, "tile_b"])

    tile_keys = ["tile_a", "tile_b"]
    shard_size = min(_MAX_SHARD_BASKETS, get_max_task_rows(basket_items.sparkSession))
    tile_pair_stats = tile_pairs.groupBy(*tile_keys).agg(
        F.ceil(F.count("*") / shard_size).alias("n_shards"),
        F.sum("weight").alias("at_most"),
    )
    # A tile pair with a single shard produces final totals, so `min_count` can be applied within that shard.
    shards = join_lookup(
        blocks, tile_pair_stats.filter(F.col("at_most") >= min_count), tile_keys
    ).select(
        *tile_keys,
        F.pmod(F.xxhash64(*basket_keys), F.col("n_shards")).alias("shard"),
        F.when(F.col("n_shards") == 1, min_count).otherwise(0).alias("threshold"),
        "items_a",
        "items_b",
        "weight",
    )
    # Set the partition count explicitly: the rows are small, so their size understates the cost of the products.
    spark = basket_items.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, basket_tiles.rdd.getNumPartitions()
    )
    partial_counts = (
        shards.repartition(n_partitions, *tile_keys, "shard")
        .groupBy(*tile_keys, "shard")
        .applyInArrow(matrices.multiply_tiles, "a long, b long, together double")
    )
    totals = partial_counts.groupBy("a", "b").agg(F.sum("together").alias("together"))
    return totals.filter(F.col("together") >= min_count)
