"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarcard.llm.corpus import Materializer


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Given edges (a, b) between integer nodes, map each non-root `node` to its `root`, the component's minimum node.

    Each step roughly halves the path length. No steps are needed if every component is already a star centered on its
    minimum node. High-degree nodes are handled by aggregation, and adaptive query execution splits their skewed joins.
    """
    edges = materialize(
        input_edges.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        ).distinct()
    )
    while not _is_star_forest(edges):
        min_roots = edges.groupBy(F.col("node").alias("via")).agg(
            F.min("root").alias("least")
        )
        joined = edges.join(min_roots, F.col("root") == F.col("via"), "left")
        edges = materialize(
            joined.select("node", F.coalesce("least", "root").alias("root"))
        )

        min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
        relinked_node = F.when(
            F.col("root") == F.col("least"), F.col("node")
        ).otherwise(F.col("root"))
        edges = materialize(
            edges.join(min_roots, "node")
            .select(relinked_node.alias("node"), F.col("least").alias("root"))
            .distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("degree")
    )
    return node_stats.filter("has_root = 1 AND degree > 1").count() == 0
