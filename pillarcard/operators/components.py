"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the lowest-hashed node among itself and its neighbours, using a new seed. On
average this merges a constant fraction of the nodes regardless of graph shape, so long chains need only a
logarithmic number of iterations, each on a smaller graph. Neighbours are aggregated rather than collected
into lists, so high-degree nodes are safe.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarcard.operators.joins import Lookup
from pillarcard.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (node, component) row per node of an undirected graph with integer edge columns (a, b).

    The component label is one of its node IDs. Nodes that have only self-loops are omitted.
    """
    edges = materialize(_canonicalize_edges(edges))
    mappings = []
    for seed in count():
        if edges.isEmpty():
            break
        mapping = Lookup(_choose_merge_targets(edges, seed), ["_from"])
        mappings.append(mapping)
        edges = materialize(
            _canonicalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )

    # Compose the mappings in reverse, starting from the smallest graph, to resolve each node's final label.
    labels = mappings.pop().table if mappings else edges
    for mapping in reversed(mappings):
        labels = _relabel_nodes(
            mapping.table.toDF("a", "b"),
            "b",
            Lookup(labels.toDF("_from", "_to"), ["_from"]),
        )
    return labels.toDF("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node):
        return F.xxhash64(F.lit(seed), node)

    min_hash_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("_from"), min_hash_endpoint.alias("offer")
    )
    return candidates.groupBy("_from").agg(
        F.min_by("offer", hash_node("offer")).alias("_to")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace the node IDs in `column` using `mapping`, leaving unmapped nodes unchanged."""
    joined = mapping.join(df.withColumn("_from", F.col(column)), "left")
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")
