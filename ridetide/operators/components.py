"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020), using the DataFrame API."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.sources.scratch import materialize


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Return ``(node, component)`` for every node on an edge ``(a, b)``. A component's ID is one of its nodes.

    Each iteration merges every node into its neighbour with the lowest hash. The hash is reseeded each time, so
    any graph, even a long chain, shrinks by a constant fraction and the iteration count is logarithmic in its
    size. High-degree nodes only go through partial aggregations or joins whose skewed partitions can be split.
    """
    edges = checkpoint(_deduplicate_edges(edges))
    merges = []
    while not edges.isEmpty():
        merges.append(checkpoint(_find_min_rank_neighbours(edges, seed=len(merges))))
        edges = checkpoint(
            _deduplicate_edges(
                relabel(relabel(edges, "a", merges[-1]), "b", merges[-1])
            )
        )
    if not merges:
        return edges.toDF("node", "component")

    labels = merges.pop()
    while merges:
        labels = relabel(merges.pop(), "component", labels)
    return checkpoint(labels)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component ID. Nodes without a label are left unchanged."""
    joined = df.join(
        labels.toDF("_node", "_component"), F.col(column) == F.col("_node"), "left"
    )
    return joined.withColumn(column, F.coalesce("_component", column)).drop(
        "_node", "_component"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    rank_a = F.xxhash64(F.lit(seed), "a")
    rank_b = F.xxhash64(F.lit(seed), "b")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a <= rank_b, F.col("a")).otherwise(F.col("b")).alias("offer"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("offer", "rank").alias("component"))
