"""Connected components of an undirected graph.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014). The number of iterations is logarithmic in the path length, and
the number of edges never grows. Each node's minimum neighbour is aggregated and then joined back,
so no task has to hold all neighbours of a high-degree node.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.functions.rows import map_partition_rows
from clickwake.plans.lineage import materialize, temporary_tables
from clickwake.plans.skew import join_with_aggregate

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves, including isolated nodes, are omitted.
    """
    with temporary_tables(edges.sparkSession, "links") as checkpoint:
        current_edges = _orient_edges(edges).distinct()
        while True:
            current_edges = checkpoint(
                _contract_local_components(checkpoint(current_edges), edges_per_chunk)
            )
            if _is_forest_of_stars(current_edges):
                return materialize(current_edges, "components")
            current_edges = _small_star(_large_star(current_edges))


def _orient_edges(edges: DataFrame) -> DataFrame:
    src, dst = edges.columns
    return edges.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )


def _find_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its root's minimum neighbour, if that is smaller than the root."""
    min_roots = _find_min_roots(edges).withColumnRenamed("node", "root")
    joined = join_with_aggregate(edges, min_roots, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its roots to the smallest of those roots."""
    endpoint = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_with_aggregate(edges, _find_min_roots(edges), "node", "inner")
    return joined.select(
        endpoint.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    roles = F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
        "node", "is_leaf"
    )
    by_node = edges.select(roles).groupBy("node")
    degrees = by_node.agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return degrees.where(F.col("is_leaf") & (F.col("links") > 1)).isEmpty()


def _contract_local_components(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Contract each bounded chunk's components into stars with union-find to save iterations."""

    def contract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        while chunk := list(islice(rows, edges_per_chunk)):
            parents = {}
            for edge in chunk:
                low, high = sorted(_find_root(parents, node) for node in edge)
                if low != high:
                    parents[high] = low
            yield from [(node, _find_root(parents, node)) for node in parents]

    coalesced = edges.coalesce(edges.count() // edges_per_chunk + 1)
    return map_partition_rows(coalesced, contract_partition, edges.schema)


def _find_root(parents: dict, node):
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
