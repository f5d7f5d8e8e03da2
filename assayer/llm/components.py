"""Compute connected components from an edge list.

Each task first contracts its own bounded partition of the edges into stars. Alternating large-star
and small-star steps then merge these across partitions (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). No step increases the edge count, and a chain of any length converges
in a logarithmic number of steps.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from assayer.operators.joins import lookup_join
from assayer.sizes import row_count, store, store_compact


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each non-root node to the smallest node reachable within its partition."""
    edges = [np.c_[batch["a"].to_numpy(), batch["b"].to_numpy()] for batch in batches]
    nodes, edges = np.unique(
        np.concatenate(edges or [np.zeros((0, 2), int)]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
    is_child = nodes[parent] != nodes
    yield pa.record_batch({"node": nodes[is_child], "parent": nodes[parent][is_child]})


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Return the smallest neighbour of each node that has a smaller one, keyed by ``node_col``."""
    grouped = edges.groupBy(col("node").alias(node_col))
    return store_compact(grouped.agg(F.min("parent").alias("lowest")))


def connected_components(
    edge_list: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return a materialised table mapping each ``node`` to ``root``, its smallest reachable node.

    Root nodes are omitted. ``edge_list`` has undirected edges ``(a, b)`` and may contain duplicates
    and self-loops. Each task holds about ``edges_per_task`` edges in memory.
    """
    edge_list = store(edge_list)
    partitioned = edge_list.repartition(row_count(edge_list) // edges_per_task + 1)
    edges = store_compact(
        partitioned.mapInArrow(_local_components, "node bigint, parent bigint")
    )
    while True:
        min_neighbours = _min_neighbours(edges, "parent")
        with_grandparents = store_compact(
            lookup_join(edges, min_neighbours, ["parent"], ["node"])
        )
        is_forest = row_count(min_neighbours) == row_count(edges)
        if is_forest and with_grandparents.filter("lowest is not null").isEmpty():
            return edges.withColumnRenamed("parent", "root")
        # Large star: attach each node to its parent's smallest neighbour.
        edges = with_grandparents.select(
            "node", coalesce("lowest", "parent").alias("parent")
        )
        # Small star: attach each node and its other parents to its smallest parent.
        joined = lookup_join(
            edges, _min_neighbours(edges, "node"), ["node"], ["parent"]
        )
        updated = joined.selectExpr(
            "if(parent = lowest, node, parent) as node", "lowest as parent"
        )
        edges = store_compact(updated.distinct())
