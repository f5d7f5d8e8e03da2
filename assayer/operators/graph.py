"""Pattern matching and PageRank on a graph of nodes (``node_id``) and edges (``src``, ``dst``).

Duplicate edges and self-loops are all counted. Scores are not normalised, and dangling nodes
(those with no outgoing edges) do not redistribute their score.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from assayer.functions.randomness import Seed, uniform
from assayer.operators.joins import HotKeys, null_safe_join, lookup_join
from assayer.operators.ordering import with_row_number
from assayer.operators.relational import union_all
from assayer.operators.sampling import repeat_rows
from assayer.parcels import Parts, Records, store_parts
from assayer.runtime import (
    bucketed_table,
    checkpoint,
    checkpoint_parquet,
    parallelism,
    get_shuffle_partitions,
)
from assayer.sizes import is_broadcastable, row_count, store

STEPS_PER_CHECKPOINT = 5
EDGES_PER_BLOCK = 64
# Approximate lower and upper bounds on the number of outgoing edges per node partition.
MIN_PART_EDGES = 100_000
MAX_PART_EDGES = 8_000_000
# Record layouts: (dst, src, transition probability) for edges and (node_id, score) for scores.
EDGES = Records(np.int64, np.int64, np.float64)
SCORES = Records(np.int64, np.float64)
# A message holds scores for nodes whose edges span ``shards`` partitions, starting at ``home``.
MESSAGE_SCHEMA = "home int, shards int, scores binary, total double"


@dataclass(frozen=True)
class Graph:
    """Nodes with their properties, and distinct edges with their multiplicity in ``links``."""

    nodes: DataFrame
    edges: DataFrame
    tiles: "Tiles | None" = None

    def tiled(self) -> "Graph":
        """Return the graph with its edges pre-partitioned for reuse across ``pagerank`` runs."""
        return (
            replace(self, tiles=Tiles.of(self.edges))
            if _has_integer_ids(self)
            else self
        )

    def degrees(self) -> DataFrame:
        """Compute each node's ``out_degree`` and ``in_degree``."""
        endpoints = self.edges.selectExpr("stack(2, src, links, 0L, dst, 0L, links)")
        counts = self.nodes.selectExpr(
            "node_id", "0L as outgoing", "0L as incoming"
        ).union(endpoints)
        totals = counts.groupBy("node_id").sum("outgoing", "incoming")
        return totals.toDF("node_id", "out_degree", "in_degree")


def _prefix_node_columns(nodes: DataFrame, prefix: str) -> DataFrame:
    return nodes.toDF(
        *[prefix if name == "node_id" else f"{prefix}_{name}" for name in nodes.columns]
    )


def _count_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*edges.columns).agg(count("*").alias("links"))


def match_edges(edges: DataFrame, sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the distinct edges from ``sources`` to ``targets``, with their count in ``links``.

    Other node columns are included with the prefixes ``src_`` and ``dst_``. If ``sources`` can be
    broadcast, it filters the edges before any shuffle; otherwise duplicates are aggregated first.
    """
    edges = edges.select("src", "dst")
    sources = _prefix_node_columns(sources, "src")
    if is_broadcastable(sources):
        outgoing = _count_edges(edges.join(broadcast(sources), "src"))
    else:
        outgoing = lookup_join(
            checkpoint(_count_edges(edges)), sources, ["src"], ["dst"], "inner"
        )
    return lookup_join(
        outgoing, _prefix_node_columns(targets, "dst"), ["dst"], ["src"], "inner"
    )


def project_graph(nodes: DataFrame, edges: DataFrame) -> Graph:
    """Build the induced subgraph, keeping only edges with both endpoints in ``nodes``."""
    ids = nodes.select("node_id")
    return Graph(nodes, match_edges(edges, ids, ids).select("src", "dst", "links"))


def _sum_scores_by_node(
    nodes: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    codes, unique_nodes = pd.factorize(nodes, sort=True)
    return unique_nodes, np.bincount(codes, scores, len(unique_nodes))


def _build_routed_row(rows: pa.Table | pa.RecordBatch, **values) -> pa.Table:
    """Build a one-row table from ``values`` and the ``home`` and ``shards`` common to ``rows``."""
    routing_key = {name: rows[name][:1] for name in ("home", "shards")}
    return pa.table(routing_key | {name: [value] for name, value in values.items()})


def _build_score_message(
    destination: pa.Table | pa.RecordBatch, nodes: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return _build_routed_row(
        destination,
        scores=SCORES.pack(*_sum_scores_by_node(nodes, scores)),
        total=float(scores.sum()),
    )


def _pack_scores(rows: pa.Table) -> pa.Table:
    return _build_score_message(
        rows, rows["node_id"].to_numpy(), rows["score"].to_numpy()
    )


def _merge_messages(parcels: pa.Table) -> pa.Table:
    return _build_score_message(parcels, *SCORES.unpack(*parcels["scores"].to_pylist()))


def _unpack_scores(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    for payload in (payload for batch in batches for payload in batch["scores"]):
        yield pa.record_batch(SCORES.unpack(payload.as_py()), ["node_id", "score"])


def _pack_edge_tile(edges: pa.Table) -> pa.Table:
    columns = [edges[name].to_numpy() for name in ("dst", "src", "share")]
    order = np.argsort(columns[0])
    packed = EDGES.pack(*[column[order] for column in columns])
    return _build_routed_row(edges, part=edges["part"][0].as_py(), edges=packed)


def _propagate_scores(
    edge_partitions: Parts, incoming: pa.Table, damping: float
) -> pa.Table:
    """Compute a partition's outgoing messages from its incoming ones, one edge tile at a time."""
    nodes, scores = _sum_scores_by_node(*SCORES.unpack(*incoming["scores"].to_pylist()))
    node_index = pd.Index(nodes)
    outgoing = [_build_score_message(incoming, nodes[:0], scores[:0])[:0]]
    for tile in edge_partitions.batches(incoming["part"][0].as_py(), 1):
        dst, src, weights = EDGES.unpack(tile["edges"][0].as_py())
        src_indices = node_index.get_indexer(src)
        if (has_score := src_indices >= 0).any():
            contributions = scores[src_indices] * (damping * weights)
            outgoing.append(
                _build_score_message(tile, dst[has_score], contributions[has_score])
            )
    return pa.concat_tables(outgoing).combine_chunks()


def _routing_columns(
    node_col: str, num_partitions: int, hot_keys: HotKeys
) -> dict[str, Column]:
    base_partition = pmod(xxhash64(node_col), lit(num_partitions)).cast("int")
    return {
        "home": base_partition,
        "shards": least(hot_keys.count([node_col]), lit(num_partitions)),
    }


@dataclass(frozen=True)
class Tiles:
    """Edges between integer ids, partitioned by source and grouped by the target's routing key.

    A high-degree node's edges are salted across several partitions, which each receive its score.
    """

    stored: Parts
    parts: int
    hubs: HotKeys

    @classmethod
    def of(cls, edges: DataFrame) -> "Tiles":
        """Partition the edges of a ``Graph`` and materialise them as tiles."""
        stored_edges = store(edges)
        edges = stored_edges.selectExpr(
            "bigint(src) as src", "bigint(dst) as dst", "links"
        )
        num_edges = row_count(stored_edges)
        cores = parallelism(edges.sparkSession)
        num_partitions = max(
            math.ceil(num_edges / MAX_PART_EDGES),
            min(num_edges // MIN_PART_EDGES, cores),
            2,
        )
        hot_keys = (
            HotKeys({})
            if is_broadcastable(stored_edges)
            else HotKeys.find(edges, ["src"])
        )
        degrees = store(edges.groupBy("src").agg(F.sum("links").alias("degree")))
        weighted_edges = lookup_join(
            edges, degrees, ["src"], ["dst"], "inner", hot=hot_keys
        )
        weighted_edges = weighted_edges.selectExpr(
            "src", "dst", "links / degree as share"
        ).dropna()
        base_partition, num_shards = _routing_columns(
            "src", num_partitions, hot_keys
        ).values()
        partition_id = (
            base_partition + pmod(F.hash("dst"), num_shards)
        ) % num_partitions
        routed = weighted_edges.withColumns(
            {"part": partition_id, **_routing_columns("dst", num_partitions, hot_keys)}
        )
        tiles = routed.repartitionById(num_partitions, "part").groupBy(
            "part", "home", "shards"
        )
        schema = "home int, shards int, part bigint, edges binary"
        return cls(
            store_parts(tiles.applyInArrow(_pack_edge_tile, schema))[0],
            num_partitions,
            hot_keys,
        )

    def parcels(self, scores: DataFrame) -> DataFrame:
        """Pack ``(node_id, score)`` rows into ``MESSAGE_SCHEMA`` messages."""
        df = scores.selectExpr("bigint(node_id) as node_id", "double(score) as score")
        df = df.withColumns(_routing_columns("node_id", self.parts, self.hubs))
        return df.groupBy("home", "shards").applyInArrow(_pack_scores, MESSAGE_SCHEMA)

    def passed(self, parcels: DataFrame, damping: float) -> DataFrame:
        """Propagate the scores in ``MESSAGE_SCHEMA`` messages one hop along the edges."""
        edge_partitions = self.stored
        replicated = parcels.selectExpr(
            "*", "explode(sequence(home, home + shards - 1)) as part"
        )
        routed = replicated.withColumn("part", col("part") % self.parts)
        by_partition = routed.repartitionById(self.parts, "part").groupBy("part")
        return by_partition.applyInArrow(
            lambda incoming: _propagate_scores(edge_partitions, incoming, damping),
            MESSAGE_SCHEMA,
        )


def _has_integer_ids(graph: Graph) -> bool:
    return isinstance(graph.nodes.schema["node_id"].dataType, IntegralType)


def _pagerank_with_indexed_ids(
    edges: DataFrame, sources: DataFrame, *pagerank_args
) -> DataFrame:
    """Run ``pagerank`` on node ids of any type by mapping them to integer surrogate keys."""
    ids = (
        sources.select("node_id")
        .union(edges.selectExpr("stack(2, src, dst)"))
        .distinct()
    )
    id_mapping = store(ids.withColumn("number", monotonically_increasing_id()))
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        edges = lookup_join(
            edges, id_mapping.toDF(endpoint, "number"), [endpoint], [other_endpoint]
        )
        edges = edges.withColumn(endpoint, col("number")).drop("number")
    sources = null_safe_join(sources.select("node_id"), id_mapping, ["node_id"])
    scores = pagerank(
        Graph(sources.selectExpr("number as node_id"), edges), None, *pagerank_args
    )
    return (
        scores.toDF("number", "score")
        .join(id_mapping, "number")
        .select("node_id", "score")
    )


def pagerank(
    graph: Graph,
    sources: DataFrame | None = None,
    damping: float = 0.85,
    iterations: int = 20,
    tolerance: float | None = None,
) -> DataFrame:
    """Compute PageRank and return ``(node_id, score)`` for every node with a positive score.

    Each node in ``sources`` (all nodes by default) starts with ``1 - damping`` and receives it
    again in each iteration. Edges are materialised once as ``Tiles``, so an iteration shuffles
    only per-target sums, as one message per pair of node partitions. If ``tolerance`` is set,
    iteration stops early once the total change in scores is within it.
    """
    source_nodes = graph.nodes if sources is None else sources
    if not _has_integer_ids(graph):
        return _pagerank_with_indexed_ids(
            graph.edges, source_nodes, damping, iterations, tolerance
        )
    initial_scores = checkpoint(
        source_nodes.select("node_id", lit(1.0 - damping).alias("score"))
    )
    tiles = graph.tiles or Tiles.of(graph.edges)
    teleport_scores = checkpoint(tiles.parcels(initial_scores.dropna()))
    scores, total = teleport_scores, 0.0
    for step in range(1, iterations + 1):
        scores = teleport_scores.union(tiles.passed(scores, damping))
        if step % STEPS_PER_CHECKPOINT == 0 or step == iterations:
            by_routing_key = scores.repartitionById(tiles.parts, "home").groupBy(
                "home", "shards"
            )
            scores = checkpoint(
                by_routing_key.applyInArrow(_merge_messages, MESSAGE_SCHEMA)
            )
            if tolerance is not None and step < iterations:
                # Scores never decrease, so the increase in their sum bounds each node's change.
                previous_total = total
                total = scores.agg(F.sum("total")).first()[0] or 0.0
                if total - previous_total <= tolerance:
                    break
    null_id_scores = (
        initial_scores.where("node_id is null").groupBy("node_id").sum("score")
    )
    result = scores.mapInArrow(_unpack_scores, "node_id bigint, score double").union(
        null_id_scores
    )
    return checkpoint_parquet(
        result.select(col("node_id").cast(initial_scores.dtypes[0][1]), "score")
    )


def _edge_blocks(edges: DataFrame) -> DataFrame:
    """Split each node's adjacency list into numbered blocks of ``targets``."""
    exploded = repeat_rows(
        edges, "links", edges.agg(F.max("links")).first()[0] or 0, ["src", "dst"]
    )
    indexed = with_row_number(exploded, ["dst", "copy_no"], ["src"], "slot", start=0)
    outgoing = indexed.selectExpr(
        "src as node_id", "dst", f"slot div {EDGES_PER_BLOCK} as block"
    )
    return outgoing.groupBy("node_id", "block").agg(
        sort_array(collect_list("dst")).alias("targets")
    )


def _build_adjacency(edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return each node's ``degree`` and ``targets``, plus ``_edge_blocks`` for high-degree nodes.

    Nodes that need several blocks have null ``targets``. If no node does, the blocks are ``None``.
    """
    degrees = edges.groupBy("src").agg(F.sum("links").alias("degree"))
    high_degree = store(degrees.where(col("degree") > EDGES_PER_BLOCK))
    blocks = None
    if row_count(high_degree):
        blocks = store(
            _edge_blocks(lookup_join(edges, high_degree, ["src"], ["dst"], "semi"))
        )
        edges = lookup_join(edges, high_degree, ["src"], ["dst"], "anti")
    exploded = edges.selectExpr("src", "explode(array_repeat(dst, int(links))) as dst")
    low_degree = exploded.groupBy("src").agg(
        count("*").alias("degree"), sort_array(collect_list("dst")).alias("targets")
    )
    adjacency = low_degree.unionByName(high_degree, allowMissingColumns=True)
    return adjacency.withColumnRenamed("src", "node_id"), blocks


def _build_messages(
    frontier: DataFrame, damping: float, grain: float, seed: Seed
) -> DataFrame:
    """Explode rows into messages that each send ``score`` on the edge at ``place`` in ``block``."""
    damped_score = damping * col("score")
    degree = col("degree")
    is_exact = damped_score >= grain * degree
    stride = when(is_exact, 1.0).otherwise(grain * degree / damped_score)
    offset = when(is_exact, 0.0).otherwise(uniform(seed, "source_id", "node_id"))
    senders = frontier.select(
        *frontier.drop("score").columns,
        when(is_exact, damped_score / degree).otherwise(grain).alias("score"),
        stride.alias("spacing"),
        offset.alias("shift"),
        ceil(degree / stride - offset).alias("parcels"),
    )
    return (
        senders.where("parcels > 0")
        .selectExpr("*", "explode(sequence(0, parcels - 1)) as parcel")
        .selectExpr(*frontier.columns, "floor((parcel + shift) * spacing) as slot")
        .withColumn("block", expr(f"slot div {EDGES_PER_BLOCK}"))
        .withColumn("place", expr(f"int(slot % {EDGES_PER_BLOCK})"))
    )


def _arrivals(messages: DataFrame, blocks: DataFrame | None) -> DataFrame:
    """Resolve the target node of each ``_build_messages`` row.

    Returns ``(source_id, node_id, score)``, where ``node_id`` is the target.
    """
    output_exprs = "source_id", "get(targets, place) as node_id", "score"
    direct = messages.where(col("degree") <= EDGES_PER_BLOCK).selectExpr(*output_exprs)
    if blocks is None:
        return direct
    high_degree = messages.where(col("degree") > EDGES_PER_BLOCK).drop("targets")
    routed = lookup_join(
        high_degree, blocks, ["node_id", "block"], ["source_id"], "inner"
    )
    return direct.union(routed.selectExpr(*output_exprs))


def personalized_pagerank(
    graph: Graph,
    sources: DataFrame,
    damping: float = 0.85,
    iterations: int = 20,
    grain: float = 2e-5,
    seed: Seed = 0,
) -> DataFrame:
    """Compute personalized PageRank for each source and return ``(source_id, node_id, score)``.

    Exact scores would need a row for every source-node pair. Instead, all sources propagate
    together, and propagation is exact while each edge carries at least ``grain``. Smaller scores
    are sent in increments of ``grain`` using systematic sampling (evenly spaced edges from a
    random offset). Scores stay unbiased, with variance on the order of ``grain`` times the score,
    and the work per source stays below about ``1 / grain`` messages regardless of graph size.
    Use ``grain=0`` for exact scores.

    Edges and each iteration's messages are bucketed by node, so a message is shuffled only once,
    to its target, and edges are not reshuffled. High-degree nodes are the exception, as their
    messages need an extra join.
    """
    spark = sources.sparkSession
    edges = store(graph.edges)
    (adjacency, blocks), num_partitions = _build_adjacency(
        edges
    ), get_shuffle_partitions(spark)
    # Salt messages to high in-degree nodes by source to spread them across several tasks.
    hot_keys = HotKeys.find(edges, ["dst"])
    keys = ["node_id", "shard"]
    message_shard = hot_keys.one_shard(["node_id"], ["source_id"])

    def partition_by_node(rows: DataFrame, shard: Column = message_shard) -> DataFrame:
        return rows.withColumn("shard", shard).repartition(num_partitions, *keys)

    def sum_scores(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys, "source_id").agg(F.sum("score").alias("score"))

    # Use one table for all iterations. Spark 4.1 plans a union of bucketed tables as partitioned
    # but does not execute it that way, so aggregating the union would return split groups.
    with (
        bucketed_table(spark, num_partitions, keys) as append_adjacency,
        bucketed_table(spark, num_partitions, keys, ["step"]) as append_frontier,
    ):
        adjacency = append_adjacency(
            partition_by_node(adjacency, hot_keys.every_shard(["node_id"]))
        )
        initial_frontier = partition_by_node(
            sources.selectExpr("node_id as source_id", "node_id")
        )
        frontiers = append_frontier(
            initial_frontier.withColumns({"score": lit(1.0 - damping), "step": lit(0)})
        )
        for step in range(iterations):
            senders = frontiers.where(col("step") == step).join(
                adjacency.hint("shuffle_hash"), keys
            )
            contributions = _arrivals(
                _build_messages(senders, damping, grain, f"wave:{step}:{seed}"), blocks
            )
            frontiers = append_frontier(
                sum_scores(partition_by_node(contributions)).withColumn(
                    "step", lit(step + 1)
                )
            )
        scores = sum_scores(frontiers).select("source_id", "node_id", "score")
        return checkpoint_parquet(scores.sortWithinPartitions("node_id"))
