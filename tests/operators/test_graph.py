"""Tests for PageRank, checked against a NumPy power iteration reference."""

import numpy as np
import pytest

from assayer.operators.graph import (
    Graph,
    Tiles,
    _arrivals,
    pagerank,
    personalized_pagerank,
    project_graph,
)
from assayer.runtime import literal_table
from tests.helpers import to_sorted_pandas

# Node 0 is the source of most edges. Includes duplicate edges, a self-loop and dangling nodes.
EDGES = [(0, n) for n in range(1, 60)] + [
    (0, 1),
    (1, 2),
    (2, 2),
    (2, 0),
    (3, 0),
    (3, 4),
]
STEPS = 4


def make_graph(spark, num_nodes, edges):
    edges_df = literal_table(spark, edges, "src long, dst long")
    return project_graph(spark.range(num_nodes).toDF("node_id"), edges_df)


def compute_reference_scores():
    """Return a matrix whose row ``s`` holds the personalized PageRank scores for source ``s``."""
    transition = np.zeros((60, 60))
    np.add.at(transition, tuple(zip(*EDGES)), 1)
    transition /= np.maximum(transition.sum(axis=1, keepdims=True), 1)
    return sum(
        0.15 * np.linalg.matrix_power(0.85 * transition, step)
        for step in range(STEPS + 1)
    )


def test_pagerank_converges_on_chain_graph(spark):
    scores = to_sorted_pandas(
        pagerank(make_graph(spark, 3, [(0, 1), (1, 2)]), tolerance=1e-7), "node_id"
    )
    assert scores.score.tolist() == pytest.approx([0.15, 0.2775, 0.385875])


def test_splitting_hub_node_preserves_scores(spark, as_if_huge):
    scores = to_sorted_pandas(
        pagerank(make_graph(spark, 60, EDGES), iterations=STEPS), "node_id"
    )
    np.testing.assert_allclose(scores.score, compute_reference_scores().sum(axis=0))


def test_personalized_pagerank_is_exact_with_zero_grain(spark, as_if_huge):
    graph = make_graph(spark, 60, EDGES)
    pairs = to_sorted_pandas(
        personalized_pagerank(graph, graph.nodes, iterations=STEPS, grain=0)
    )
    actual = np.zeros((60, 60))
    actual[pairs.source_id, pairs.node_id] = pairs.score
    np.testing.assert_allclose(actual, compute_reference_scores())


def test_personalized_pagerank_does_not_reshuffle_edges(spark, as_if_huge, monkeypatch):
    nodes = spark.range(20_000).toDF("node_id")
    edges = nodes.selectExpr(
        "node_id as src", "pmod(xxhash64(node_id), 20000) dst", "1L as links"
    )
    tables_before = spark.catalog.listTables()
    plans = []

    def arrivals_spy(*args):
        result_df = _arrivals(*args)
        plans.append(result_df._jdf.queryExecution().executedPlan().toString())
        return result_df

    monkeypatch.setattr("assayer.operators.graph._arrivals", arrivals_spy)
    personalized_pagerank(Graph(nodes, edges), nodes.where("node_id = 0"), iterations=4)
    assert len(plans) == 4 and not any("Exchange" in plan for plan in plans)
    assert spark.catalog.listTables() == tables_before


def test_personalized_pagerank_handles_high_in_and_out_degree(spark, monkeypatch):
    monkeypatch.setattr("assayer.operators.graph.EDGES_PER_BLOCK", 8)
    edges = [*EDGES, *[(n, 0) for n in range(10, 50)]]
    graph = make_graph(spark, 60, edges)
    adjacency = np.zeros((60, 60))
    np.add.at(adjacency, tuple(zip(*edges)), 1)
    transition = 0.85 * adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    pairs = to_sorted_pandas(
        personalized_pagerank(graph, graph.nodes, iterations=2, grain=0)
    )
    actual = np.zeros((60, 60))
    actual[pairs.source_id, pairs.node_id] = pairs.score
    np.testing.assert_allclose(
        actual, 0.15 * (np.eye(60) + transition + transition @ transition)
    )


def test_personalized_pagerank_is_empty_without_sources(spark):
    graph = make_graph(spark, 3, [(0, 1)])
    assert personalized_pagerank(
        graph, graph.nodes.where("node_id < 0"), iterations=1
    ).isEmpty()


def test_iteration_shuffles_message_batches_instead_of_one_row_per_target(spark):
    nodes = spark.range(5_000).toDF("node_id")
    edges = nodes.selectExpr(
        "node_id as src", "(node_id + 1) % 5000 as dst", "1L as links"
    )
    tiles = Tiles.of(edges)
    batches = tiles.passed(
        tiles.parcels(nodes.selectExpr("*", "1D as score")), 0.5
    ).collect()
    assert (
        len(batches) <= tiles.parts**2
        and sum(batch.total for batch in batches) == 2_500
    )


def test_pagerank_accepts_string_ids_and_duplicate_or_null_sources(spark):
    nodes = literal_table(spark, [["a"], ["a"], ["b"], [None]], "node_id string")
    edges = [("a", "b", 1), ("a", "c", 3)]
    edges = literal_table(spark, edges, "src string, dst string, links int")
    scores = dict(pagerank(Graph(nodes, edges), damping=0.5, iterations=1).collect())
    assert scores == {"a": 1.0, "b": 0.625, "c": 0.375, None: 0.5}
