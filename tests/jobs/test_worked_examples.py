"""Tests for jobs on small synthetic tables with hand-computed expected results."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assayer.jobs import JOBS
from tests.helpers import collect_sorted_tuples

RECENT, OLD = date(2019, 1, 1), date(2018, 12, 31)
NODES = {
    "node_id": [1, 2, 3, 4, 5, 6],
    "kind": ["VIDEO", "VIDEO", "VIDEO", "VIDEO", "QUERY", "QUERY"],
    "title": ["hoax", "cats", "old hoax", "unseen", "leading", "plain"],
    "upload_date": [RECENT, RECENT, OLD, RECENT, None, None],
    "is_known_misleading": [True, False, True, False, None, None],
    "is_misleading": [None, None, None, None, True, False],
}
EDGES = {
    "src": [1, 1, 1, 3, 1, 5, 5, 5, 6],
    "dst": [2, 2, 3, 2, 99, 1, 2, 3, 1],
    "rel": ["RECOMMENDS"] * 5 + ["RESULTS"] * 4,
}


@pytest.fixture
def run(spark, data_root, tmp_path):
    """Return a function that runs a job on tables given as column dicts; omitted columns are null."""

    def run_job(job_name: str, **tables: dict) -> list[tuple]:
        for name, columns in tables.items():
            schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
            rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return collect_sorted_tuples(JOBS[job_name](spark, str(tmp_path)))

    return run_job


def test_index_levels_assigns_expected_indices(run):
    claims = {"claim_id": [2, 3, 4, 5], "claim_cause": ["fire", "theft", "theft", None]}
    new_claims = {"claim_id": [1, 6], "claim_cause": ["weather", "Fire"]}
    assert [
        row[1:] for row in run("index_levels", claims=claims, new_claims=new_claims)
    ] == [
        ("Fire", 1, 0, 1, 3),
        ("fire", 1, 1, 2, 1),
        ("theft", 2, 2, 0, 2),
        ("weather", 1, 3, 3, 0),
    ]


def test_tag_jaccard_similarity(run, data_root):
    columns = pq.read_schema(data_root / "sf0.001" / "recipes.parquet").names
    tag_a, tag_b, tag_c, tag_d, *_ = sorted(
        name for name in columns if name.startswith("tag_")
    )
    posts = {"photo_id": "12334", tag_a: [1, 1, 1, 0, None], tag_b: [0, 1, 0, 1, 1]}
    stats_by_pair = {row[:2]: row[2:] for row in run("tag_jaccard", recipes=posts)}
    assert len(stats_by_pair) == 97 * 96 // 2
    assert stats_by_pair[tag_a, tag_b] == (2, 4, 0.5)
    assert (stats_by_pair[tag_a, tag_c], stats_by_pair[tag_c, tag_d]) == (
        (0, 3, 0.0),
        (0, 0, 0.0),
    )


def test_one_hop_matches(run):
    graph = {"graph_nodes": NODES, "graph_edges": EDGES}
    assert run("misleading_recommendations", **graph) == [
        (1, 2, 2, "hoax", "cats", False)
    ]
    assert run("misleading_search_results", **graph) == [
        (5, 1, 1, "leading", "hoax", RECENT)
    ]


def test_total_reach(run):
    old_hoax_rank = 0.15 + 0.85 * 0.15 / 3
    assert run("misleading_reach_total", graph_nodes=NODES, graph_edges=EDGES) == [
        (2, "cats", pytest.approx(0.85 * (0.15 * 2 / 3 + old_hoax_rank))),
        (4, "unseen", 0.0),
    ]
