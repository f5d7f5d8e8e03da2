"""Tests for hard negative mining against brute force, and for its Hilbert curve and score bounds."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from assayer.llm import negatives, vector_blocks
from assayer.llm.hilbert import hilbert_keys
from assayer.llm.negatives import (
    DistributedSearcher,
    TopKWindows,
    mine_hard_negatives,
    search_shard,
)
from assayer.llm.vector_blocks import BlockIndex, Shard, inner_products, score_bounds
from assayer.runtime import literal_table
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import add_conflicting_columns


def brute_force_triplets(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    valid = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor in (vec_id for vec_id in valid if vec_id % anchor_stride == 0):
        anchor_label, anchor_vector = valid[anchor]
        scores = {
            i: sum(a * b for a, b in zip(anchor_vector, vector))
            for i, (_, vector) in valid.items()
        }
        ranked = sorted(valid, key=lambda i: (-scores[i], i))
        negative_ids = [i for i in ranked if valid[i][0] != anchor_label]
        for positive in [
            i for i in ranked if valid[i][0] == anchor_label and i != anchor
        ][:5]:
            pos_score = scores[positive]
            hard_ids = [
                i
                for i in negative_ids
                if 80 * pos_score <= 100 * scores[i] <= 100 * pos_score
            ][:5]
            triplets += [
                (anchor, positive, n + 1, i, pos_score, scores[i])
                for n, i in enumerate(hard_ids)
            ]
    return sorted(triplets)


def embeddings(spark, rows):
    df = literal_table(spark, rows, "vec_id bigint, label int, embedding array<double>")
    return add_conflicting_columns(df).selectExpr(
        "*", "1 as id", "2 as vector", "3 as position"
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 8), (2, 4), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = [bytes(key) for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_score_bounds_are_tight_and_inner_products_are_exact():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-9, 9, (20, 4))
    box = np.sort(rng.integers(-9, 9, (2, 4)), axis=0)
    corner_scores = vectors @ np.array(list(itertools.product(*box.T))).T
    bounds = np.hstack(score_bounds(vectors, box[:1], box[1:]))
    np.testing.assert_array_equal(
        bounds.T, [corner_scores.min(axis=1), corner_scores.max(axis=1)]
    )
    large = np.array([[2**30 + 1, 1]])
    assert inner_products(large, large).item() == (2**30 + 1) ** 2 + 1


def test_mining_matches_brute_force(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(vector_blocks, "SHELF_VALUES", 1200)
    monkeypatch.setattr(negatives, "TILE_ANCHORS", 40)
    monkeypatch.setattr(negatives, "RACK_SHELVES", 3)
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-12, 12, (900, 4)) / 64).tolist()
    vectors[::3] = [vectors[1]] * 300
    rows = list(zip(range(-100, 800), rng.integers(0, 4, 900).tolist(), vectors))
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [0.5],
        [0.1] * 5,
        [None, 1.0],
        [math.nan],
        [9.0, -math.inf],
    ]
    rows += [(1000 + 10 * i, 1, vector) for i, vector in enumerate(edge_cases)]
    rows += [
        *rows[:50],
        (2000, None, [9.0]),
        (None, 1, [9.0]),
        (2010, 7, [0.1]),
        (2020, 8, [0.1]),
    ]
    rows.append((2021, 8, [-0.1]))
    result_df = mine_hard_negatives(
        embeddings(spark, rows), col("vec_id") % 10 == 0, block_rows=16
    )
    assert collect_sorted_tuples(result_df) == brute_force_triplets(rows, 10)


def test_window_search_prunes_most_blocks_of_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = np.tile(rng.integers(-200, 200, (20, 8)), (100, 1)) + rng.integers(
        0, 9, (2000, 8)
    )
    rows = [(i, i % 3, vector, False) for i, vector in enumerate(vectors.tolist())]
    df = literal_table(
        spark, rows, "id long, label long, vector array<long>, marked boolean"
    )
    index = BlockIndex.build(df, block_rows=25)
    zone_maps = index.zone_maps().toArrow()
    scores = vectors @ vectors[0]
    window = {"name": 0, "low": 0, "high": int(np.sort(scores)[-250])}
    anchor = {
        "anchor_id": [0],
        "label": [0],
        "vector": [vectors[0]],
        "windows": [[window]],
    }
    windows = TopKWindows(pa.table(anchor), 5, same_label=False)
    blocks_read = search_shard(
        Shard(index.uri, zone_maps["shelf"][0].as_py()), zone_maps, windows
    )
    candidate_ids = [
        i for i in np.argsort(-scores, stable=True) if scores[i] <= window["high"]
    ]
    assert windows.ids[0].tolist() == [i for i in candidate_ids if i % 3][:5]
    assert blocks_read < len(zone_maps) / 3


def test_routes_anchors_only_to_shards_whose_bounds_overlap_window(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "SHELF_VALUES", 250)
    monkeypatch.setattr(negatives, "RACK_SHELVES", 5)
    angles = np.random.default_rng(3).uniform(0, 2 * np.pi, 2000)
    vectors = (200 * np.c_[np.cos(angles), np.sin(angles)]).astype(int)
    rows = [(i, i % 3, vector, i < 50) for i, vector in enumerate(vectors.tolist())]
    df = literal_table(
        spark, rows, "id long, label long, vector array<long>, marked boolean"
    )
    searcher = DistributedSearcher(index := BlockIndex.build(df, block_rows=25))
    window = "array(struct(0L as name, 38000L as low, 40000L as high)) as windows"
    routed_df = searcher.route(
        searcher.anchors.selectExpr("*", window), same_label=False
    )

    blocks, expected = index.blocks.collect(), []
    for shard_idx, shard in enumerate(
        shards := sorted({block.shelf for block in blocks})
    ):
        shard_vectors = vectors[
            [i for block in blocks if block.shelf == shard for i in block.ids]
        ]
        corners = np.array(
            [
                *itertools.product(
                    *zip(shard_vectors.min(axis=0), shard_vectors.max(axis=0))
                )
            ]
        )
        expected += [
            (i, shard_idx) for i in range(50) if max(corners @ vectors[i]) >= 38000
        ]
    assert collect_sorted_tuples(routed_df.select("anchor_id", "shelf_no")) == sorted(
        expected
    )
    assert len(expected) < 50 * len(shards) / 3


def test_handles_empty_input_and_rejects_score_overflow(spark):
    assert mine_hard_negatives(embeddings(spark, []), lit(True)).collect() == []
    with pytest.raises(ValueError, match="overflow"):
        mine_hard_negatives(embeddings(spark, [(0, 0, [1e9])]), lit(True))
