"""Tests for near-duplicate detection and connected components against all-pairs comparison."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations, product

import pyarrow as pa
import pytest

from assayer.llm import crowds, near_dedup
from assayer.llm.components import connected_components
from assayer.llm.minhash import SimilarityConfig
from assayer.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from assayer.llm.queries import near_copies
from assayer.llm.sql import NEAR_DUPLICATES_SQL
from assayer.runtime import literal_table
from tests.helpers import assert_same_rows, run_sql, collect_sorted_tuples
from tests.llm.corpora import documents, make_random_text

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(texts: list[str], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in starts})
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (m, n) for (m, a), (n, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    roots = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingles), roots[n], roots[n] == n)
        for n, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_templated_pages(
    num_pages: int, seed: int, num_words: int = 200, num_slots: int = 30
) -> list[str]:
    """Generate pages from a single template, filling each slot with one of four words."""
    rng = random.Random(seed)
    template = make_random_text(num_words, seed).split()
    slot_positions = range(1, num_words, num_words // num_slots)[:num_slots]
    return [
        " ".join(
            f"{word}{rng.randrange(4)}" if i in slot_positions else word
            for i, word in enumerate(template)
        )
        for _ in range(num_pages)
    ]


@pytest.fixture
def rows_of(monkeypatch):
    """Return a function that spies on a ``near_dedup`` step, recording each call's output row count."""

    def track_row_counts(step_name: str) -> list[int]:
        step = getattr(near_dedup, step_name)
        row_counts = []

        def wrapper(*args):
            row_counts.append((df := step(*args)).count())
            return df

        monkeypatch.setattr(near_dedup, step_name, wrapper)
        return row_counts

    return track_row_counts


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        near_copies(spark, data_dir), run_sql(NEAR_DUPLICATES_SQL, data_dir)
    )


def test_oversized_buckets_match_brute_force(spark, as_if_huge):
    base_text = make_random_text(100, 1)
    shared_prefix = make_random_text(60, 2)
    chain_words = make_random_text(400, 3).split()
    texts = [
        *[apply_random_edits(base_text, 2 + n % 7, n) for n in range(120)],
        *[
            f"{shared_prefix} {make_random_text(5 + n % 25, 100 + n // 2)}"
            for n in range(160)
        ],
        *[" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)],
        *[make_random_text(50, 4)] * 100,
    ]
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(words=2)
    )
    assert collect_sorted_tuples(result_df.drop("text_hash")) == brute_force_near_dedup(
        texts, 2
    )


def test_templated_pages_do_not_generate_all_pairs(spark, rows_of):
    texts = make_templated_pages(1000, 5)
    candidate_counts = rows_of("_meetings")
    edge_counts = rows_of("link_crowds")
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(words=2)
    )
    assert collect_sorted_tuples(result_df.drop("text_hash")) == brute_force_near_dedup(
        texts, 2
    )
    assert sum(candidate_counts) <= len(texts) and 0 < sum(edge_counts) < len(texts)


def test_cluster_join_does_not_fan_out_per_shingle(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "COMMON_SHINGLE", 20)
    texts = make_templated_pages(200, 6, 100, 14)
    join_row_counts = []
    docs_df = documents(spark, enumerate(texts))
    original_join = type(docs_df).join

    def join_spy(df, other, on=None, how=None):
        joined_df = original_join(df, other, on, how)
        if on == "node" and "crowd" in other.columns:
            join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(type(docs_df), "join", join_spy)
    result_df = find_near_duplicates(docs_df, SimilarityConfig(words=2))
    assert collect_sorted_tuples(result_df.drop("text_hash")) == brute_force_near_dedup(
        texts, 2
    )
    assert 0 < max(join_row_counts) <= len(texts)


def test_clusters_spanning_multiple_blocks_match_brute_force(
    spark, as_if_huge, monkeypatch, rows_of
):
    monkeypatch.setattr(near_dedup, "COMMON_SHINGLE", 20)
    monkeypatch.setattr(crowds, "BLOCK_SHINGLES", 70 * crowds.MIN_NODE_SHINGLES)
    # A single voting round splits each template across clusters, which exercises cross-cluster edges.
    monkeypatch.setattr(crowds, "VOTING_ROUNDS", 1)
    texts = [
        *make_templated_pages(300, 6, 100, 14),
        *make_templated_pages(150, 7, 60, 8),
        *make_templated_pages(20, 8, 60, 6),
    ]
    texts += [apply_random_edits(texts[0], 1, n) for n in range(160)]
    random.Random(0).shuffle(texts)
    candidate_counts = rows_of("_meetings")
    edge_counts = rows_of("link_crowds")
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(words=2)
    )
    assert collect_sorted_tuples(result_df.drop("text_hash")) == brute_force_near_dedup(
        texts, 2
    )
    assert sum(candidate_counts) > 0 and sum(edge_counts) > 0


@pytest.mark.parametrize(("cells", "cut"), [*product([1, 2000, 1 << 20], [1, 280])])
def test_blocks_yield_spanning_forest_for_any_matrix_size_limit(
    monkeypatch, cells, cut
):
    monkeypatch.setattr(crowds, "MATRIX_CELLS", cells)
    rng, nodes = random.Random(3), range(300)
    shingle_sets = [
        {-1, *rng.sample(range(16), rng.randint(6, 12)), *[50 + n][: n % 2]}
        for n in nodes
    ]
    known_edges = [(n, n - 1) for n in nodes if n % 50 == 1]
    roots = reference_connected_components(nodes, known_edges)
    node_table = pa.table(
        {
            "node": nodes,
            "root": [*roots.values()],
            "shingles": [*map(list, shingle_sets)],
        }
    )
    pairs = combinations(enumerate(shingle_sets), 2)
    similarity_edges = {
        (m, n) for (m, a), (n, b) in pairs if 5 * len(a & b) >= 4 * len(a | b)
    }
    expected = reference_connected_components(nodes, [*known_edges, *similarity_edges])

    forest_edges = [*crowds.spanning_edges([node_table], Fraction(4, 5))]
    assert 0 < len(forest_edges) == len({*roots.values()}) - len({*expected.values()})
    tiles = [node_table[:cut]], [node_table[cut:]], [node_table[:cut], node_table[cut:]]
    tiled_edges = [
        edge for tile in tiles for edge in crowds.spanning_edges(tile, Fraction(4, 5))
    ]
    for actual_edges in (forest_edges, tiled_edges):
        assert {tuple(sorted(edge)) for edge in actual_edges} <= similarity_edges
        assert (
            reference_connected_components(nodes, [*known_edges, *actual_edges])
            == expected
        )


def test_edge_case_rows(spark):
    long_text = make_random_text(100_000, 1)
    ten_shingle_text = " ".join("abcdefghijklmn")
    rows = [
        *[(1, None), (2, ""), (3, " \t\n")],
        *[(4, "Two\x0bWORDS"), (5, "two words"), (5, "two words")],
        *[
            (5, "é"),
            (6, "É"),
            (None, "two  words"),
            (7, long_text),
            (8, apply_random_edits(long_text, 50, 1)),
        ],
        *[
            (9, ten_shingle_text),
            (10, ten_shingle_text[:-4]),
            (11, ten_shingle_text[6:]),
        ],
    ]
    docs_df = documents(spark, rows)
    assert collect_sorted_tuples(
        find_near_duplicates(docs_df).select("doc_id", "n_shingles", "component_id")
    ) == [
        *[(None, 1, 4), (1, 0, 1), (2, 0, 2), (3, 0, 3)],
        *[(4, 1, 4), (5, 1, 4), (5, 1, 4), (5, 1, 5)],
        *[
            (6, 1, 6),
            (7, 99_996, 7),
            (8, 99_996, 7),
            (9, 10, 9),
            (10, 8, 9),
            (11, 7, 11),
        ],
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (deduplicated_df.columns, deduplicated_df.count()) == (docs_df.columns, 0)


def test_pairs_at_threshold_share_expected_number_of_half_bands():
    config = SimilarityConfig(words=1)
    collision_counts = []
    for seed in range(500):
        words = [f"w{seed}x{n}" for n in range(50)]
        texts = pa.array([" ".join(words[:45]), " ".join(words[5:])], pa.binary())
        signature_a, signature_b = config.signatures(texts)[2]
        collision_counts.append((signature_a == signature_b).sum())
    assert min(collision_counts) >= 2
    assert sum(collision_counts) / 500 == pytest.approx(
        config.halves * 0.8**4, rel=0.04
    )


@pytest.mark.parametrize("task_links", [100, 1000])
def test_connected_components_with_chain_star_self_loops_and_duplicate_edges(
    spark, task_links
):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(n, 300) for n in range(200, 400)],
        (500, 500),
        (201, 300),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        literal_table(spark, edges, "a bigint, b bigint"), task_links
    )
    assert collect_sorted_tuples(result_df) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
