"""Tests for similarity search and fuzzy name matching, checked against brute-force comparison."""

import itertools
from functools import cache

import numpy as np
import pandas as pd
import pytest
from assayer.operators.spellings import find_similar_names
from assayer.runtime import checkpoint, literal_table
from tests.helpers import collect_sorted_tuples


def pairwise_distances(left, right):
    return np.linalg.norm(left[:, None] - right[None], axis=2)


def make_vector_df(spark, vectors):
    return spark.createDataFrame(
        pd.DataFrame({"id": range(len(vectors)), "vector": list(vectors)})
    )


def edit_distance(left, right):
    @cache
    def prefix_distance(i, j):
        if not i or not j:
            return i + j
        substitution_cost = prefix_distance(i - 1, j - 1) + (
            left[i - 1] != right[j - 1]
        )
        return min(
            substitution_cost,
            prefix_distance(i - 1, j) + 1,
            prefix_distance(i, j - 1) + 1,
        )

    return prefix_distance(len(left), len(right))


@pytest.mark.parametrize("tenths", [6, 8])
def test_find_similar_names_matches_brute_force(spark, either_size, tenths):
    rng = np.random.default_rng(3)
    names = sorted(
        {"".join(rng.choice(list("aaé😀"), rng.integers(1, 14))) for _ in range(150)}
    )
    shared_infix = "".join(rng.choice(list("abc"), 13))
    names = sorted(
        {*names, *[name[:4] + shared_infix + name[4:] for name in names[::3]]}
    )
    expected = [
        (a, b, edits)
        for a, b in itertools.combinations(names, 2)
        if 10 * (edits := edit_distance(a, b)) <= (10 - tenths) * max(len(a), len(b))
    ]
    df = literal_table(
        spark, [[name] for name in [*names, *names, "", None]], "name string"
    )
    assert (
        collect_sorted_tuples(
            find_similar_names(df, "name", tenths / 10).drop("similarity")
        )
        == expected
    )
