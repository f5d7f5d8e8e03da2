"""Tests for shuffle behaviour when vectorizing documents for nearest-neighbour search."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from assayer.operators import terms
from assayer.runtime import checkpoint, literal_table
from assayer.sizes import SMALL_TABLE_SETTING, get_table_size, store
from tests.helpers import get_physical_plan, collect_sorted_tuples

DOCUMENTS = [
    *((i, ["all", f"tenth{i % 10}", f"own{i}", "all"]) for i in range(200)),
    (0, ["all", "again"]),
    (None, ["all", "tenth1"]),
    (200, None),
    (201, []),
    (202, ["all", None, "", "all tenth1"]),
]


def get_shuffled_columns(df):
    """Return the input column names of each shuffle exchange in the physical plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df))
    return [re.findall(r"(\w+)#", columns) for columns in inputs]


@pytest.fixture(scope="module")
def docs(spark):
    return store(
        literal_table(spark, DOCUMENTS, "id int, tokens array<string>").repartition(8)
    )


def test_fitting_a_vocabulary_shuffles_only_counts(docs, monkeypatch):
    shuffles = []
    monkeypatch.setattr(
        terms, "store", lambda df: shuffles.extend(get_shuffled_columns(df))
    )
    terms.count_vectorize(docs, "id")
    assert shuffles == [["term", "count"]]


def test_large_vocabulary_preserves_edge_case_counts_with_bounded_broadcasts(
    docs, setting, monkeypatch
):
    vocabulary = terms.count_vectorize(
        docs.filter("id > 50"), "id", (1, 2), 1, 1.0
    ).numbered()
    term_lookup = {row.term: tuple(row) for row in vocabulary.terms.dropna().collect()}
    term_counts = terms.count_terms(docs, "id", (1, 2)).collect()
    expected = Counter(
        (key, *term_lookup[term], n)
        for key, term, n in term_counts
        if term in term_lookup
    )
    assert Counter(collect_sorted_tuples(vocabulary.counts(docs, "id"))) == expected

    broadcast_dfs = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    setting(SMALL_TABLE_SETTING, 10_000)
    assert Counter(collect_sorted_tuples(vocabulary.counts(docs, "id"))) == expected
    # Weights are summed in row order, so they must keep using the plain join.
    assert "Union" not in get_physical_plan(vocabulary.weights(docs, "id"))
    counts_by_index = vocabulary.counts(docs, "id", by=["index"])
    shuffles = get_shuffled_columns(counts_by_index)
    assert Counter(collect_sorted_tuples(counts_by_index)) == Counter(
        (key, index, n) for key, *_, index, n in expected
    )
    assert len(broadcast_dfs) == 2 and all(
        0 < get_table_size(table).bytes <= 10_000 for table in broadcast_dfs
    )
    assert shuffles[-1] == ["id", "index"] and not any(
        "tokens" in columns for columns in shuffles
    )
