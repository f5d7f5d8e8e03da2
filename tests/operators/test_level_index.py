"""Tests for indexing categorical levels and encoding wide rows with bounded memory per task."""

import re

import pytest

from assayer.operators import encoders, joins, ordering
from assayer.runtime import literal_table
from tests.helpers import get_physical_plan, collect_sorted_tuples

ROWS = [(5, "b", "x")] * 2 + [
    (7, "a", None),
    (None, "é", None),
    (5, "", "b"),
    (1, None, "b"),
]


@pytest.fixture(scope="module")
def odd_rows(spark):
    return literal_table(spark, ROWS, "id long, c string, d string")


def test_index_levels_handles_null_keys_duplicate_keys_and_empty_input(
    odd_rows, either_size
):
    assert collect_sorted_tuples(encoders.index_levels(odd_rows, ["c", "d"], "id")) == [
        ("c", "", 1, 0, 1, 1),
        ("c", "a", 1, 1, 2, 3),
        ("c", "b", 2, 2, 0, 2),
        ("c", "é", 1, 3, 3, 0),
        ("d", "b", 2, 0, 0, 0),
        ("d", "x", 2, 1, 1, 1),
    ]
    assert (
        collect_sorted_tuples(
            encoders.index_levels(odd_rows.limit(0), ["c", "d"], "id")
        )
        == []
    )


def test_sorts_one_row_per_level_without_reaggregating(
    odd_rows, as_if_huge, monkeypatch
):
    row_counts, original_ranges = [], ordering._ranges

    def ranges_spy(df, *keys):
        row_counts.append(df.count())
        return original_ranges(df, *keys)

    monkeypatch.setattr(ordering, "_ranges", ranges_spy)
    plan = get_physical_plan(encoders.index_levels(odd_rows, ["c", "d"], "id"))
    assert max(row_counts) == 6
    assert "Aggregate" not in plan and ") Exchange" not in plan


def test_wide_encoding_uses_bounded_shuffled_hash_join(
    spark, odd_rows, as_if_huge, monkeypatch
):
    skewed_df = spark.range(400).selectExpr(
        "id", "if(id % 2 = 0, 'hot', string(id)) as c", "'x' as d"
    )
    df = skewed_df.union(odd_rows)
    encoder = encoders.count_encode(df.filter("id > 5"), ["c"])
    expected = collect_sorted_tuples(encoder.transform(df, "id"))
    monkeypatch.setattr(joins, "MAX_HASHED_BYTES", encoder.column_bytes["c"] // 20 + 1)
    encoded_df = encoder.transform(df, "id", wide=True)
    plan = get_physical_plan(encoded_df)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert re.findall(r"hashpartitioning\(_level#\d+, _shard#\d+, (\d+)\)", plan) == [
        "20",
        "20",
    ]
    assert collect_sorted_tuples(encoded_df) == expected
