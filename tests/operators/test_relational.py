"""Tests for projections, filters, set operations, joins and size checks."""

import math

import pytest
from pyspark.sql.functions import spark_partition_id

from assayer.operators import relational
from assayer.operators.joins import HotKeys, lookup_join
from assayer.runtime import collect_bounded, literal_table
from assayer.sizes import SMALL_TABLE_SETTING, get_table_size, store
from tests.helpers import get_physical_plan, collect_sorted_tuples


def test_selects_columns_by_name_prefix_and_position(spark):
    df = literal_table(spark, [], "id int, tag_a int, tag_b int, `x.y` int")
    selected_df = relational.select_columns(
        df, [-1, "tag_*", "id"], ["tag_b"], {"id": "key"}
    )
    assert selected_df.columns == ["x.y", "tag_a", "key"]


def test_filters_handle_missing_values(spark):
    rows = [
        (1, "a", "x"),
        (2, "a", "None"),
        (3, "b", "x"),
        (4, None, "x"),
        (5, "a", ""),
    ]
    df = literal_table(spark, rows, "id int, label string, text string")
    assert (
        collect_sorted_tuples(relational.filter_labelled(df, "label", ["a"], ["text"]))
        == rows[:1]
    )
    assert collect_sorted_tuples(relational.drop_incomplete(df)) == rows[:3] + rows[4:]
    assert [
        row[0]
        for row in collect_sorted_tuples(relational.exclude_keys(df, ["a"], "label"))
    ] == [3, 4]
    assert (
        collect_sorted_tuples(relational.anti_join(df, df.filter("id > 1"), "id"))
        == rows[:1]
    )


def test_align_features_returns_same_columns_without_missing_values(spark):
    train = literal_table(spark, [(1, 1.0, 2.0)], "a int, b double, c double")
    test = literal_table(spark, [(math.nan, 3.0, 4)], "b double, c double, d int")
    aligned = relational.align_features({"train": train, "test": test})
    assert aligned["test"].columns == aligned["train"].columns == ["a", "c", "d"]
    assert collect_sorted_tuples(aligned["train"]) + collect_sorted_tuples(
        aligned["test"]
    ) == [(1, 2.0, 0), (0, 3.0, 4)]


def test_id_overlap_equal_to_threshold_keeps_column(spark):
    schema = "a string, b string, c string"
    train = literal_table(spark, [("x", "y", "x"), ("x", None, None)], schema)
    test = literal_table(
        spark, [(v, v, None) for v in ("x", "y", "y", "y", "y", None)], schema
    )
    assert collect_sorted_tuples(
        relational.check_id_overlap(train, test, ["a", "b", "c"])
    ) == [
        ("a", 5, 1, 0.2, False),
        ("b", 5, 4, 0.8, True),
        ("c", 0, 0, None, True),
    ]


def test_entity_frequency_is_null_for_a_missing_entity(spark, either_size):
    rows = [(1, "a", 1), (2, "a", 1), (3, "a", None), (4, "b", None), (5, None, 1)]
    df = literal_table(spark, rows, "id int, owner string, value int")
    frequency_df = relational.entity_frequency(df, {"n": ["owner"]}, "value", "id")
    assert collect_sorted_tuples(frequency_df.select("id", "n")) == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 0),
        (5, None),
    ]


@pytest.fixture(scope="module")
def skewed(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 2 = 0, 7, id % 500) as key")
    return df, spark.range(400).selectExpr("id as key", "-id as value")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_equals_a_plain_join(skewed, as_if_huge, how):
    df, lookup_df = skewed
    joined_df = lookup_join(df, lookup_df, ["key"], ["id"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_hot_key_is_salted_across_partitions(skewed, as_if_huge):
    df, lookup_df = skewed
    assert list(HotKeys.find(df, ["key"]).shards.values()) == [5]
    joined_df = lookup_join(df, lookup_df, ["key"], ["id"]).select(
        "key", spark_partition_id()
    )
    assert (
        len({partition_id for key, partition_id in joined_df.collect() if key == 7}) > 2
    )


def test_stored_table_size_matches_scanned_size(spark):
    df = spark.range(100).selectExpr(
        "id", "repeat('x', id) as s", "array(1D) as a", "map(1, 2) as m"
    )
    assert get_table_size(store(df)) == get_table_size(df)
    assert get_table_size(df).rows == 100 and get_table_size(df).bytes > 4950


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


@pytest.mark.parametrize("limit", [0, 2_000])
def test_entity_frequency_excludes_singletons_from_lookup_table(spark, setting, limit):
    setting(SMALL_TABLE_SETTING, limit)
    owner_expr = "case when id < 3 then 0 when id > 4 then id end as owner"
    df = spark.range(1_000).selectExpr("id", owner_expr, "nullif(id, 5) as cause")
    frequency_df = relational.entity_frequency(df, {"n": ["owner"]}, "cause", "id")
    assert ("SortMergeJoin" in get_physical_plan(frequency_df)) == (limit == 0)
    assert frequency_df.dtypes[-1] == ("n", "bigint")
    assert [n for _, n in collect_sorted_tuples(frequency_df.select("id", "n"))] == [
        3,
        3,
        3,
        None,
        None,
        0,
    ] + [1] * 994
