"""Tests for ranks, running totals and quantiles, checked against pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from assayer.operators.ordering import (
    running_totals,
    top_k,
    top_labels,
    with_row_number,
)
from assayer.operators.statistics import describe
from assayer.runtime import literal_table
from tests.helpers import to_sorted_pandas, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows():
    """Return skewed data with half the rows in one group, a null group key and duplicate values."""
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot", "a", "b", None], 3000, p=[0.5, 0.3, 0.15, 0.05])
    groups[0] = "single"
    return pd.DataFrame(
        {"id": range(3000), "g": groups, "x": rng.integers(-300, 300, 3000) / 8}
    )


def test_row_numbers_and_running_totals_match_pandas(spark, rows, either_size):
    df = spark.createDataFrame(rows)
    order_by = [desc("x"), "id"]
    groups = rows.sort_values(["x", "id"], ascending=[False, True]).groupby(
        "g", dropna=False
    )
    row_numbers = to_sorted_pandas(with_row_number(df, order_by, ["g"]), "id").position
    assert row_numbers.tolist() == (groups.cumcount() + 1).sort_index().tolist()
    totals = to_sorted_pandas(running_totals(df, ["x"], order_by, ["g"]), "id")
    assert totals.x_so_far.tolist() == groups.x.cumsum().sort_index().tolist()
    assert totals.x_total.tolist() == groups.x.transform("sum").sort_index().tolist()


def test_row_numbering_distributes_large_group_across_partitions(spark, as_if_huge):
    numbered = to_sorted_pandas(
        with_row_number(spark.range(4000), ["id"]).withColumn(
            "task", spark_partition_id()
        )
    )
    assert (numbered.position == numbered.id + 1).all()
    assert numbered.task.value_counts(normalize=True).max() < 0.5


def test_quantiles_are_exact(spark, rows, either_size):
    non_finite_df = literal_table(
        spark, [(-1, "hot", np.nan), (-2, "a", np.inf)], "id long, g string, x double"
    )
    actual = to_sorted_pandas(
        describe(spark.createDataFrame(rows).union(non_finite_df), "x", ["g"]), "g"
    )
    expected = rows.groupby("g", dropna=False).x.describe()
    np.testing.assert_allclose(actual.drop(columns="g"), expected, atol=1e-12)


def test_top_k_breaks_ties_by_key(spark, rows):
    df = spark.createDataFrame(rows)
    ordered = rows.sort_values(["x", "id"], ascending=[False, True])
    assert (
        to_sorted_pandas(top_k(df, "x", "id", 20), "position").id.tolist()
        == ordered.id[:20].tolist()
    )
    for k in (3, 1200):
        expected = ordered.groupby("g", dropna=False).head(k)
        assert set(to_sorted_pandas(top_k(df, "x", "id", k, ["g"])).id) == set(
            expected.id
        )


def test_top_labels_prefers_later_label_on_ties(spark):
    df = literal_table(spark, [(1, [0.5, 0.1, 0.5])], "id int, scores array<double>")
    assert collect_sorted_tuples(top_labels(df, "scores", ["a", "b", "c"], 2)) == [
        (1, 1, 0.5, "c"),
        (1, 2, 0.5, "a"),
    ]
