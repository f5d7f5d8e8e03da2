"""Tests that splits and samples have exact sizes and are independent of partitioning."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, spark_partition_id

from assayer.functions.randomness import seeded_hash
from assayer.operators import sampling, splits
from tests.helpers import to_sorted_pandas, get_physical_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(1010).selectExpr(
        "id", "int(id < 10) as label", "id % 10 as amount"
    )


def test_fraction_to_count_rounds_half_to_even_without_float_error():
    assert [splits.fraction_to_count(n, 0.33) for n in (50, 150)] == [16, 50]
    assert [splits.fraction_to_count(n, 0.3) for n in (5, 15, 35)] == [2, 4, 10]
    assert splits.fraction_to_count(13, Fraction(1, 5)) == 3


def test_random_parts_are_contiguous_in_hash_order_after_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(splits, "SMALL_BUCKET", 4)
    monkeypatch.setattr(splits, "BITS_PER_PASS", 3)
    monkeypatch.setattr(splits, "FIRST_BITS", 2)
    df = spark.range(3000).selectExpr("string(id) as id", "nullif(id % 3, 2) as class")
    sizes = {0: [0, 1, 500, 0, 499], 1: [1000], None: [7]}
    part_col = splits.random_parts(df, "id", lambda _: sizes, 5, "class").alias("part")
    hash_col = shiftrightunsigned(seeded_hash(5, "id"), 1).alias("bits")
    actual = to_sorted_pandas(df.select("class", part_col, hash_col), "class", "bits")
    assert actual.part.tolist() == [1] + [2] * 500 + [4] * 499 + [0] * 1007 + [1] * 993


def test_random_split_avoids_shuffle_and_is_independent_of_partitioning(rows):
    split_df = splits.random_split(rows, "id", {"test": 0.2, "validation": 0.3}, seed=1)
    assert "Exchange" not in get_physical_plan(split_df)
    assert to_sorted_pandas(split_df).split.value_counts().to_dict() == {
        "train": 566,
        "validation": 242,
        "test": 202,
    }
    rerun_df = splits.random_split(
        rows.repartition(5), "id", {"test": 0.2, "validation": 0.3}, seed=1
    )
    assert collect_sorted_tuples(rerun_df) == collect_sorted_tuples(split_df)


def test_sample_rows_returns_requested_count_capped_at_input_size(rows):
    assert [
        splits.sample_rows(rows, "id", n, seed=n).count() for n in (1, 300, 5000)
    ] == [1, 300, 1010]


def test_weighted_resample_is_proportional_to_weights_across_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "BUCKET_ROWS", 50)
    df = spark.range(1000).selectExpr("id", "if(id = 1, 2250, id % 10) as weight")
    actual = to_sorted_pandas(
        sampling.weighted_resample(df, "id", "weight", 1_000_000, seed=3), "id"
    )
    expected = actual.weight / actual.weight.sum() * 1_000_000
    assert actual.copies.sum() == 1_000_000
    assert (abs(actual.copies - expected) <= 5 * np.sqrt(expected)).all()
    assert ((actual.copies - expected) ** 2 / expected).mean() == pytest.approx(
        1, abs=0.2
    )
    rerun_df = sampling.weighted_resample(
        df.repartition(3), "id", "weight", 1_000_000, seed=3
    )
    assert to_sorted_pandas(rerun_df, "id").copies.tolist() == actual.copies.tolist()


def test_replication_of_one_row_spans_multiple_partitions(rows, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 10)
    plan = rows.selectExpr("id", "bigint(if(id = 0, 95, int(id = 1))) as copies")
    copies = to_sorted_pandas(
        sampling.replicate_by_plan(rows, plan, "id").withColumn(
            "task", spark_partition_id()
        )
    )
    assert sorted(zip(copies.id, copies.copy_no)) == [(0, n) for n in range(1, 96)] + [
        (1, 1)
    ]
    assert copies.task.nunique() > 2


def test_each_fold_is_balanced_independently(rows):
    folds_df = splits.assign_folds(rows, "id", 3, seed=0, label="label")
    sampled = to_sorted_pandas(
        sampling.replicate_and_downsample(folds_df, "id", "label", 0, within="fold")
    )
    assert sampled.groupby(["fold", "label"]).copies.sum().tolist() == [
        16,
        16,
        12,
        12,
        12,
        12,
    ]


def test_infeasible_sampling_raises_value_error(rows):
    with pytest.raises(ValueError, match="too few rows"):
        sampling.negative_bags(rows.where("id < 100"), "id", "label", seed=0)
    with pytest.raises(ValueError, match="too few rows"):
        sampling.replicate_and_downsample(
            rows.where("label = 1"), "id", "label", seed=0
        )
    with pytest.raises(ValueError, match="nothing can be drawn"):
        sampling.oversample_by_amount(
            rows.withColumn("amount", lit(0)), "id", "label", "amount", 0
        )


def test_rebalancing_does_not_shuffle_all_rows_for_a_few_positives(rows, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    balanced_df = sampling.rebalance_by_amount(rows, "id", "label", "amount", 0)
    assert "hashpartitioning" not in get_physical_plan(balanced_df)
    assert collect_sorted_tuples(balanced_df.groupBy("label").sum("copies")) == [
        (0, 200),
        (1, 50),
    ]
