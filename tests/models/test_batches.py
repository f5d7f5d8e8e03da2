"""Tests for summing batches across partitions."""

import numpy as np

from assayer.batches import sum_batches


def test_driver_collects_one_aggregate_regardless_of_task_count(spark, monkeypatch):
    df = spark.range(12, numPartitions=12)
    collected_bytes = []
    width = 50_000
    original_to_arrow = type(df).toArrow

    def spy_to_arrow(self):
        collected_bytes.append((table := original_to_arrow(self)).nbytes)
        return table

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    total = sum_batches(
        df, lambda batch: np.full(width, batch["id"][0].as_py()), (width,)
    )
    assert (total == 66).all() and 8 * width <= sum(collected_bytes) < 9 * width
