"""Tests for co-occurrence word embeddings and worker-side weight loading."""

import pickle
import random

import numpy as np
import pytest

from assayer.batches import score_batches
from assayer.models.saved import load_units
from assayer.runtime import checkpoint, literal_table
from tests.helpers import to_sorted_pandas, collect_sorted_tuples


def make_token_df(spark, token_lists):
    return literal_table(spark, enumerate(token_lists), "id long, tokens array<string>")


def test_saved_weights_load_on_workers_without_task_serialization(spark):
    units_df = spark.range(4).selectExpr(
        "'wide' as model",
        "string(3 - id) as unit",
        "double(id) as bias",
        "transform(sequence(1, 50000), n -> sin(n * id)) as weights",
    )
    (layer,) = load_units(units_df.union(units_df), "wide")
    input_df = spark.range(2).selectExpr(
        "id", "array_repeat(double(id), 50000) as inputs"
    )
    result = to_sorted_pandas(
        score_batches(input_df, "inputs", layer.margins, "margins").drop("inputs"), "id"
    )
    ids = np.arange(3, -1, -1)
    weight_sums = np.sin(np.outer(ids, np.arange(1, 50001))).sum(axis=1)
    np.testing.assert_allclose(
        np.stack(result.margins), [ids, ids + weight_sums], atol=1e-8
    )
    assert layer.weights.cache.value == {} and len(pickle.dumps(layer)) < 5000
    assert layer.matrix is layer.matrix
    with pytest.raises(ValueError, match="takes 50000 inputs"):
        layer.margins(np.zeros((1, 3)))
