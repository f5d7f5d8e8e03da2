"""Tests that each model recovers a known synthetic signal on held-out rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from assayer import batches
from assayer.batches import sum_batches, materialize_training_table
from assayer.models import classifiers
from assayer.models.bayes import truncated
from assayer.models.heads import fit_label_heads
from tests.helpers import to_sorted_pandas


def make_training_df(spark, features, labels):
    pdf = pd.DataFrame(
        {"id": range(len(features)), "features": list(features), "label": labels}
    )
    return materialize_training_table(
        spark.createDataFrame(pdf), "id", min_task_rows=300
    )


def vectorize_features(df):
    return df.withColumn("features", array_to_vector(col("features")))


def held_out(model, df):
    scored = to_sorted_pandas(
        model.score(df.where("id < 200")).select("id", "label", "probs"), "id"
    )
    probs = np.stack(scored.probs)
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    return probs, (probs.argmax(axis=1) == scored.label).mean()


@pytest.fixture(scope="module")
def blobs(spark):
    """Training data covering three of four classes, each with high counts in its own feature."""
    rng = np.random.default_rng(0)
    labels = rng.choice([0, 2, 3], 900)
    return make_training_df(
        spark, rng.poisson(1 + 7 * np.eye(4)[labels]).astype(float), labels
    )


@pytest.mark.parametrize("kernel", ["gaussian", "polynomial"])
def test_kernel_svm_learns_circular_decision_boundary(spark, kernel):
    features = np.random.default_rng(1).normal(size=(900, 2))
    df = make_training_df(
        spark, features, (np.linalg.norm(features, axis=1) > 1.2).astype(int)
    )
    model = classifiers.kernel_svm(df.where("id >= 200"), 2, "id", kernel, landmarks=64)
    assert held_out(model, df)[1] > 0.9


def test_early_stopping_tolerates_plateau_within_patience():
    losses = [1.0, 0.8, 0.8, 0.81, 0.7, 0.6999, 0.72, 0.75, 0.1]
    assert classifiers.early_stopping_step(losses, patience=3, min_gain=0.01) == 5
    assert classifiers.early_stopping_step(losses, patience=1, min_gain=0.01) == 2


def test_label_heads_match_mllib(spark):
    rng = np.random.default_rng(7)
    features = rng.normal(3, [1, 10, 0.1], (900, 3))
    df = make_training_df(
        spark, features, 1 * (features[:, 0] + rng.logistic(size=900) > 5)
    )
    multilabel_df = df.selectExpr(
        "features as embedding", "array(label = 1, false) as truth"
    )
    head = fit_label_heads(
        multilabel_df, ["some", "none"], 3, penalty=1e-6, tolerance=1e-8
    )
    expected = LogisticRegression(tol=1e-9).fit(vectorize_features(df))
    np.testing.assert_allclose(head.weights[0], expected.coefficients, atol=1e-2)
    assert head.probabilities(features)[:, 1].max() < 1e-3


def test_truncated_bayes_matches_fit_on_fewer_features(blobs):
    expected = classifiers.naive_bayes(
        vectorize_features(blobs.withColumn("features", F.slice("features", 1, 3))), 4
    )
    actual = truncated(classifiers.naive_bayes(vectorize_features(blobs), 4), [3])
    seen_classes = [0, 2, 3]
    np.testing.assert_allclose(
        actual.log_likelihoods[:3, seen_classes],
        expected.log_likelihoods[:, seen_classes],
    )


def test_partition_sums_use_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    df = spark.range(5, numPartitions=9)
    total = sum_batches(
        df, lambda batch: np.array([batch["id"].to_numpy().sum(), 1]), (2,)
    )
    assert total.tolist() == [10, 5]
