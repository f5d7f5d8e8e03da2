"""Tests that training memory usage stays bounded for wide models and large tables."""

import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import SparseVector

from assayer.models import classifiers
from tests.models.test_learners import make_training_df


@pytest.fixture
def fits_at_once(monkeypatch):
    """Return a function that measures peak concurrent LinearSVC fits for a three-class SVM."""

    def measure_peak_concurrency(df) -> int:
        running, concurrency_samples = [], []

        def fake_fit(estimator, _):
            running.append(estimator)
            time.sleep(0.5)
            concurrency_samples.append(len(running))
            running.remove(estimator)

        monkeypatch.setattr(LinearSVC, "fit", fake_fit)
        classifiers.linear_svm(df, 3)
        return max(concurrency_samples)

    return measure_peak_concurrency


def make_one_hot_df(spark, num_rows, num_features):
    rows = [
        (n, SparseVector(num_features, {n % 3: 1.0}), n % 3) for n in range(num_rows)
    ]
    return spark.createDataFrame(rows, ["id", "features", "label"])


def test_very_wide_models_are_fitted_sequentially(spark, fits_at_once):
    assert fits_at_once(make_one_hot_df(spark, 9, 10)) > 1
    assert fits_at_once(make_one_hot_df(spark, 9, 1_000_000)) == 1


def test_large_table_is_cached_for_one_class_at_a_time(
    spark, fits_at_once, monkeypatch
):
    monkeypatch.setattr(classifiers, "VALUES_PER_FIT", 10)
    assert fits_at_once(make_one_hot_df(spark, 90, 10)) == 1


def test_kernel_features_are_stored_in_four_bytes_each(spark, monkeypatch):
    df = make_training_df(spark, np.random.default_rng(0).normal(size=(400, 30)), 0)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = {*checkpoint_dir.glob("rdd-*/part-*")}
    monkeypatch.setattr(classifiers, "linear_svm", lambda features_df, *_: features_df)
    features_df = classifiers.kernel_svm(df, 2, "id", landmarks=256).linear
    bytes_written = sum(
        part.stat().st_size for part in {*checkpoint_dir.glob("rdd-*/part-*")} - before
    )
    assert (
        len(features_df.first().features) == 256
        and 4 <= bytes_written / (400 * 256) < 5
    )
