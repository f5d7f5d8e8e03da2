"""Tests for networks whose first layer takes a full-size image as input."""

import tracemalloc

import numpy as np
import pytest

from assayer.models.saved import LinearUnits, logistic
from assayer.operators.images import PreprocessingConfig
from assayer.plans.photos.pictures import CHANNEL_STDS, CHANNEL_MEANS, Backbone
from assayer.plans.photos.tagging import Tagger
from tests.pictures import make_random_pixels, png


def random_units(num_units: int, num_inputs: int) -> LinearUnits:
    sample_normal = np.random.default_rng(num_inputs).normal
    names = [f"u{i}" for i in range(num_units)]
    return LinearUnits(
        names,
        sample_normal(size=(num_units, num_inputs)) / num_inputs**0.5,
        sample_normal(size=num_units),
    )


def random_tagger(config: PreprocessingConfig) -> Tagger:
    return Tagger(Backbone([random_units(7, config.width)], config), random_units(3, 7))


def test_image_batch_is_never_materialized_as_float64():
    config = PreprocessingConfig(224)
    tagger = random_tagger(config)
    pixels = np.random.default_rng(0).integers(0, 256, (40, config.width), np.uint8)
    tracemalloc.start()
    try:
        actual = tagger(pixels, config.normalised)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < pixels.nbytes
    np.testing.assert_allclose(actual, tagger(pixels / 255), rtol=0, atol=1e-12)


@pytest.mark.parametrize("units", [1, 7, 32, 200])
def test_margins_are_independent_of_batch_size(units):
    layer = random_units(units, 5000)
    row = np.random.default_rng(0).random((1, 5000))
    row_margins = layer.margins(row)
    np.testing.assert_allclose(
        row_margins, row @ layer.matrix.T + layer.biases, rtol=0, atol=1e-12
    )
    for batch_size in (0, 2, 16, 17, 111):
        np.testing.assert_array_equal(
            layer.margins(row.repeat(batch_size, 0)), row_margins.repeat(batch_size, 0)
        )


@pytest.mark.parametrize("norms", [(), (CHANNEL_MEANS, CHANNEL_STDS)])
def test_predict_handles_any_image_size_and_invalid_files(spark, norms):
    config = PreprocessingConfig(56, False, *norms)
    tagger = random_tagger(config)
    (first_layer,), head = tagger.backbone.layers, tagger.head
    # Synthetic images with duplicate and null file names, then null, empty and truncated files.
    images = [
        make_random_pixels(*shape, 3)
        for shape in ((1, 1), (9, 80), (80, 9), (56, 56), (120, 90))
    ]
    contents = [*map(png, images), None, b"", png(images[-1])[:200]]
    rows = [
        (i, "a.png" if i % 2 else None, content) for i, content in enumerate(contents)
    ]
    files_df = spark.createDataFrame(
        rows, "at int, file_name string, content binary"
    ).coalesce(1)
    predictions = [row.probs for row in sorted(tagger.predict(files_df).collect())]
    assert predictions[len(images) :] == [None] * 3
    for image, probs in zip(images, predictions):
        source_indices = [
            (2 * np.arange(56) + 1) * size // 112 for size in image.shape[:2]
        ]
        normalized = (
            image[np.ix_(*source_indices)] / 255 - config.means
        ) / config.deviations
        hidden = np.maximum(
            first_layer.matrix @ normalized.ravel() + first_layer.biases, 0
        )
        assert probs == pytest.approx(
            logistic(head.matrix @ hidden + head.biases), abs=1e-12
        )
    assert tagger.predict(files_df.filter("content is null")).first().probs is None
    assert tagger.predict(files_df.filter("at < 0")).collect() == []
