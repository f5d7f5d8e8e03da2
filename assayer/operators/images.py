"""Operators on DataFrames of image files, with the file bytes in the ``content`` column.

Each operator decodes, transforms and scores in one Arrow pass and drops the bytes, so
full-resolution images never leave the task. Unreadable files produce null.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, sequence, sqrt, when
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from assayer.batches import batch_udf, batch_slices, to_list_array, to_matrix
from assayer.functions.randomness import Seed, uniform
from assayer.runtime import checkpoint
from assayer.sources.images import (
    decode_contents,
    get_pixel_limit,
    classify_decode_failure,
)

# Approximate size of each model input batch in bytes, regardless of image size.
BYTES_AT_ONCE = 16 << 20
IMAGE_STATS_FIELDS = {
    "width": "int",
    "height": "int",
    "red_sum": "bigint",
    "green_sum": "bigint",
    "blue_sum": "bigint",
}


@dataclass(frozen=True)
class PreprocessingConfig:
    """Image preprocessing settings: crop, nearest-neighbour resize, rescale and normalise."""

    size: int = 16
    crop: bool = False
    means: Sequence[float] = (0.0, 0.0, 0.0)
    deviations: Sequence[float] = (1.0, 1.0, 1.0)

    @property
    def width(self) -> int:
        """The length of a preprocessed, flattened image."""
        return 3 * self.size**2

    def normalised(self, values: np.ndarray) -> np.ndarray:
        """Rescale and normalise 8-bit values with RGB channels interleaved on the last axis."""
        means = np.full(3, self.means)
        stds = np.full(3, self.deviations)
        if not means.any() and (stds == 1).all():
            return values / 255
        num_pixels = values.shape[-1] // 3
        return (values / 255 - np.tile(means, num_pixels)) / np.tile(stds, num_pixels)

    def __call__(self, image: np.ndarray, normalise: bool = True) -> np.ndarray:
        """Preprocess and flatten an image, keeping its 8-bit values if ``normalise`` is false."""

        def source_indices(length: int) -> np.ndarray:
            side = min(image.shape[:2]) if self.crop else length
            return (length - side) // 2 + (2 * np.arange(self.size) + 1) * side // (
                2 * self.size
            )

        def resize(values: np.ndarray) -> np.ndarray:
            rows, columns = map(source_indices, image.shape[:2])
            # Indexing columns is slower than indexing rows, so do it when there are fewest rows.
            if len(values) > self.size:
                return values[rows].take(columns, 1)
            return values.take(columns, 1).take(rows, 0)

        if not normalise:
            return resize(image).ravel()
        # Resizing and normalising commute, so normalise whichever image is smaller.
        if image.size < self.width:
            return resize(self.normalised(image)).ravel()
        return self.normalised(resize(image)).ravel()


def map_images(
    files: DataFrame,
    transform: Callable[[np.ndarray], np.ndarray],
    output_col: str,
    model: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Replace ``content`` with an array of doubles in ``output_col``.

    Applies ``transform`` to each image, then ``model``, if given, to each batch.
    """
    passthrough_fields = [field for field in files.schema if field.name != "content"]
    pixel_limit = get_pixel_limit(files.sparkSession)

    def apply_model(rows: list[np.ndarray]) -> pa.Array:
        matrix = np.array(rows, ndmin=2)
        return to_list_array(
            np.asarray(model(matrix) if model and rows else matrix, np.float64)
        )

    def process_contents(contents: pa.Array) -> pa.Array:
        outputs = []
        buffer = []
        output_indices = [None] * len(contents)
        images = decode_contents(contents.fill_null(b"").to_pylist(), pixel_limit)
        for output_index, (input_index, image) in enumerate(images):
            output_indices[input_index] = output_index
            buffer.append(transform(image))
            if len(buffer) * buffer[0].nbytes >= BYTES_AT_ONCE:
                outputs.append(apply_model(buffer))
                buffer = []
        return pa.concat_arrays([*outputs, apply_model(buffer)]).take(
            pa.array(output_indices, pa.int32())
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in batch_slices(len(batch)):
                chunk = batch[batch_slice]
                yield chunk.append_column(
                    output_col, process_contents(chunk["content"])
                ).drop_columns("content")

    return files.mapInArrow(
        process_batches,
        StructType(
            [*passthrough_fields, StructField(output_col, ArrayType(DoubleType()))]
        ),
    )


def compute_image_stats(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the ``IMAGE_STATS_FIELDS``: dimensions and per-channel sums."""

    def compute_stats(image: np.ndarray) -> np.ndarray:
        height, width, _ = image.shape
        return np.array([width, height, *image.sum(axis=(0, 1), dtype=np.int64)])

    stats = col("_measurements")
    columns = {
        name: stats[i].cast(dtype)
        for i, (name, dtype) in enumerate(IMAGE_STATS_FIELDS.items())
    }
    return (
        map_images(files, compute_stats, "_measurements")
        .withColumns(columns)
        .drop("_measurements")
    )


def diagnose_decode_failures(files: DataFrame) -> DataFrame:
    """Replace each unreadable file's ``header`` (its leading bytes) with a failure ``reason``."""
    pixel_limit = get_pixel_limit(files.sparkSession)

    def classify_headers(headers: pa.Array) -> pa.Array:
        reasons = [
            h if h is None else classify_decode_failure(h, pixel_limit)
            for h in headers.to_pylist()
        ]
        return pa.array(reasons, pa.string())

    return files.withColumn(
        "reason", batch_udf(classify_headers, "string")("header")
    ).drop("header")


def preprocess_images(files: DataFrame, config: PreprocessingConfig) -> DataFrame:
    """Return the readable images as preprocessed ``pixels``, in row, column, channel order."""
    preprocessed = map_images(files, config, "pixels").filter(col("pixels").isNotNull())
    return preprocessed.withColumn("pixels", col("pixels").cast("array<float>"))


def check_image_readability(files: DataFrame) -> DataFrame:
    """Return ``(file_name, readable)``, indicating whether each file decodes completely."""
    stats = compute_image_stats(files.select("file_name", "content"))
    return stats.select("file_name", col("width").isNotNull().alias("readable"))


class ImageValidationResult(NamedTuple):
    """Valid manifest rows (``kept``) and rejected rows with their ``status`` (``lost``)."""

    kept: DataFrame
    lost: DataFrame


def validate_images(manifest: DataFrame, files: DataFrame) -> ImageValidationResult:
    """Split manifest rows by whether their file exists and decodes completely.

    Rejected rows get the status ``no_file`` or ``unreadable``. Files that were already decoded
    may provide a ``readable`` flag instead of ``content``.
    """
    readability = (
        check_image_readability(files) if "content" in files.columns else files
    )
    joined = checkpoint(
        manifest.join(readability.select("file_name", "readable"), "file_name", "left")
    )
    status = (
        when(col("readable").isNull(), "no_file")
        .otherwise("unreadable")
        .alias("status")
    )
    return ImageValidationResult(
        joined.filter("readable").select(*manifest.columns),
        joined.filter("readable is not true").select(*manifest.columns, status),
    )


@dataclass(frozen=True)
class AugmentationConfig:
    """Parameter ranges for random augmentation. Shifts are fractions of the image's side length.

    If ``min_crop_area`` is below 1, a random resized crop is applied first. The crop covers at
    least that fraction of the area and has an aspect ratio between 3:4 and 4:3.
    """

    copies: int = 2
    max_angle: float = 20.0
    max_shift: float = 0.2
    flip_chance: float = 0.5
    min_crop_area: float = 1.0


def augment_images(
    images: DataFrame, key: str, config: AugmentationConfig, seed: Seed
) -> DataFrame:
    """Return augmented copies of square RGB ``pixels``, with ``copy_no`` and sampled parameters."""

    def sample_param(name: str, low: float = 0.0, high: float = 1.0) -> Column:
        return uniform(f"{name}:{seed}", key, "copy_no", low=low, high=high)

    max_angle = config.max_angle
    max_shift = config.max_shift
    sampled_params = {
        "angle": sample_param("angle", -max_angle, max_angle),
        "shift_x": sample_param("shift_x", -max_shift, max_shift),
        "shift_y": sample_param("shift_y", -max_shift, max_shift),
        "flipped": sample_param("flip") < config.flip_chance,
    }
    crop_params = [lit(1.0), lit(1.0), lit(0.0), lit(0.0)]
    if config.min_crop_area < 1:
        side = sqrt(sample_param("area", config.min_crop_area))
        stretch = F.pow(lit(4 / 3), sample_param("aspect", -0.5, 0.5))
        crop_w = least(side * stretch, lit(1.0))
        crop_h = least(side / stretch, lit(1.0))
        crop_params = [
            crop_w,
            crop_h,
            (1 - crop_w) * sample_param("x", -0.5, 0.5),
            (1 - crop_h) * sample_param("y", -0.5, 0.5),
        ]

    def warp_batch(pixels: pa.Array, params: pa.Array) -> pa.Array:
        chunks = [
            _warp(to_matrix(pixels[s]), to_matrix(params[s]))
            for s in batch_slices(len(pixels))
        ]
        return to_list_array(np.concatenate(chunks))

    copy_numbers = explode(sequence(lit(1), lit(config.copies)))
    params = array(*[col(name).cast("double") for name in sampled_params], *crop_params)
    copies = images.withColumn("copy_no", copy_numbers).withColumns(sampled_params)
    return copies.withColumn(
        "pixels", batch_udf(warp_batch, "array<float>")("pixels", params)
    )


def _warp(pixels: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Apply an affine transform to each image using inverse mapping and bilinear interpolation."""
    size = round((pixels.shape[1] / 3) ** 0.5)
    images = pixels.reshape(-1, size, size, 3)
    centre = (size - 1) / 2
    angle, shift_x, shift_y, flipped, crop_w, crop_h, crop_x, crop_y = params.T[
        ..., None, None
    ]
    y, x = np.indices((size, size)) - centre

    x = np.where(flipped, -x, x) - size * shift_x
    y = y - size * shift_y
    cos = np.cos(np.radians(angle))
    sin = np.sin(np.radians(angle))
    x, y = x * cos - y * sin, x * sin + y * cos
    x = np.clip(x * crop_w + size * crop_x + centre, 0, size - 1)
    y = np.clip(y * crop_h + size * crop_y + centre, 0, size - 1)

    image_indices = np.arange(len(images))[:, None, None]
    result = np.zeros_like(images)
    for row, row_weight in ((np.floor(y), 1 - y % 1), (np.ceil(y), y % 1)):
        for column, column_weight in ((np.floor(x), 1 - x % 1), (np.ceil(x), x % 1)):
            source = images[image_indices, row.astype(int), column.astype(int)]
            result += source * (row_weight * column_weight)[..., None]
    return result.reshape(pixels.shape).astype(np.float32)
