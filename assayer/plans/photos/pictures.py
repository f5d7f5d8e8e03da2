"""Image validation, preprocessing, augmentation and embedding jobs.

Each job reads from ``pictures`` (an image directory or Parquet table) if given, and otherwise
from the ``photo_files`` table in the data directory.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring, when

from assayer.functions.fields import first_failed_check
from assayer.functions.randomness import Seed
from assayer.functions.text import file_extension, file_stem
from assayer.models.saved import Convert, LinearUnits, load_layers, load_units
from assayer.operators import images
from assayer.runtime import checkpoint, ensure_parallelism
from assayer.sources.delivery import OutputWriter
from assayer.sources.images import HEADER_BYTES, read_images
from assayer.sources.tables import read_table, table_path

ALLOWED_EXTENSIONS = ("png", "PNG", "jpg", "JPG", "bmp")

# RGB channel means and standard deviations (ImageNet) expected by pretrained image models.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)

BACKBONE_PREPROCESSING = images.PreprocessingConfig(size=16)
DISH_PREPROCESSING = images.PreprocessingConfig(
    16, crop=True, means=CHANNEL_MEANS, deviations=CHANNEL_STDS
)


def read_image_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, content)`` for every file in a directory or table."""
    return ensure_parallelism(
        read_images(spark, path).select("file_name", "content"), "file_name"
    )


def read_pictures(
    spark: SparkSession, data: str, pictures: str | None = None
) -> DataFrame:
    """Read image files from ``pictures``, defaulting to the ``photo_files`` table in ``data``."""
    return read_image_files(spark, pictures or table_path(data, "photo_files"))


def has_allowed_extension() -> Column:
    """Check whether ``file_name`` ends in one of the ``ALLOWED_EXTENSIONS``."""
    return coalesce(file_extension("file_name").isin(*ALLOWED_EXTENSIONS), lit(False))


def mask_disallowed_content(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Set ``content`` to null for files with a disallowed extension so they are not decoded."""
    return files.select(
        "file_name",
        *passthrough_cols,
        when(has_allowed_extension(), col("content")).alias("content"),
    )


def file_status(decoded_col: str) -> Column:
    """Return the status: ``bad_extension``, ``unreadable`` (``decoded_col`` is null) or ``ok``."""
    checks = {
        "bad_extension": ~has_allowed_extension(),
        "unreadable": col(decoded_col).isNull(),
    }
    return first_failed_check(checks).alias("status")


@dataclass(frozen=True)
class Backbone:
    """Frozen pretrained layers that map a preprocessed image to an embedding."""

    layers: list[LinearUnits]
    preparation: images.PreprocessingConfig = BACKBONE_PREPROCESSING

    def __post_init__(self):
        dims = [self.preparation.width, *(len(layer.names) for layer in self.layers)]
        for layer, input_dim in zip(self.layers, dims):
            layer.require_inputs(input_dim)

    @classmethod
    def load(cls, spark: SparkSession, data: str, deep: bool = False) -> "Backbone":
        """Load the first layer from ``saved_models`` and, if ``deep``, append ``backbone_layers``."""
        layers = load_units(read_table(spark, data, "saved_models"), "backbone")
        if deep:
            layers += load_layers(read_table(spark, data, "backbone_layers")).values()
        return cls(layers)

    @property
    def width(self) -> int:
        """The embedding dimension."""
        return len(self.layers[-1].names) if self.layers else self.preparation.width

    def __call__(self, values: np.ndarray, convert: Convert = np.asarray) -> np.ndarray:
        values = (
            self.layers[0].activations(values, convert)
            if self.layers
            else convert(values)
        )
        for layer in self.layers[1:]:
            values = layer.activations(values)
        return values

    def embed(self, files: DataFrame) -> DataFrame:
        """Replace ``content`` with ``embedding``, which is null for unreadable files."""
        return images.map_images(files, self.preparation, "embedding", self)


def photo_files_load(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    pictures: str | None = None,
) -> DataFrame:
    """Validate and decode every file; list valid ones in ``catalogue``, the rest in ``rejected``.

    Unreadable files include a ``reason``: corrupt, too large, or in a format for which the
    executors have no decoder.
    """
    masked = mask_disallowed_content(read_pictures(spark, data, pictures))
    image_stats = images.compute_image_stats(
        masked.withColumn("header", substring("content", 1, HEADER_BYTES))
    )
    files = checkpoint(
        image_stats.select(
            "file_name",
            file_stem("file_name").alias("stem"),
            file_extension("file_name").alias("extension"),
            file_status("width"),
            *images.IMAGE_STATS_FIELDS,
            "header",
        )
    )
    rejected = files.filter("status <> 'ok'").select("file_name", "status", "header")
    OutputWriter(spark, output, "photo_files_load").tables(
        catalogue=files.filter("status = 'ok'").drop("status", "header"),
        rejected=images.diagnose_decode_failures(rejected),
    )
    return files.drop("header")


def photo_prepare(
    spark: SparkSession,
    data: str,
    *,
    pictures: str | None = None,
    size: int = DISH_PREPROCESSING.size,
    means: Sequence[float] = CHANNEL_MEANS,
    deviations: Sequence[float] = CHANNEL_STDS,
) -> DataFrame:
    """Preprocess every readable image into model input: centre crop, resize and normalise."""
    config = images.PreprocessingConfig(
        size, crop=True, means=means, deviations=deviations
    )
    return images.preprocess_images(read_pictures(spark, data, pictures), config)


def photo_augment(
    spark: SparkSession,
    data: str,
    *,
    pictures: str | None = None,
    copies: int = 2,
    min_crop_area: float = 1.0,
    seed: Seed = 0,
) -> DataFrame:
    """Generate randomly rotated, shifted and flipped copies of every readable image.

    A ``min_crop_area`` below 1 adds random resized crops.
    """
    originals = images.preprocess_images(
        read_pictures(spark, data, pictures), BACKBONE_PREPROCESSING
    )
    config = images.AugmentationConfig(copies=copies, min_crop_area=min_crop_area)
    return images.augment_images(originals, "file_name", config, seed).select(
        "file_name", "copy_no", "angle", "shift_x", "shift_y", "flipped", "pixels"
    )


def photo_embed(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    pictures: str | None = None,
) -> DataFrame:
    """Run the frozen backbone once on every readable image and write the ``embeddings``."""
    embedded = Backbone.load(spark, data).embed(read_pictures(spark, data, pictures))
    readable = embedded.filter("embedding is not null")
    return OutputWriter(spark, output, "photo_embed").table("embeddings", readable)
