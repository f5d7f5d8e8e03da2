"""Jobs that apply the saved tagger and evaluate it against the posts' tags."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from assayer.functions.fields import first_failed_check
from assayer.models.saved import Convert, LinearUnits, load_units, logistic, softmax
from assayer.operators import multilabel
from assayer.operators.images import PreprocessingConfig, map_images
from assayer.operators.ordering import top_labels
from assayer.operators.relational import join_labels
from assayer.operators.tags import multi_hot_encode
from assayer.plans.photos.curation import KEY, read_photos, with_file_name
from assayer.plans.photos.pictures import (
    BACKBONE_PREPROCESSING,
    Backbone,
    read_image_files,
    read_pictures,
)
from assayer.runtime import checkpoint, literal_table, run_concurrently
from assayer.sources.delivery import OutputWriter
from assayer.sources.models import is_saved_model, load_model, save_model
from assayer.sources.tables import table_path

SCORE_PLACES = 6


@dataclass(frozen=True)
class Tagger:
    """A backbone with a classification head: per-tag sigmoid, or softmax if tags are ``exclusive``."""

    backbone: Backbone
    head: LinearUnits
    exclusive: bool = False

    def __post_init__(self):
        self.head.require_inputs(self.backbone.width)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tagger":
        """Load a saved model or a table of linear units, validating the layer dimensions."""
        if is_saved_model(spark, path):
            return load_model(spark, path)
        return cls.of_units(spark.read.parquet(path))

    @classmethod
    def of_units(
        cls, units: DataFrame, size: int = BACKBONE_PREPROCESSING.size
    ) -> "Tagger":
        """Build a tagger from the ``backbone`` and ``tags`` units, for ``size`` x ``size`` images."""
        first_layer, head = load_units(units, "backbone", "tags")
        return cls(Backbone([first_layer], PreprocessingConfig(size)), head)

    def __call__(self, pixels: np.ndarray, convert: Convert = np.asarray) -> np.ndarray:
        logits = self.head.margins(self.backbone(pixels, convert))
        return softmax(logits) if self.exclusive else logistic(logits)

    def predict(self, files: DataFrame) -> DataFrame:
        """Replace ``content`` with per-tag probabilities in ``probs``, null for unreadable files."""
        return self._apply(files, "probs")

    def score(self, files: DataFrame) -> DataFrame:
        """Like ``predict``, but return ``scores`` rounded to ``SCORE_PLACES`` decimal places."""
        return self._apply(files, "scores", SCORE_PLACES)

    def _apply(
        self, files: DataFrame, output: str, decimals: int | None = None
    ) -> DataFrame:
        """Run inference, keeping pixels as 8-bit values until the first layer multiplies them."""
        preprocessing = self.backbone.preparation

        def predict_batch(pixels: np.ndarray) -> np.ndarray:
            probs = self(pixels, preprocessing.normalised)
            return probs if decimals is None else probs.round(decimals)

        return map_images(
            files, partial(preprocessing, normalise=False), output, predict_batch
        )


def _is_png() -> Column:
    return col("file_name").endswith("png")


def _read_png_contents(spark: SparkSession, pictures: str) -> DataFrame:
    """Read all files, setting ``content`` to null for non-PNG files so they are not decoded."""
    return read_image_files(spark, pictures).withColumn(
        "content", when(_is_png(), col("content"))
    )


def _rank_tags(model: str, pictures: str, writer: OutputWriter) -> DataFrame:
    tagger = Tagger.load(writer.spark, model)
    scored = checkpoint(tagger.score(_read_png_contents(writer.spark, pictures)))
    reason = when(_is_png(), "unreadable").otherwise("not_png").alias("reason")
    writer.csv("skipped", scored.filter("scores is null").select("file_name", reason))
    ranked = top_labels(scored, "scores", tagger.head.names, name="tag")
    return ranked.select("file_name", "tag", "score", "position")


def photo_folder_scoring(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    models: str | None = None,
    pictures: str | None = None,
) -> DataFrame:
    """Rank all tags for each PNG file with the saved tagger, and list the ``skipped`` files.

    ``models`` and ``pictures`` override the default tables in the data folder, for example with
    a model saved by a training job and a folder of image files.
    """
    model_path = models or table_path(data, "saved_models")
    writer = OutputWriter(spark, output, "photo_folder_scoring")
    return _rank_tags(model_path, pictures or table_path(data, "photo_files"), writer)


def rank_picture_tags(
    spark: SparkSession, model: str, pictures: str, output: str | None = None
) -> DataFrame:
    """Write the tag ``rankings`` of a saved model for a folder or table of images."""
    writer = OutputWriter(spark, output, "rank_picture_tags")
    return writer.table("rankings", _rank_tags(model, pictures, writer))


def import_tagger(
    spark: SparkSession, units: str, output: str | None = None, *, size: int = 224
) -> DataFrame:
    """Save a supplied network as a ``model``, with its weights, input size and tag order.

    ``units`` is a Parquet table with the ``saved_models`` schema. Returns the shape of each layer.
    """
    tagger = Tagger.of_units(spark.read.parquet(units), size)
    save_model(
        spark, tagger, OutputWriter(spark, output, "import_tagger").reserve("model")
    )
    layers = enumerate([*tagger.backbone.layers, tagger.head], start=1)
    shapes = [(layer_no, *layer.weights.shape) for layer_no, layer in layers]
    return literal_table(spark, shapes, "layer int, units int, inputs int")


def score_picture_files(
    spark: SparkSession, model: str, pictures: str, output: str | None = None
) -> DataFrame:
    """Apply a saved tagger of any size to every file in a folder or table of images.

    ``files`` holds each file's status and, if that is ``ok``, its unrounded ``scores`` in the
    model's tag order. ``rankings`` lists each image's tags by descending score.
    """
    writer = OutputWriter(spark, output, "score_picture_files")
    tagger = Tagger.load(spark, model)
    status = first_failed_check(
        {"skipped": ~_is_png(), "unreadable": col("probs").isNull()}
    )
    scored = tagger.predict(_read_png_contents(spark, pictures)).withColumn(
        "status", status
    )
    files = writer.table(
        "files", scored.selectExpr("file_name", "status", "probs as scores")
    )
    writer.table(
        "rankings",
        top_labels(files.drop("status"), "scores", tagger.head.names, name="tag"),
    )
    return files


def _score_photos(spark: SparkSession, data: str) -> tuple[DataFrame, list[str]]:
    """Return ``(photo_id, scores, truth)`` for photos with a readable image, and the tag order."""
    tagger = Tagger.load(spark, table_path(data, "saved_models"))
    scores = tagger.score(read_pictures(spark, data)).filter("scores is not null")
    photos = join_labels(
        scores, with_file_name(read_photos(spark, data).rows), "file_name"
    )
    ground_truth = multi_hot_encode("tags", tagger.head.names).alias("truth")
    return photos.select(KEY, "scores", ground_truth), tagger.head.names


def photo_tag_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute the saved tagger's per-tag accuracy, precision, recall, F1 and AUC."""
    return multilabel.per_label_metrics(*_score_photos(spark, data)).withColumnRenamed(
        "label", "tag"
    )


def photo_multilabel_summary(spark: SparkSession, data: str) -> DataFrame:
    """Summarise the saved tagger's multilabel metrics in one row."""
    photos, tag_names = _score_photos(spark, data)
    photos = checkpoint(photos)
    summary = multilabel.multilabel_summary(
        photos, multilabel.per_label_metrics(photos, tag_names), tag_names
    )
    return summary.withColumnRenamed("items", "photos")


def write_photo_metrics(
    writer: OutputWriter, photos: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Write ``photo_metrics`` and ``pooled_metrics`` as CSV, and return the former."""
    per_photo = checkpoint(multilabel.per_item_metrics(photos, KEY, names))
    pooled = multilabel.pooled_metrics(per_photo).select(
        "accuracy", "precision", "recall"
    )
    metrics = per_photo.select(
        KEY,
        col("support").alias("true_tags"),
        col("predicted").alias("predicted_tags"),
        "hits",
        "accuracy",
        "precision",
        "recall",
        "r_precision",
    )
    run_concurrently(
        lambda: writer.csv("photo_metrics", metrics),
        lambda: writer.csv("pooled_metrics", pooled),
    )
    return metrics


def photo_item_metrics(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compute the saved tagger's per-photo metrics, to find the images it performs worst on."""
    writer = OutputWriter(spark, output, "photo_item_metrics")
    return write_photo_metrics(writer, *_score_photos(spark, data))


def photo_tag_losses(
    spark: SparkSession, data: str, *, tag_weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Compute the saved tagger's standard and asymmetric cross-entropy, per tag and for ``all``."""
    losses = multilabel.log_loss(*_score_photos(spark, data), tag_weights)
    return losses.withColumnRenamed("label", "tag")
