"""Streaming jobs that classify uploaded images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from assayer.functions.vectors import argmax_label
from assayer.models.saved import load_units
from assayer.plans.photos.pictures import (
    DISH_PREPROCESSING,
    Backbone,
    mask_disallowed_content,
    file_status,
    has_allowed_extension,
)
from assayer.plans.photos.tagging import Tagger
from assayer.runtime import ensure_parallelism
from assayer.sources.delivery import OutputWriter
from assayer.sources.images import IMAGE_SCHEMA, ensure_decodable
from assayer.sources.models import is_saved_model
from assayer.sources.tables import stream_table, table_path
from assayer.streaming.folders import process_new_files, read_processed_log
from assayer.streaming.sinks import FILES_PER_BATCH, append_batches, read_appended

PREDICTION_SCHEMA = (
    "file_name string, status string, error_code int, dish string, probs array<double>"
)
# Error code for uploads rejected because of their file extension.
BAD_EXTENSION_CODE = 1001


def load_dish_model(spark: SparkSession, path: str) -> Tagger:
    """Load a saved tagger, or build one from the ``dish`` units of a ``saved_models``-style table."""
    if is_saved_model(spark, path):
        return Tagger.load(spark, path)
    (dish_head,) = load_units(spark.read.parquet(path), "dish")
    return Tagger(Backbone([], DISH_PREPROCESSING), dish_head, exclusive=True)


def classify_uploads(files: DataFrame, tagger: Tagger, *extra_cols: str) -> DataFrame:
    """Return each file's predicted dish and class probabilities, or its rejection reason."""
    return tagger.predict(
        ensure_parallelism(mask_disallowed_content(files, *extra_cols), "file_name")
    ).select(
        "file_name",
        *extra_cols,
        file_status("probs"),
        when(~has_allowed_extension(), BAD_EXTENSION_CODE).alias("error_code"),
        argmax_label("probs", tagger.head.names).alias("dish"),
        "probs",
    )


def _append_predictions(
    tagger: Tagger, data: str, out: OutputWriter, files_per_batch: int, follow: bool
) -> DataFrame:
    def build_outputs(files: DataFrame) -> dict[str, DataFrame]:
        allowed_files = files.filter(has_allowed_extension())
        return {"uploads": allowed_files, "answers": classify_uploads(files, tagger)}

    uploads = stream_table(
        out.spark, data, "photo_files", IMAGE_SCHEMA, files_per_batch
    )
    append_batches(uploads, build_outputs, out, follow)
    return read_appended(out, "answers", PREDICTION_SCHEMA)


def photo_upload_stream(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Classify uploads, writing results to ``answers`` and files of allowed types to ``uploads``."""
    out = OutputWriter(spark, output, "photo_upload_stream")
    tagger = load_dish_model(spark, table_path(data, "saved_models"))
    return _append_predictions(tagger, data, out, files_per_batch, follow).drop("probs")


def serve_dish_model(
    spark: SparkSession,
    model: str,
    data: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Classify uploads like ``photo_upload_stream``, using a model saved by a training job."""
    out = OutputWriter(spark, output, "serve_dish_model")
    return _append_predictions(
        Tagger.load(spark, model), data, out, files_per_batch, follow
    )


def watch_drop_folder(
    spark: SparkSession,
    folder: str,
    model: str,
    output: str | None = None,
    *,
    follow: bool = False,
    poll_seconds: int = 10,
) -> DataFrame:
    """Classify each image file in a drop folder exactly once, even across restarts.

    Appends each file's predicted dish or rejection reason to ``answers``, and files of allowed
    types to ``uploads``. Files must arrive atomically and may be deleted once processed.
    """
    out = OutputWriter(spark, output, "watch_drop_folder")
    tagger = load_dish_model(spark, model)

    def build_outputs(files: DataFrame) -> dict[str, DataFrame]:
        predictions = classify_uploads(ensure_decodable(files), tagger, "size_bytes")
        return {
            "uploads": files.filter(has_allowed_extension()),
            "answers": predictions,
        }

    process_new_files(folder, build_outputs, "answers", out, follow, poll_seconds)
    predictions = read_processed_log(
        out, "answers", f"{PREDICTION_SCHEMA}, size_bytes bigint"
    )
    return predictions.select("file_name", "size_bytes", "status", "error_code", "dish")
