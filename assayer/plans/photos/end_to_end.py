"""End-to-end training and inference jobs using embeddings from the full pretrained backbone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer.batches import score_batches, materialize_training_table
from assayer.functions.randomness import Seed
from assayer.functions.vectors import label_index
from assayer.models.heads import fit_softmax_head
from assayer.models.tuning import accuracy
from assayer.operators.splits import random_split
from assayer.plans.photos.curation import (
    KEY,
    Photos,
    apply_tag_groups,
    ingest_recipes,
    read_photos,
    tag_columns,
)
from assayer.plans.photos.pictures import Backbone, read_pictures
from assayer.plans.photos.tagging import Tagger, rank_picture_tags
from assayer.plans.photos.training import embed_photos, fit_all_tags
from assayer.sources.delivery import OutputWriter
from assayer.sources.tables import read_table, table_path
from assayer.streaming.photos import serve_dish_model


def train_from_recipe_file(
    spark: SparkSession,
    csv: str,
    data: str,
    output: str | None = None,
    *,
    pictures: str | None = None,
    seed: Seed = 0,
) -> DataFrame:
    """Ingest a recipe file, train a tagger on all its tags, and rank the tags for every image.

    ``data`` contains the pretrained layers, and the images unless ``pictures`` points to another
    directory or table. Writes the ingested ``data``, the ``model`` and the ``scoring`` output.
    """
    writer = OutputWriter(spark, output, "train_from_recipe_file")
    ingested = ingest_recipes(spark, csv, writer.reserve("data")).select(KEY, "tags")
    photos = Photos(
        ingested, tag_columns(read_table(spark, writer.path("data"), "recipes"))
    )
    backbone = Backbone.load(spark, data, deep=True)
    photos_df, tagger = fit_all_tags(
        photos, read_pictures(spark, data, pictures), backbone, seed
    )
    writer.model("model", tagger)

    images_path = pictures or table_path(data, "photo_files")
    ranked = rank_picture_tags(
        spark, writer.path("model"), images_path, writer.reserve("scoring")
    )
    with_split = ranked.join(
        photos_df.select("file_name", "split"), "file_name", "left"
    )
    return with_split.select("file_name", "tag", "split", "score", "position")


def photo_single_dish_training(
    spark: SparkSession, data: str, output: str | None = None, *, seed: Seed = 0
) -> DataFrame:
    """Train a softmax dish classifier on photos tagged with exactly one dish.

    Saves the ``model``, reports its ``validation`` accuracy, and returns each photo's file name,
    label and split.
    """
    writer = OutputWriter(spark, output, "photo_single_dish_training")
    groups = read_table(spark, data, "tag_groups")
    backbone = Backbone.load(spark, data, deep=True)
    photos_df, dishes = apply_tag_groups(read_photos(spark, data), groups, "dish")
    single_dish_photos = Photos(photos_df.filter("size(tags) = 1"), dishes)
    embedded = embed_photos(single_dish_photos, read_pictures(spark, data), backbone)
    embedded = random_split(embedded, KEY, {"validation": 0.2}, seed)

    labelled = embedded.withColumn("label", label_index(col("tags")[0], dishes))
    head = fit_softmax_head(
        materialize_training_table(labelled.filter("split = 'train'"), KEY), dishes
    )
    writer.model("model", Tagger(backbone, head, exclusive=True))
    validation_scores = score_batches(
        labelled.filter("split = 'validation'"), "embedding", head.margins, "probs"
    )
    writer.report("validation", {"accuracy": accuracy(validation_scores)})
    return embedded.select("file_name", col("tags")[0].alias("label"), "split")


def photo_dish_train_and_serve(
    spark: SparkSession, data: str, output: str | None = None, *, seed: Seed = 0
) -> DataFrame:
    """Train and save the single-dish classifier, then classify uploads with the saved model.

    Outputs are written under ``training`` and ``serving``. A rerun retrains the model but, like
    any restarted stream, processes only new uploads.
    """
    writer = OutputWriter(spark, output, "photo_dish_train_and_serve")
    photos_df = photo_single_dish_training(
        spark, data, writer.reserve("training"), seed=seed
    )
    predictions = serve_dish_model(
        spark, writer.path("training/model"), data, writer.reserve("serving")
    )
    return predictions.join(photos_df, "file_name", "left").select(
        "file_name", "status", "error_code", "label", "split", "dish", "probs"
    )
