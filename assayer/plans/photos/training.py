"""Jobs that train taggers on top of the pretrained backbone.

With the backbone frozen, each image is decoded and embedded once, and training only iterates
over the embeddings. With ``deep`` these come from the whole pretrained network instead of its
first layer. The saved models can be used by the folder scoring job and the upload stream.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    avg,
    col,
    explode,
    inline,
    lit,
    sequence,
    zip_with,
)

from assayer.batches import score_batches, materialize_training_table
from assayer.functions.numbers import string_array_literal
from assayer.functions.randomness import Seed
from assayer.functions.vectors import array_sum, argmax_label
from assayer.models.heads import fit_label_heads, label_head_passes
from assayer.models.saved import LinearUnits
from assayer.operators import images, multilabel
from assayer.operators.splits import random_split
from assayer.operators.tags import split_untagged, multi_hot_encode
from assayer.plans.experiments.records import record_results, result_store
from assayer.plans.photos.curation import (
    KEY,
    Photos,
    build_manifest,
    apply_tag_groups,
    read_photos,
    with_file_name,
)
from assayer.plans.photos.pictures import (
    BACKBONE_PREPROCESSING,
    Backbone,
    read_pictures,
)
from assayer.plans.photos.tagging import Tagger, write_photo_metrics
from assayer.runtime import checkpoint
from assayer.sources.delivery import OutputWriter
from assayer.sources.tables import read_table

STUDY = "photo_tags"
METRIC_NAMES = ("auc", "accuracy", "precision", "recall", "f1")
# Loss weight of positive labels when tags are rare; negatives are weighted by one minus this.
RARE_POSITIVE_WEIGHT = 0.93


def embed_photos(photos: Photos, files: DataFrame, backbone: Backbone) -> DataFrame:
    """Add ``embedding`` and ``truth`` to the photos with a readable image and checkpoint them."""
    embeddings = backbone.embed(files).filter("embedding is not null")
    embedded = with_file_name(photos.rows).join(embeddings, "file_name")
    return checkpoint(
        embedded.withColumn("truth", multi_hot_encode("tags", photos.names))
    )


def _prepare_manifest_photos(
    spark: SparkSession, data: str, embeddings: DataFrame, seed: Seed
) -> tuple[DataFrame, list[str]]:
    """Add ``truth`` and each file's ``embedding`` to the manifest's photos and checkpoint them.

    Also returns the tag order. Original images have ``copy_no`` 0.
    """
    readable = embeddings.selectExpr("file_name", "embedding is not null as readable")
    manifest, _, tag_shares = build_manifest(spark, data, readable, seed)
    ground_truth = multi_hot_encode("tags", list(tag_shares)).alias("truth")
    photos = manifest.select(
        KEY, "file_name", "split", ground_truth, lit(0).alias("copy_no")
    )
    return checkpoint(photos.join(embeddings, "file_name")), list(tag_shares)


def _build_head_training_table(df: DataFrame) -> DataFrame:
    return materialize_training_table(
        df.filter("split = 'train'").select(KEY, "embedding", "truth"), KEY
    )


def _score_embeddings(df: DataFrame, head: LinearUnits) -> DataFrame:
    scored = score_batches(df, "embedding", head.probabilities, "scores")
    return checkpoint(scored.drop("embedding"))


def _explode_tag_scores(scored: DataFrame, names: Sequence[str]) -> DataFrame:
    tag_scores = arrays_zip(
        string_array_literal(names).alias("tag"), "truth", col("scores").alias("prob")
    )
    exploded = scored.select(KEY, "split", inline(tag_scores))
    return exploded.select(
        KEY, "tag", col("truth").cast("int").alias("label"), "split", "prob"
    )


def _test_metrics(scored: DataFrame, names: Sequence[str]) -> dict[str, float | None]:
    """Compute test ``METRIC_NAMES``: pooled (with macro AUC) and per tag as ``<tag>.<metric>``."""
    test_df = scored.filter("split = 'test'")
    per_tag = multilabel.per_label_metrics(test_df, names).collect()
    pooled = multilabel.pooled_metrics(
        multilabel.per_item_metrics(test_df, KEY, names)
    ).first()
    aucs = [row.auc for row in per_tag if row.auc is not None]
    overall = pooled.asDict() | {"auc": sum(aucs) / len(aucs) if aucs else None}
    return {metric: overall[metric] for metric in METRIC_NAMES} | {
        f"{row.label}.{metric}": row[metric]
        for row in sorted(per_tag)
        for metric in METRIC_NAMES
    }


def _record_run(
    spark: SparkSession,
    store_path: str,
    run_name: str,
    params: Mapping,
    metrics: Mapping,
) -> None:
    record_results(
        result_store(spark, store_path),
        [((STUDY, "pictures", run_name), params, metrics)],
    )


def photo_group_tagger_training(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    run_name: str = "frozen_backbone",
    augment: bool = False,
    deep: bool = False,
    results: str | None = None,
    seed: Seed = 0,
) -> DataFrame:
    """Train and evaluate a tagger for the merged tags of the training manifest.

    With ``augment``, augmented copies of the training images are added. The tagger is saved as
    ``models/<run_name>``, and its test metrics are upserted under that name into the store at
    ``results``, by default in the output location.
    """
    writer = OutputWriter(spark, output, "photo_group_tagger_training")
    files = read_pictures(spark, data)
    backbone = Backbone.load(spark, data, deep)
    embedded, tag_names = _prepare_manifest_photos(
        spark, data, checkpoint(backbone.embed(files)), seed
    )

    train_df = embedded.filter("split = 'train'")
    if augment:
        originals = images.preprocess_images(files, BACKBONE_PREPROCESSING).join(
            train_df, "file_name"
        )
        augmented = images.augment_images(
            originals, "file_name", images.AugmentationConfig(), seed
        )
        augmented = score_batches(augmented, "pixels", backbone, "embedding")
        train_df = checkpoint(train_df.union(augmented.select(*train_df.columns)))
    head = fit_label_heads(
        materialize_training_table(train_df, KEY, "copy_no"), tag_names, backbone.width
    )

    scored = _score_embeddings(
        embedded, writer.model(f"models/{run_name}", Tagger(backbone, head)).head
    )
    store_path = results or writer.path("results")
    _record_run(
        spark,
        store_path,
        run_name,
        {"augment": augment},
        _test_metrics(scored, tag_names),
    )
    return _explode_tag_scores(scored, tag_names)


def fit_all_tags(
    photos: Photos,
    files: DataFrame,
    backbone: Backbone,
    seed: Seed,
    true_weight: float = RARE_POSITIVE_WEIGHT,
) -> tuple[DataFrame, Tagger]:
    """Return the embedded photos with a 30% test ``split``, and a tagger fitted on the rest."""
    embedded = random_split(
        embed_photos(photos, files, backbone), KEY, {"test": 0.3}, seed
    )
    head = fit_label_heads(
        _build_head_training_table(embedded),
        photos.names,
        backbone.width,
        true_weight=true_weight,
    )
    return embedded, Tagger(backbone, head)


def photo_all_tags_training(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    true_weight: float = RARE_POSITIVE_WEIGHT,
    deep: bool = False,
    seed: Seed = 0,
) -> DataFrame:
    """Train a tagger for all raw tags with a loss that upweights the rare positives.

    The ``model`` is saved and the reloaded copy is evaluated on a 30% test split, per photo and
    pooled.
    """
    writer = OutputWriter(spark, output, "photo_all_tags_training")
    photos = read_photos(spark, data)
    backbone = Backbone.load(spark, data, deep)
    embedded, tagger = fit_all_tags(
        photos, read_pictures(spark, data), backbone, seed, true_weight
    )
    scored = _score_embeddings(embedded, writer.model("model", tagger).head)
    write_photo_metrics(writer, scored.filter("split = 'test'"), photos.names)
    return _explode_tag_scores(scored, photos.names)


def _learning_curve(df: DataFrame, heads: Sequence[LinearUnits]) -> list[dict]:
    """Compute loss and R-precision per training pass and split, in a single scan of the data."""
    tag_names = heads[0].names

    def score_all_heads(embeddings: np.ndarray) -> np.ndarray:
        return np.hstack([head.probabilities(embeddings) for head in heads])

    loss = array_sum(zip_with("scores", "truth", multilabel.cross_entropy)) / len(
        tag_names
    )
    curve = (
        score_batches(df, "embedding", score_all_heads, "all_scores")
        .withColumn("pass", explode(sequence(lit(1), lit(len(heads)))))
        .withColumn(
            "scores",
            F.slice(
                "all_scores", (col("pass") - 1) * len(tag_names) + 1, len(tag_names)
            ),
        )
        .groupBy("pass", "split")
        .agg(
            avg(loss).alias("loss"),
            avg(multilabel.r_precision(tag_names)).alias("r_precision"),
        )
    )
    return [row.asDict() for row in sorted(curve.collect())]


def photo_dish_training(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    max_passes: int = 50,
    deep: bool = False,
    seed: Seed = 0,
) -> DataFrame:
    """Train a classifier for the dish groups and predict each photo's most likely dish.

    Writes photos with no dish to ``without_dish`` and per-pass loss and R-precision to
    ``passes``. The pass with the best validation R-precision is saved as ``model``.
    """
    writer = OutputWriter(spark, output, "photo_dish_training")
    photos, dishes = apply_tag_groups(
        read_photos(spark, data), read_table(spark, data, "tag_groups"), "dish"
    )
    with_dish, without_dish = split_untagged(checkpoint(photos))
    writer.table("without_dish", without_dish.select(KEY))
    backbone = Backbone.load(spark, data, deep)
    embedded = embed_photos(
        Photos(with_dish, dishes), read_pictures(spark, data), backbone
    )
    embedded = random_split(embedded, KEY, {"validation": 0.2}, seed)

    train_df = _build_head_training_table(embedded)
    heads = list(
        label_head_passes(train_df, dishes, backbone.width, max_passes=max_passes)
    )
    curve = _learning_curve(embedded, heads)
    validation_curve = [point for point in curve if point["split"] == "validation"]
    best = max(
        validation_curve,
        key=lambda p: (p["r_precision"], p["pass"]),
        default={"pass": len(heads)},
    )
    writer.report("passes", {"best_pass": best["pass"], "curve": curve})
    head = writer.model("model", Tagger(backbone, heads[best["pass"] - 1])).head
    return score_batches(embedded, "embedding", head.probabilities, "scores").select(
        KEY,
        col("tags").alias("dishes"),
        "split",
        argmax_label("scores", dishes).alias("predicted"),
        array_max("scores").alias("prob"),
    )
