"""Transfer learning jobs that use the frozen pretrained transformer.

Its layers are loaded from the data folder's ``transformer_layers`` table, or from ``model``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from assayer.batches import score_batches, materialize_training_table
from assayer.functions.randomness import Seed
from assayer.functions.vectors import argmax_label, label_index
from assayer.models.heads import fit_softmax_head
from assayer.models.transformer import Transformer
from assayer.operators.metrics import classification_report
from assayer.operators.relational import class_counts
from assayer.operators.splits import stratified_split
from assayer.operators.terms import repartition_by_document
from assayer.operators.tokens import encode_sequences
from assayer.plans.tweets.corpus import KEY, TOPICS, read_corpus
from assayer.plans.tweets.evaluation import HELD_SHARE
from assayer.runtime import checkpoint
from assayer.sources.delivery import OutputWriter
from assayer.sources.tables import read_table, table_path

ATTENTION_HEADS = 4


def _stratified_corpus(spark: SparkSession, data: str, seed: Seed) -> DataFrame:
    return stratified_split(
        read_corpus(spark, data), KEY, "label", HELD_SHARE, seed, "validation"
    )


def tweet_split_label_counts(
    spark: SparkSession, data: str, *, seed: Seed = 0
) -> DataFrame:
    """Count corpus tweets per topic in the classification head's train and validation splits."""
    return class_counts(_stratified_corpus(spark, data, seed), ["label", "split"])


def _embed_documents(
    docs: DataFrame, data: str, model: str | None, heads: int
) -> DataFrame:
    """Embed each document, replacing ``tokens`` with ``n_ids`` and ``embedding``."""
    spark = docs.sparkSession
    lexicon = read_table(spark, data, "lexicon")
    layers = spark.read.parquet(model or table_path(data, "transformer_layers"))
    transformer = Transformer.load(layers, lexicon, heads)
    max_length = len(transformer.layers["position"].names)
    encoded = encode_sequences(
        repartition_by_document(docs, KEY), KEY, lexicon, max_length
    )
    embedding = transformer.embedding(F.slice("input_ids", 1, col("n_ids")))
    return encoded.withColumn("embedding", embedding).drop(
        "input_ids", "attention_mask"
    )


def tweet_transformer_embed(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    model: str | None = None,
    heads: int = ATTENTION_HEADS,
) -> DataFrame:
    """Run the transformer over every corpus tweet and write the pooled ``embeddings``."""
    embedded = _embed_documents(
        read_corpus(spark, data).drop("label"), data, model, heads
    )
    return OutputWriter(spark, output, "tweet_transformer_embed").table(
        "embeddings", embedded
    )


def tweet_transformer_topics(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    model: str | None = None,
    heads: int = ATTENTION_HEADS,
    seed: Seed = 0,
) -> DataFrame:
    """Train a softmax topic classification head on the transformer's pooled output.

    Saves the head as ``topic_layer`` and returns the reloaded copy's classification report on
    the validation split, per topic and overall.
    """
    writer = OutputWriter(spark, output, "tweet_transformer_topics")
    embedded = checkpoint(
        _embed_documents(_stratified_corpus(spark, data, seed), data, model, heads)
    )
    train_df = embedded.filter("split = 'train'").withColumn(
        "label", label_index("label", TOPICS)
    )
    topic_head = writer.model(
        "topic_layer",
        fit_softmax_head(materialize_training_table(train_df, KEY), TOPICS),
    )
    validation_df = embedded.filter("split = 'validation'")
    scored = score_batches(validation_df, "embedding", topic_head.margins, "margins")
    predictions = scored.select(
        "label", argmax_label("margins", TOPICS).alias("predicted")
    )
    return classification_report(checkpoint(predictions), "label", "predicted")
