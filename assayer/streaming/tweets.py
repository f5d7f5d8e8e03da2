"""Streaming jobs that classify and count incoming tweets."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, count, count_if, isnull, sha2, unhex, when

from assayer.functions.fields import first_failed_check
from assayer.functions.text import is_missing
from assayer.plans.tweets.corpus import (
    KEY,
    TWEET_SCHEMA,
    lemmatize_tweets,
    valid_tweets,
)
from assayer.plans.tweets.labelling import TopicClassifier, TopicModel
from assayer.sources.delivery import OutputWriter
from assayer.sources.models import load_model
from assayer.sources.results import VersionedStore
from assayer.sources.tables import read_table, stream_table
from assayer.streaming.sinks import (
    FILES_PER_BATCH,
    append_batches,
    read_appended,
    run_stream,
)

LABEL_SCHEMA = f"{KEY} bigint, status string, topic string, prob double"
COUNT_SCHEMA = "label string, n_rows bigint, distinct_texts bigint"


def label_tweets(
    tweets: DataFrame,
    lexicon: DataFrame,
    classifier: TopicClassifier | TopicModel,
    without_topic: str = "no_known_word",
) -> DataFrame:
    """Predict each tweet's topic and its probability, recording any failure in ``status``."""
    flagged_df = tweets.withColumn("no_text", is_missing("tweet_text"))
    scored_df = classifier.score(lemmatize_tweets(flagged_df, lexicon, "no_text"))
    status = first_failed_check(
        {
            "missing_text": F.col("no_text"),
            "off_topic": F.col("off_topic"),
            without_topic: F.col("topic").isNull(),
        }
    )
    predictions = {"topic": F.col("topic"), "prob": array_max("probs")}
    has_prediction = (status == "ok") & F.col("topic").isNotNull()
    output_cols = [
        when(has_prediction, col).alias(name) for name, col in predictions.items()
    ]
    return scored_df.select(KEY, status.alias("status"), *output_cols)


def _append_labels(
    label_fn: Callable[[DataFrame], DataFrame],
    data: str,
    out: OutputWriter,
    files_per_batch: int,
    follow: bool,
) -> DataFrame:
    tweets = stream_table(out.spark, data, "tweets", TWEET_SCHEMA, files_per_batch)
    texts_df = tweets.select(KEY, "tweet_text")
    append_batches(
        texts_df, lambda batch_df: {"labels": label_fn(batch_df)}, out, follow
    )
    return read_appended(out, "labels", LABEL_SCHEMA)


def tweet_label_stream(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Classify incoming tweets with the saved model and append the predictions to ``labels``."""
    out = OutputWriter(spark, output, "tweet_label_stream")
    lexicon = read_table(spark, data, "lexicon")
    classifier = TopicClassifier.load(spark, data)
    label_fn = partial(label_tweets, lexicon=lexicon, classifier=classifier)
    return _append_labels(label_fn, data, out, files_per_batch, follow)


def serve_topic_model(
    spark: SparkSession,
    model: str,
    data: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Classify incoming tweets with a topic model saved by a training job, without refitting.

    Texts with no in-vocabulary terms get the most likely topic. Predictions are appended to
    ``labels``.
    """
    out = OutputWriter(spark, output, "serve_topic_model")
    topic_model = load_model(spark, model)
    label_fn = partial(
        label_tweets,
        lexicon=topic_model.lexicon,
        classifier=topic_model,
        without_topic="ok",
    )
    return _append_labels(label_fn, data, out, files_per_batch, follow)


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def tweet_label_counts_stream(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Maintain running counts of rows and distinct texts per topic in the ``counts`` store.

    Duplicates must be detected no matter how late they arrive, so the state store keeps the
    SHA-256 digest of every text on disk, with no watermark.
    """
    out = OutputWriter(spark, output, "tweet_label_counts_stream")
    store = VersionedStore(spark, out.path("counts"), COUNT_SCHEMA)
    tweets = valid_tweets(
        stream_table(spark, data, "tweets", TWEET_SCHEMA, files_per_batch)
    )
    digests_df = tweets.select("label", unhex(sha2("tweet_text", 256)).alias("digest"))
    # Streaming deduplication has no map-side step, so deduplicate each Arrow batch first to
    # reduce skew from viral tweets.
    distinct_df = digests_df.mapInArrow(
        _deduplicate_per_batch, digests_df.schema
    ).dropDuplicates()
    counts_df = (
        distinct_df.unionByName(tweets.select("label"), allowMissingColumns=True)
        .groupBy("label")
        .agg(
            count_if(isnull("digest")).alias("n_rows"),
            count("digest").alias("distinct_texts"),
        )
    )
    writer = counts_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: store.save(batch_df)
    )
    run_stream(writer, out, follow)
    return store.read()
