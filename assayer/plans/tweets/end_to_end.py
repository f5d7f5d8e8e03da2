"""End-to-end pipeline: ingest a tweet file, train a topic model and label incoming tweets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from assayer.functions.randomness import Seed
from assayer.operators.relational import anti_join
from assayer.operators.splits import random_split
from assayer.plans.tweets.corpus import KEY, build_corpus, ingest_tweets
from assayer.plans.tweets.evaluation import HELD_SHARE, RUN, record_validation
from assayer.plans.tweets.labelling import TopicModel
from assayer.runtime import checkpoint
from assayer.sources.delivery import OutputWriter
from assayer.sources.tables import read_table
from assayer.streaming.tweets import serve_topic_model

RESULT_KEY = ("counts", "served_bayes")


def train_from_tweet_file(
    spark: SparkSession,
    csv: str,
    data: str,
    output: str | None = None,
    *,
    results: str | None = None,
    seed: Seed = 0,
) -> DataFrame:
    """Load a tweet file, train and validate naive Bayes on it, and label incoming tweets.

    ``data`` holds the lexicon and the incoming ``tweets``. Writes the ingested ``data``, the
    ``validation`` and ``remaining`` rows of the corpus, the ``model`` and its ``live`` labels.
    The validation metrics are upserted into the store at ``results``, by default in the output.
    A rerun retrains the model but, like any restarted stream, labels only new tweets.
    """
    writer = OutputWriter(spark, output, "train_from_tweet_file")
    ingest_tweets(spark, csv, writer.reserve("data"))
    lexicon = read_table(spark, data, "lexicon")
    corpus = build_corpus(read_table(spark, writer.path("data"), "tweets"), lexicon)
    split_df = random_split(corpus, KEY, {"validation": HELD_SHARE}, seed)
    validation_df = writer.table(
        "validation", split_df.filter("split = 'validation'").drop("split")
    )
    train_df = writer.table("remaining", anti_join(corpus, validation_df, KEY))

    model = writer.model("model", TopicModel.fit(train_df, lexicon))
    scored = model.score(validation_df).withColumns(
        dict(zip(RUN, map(lit, RESULT_KEY)))
    )
    record_validation(
        checkpoint(scored), {RESULT_KEY: {}}, results or writer.path("results")
    )

    predictions = serve_topic_model(
        spark, writer.path("model"), data, writer.reserve("live")
    )
    labelled = predictions.join(split_df.select(KEY, "split"), KEY, "left")
    return labelled.select(KEY, "split", "status", "topic", "prob")
