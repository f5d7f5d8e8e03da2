"""Tweet ingestion and the two preprocessing pipelines that turn tweets into documents.

``tokenize_tweets`` keeps every valid tweet and does not lemmatize. ``read_corpus`` drops
duplicates and off-topic posts and lemmatizes the words.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, nullif, when

from assayer.functions import text
from assayer.functions.fields import first_failed_check
from assayer.operators.relational import (
    dedupe_first,
    filter_labelled,
    with_canonical_key,
)
from assayer.operators.sampling import class_sizes
from assayer.operators.terms import repartition_by_document
from assayer.operators.tokens import lemmatize
from assayer.runtime import checkpoint, collect_bounded, ensure_parallelism
from assayer.sizes import store
from assayer.sources.delimited import read_delimited
from assayer.sources.delivery import OutputWriter
from assayer.sources.tables import read_table

KEY = "row_no"
TOPICS = ("#energy", "#festival", "#harvest", "#housing", "#transit", "#weather")
RAW_SCHEMA = "tweet_id string, tweet_text string, label string"
TWEET_SCHEMA = f"{KEY} bigint, {RAW_SCHEMA}"
MAX_STOP_WORDS = 100_000


def tweet_status() -> Column:
    """Return ``ok`` for a tweet that is valid for training, otherwise its first failed check."""
    return first_failed_check(
        {
            "missing_id": text.is_missing("tweet_id"),
            "missing_text": text.is_missing("tweet_text"),
            "missing_label": text.is_missing("label"),
            "other_label": ~col("label").isin(*TOPICS),
        }
    )


def valid_tweets(tweets: DataFrame) -> DataFrame:
    """Return the tweets whose status is ``ok``."""
    return filter_labelled(tweets, "label", TOPICS, required=["tweet_id", "tweet_text"])


def ingest_tweets(
    spark: SparkSession,
    csv: str,
    output: str | None = None,
    *,
    multi_line: bool | None = None,
) -> DataFrame:
    """Load the collected tweet file, extract each text's words and quarantine invalid rows.

    Writes valid rows to ``tweets.parquet``, so other jobs can use the output as a data folder,
    and invalid rows to ``quarantine``. Reports the valid row count per label. ``multi_line`` is
    passed to ``read_delimited``.
    """
    writer = OutputWriter(spark, output, "tweets_ingest")
    words = when(~text.is_missing("tweet_text"), text.extract_words("tweet_text"))
    tweets = read_delimited(spark, csv, ",", TWEET_SCHEMA, multi_line).withColumn(
        "words", words
    )
    with_status = writer.sort_out("tweets", tweets, tweet_status())
    is_valid = col("status") == "ok"
    writer.report(
        "labels",
        dict(sorted(class_sizes(with_status.filter(is_valid), "label").items())),
    )
    return with_status.select(
        KEY, "status", when(is_valid, col("label")).alias("label"), "words"
    )


def load_raw_tweets(
    spark: SparkSession, csv: str, output: str | None = None
) -> DataFrame:
    """Load a tweet file without keys, assigning sequential surrogate keys in file order.

    Writes all records to ``tweets.parquet``, so other jobs can use the output as a data folder.
    In the result, ``first_copy`` is the key of the first record with the same text. The
    ``records`` report counts all records, duplicates, and distinct texts that have duplicates.
    """
    writer = OutputWriter(spark, output, "load_raw_tweets")
    tweets = writer.table(
        "tweets.parquet", read_delimited(spark, csv, ",", RAW_SCHEMA, number=KEY)
    )
    keyed_tweets = with_canonical_key(tweets, ["tweet_text"], KEY, "first_copy")
    duplicate_of = nullif("first_copy", KEY)
    counts = keyed_tweets.agg(
        F.count("*"), F.count(duplicate_of), count_distinct(duplicate_of)
    ).first()
    writer.report(
        "records", dict(zip(("records", "later_copies", "repeated_texts"), counts))
    )
    return keyed_tweets.withColumnRenamed(KEY, "record_no")


def tokenize_tweets(
    tweets: DataFrame, lexicon: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return each tweet's key and unlemmatized ``tokens``, with stop words removed."""
    stop_words_df = lexicon.filter("role = 'stop'").select("word")
    stop_words = [
        row.word for row in collect_bounded(stop_words_df, MAX_STOP_WORDS, "stop words")
    ]
    tokens = text.tokenize(text.extract_words("tweet_text"), drop=stop_words)
    return ensure_parallelism(tweets, KEY).select(
        KEY, *keep_cols, tokens.alias("tokens")
    )


def read_tokenized_tweets(spark: SparkSession, data: str) -> DataFrame:
    """Tokenize all valid tweets and materialize them with their labels."""
    tweets = valid_tweets(read_table(spark, data, "tweets"))
    return store(tokenize_tweets(tweets, read_table(spark, data, "lexicon"), "label"))


def lemmatize_tweets(
    tweets: DataFrame, lexicon: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return each tweet's key, lemmatized ``tokens`` and ``off_topic`` flag."""
    tokens = text.tokenize(text.clean_text("tweet_text")).alias("tokens")
    texts = repartition_by_document(tweets.select(KEY, *keep_cols, "tweet_text"), KEY)
    return lemmatize(texts.select(KEY, *keep_cols, tokens), KEY, lexicon)


def _deduplicate_and_lemmatize(
    tweets: DataFrame, lexicon: DataFrame, *keep_cols: str
) -> DataFrame:
    deduplicated = dedupe_first(
        valid_tweets(tweets).select(KEY, "label", "tweet_text"), ["tweet_text"], KEY
    )
    return lemmatize_tweets(deduplicated, lexicon, "label", *keep_cols)


def _filter_on_topic(docs: DataFrame) -> DataFrame:
    return docs.filter("not off_topic").select(KEY, "label", "tokens")


def build_corpus(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Build and materialize the training corpus ``(row_no, label, tokens)``."""
    return store(_filter_on_topic(_deduplicate_and_lemmatize(tweets, lexicon)))


def read_corpus(spark: SparkSession, data: str) -> DataFrame:
    """Build the training corpus from a data folder's tweets and lexicon."""
    return build_corpus(
        read_table(spark, data, "tweets"), read_table(spark, data, "lexicon")
    )


def tweet_corpus_prepare(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Build the training ``corpus`` of valid, on-topic tweets, deduplicated and lemmatized.

    Reports how many rows were dropped for each reason.
    """
    writer = OutputWriter(spark, output, "tweet_corpus_prepare")
    tweets = read_table(spark, data, "tweets")
    docs = checkpoint(
        _deduplicate_and_lemmatize(
            tweets, read_table(spark, data, "lexicon"), "removed"
        )
    )
    counts = docs.agg(F.count("*"), F.sum("removed"), count_if("off_topic")).first()
    n_unique, n_duplicates, n_off_topic = (count or 0 for count in counts)
    n_invalid = tweets.count() - n_unique - n_duplicates
    writer.report(
        "dropped",
        {"invalid": n_invalid, "repeated": n_duplicates, "off_topic": n_off_topic},
    )
    return writer.table("corpus", _filter_on_topic(docs))


def tweet_dedupe(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate by exact text, keeping the first row and counting the duplicates removed."""
    return dedupe_first(read_table(spark, data, "tweets"), ["tweet_text"], KEY).drop(
        "tweet_text"
    )


def tweet_expand_contractions(spark: SparkSession, data: str) -> DataFrame:
    """Expand contractions and strip possessives in every tweet."""
    tweets = ensure_parallelism(
        read_table(spark, data, "tweets").select(KEY, "tweet_text"), KEY
    )
    return tweets.select(KEY, text.expand_contractions("tweet_text").alias("expanded"))
