"""Lookup-based token transforms: lemmatization, stop word removal and WordPiece encoding."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from assayer.operators.joins import lookup_join
from assayer.sizes import is_broadcastable, store

CONTINUATION_PREFIX = "##"
PADDING = "[PAD]"
UNKNOWN = "[UNK]"
OPENING = "[CLS]"
CLOSING = "[SEP]"


def _look_up_tokens(
    docs: DataFrame, key: str, lookup: DataFrame, broadcast: bool | None = None
) -> GroupedData:
    """Explode ``tokens`` into ``(place, word)`` rows, join to ``lookup`` and group by document."""
    group_cols = [name for name in docs.columns if name != "tokens"]
    words = docs.select(*group_cols, posexplode_outer("tokens").alias("place", "word"))
    return lookup_join(words, lookup, ["word"], [key], small=broadcast).groupBy(
        *group_cols
    )


def _collect_in_token_order(value: Column, condition: Column) -> Column:
    """Aggregate the values of tokens matching ``condition`` into an array, preserving order."""
    entry = when(condition, struct("place", value.alias("value")))
    return sort_array(collect_list(entry))["value"]


def lemmatize(
    docs: DataFrame, key: str, lexicon: DataFrame, min_length: int = 3
) -> DataFrame:
    """Lemmatize ``tokens`` using a ``(word, role, lemma)`` lexicon and add an ``off_topic`` flag.

    Words shorter than ``min_length`` or with the role ``stop`` or ``rejected`` are dropped. The
    rest are replaced with their lemma (not recursively), and dropped if it is ``rejected``. A
    document is off topic if any of its original words is ``blocked``.
    """
    rejected = lexicon.filter(col("role") == "rejected").select(
        col("word").alias("bad_lemma")
    )
    lookup = lexicon.join(rejected, col("lemma") == col("bad_lemma"), "left").select(
        "word",
        "lemma",
        (col("role") == "blocked").alias("blocked"),
        (col("role").isin("stop", "rejected") | col("bad_lemma").isNotNull()).alias(
            "dropped"
        ),
    )
    should_keep = (F.length("word") >= min_length) & ~coalesce("dropped", lit(False))
    return _look_up_tokens(docs, key, lookup, is_broadcastable(lexicon)).agg(
        _collect_in_token_order(coalesce("lemma", "word"), should_keep).alias("tokens"),
        coalesce(bool_or("blocked"), lit(False)).alias("off_topic"),
    )


def wordpiece_tokenize(
    words: DataFrame, pieces: DataFrame, max_piece_length: int, max_word_length: int
) -> DataFrame:
    """Return ``(word, ids)`` for each distinct word fully tokenized by greedy longest match."""
    length, start = F.length("word"), col("start")
    piece_lengths = sequence(lit(1), least(length - start, lit(max_piece_length)))
    prefix = when(start > 0, CONTINUATION_PREFIX).otherwise("")
    spans = (
        words.filter(length.between(1, max_word_length))
        .withColumn("start", explode(sequence(lit(0), length - 1)))
        .withColumn("size", explode(piece_lengths))
        .withColumn("piece", concat(prefix, substr("word", start + 1, "size")))
    )
    matches = lookup_join(spans, pieces, ["piece"], ["word"], "inner")

    # Sort by start, then longest first, and take each match that begins at the current offset.
    candidates = sort_array(
        collect_list(struct("start", -col("size"), "size", "token_id"))
    )
    initial = struct(
        lit(0).alias("reached"), array().cast("array<bigint>").alias("ids")
    )

    def merge(acc: Column, match: Column) -> Column:
        updated = struct(
            (acc["reached"] + match["size"]).alias("reached"),
            array_append(acc["ids"], match["token_id"]).alias("ids"),
        )
        return when(match["start"] == acc["reached"], updated).otherwise(acc)

    tokenized = matches.groupBy("word").agg(
        aggregate(candidates, initial, merge).alias("walk")
    )
    return tokenized.filter(col("walk.reached") == length).select("word", "walk.ids")


def encode_sequences(
    docs: DataFrame,
    key: str,
    vocabulary: DataFrame,
    length: int = 256,
    max_word_length: int = 100,
) -> DataFrame:
    """Replace ``tokens`` with ``n_ids`` and fixed-length ``input_ids`` and ``attention_mask``.

    ``vocabulary`` has the columns ``(word, token_id)``. Each distinct word is tokenized only once;
    words that cannot be tokenized map to ``[UNK]``.
    """
    pieces = vocabulary.filter("token_id is not null").selectExpr(
        "word as piece", "token_id"
    )
    special_tokens = (PADDING, UNKNOWN, OPENING, CLOSING)
    max_piece_length, *special_ids = pieces.agg(
        F.max(F.length("piece")),
        *[
            F.max(when(col("piece") == token, col("token_id")))
            for token in special_tokens
        ],
    ).first()
    if None in special_ids:
        raise ValueError(
            f"the vocabulary needs numbers for {', '.join(special_tokens)}"
        )
    pad_id, unk_id, cls_id, sep_id = (
        lit(token_id).cast("bigint") for token_id in special_ids
    )

    words = docs.select(explode("tokens").alias("word")).distinct()
    tokenized_words = store(
        wordpiece_tokenize(words, pieces, max_piece_length, max_word_length)
    )
    piece_ids = flatten(
        _collect_in_token_order(
            coalesce("ids", array(unk_id)), col("place").isNotNull()
        )
    )
    sequence_ids = concat(
        array(cls_id), F.slice(piece_ids, 1, length - 2), array(sep_id)
    )
    n_ids = size("_ids")
    mask = concat(array_repeat(lit(1), n_ids), array_repeat(lit(0), length - n_ids))
    padded_ids = concat("_ids", array_repeat(pad_id, length - n_ids))
    return (
        _look_up_tokens(docs, key, tokenized_words)
        .agg(sequence_ids.alias("_ids"))
        .withColumns({"n_ids": n_ids, "input_ids": padded_ids, "attention_mask": mask})
        .drop("_ids")
    )
