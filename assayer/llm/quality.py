"""Quality selection by importance resampling.

Two generative models over hashed unigrams and bigrams are fitted: a target model on known
high-quality text and a raw model on the whole corpus. A document's weight is its likelihood ratio
under the two models, and the Gumbel top-k trick samples documents by weight without replacement.
See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    log,
    pmod,
    when,
)

from assayer.functions.randomness import Seed, seeded_hash, uniform
from assayer.llm.corpus import (
    doc_id,
    drop_rows,
    map_texts,
    text_hash,
    slice_text_batches,
    text_string,
)
from assayer.llm.tokens import Tokens, mix
from assayer.operators.ordering import with_row_number
from assayer.operators.splits import sample_rows
from assayer.runtime import checkpoint

# Hold out one in this many good documents from the target model to evaluate weights without bias.
HOLD_OUT_EVERY = 4
# Smooths the target model toward the raw model in buckets with fewer expected n-grams than this.
PRIOR_COUNT = 10
WEIGHTS_SCHEMA = "n_tokens bigint, log_ratio double, log_weight double"


def hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's text index and the hash buckets of the unigram and bigram ending in it.

    Case and symbols are preserved. A token that repeats either of the previous two is replaced by
    a repeat marker, so that such repetitions map to the same few buckets regardless of the word.
    """
    tokens = Tokens(texts.to_pylist())
    token_hashes = tokens.hashes(ignore_case=False)
    symbols = token_hashes
    for lag in (2, 1):
        symbols = np.where(
            token_hashes == tokens.earlier(token_hashes, lag), np.uint64(lag), symbols
        )
    ngram_hashes = mix(
        np.stack([symbols, mix(tokens.earlier(symbols, 1) + np.uint64(1)) + symbols])
    )
    return tokens.text, ((ngram_hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def _labelled_sample(labels: DataFrame, max_labelled: int, seed: Seed) -> DataFrame:
    valid_labels = labels.select(
        doc_id(), (col("quality").cast("int") > 0).alias("good")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(bool_and("good").alias("good"))
    sample = sample_rows(doc_labels, "doc_id", max_labelled, f"labelled {seed}")
    is_held_out = (
        pmod(seeded_hash(f"hold out {seed}", "doc_id"), lit(HOLD_OUT_EVERY)) == 0
    )
    return checkpoint(sample.withColumn("is_target", col("good") & ~is_held_out))


def _log_ratios(texts: DataFrame, buckets: int) -> np.ndarray:
    """Compute each bucket's log probability ratio between the target text and the whole corpus."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, buckets), np.int64)
        for batch in slice_text_batches(batches):
            text_idx, ngrams = hashed_ngrams(batch["text"], buckets)
            is_target = batch["is_target"].to_numpy(zero_copy_only=False)[text_idx]
            raw_counts += np.bincount(ngrams.ravel(), minlength=buckets)
            target_counts += np.bincount(
                ngrams[:, is_target].ravel(), minlength=buckets
            )
        seen = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {"bucket": seen, "raw": raw_counts[seen], "target": target_counts[seen]}
        )

    partial_counts = texts.mapInArrow(
        count_ngrams, "bucket bigint, raw bigint, target bigint"
    )
    bucket_ids, *sums = (
        partial_counts.groupBy("bucket").sum("raw", "target").toArrow().columns
    )
    raw_counts, target_counts = totals = np.zeros((2, buckets))
    totals[:, bucket_ids.to_numpy()] = [column.to_numpy() for column in sums]
    raw_probs = (raw_counts + 1 / buckets) / (raw_counts.sum() + 1)
    lift = (target_counts + PRIOR_COUNT) / (
        target_counts.sum() * raw_probs + PRIOR_COUNT
    )
    return np.log(lift / (lift @ raw_probs))


def find_weight_threshold(weights: np.ndarray, is_good: np.ndarray) -> float:
    """Find the log weight threshold that best separates good from bad labelled documents.

    Returns the midpoint of the lowest-cost split, weighting each good document by
    ``HOLD_OUT_EVERY``. If either class is missing, returns ``-inf`` so that everything passes.
    """
    if is_good.all() or not is_good.any():
        return -np.inf
    unique_weights, weight_idx = np.unique(weights, return_inverse=True)
    cost = np.bincount(weight_idx, np.where(is_good, HOLD_OUT_EVERY, -1))
    best_split = np.argmin([0, *np.cumsum(cost)[:-1]])
    return (
        float(unique_weights[best_split - 1 : best_split + 1].mean())
        if best_split
        else -np.inf
    )


def _estimate_good_count(weighted: DataFrame, sample: DataFrame) -> int:
    """Count the non-empty documents that meet the weight threshold fitted on held-out labels."""
    validation = weighted.join(broadcast(sample.filter("not is_target")), "doc_id")
    validation = (
        validation.groupBy("doc_id", "good")
        .agg(F.min("log_weight").alias("weight"))
        .toArrow()
    )
    threshold = find_weight_threshold(
        validation["weight"].to_numpy(), validation["good"].to_numpy()
    )
    return weighted.filter(
        (col("log_weight") >= threshold) & (col("n_tokens") > 0)
    ).count()


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    *,
    buckets: int = 1 << 14,
    passage_tokens: float = 128,
    max_labelled: int = 100_000,
    seed: Seed = 0,
) -> DataFrame:
    """Sample ``k`` documents that resemble those with ``quality`` 1 in ``labels``.

    The raw model counts every token of every document. The target model is fitted to a sample of
    at most ``max_labelled`` labelled ids. ``k`` defaults to the estimated number of good documents,
    based on labelled documents held out from the target model.

    A text's ``log_ratio`` grows with its token count n, so length would dominate the sampling.
    ``log_weight`` normalizes it by 1 + n / ``passage_tokens`` and converges to the log ratio of an
    average passage. Set ``passage_tokens=math.inf`` to disable length normalization.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_tokens``, ``log_ratio``,
    ``log_weight``, the 1-based sampling rank ``draw``, and whether the row is ``kept``.

    Null and blank texts have no tokens, rank last and are never kept. Very long texts are scored
    in full. Null labels are ignored, and an id with conflicting labels counts as bad. If ``k`` is
    omitted and either label class is missing, all non-blank texts are kept. Rows with equal
    sampling keys, such as duplicates, are ranked by id and get the same result as the first. Other
    columns are ignored, and empty input produces empty output.
    """
    sample = _labelled_sample(labels, max_labelled, seed)
    texts = docs.select(doc_id(), text_hash(), text_string())
    with_labels = texts.join(broadcast(sample), "doc_id", "left").fillna(
        False, ["is_target"]
    )
    bucket_log_ratios = _log_ratios(with_labels.select("is_target", "text"), buckets)

    def compute_weights(batch: pa.Array) -> list[np.ndarray]:
        text_idx, ngrams = hashed_ngrams(batch, buckets)
        token_counts = np.bincount(text_idx, minlength=len(batch))
        log_ratios = np.bincount(
            text_idx, bucket_log_ratios[ngrams].sum(axis=0), len(batch)
        )
        return [
            token_counts,
            log_ratios,
            log_ratios / (1 + token_counts / passage_tokens),
        ]

    weighted = checkpoint(map_texts(texts, compute_weights, WEIGHTS_SCHEMA))
    k = _estimate_good_count(weighted, sample) if k is None else k
    gumbel_noise = -log(
        -log(uniform(f"gumbel {seed}", "doc_id", "text_hash", low=2.0**-60))
    )
    keyed = weighted.withColumn(
        "key", when(col("n_tokens") > 0, col("log_weight") + gumbel_noise)
    )
    ranked = with_row_number(
        keyed, [desc_nulls_last("key"), "doc_id", "text_hash"], name="draw"
    )
    cutoff_key = ranked.filter(col("draw") <= k).agg(F.min("key")).first()[0]
    is_kept = coalesce(col("key") >= lit(cutoff_key).cast("double"), lit(False))
    return ranked.withColumn("kept", is_kept).drop("key")


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that ``resample_by_quality`` keeps."""
    return drop_rows(
        docs, resample_by_quality(docs, labels, **options).filter("not kept")
    )
