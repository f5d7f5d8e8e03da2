"""Multinomial naive Bayes on term counts, for vocabularies of any size."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    lit,
    log,
    try_divide,
)

from assayer.batches import FeatureRows, batch_udf, feature_column, to_list_array
from assayer.functions.vectors import softmax
from assayer.operators.joins import KeySieve, lookup_join
from assayer.operators.ordering import running_totals
from assayer.sizes import is_broadcastable, row_bytes, get_broadcast_threshold, store


@dataclass(frozen=True)
class TermNaiveBayesModel:
    """Naive Bayes model with log priors and a table of per-class ``log_likelihoods`` by term."""

    classes: list[str]
    log_priors: list[float]
    terms: DataFrame

    @cached_property
    def _commonest(self) -> DataFrame:
        """The highest-likelihood terms that fit within half the broadcast threshold."""
        max_bytes = get_broadcast_threshold(self.terms.sparkSession) // 2
        sized = self.terms.withColumn("bytes", row_bytes(self.terms.schema))
        ranked = running_totals(
            sized, ["bytes"], [array_max("log_likelihoods").desc(), "term"]
        )
        return store(
            ranked.filter(col("bytes_so_far") <= max_bytes).select(*self.terms.columns)
        )

    @cached_property
    def _sieve(self) -> KeySieve:
        return KeySieve.of(self.terms, "term")

    def score(self, docs: DataFrame, key: str) -> DataFrame:
        """Replace ``tokens`` with ``probs``, ignoring out-of-vocabulary tokens.

        If the vocabulary is too large to broadcast, only its most frequent terms are broadcast.
        Most out-of-vocabulary tokens are prefiltered, so the join shuffles mainly rare terms.
        """
        doc_cols = [name for name in docs.columns if name != "tokens"]
        tokens = docs.select(*doc_cols, explode_outer("tokens").alias("term"))
        if is_broadcastable(self.terms):
            joined = tokens.join(broadcast(self.terms), "term", "left")
        else:
            frequent_terms = broadcast(self._commonest)
            rare_candidates = self._sieve.sift(
                tokens.join(frequent_terms, "term", "anti")
            )
            rare_matches = lookup_join(
                rare_candidates, self.terms, ["term"], [key], "inner"
            )
            joined = tokens.join(frequent_terms, "term", "left").unionByName(
                rare_matches
            )
        class_scores = [
            log_prior + coalesce(F.sum(col("log_likelihoods")[i]), lit(0.0))
            for i, log_prior in enumerate(self.log_priors)
        ]
        joint = array(*class_scores).cast("array<double>").alias("joint")
        return (
            joined.groupBy(*doc_cols)
            .agg(joint)
            .select(*doc_cols, softmax("joint").alias("probs"))
        )


def fit_term_naive_bayes(
    docs: DataFrame,
    label_col: str,
    class_sizes: Mapping[str, int],
    smoothing: float = 1.0,
    vocabulary: DataFrame | None = None,
) -> TermNaiveBayesModel:
    """Fit on documents with ``tokens``; ``class_sizes`` maps each label to its document count.

    If ``vocabulary`` is given, only tokens in its ``term`` column are used.
    """
    class_counts = array(
        *[count_if(col(label_col) == name) for name in sorted(class_sizes)]
    )
    occurrences = docs.select(label_col, explode("tokens").alias("term"))
    counts = occurrences.groupBy("term").agg(class_counts.alias("n"))
    if vocabulary is not None:
        counts = counts.join(vocabulary, "term", "left_semi")
    return fit_naive_bayes_from_counts(counts, class_sizes, smoothing)


def fit_naive_bayes_from_counts(
    counts: DataFrame, class_sizes: Mapping[str, int], smoothing: float = 1.0
) -> TermNaiveBayesModel:
    """Fit on ``(term, n)`` rows, where ``n`` holds per-class counts ordered by class name."""
    classes = sorted(class_sizes)
    counts = store(counts)
    count_cols = [col("n")[i] for i in range(len(classes))]
    vocab_size, *class_totals = counts.agg(
        F.count("*"), *map(F.sum, count_cols)
    ).first()
    term_probs = [
        try_divide(count + smoothing, lit((total or 0) + smoothing * vocab_size))
        for count, total in zip(count_cols, class_totals)
    ]
    likelihoods = array(*map(log, term_probs)).cast("array<double>")
    priors = [
        math.log(class_sizes[name] / sum(class_sizes.values())) for name in classes
    ]
    return TermNaiveBayesModel(
        classes, priors, counts.select("term", likelihoods.alias("log_likelihoods"))
    )


@dataclass(frozen=True)
class VectorNaiveBayesModel:
    """Naive Bayes model with a feature-by-class log likelihood matrix and class log priors."""

    log_likelihoods: np.ndarray
    log_priors: np.ndarray

    def margins(self, df: DataFrame) -> DataFrame:
        """Add ``margins``, the joint log probability of each class."""

        def log_joint(features: pa.Array) -> pa.Array:
            blocks = FeatureRows.from_arrow(features).blocks()
            scores = np.concatenate(
                [values @ self.log_likelihoods[idx] for idx, values in blocks]
            )
            # Round to float32 to mask BLAS noise, so identical rows get equal margins in any batch.
            return to_list_array(
                (scores + self.log_priors).astype(np.float32).astype(np.float64)
            )

        return df.withColumn(
            "margins", batch_udf(log_joint, "array<double>")(feature_column(df))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add class probabilities as ``probs``."""
        return self.margins(df).withColumn("probs", softmax("margins")).drop("margins")


def truncated(
    model: VectorNaiveBayesModel, sizes: Sequence[int]
) -> VectorNaiveBayesModel:
    """Restrict a fitted ``naive_bayes`` model to its first ``size`` features, for each size.

    Dropping features only rescales the remaining smoothed likelihoods to sum to 1, so no refit is
    needed. The result has one output per size and class, ordered by size and then by class.
    """
    likelihoods, submodels = model.log_likelihoods, []
    for size in sizes:
        submodel = np.zeros_like(likelihoods)
        submodel[:size] = likelihoods[:size] - np.logaddexp.reduce(
            likelihoods[:size], axis=0
        )
        submodels.append(submodel)
    return VectorNaiveBayesModel(
        np.hstack(submodels), np.tile(model.log_priors, len(sizes))
    )
