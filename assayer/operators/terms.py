"""Document-term matrices in long format, so the vocabulary never has to fit in memory.

Each document is a row with a unique key and a ``tokens`` array column.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property
from math import floor
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    log,
    pmod,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from assayer.functions.numbers import ColumnOrName
from assayer.functions.text import ngrams
from assayer.functions.vectors import sparse_vector
from assayer.operators.joins import KeySieve, lookup_join
from assayer.operators.ordering import running_totals, with_row_number
from assayer.runtime import get_shuffle_partitions, ensure_parallelism
from assayer.sizes import (
    is_broadcastable,
    row_bytes,
    row_count,
    get_broadcast_threshold,
    store,
)

Variant = Literal["unit", "plain"]


def repartition_by_document(docs: DataFrame, key: str) -> DataFrame:
    """Repartition by document key up front, so later per-document steps avoid a shuffle."""
    return docs.repartition(get_shuffle_partitions(docs.sparkSession), key)


def _explode_terms(
    docs: DataFrame, key: str, ngram: Sequence[int], *keep: str
) -> DataFrame:
    terms = explode(ngrams("tokens", *ngram))
    return docs.select(key, *keep, terms.alias("term"))


def count_terms(
    docs: DataFrame, key: str, ngram: Sequence[int] = (1, 1), keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``term_count`` of each distinct term in each document."""
    terms = _explode_terms(repartition_by_document(docs, key), key, ngram, *keep)
    return terms.groupBy(key, *keep, "term").agg(count("*").alias("term_count"))


@dataclass(frozen=True)
class Vocabulary:
    """A materialized table of each ``term`` and its fitted document frequency, ``documents``."""

    terms: DataFrame
    n_documents: int
    ngram: Sequence[int] = (1, 1)

    @cached_property
    def _is_common(self) -> Column:
        """Predicate for the most frequent terms that fit in 25% of the broadcast threshold."""
        total_bytes = F.sum(row_bytes(self.terms.schema)).alias("bytes")
        bytes_by_freq = self.terms.groupBy("documents").agg(total_bytes)
        cumulative = running_totals(bytes_by_freq, ["bytes"], [col("documents").desc()])
        over_limit = cumulative.filter(
            col("bytes_so_far") > get_broadcast_threshold(self.terms.sparkSession) // 4
        )
        return col("documents") > over_limit.agg(F.max("documents")).first()[0]

    @cached_property
    def _rare_sieve(self) -> KeySieve:
        return KeySieve.of(self.terms.filter(~self._is_common), "term")

    def _sifted(self, docs: DataFrame, key: str, keep: Sequence[str]) -> DataFrame:
        """Join term occurrences to a large vocabulary and partition the result by document.

        The most frequent terms are broadcast and most out-of-vocabulary terms are pre-filtered,
        so the join shuffles little more than the rare terms.
        """
        terms = _explode_terms(ensure_parallelism(docs, key), key, self.ngram, *keep)
        common_matches = terms.join(
            broadcast(self.terms.filter(self._is_common)), "term"
        )
        candidates = self._rare_sieve.sift(terms)
        rare_terms = self.terms.filter(~self._is_common)
        rare_matches = lookup_join(
            candidates, rare_terms, ["term"], [key], "inner", small=False
        )
        return repartition_by_document(common_matches.unionByName(rare_matches), key)

    def counts(
        self,
        docs: DataFrame,
        key: str,
        keep: Sequence[str] = (),
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``term_count`` per document and in-vocabulary term, with the vocabulary columns.

        ``by`` is a subset of those columns that still identifies a term, such as ``index``. With a
        large vocabulary, these columns are shuffled by document instead of the tokens.
        """
        if by and not is_broadcastable(self.terms):
            matched = self._sifted(docs, key, keep)
        else:
            terms = _explode_terms(
                repartition_by_document(docs, key), key, self.ngram, *keep
            )
            matched = lookup_join(terms, self.terms, ["term"], [key], "inner")
        grouped = matched.groupBy(key, *keep, *(by or self.terms.columns))
        return grouped.agg(count("*").alias("term_count"))

    def weights(
        self, docs: DataFrame, key: str, variant: Variant = "unit"
    ) -> DataFrame:
        """Return ``counts`` with a ``tfidf`` column added."""
        return tfidf(self.counts(docs, key), key, self.n_documents, variant)

    def numbered(self, order: Sequence[ColumnOrName] = ("term",)) -> "Vocabulary":
        """Return a copy of the vocabulary with a zero-based ``index`` for each term."""
        terms = with_row_number(self.terms, order, name="index", start=0)
        return replace(self, terms=store(terms))

    def vectors(
        self, docs: DataFrame, key: str, variant: Variant = "unit"
    ) -> DataFrame:
        """Build sparse TF-IDF vectors with ``term_vectors``. Requires an indexed vocabulary."""
        return term_vectors(
            docs, self.weights(docs, key, variant), key, "tfidf", self.width()
        )

    def width(self) -> int:
        """Return the vector dimension for an indexed vocabulary."""
        return max(row_count(self.terms), 1)


def _filter_by_document_frequency(
    terms: DataFrame, n_documents: int, min_df: int, max_df: float
) -> DataFrame:
    max_documents = floor(n_documents * Fraction(str(max_df)))
    return store(terms.filter(col("documents").between(min_df, max_documents)))


def count_vectorize(
    docs: DataFrame,
    key: str,
    ngram: Sequence[int] = (1, 3),
    min_df: int = 5,
    max_df: float = 0.9,
) -> Vocabulary:
    """Fit an n-gram vocabulary, filtered by document frequency.

    ``min_df`` is the minimum number of documents and ``max_df`` the maximum fraction.
    """
    n_documents = row_count(docs)
    doc_terms = ensure_parallelism(docs, key).select(
        explode(array_distinct(ngrams("tokens", *ngram)))
    )
    terms = doc_terms.toDF("term").groupBy("term").agg(count("*").alias("documents"))
    return Vocabulary(
        _filter_by_document_frequency(terms, n_documents, min_df, max_df),
        n_documents,
        ngram,
    )


def count_by_class(
    docs: DataFrame,
    label: str,
    classes: Sequence[str],
    ngram: Sequence[int] = (1, 3),
    min_df: int = 5,
    max_df: float = 0.9,
) -> Vocabulary:
    """Fit like ``count_vectorize``, adding per-class term counts ``n`` in the same shuffle."""
    n_documents = row_count(docs)
    grams = docs.select(label, sort_array(ngrams("tokens", *ngram)).alias("grams"))
    exploded = grams.selectExpr("*", "posexplode_outer(grams) as (place, term)").dropna(
        subset="term"
    )
    is_first_occurrence = ~expr("get(grams, place - 1) <=> term")
    class_counts = [count_if(col(label) == class_name) for class_name in classes]
    terms = exploded.groupBy("term").agg(
        count_if(is_first_occurrence).alias("documents"),
        array(*class_counts).alias("n"),
    )
    return Vocabulary(
        _filter_by_document_frequency(terms, n_documents, min_df, max_df),
        n_documents,
        ngram,
    )


def inverse_document_frequency(doc_freq_col: str, n_documents: int) -> Column:
    """Return the smoothed IDF, ``ln((1 + n_documents) / (1 + document frequency))``."""
    return log((1.0 + n_documents) / (1 + col(doc_freq_col)))


def tfidf(
    counts: DataFrame, key: str, n_documents: int, variant: Variant = "unit"
) -> DataFrame:
    """Add ``tfidf`` to rows with ``term_count`` and ``documents``.

    ``plain`` is the term count times the IDF. ``unit`` adds 1 to the IDF and L2-normalizes each
    document's weights.
    """
    idf = inverse_document_frequency("documents", n_documents)
    if variant == "plain":
        return counts.withColumn("tfidf", col("term_count") * idf)
    raw = col("term_count") * (idf + 1)
    return counts.withColumn(
        "tfidf", raw / sqrt(F.sum(raw * raw).over(Window.partitionBy(key)))
    )


def hashed_tfidf(
    counts: DataFrame, key: str, n_documents: int, buckets: int = 8000
) -> DataFrame:
    """Add each term's hash ``bucket`` and that bucket's plain TF-IDF ``weight`` in the document."""
    hashed = counts.withColumn(
        "bucket", pmod(xxhash64("term"), lit(buckets)).cast("int")
    )
    doc_freq = store(hashed.select(key, "bucket").distinct().groupBy("bucket").count())
    bucket_term_count = F.sum("term_count").over(Window.partitionBy(key, "bucket"))
    joined = lookup_join(hashed, doc_freq, ["bucket"], [key], "inner")
    weight = bucket_term_count * inverse_document_frequency("count", n_documents)
    return joined.select(*hashed.columns, weight.alias("weight"))


def rank_terms(weights: DataFrame) -> DataFrame:
    """Return each term's ``documents`` and its corpus-wide ``total_count`` and ``total_tfidf``."""
    return weights.groupBy("term", "documents").agg(
        F.sum("term_count").alias("total_count"), F.sum("tfidf").alias("total_tfidf")
    )


def term_vectors(
    docs: DataFrame,
    weights: DataFrame,
    key: str,
    value: str,
    width: int,
    index: str = "index",
) -> DataFrame:
    """Replace ``tokens`` with ``features``, a sparse vector of each ``value`` at its ``index``."""
    index_col = col(index).cast("int").alias("index")
    entries = weights.select(key, index_col, col(value).cast("double").alias("value"))
    sorted_entries = sort_array(collect_list(struct("index", "value")))
    doc_entries = entries.groupBy(key).agg(sorted_entries.alias("_entries"))
    vectors = docs.drop("tokens").join(doc_entries, key, "left")
    return vectors.withColumn("features", sparse_vector("_entries", width)).drop(
        "_entries"
    )
