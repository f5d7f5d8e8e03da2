"""Tests for n-gram Naive Bayes: single-shuffle counting and large-vocabulary scoring."""

import random

import numpy as np
import pytest

from assayer.functions.text import ngrams
from assayer.models.bayes import fit_naive_bayes_from_counts, fit_term_naive_bayes
from assayer.operators.joins import KeySieve
from assayer.operators.terms import count_by_class, count_vectorize
from assayer.runtime import literal_table
from assayer.sizes import SMALL_TABLE_SETTING, row_count, get_table_size, store
from tests.helpers import to_sorted_pandas

SIZES = {"x": 31, "y": 31}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    token_lists = [None, [], *[["all", *rng.choices("abcdef", k=8)] for _ in range(60)]]
    rows = [(i, "xy"[i % 2], tokens) for i, tokens in enumerate(token_lists)]
    return store(
        literal_table(spark, rows, "id long, label string, tokens array<string>")
    )


def test_single_pass_counts_match_two_pass_vocabulary_and_model(docs):
    vocabulary = count_vectorize(docs, "id").terms
    counts_df = count_by_class(docs, "label", sorted(SIZES)).terms
    assert sorted(counts_df.drop("n").collect()) == sorted(vocabulary.collect())
    ngrams_df = docs.withColumn("tokens", ngrams("tokens", 1, 3))
    expected = fit_term_naive_bayes(ngrams_df, "label", SIZES, vocabulary=vocabulary)
    assert sorted(
        fit_naive_bayes_from_counts(counts_df, SIZES).terms.collect()
    ) == sorted(expected.terms.collect())


def test_scores_are_unchanged_when_only_frequent_terms_are_broadcast(docs, setting):
    model = fit_term_naive_bayes(
        docs.withColumn("tokens", ngrams("tokens", 1, 2)), "label", SIZES
    )
    scoring_df = docs.withColumn("tokens", ngrams("tokens", 1, 3))
    expected = to_sorted_pandas(model.score(scoring_df, "id"), "id")
    setting(SMALL_TABLE_SETTING, get_table_size(model.terms).bytes - 1)
    actual = to_sorted_pandas(model.score(scoring_df, "id"), "id")
    assert 0 < row_count(model._commonest) < row_count(model.terms)
    np.testing.assert_allclose(np.stack(actual.probs), np.stack(expected.probs))


def test_key_filter_keeps_all_known_terms_with_few_false_positives(spark, setting):
    setting(SMALL_TABLE_SETTING, 20_000)
    terms_df = spark.range(10_000).selectExpr("id", "string(id) as term")
    filtered = to_sorted_pandas(
        KeySieve.of(terms_df.where("id < 1000"), "term").sift(terms_df)
    )
    assert [*filtered.columns] == terms_df.columns and filtered.id.is_unique
    assert {*range(1000)} <= {*filtered.id} and len(filtered) < 1500
