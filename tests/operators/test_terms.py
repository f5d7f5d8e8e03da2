"""Example-based tests for lemmatization, subword encoding, TF-IDF weights and term vectors."""

import numpy as np
import pytest

from assayer.operators import terms, tokens
from assayer.runtime import literal_table
from tests.helpers import collect_sorted_tuples


def documents(spark, *texts):
    rows = [(doc_id, text.split()) for doc_id, text in enumerate(texts)]
    return literal_table(spark, rows, "id int, tokens array<string>")


def test_lemmatize_replaces_each_word_only_once(spark):
    entries = [
        ("cats", None, "cat"),
        ("cat", "stop", "ca"),
        ("spams", None, "spam"),
        ("spam", "rejected", None),
        ("ads", "blocked", None),
    ]
    lexicon = literal_table(spark, entries, "word string, role string, lemma string")
    docs = documents(spark, "cats cat spams of dogs cats", "ads", "")
    assert collect_sorted_tuples(tokens.lemmatize(docs, "id", lexicon)) == [
        (0, ["cat", "dogs", "cat"], False),
        (1, ["ads"], True),
        (2, [], False),
    ]


def test_wordpiece_tokenization_is_greedy_without_backtracking(spark):
    subwords = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "a", "ab", "##bc", "##d"]
    vocabulary = literal_table(spark, enumerate(subwords), "token_id long, word string")
    docs = documents(spark, "abd abc", "", "a a a a a")
    assert collect_sorted_tuples(
        tokens.encode_sequences(docs, "id", vocabulary, length=6)
    ) == [
        (0, 5, [2, 5, 7, 1, 3, 0], [1, 1, 1, 1, 1, 0]),
        (1, 2, [2, 3, 0, 0, 0, 0], [1, 1, 0, 0, 0, 0]),
        (2, 6, [2, 4, 4, 4, 4, 3], [1, 1, 1, 1, 1, 1]),
    ]


def test_both_tfidf_variants_apply_to_new_documents(spark):
    vocabulary = terms.count_vectorize(
        documents(spark, "a b", "a"), "id", (1, 1), 1, 1.0
    )
    new_docs = documents(spark, "b unseen a")
    for variant, expected in (
        ("unit", [0.579739, 0.814802]),
        ("plain", [0, np.log(1.5)]),
    ):
        weights = collect_sorted_tuples(
            vocabulary.weights(new_docs, "id", variant).select("term", "tfidf")
        )
        assert [weight for _, weight in weights] == pytest.approx(expected, abs=1e-6)


def test_term_indices_do_not_collide_in_high_dimensional_vectors(spark):
    entries = [(0, 5, 1.0), (0, 5 + (1 << 21), 2.0)]
    weights = literal_table(spark, entries, "id int, index long, value double")
    row = terms.term_vectors(
        documents(spark, "a b"), weights, "id", "value", 1 << 22
    ).first()
    assert list(zip(row.features.indices, row.features.values)) == [
        entry[1:] for entry in entries
    ]
