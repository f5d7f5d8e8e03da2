"""Tests for importance resampling. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from assayer.functions.randomness import seeded_hash, uniform
from assayer.llm.corpus import text_hash
from assayer.llm.quality import (
    drop_low_quality,
    hashed_ngrams,
    resample_by_quality,
    find_weight_threshold,
)
from assayer.llm.queries import quality_sample
from assayer.runtime import literal_table
from assayer.sources.tables import read_table
from tests.helpers import to_sorted_pandas, table, collect_sorted_tuples
from tests.llm.corpora import documents, make_random_text, add_conflicting_columns


def labels(spark, rows):
    return add_conflicting_columns(
        literal_table(spark, rows, "doc_id bigint, quality int")
    )


def test_classifies_held_out_documents_correctly(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    train_labels = read_table(spark, data_dir, "labels").where("doc_id % 2 = 0")
    result = to_sorted_pandas(
        resample_by_quality(read_table(spark, data_dir, "documents"), train_labels)
    )
    holdout = result.merge(table(data_dir, "labels").query("doc_id % 2 == 1"))
    assert holdout.query("quality == 1").kept.mean() > 0.98
    assert holdout.query("quality == 0").kept.mean() < 0.1


def test_quality_sample_matches_reference_implementation(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    buckets = 1 << 14
    uniform_col = uniform("gumbel 0", "doc_id", text_hash(), low=2.0**-60).alias("lot")
    is_holdout = (seeded_hash("hold out 0", "doc_id") % 4 == 0).alias("is_held")
    docs = to_sorted_pandas(
        read_table(spark, data_dir, "documents").select("*", uniform_col, is_holdout),
        "doc_id",
    )
    quality = docs.merge(table(data_dir, "labels"), "left").quality
    is_target = (quality == 1) & ~docs.is_held

    ngrams = [hashed_ngrams(pa.array([text]), buckets)[1].ravel() for text in docs.text]
    counts = np.array(
        [np.bincount(doc_ngrams, minlength=buckets) for doc_ngrams in ngrams], np.int32
    )
    raw_dist = (counts.sum(axis=0) + 1 / buckets) / (counts.sum() + 1)
    target_counts = counts[is_target].sum(0)
    target_dist = (
        raw_dist * (target_counts + 10) / (target_counts.sum() * raw_dist + 10)
    )
    log_ratios = counts @ np.log(target_dist / target_dist.sum() / raw_dist)
    log_weights = log_ratios * 128 / (128 + counts.sum(axis=1) / 2)
    ranks = (log_weights - np.log(-np.log(docs.lot))).rank(ascending=False)
    is_validation = (quality.notna() & ~is_target).to_numpy()
    k = (
        log_weights
        >= find_weight_threshold(
            log_weights[is_validation], quality.to_numpy()[is_validation] == 1
        )
    ).sum()

    result = to_sorted_pandas(quality_sample(spark, data_dir), "doc_id")
    np.testing.assert_allclose(
        [result.log_ratio, result.log_weight], [log_ratios, log_weights]
    )
    assert (
        result.draw.tolist() == ranks.tolist()
        and result.kept.tolist() == (ranks <= k).tolist()
    )


def test_sampling_follows_weights_regardless_of_partitioning(spark, either_size):
    docs = documents(spark, [(n, "fine" if n % 2 else "poor") for n in range(6000)])
    positive_labels = labels(
        spark, [(n, 1) for n in range(6000) if n % 2 or n % 6 == 0]
    )
    result = to_sorted_pandas(
        resample_by_quality(docs, positive_labels, k=400, buckets=64), "doc_id"
    )
    assert sorted(result.draw) == list(range(1, 6001))
    assert result.kept.equals(result.draw <= 400)
    odds = np.exp(result.log_weight[1] - result.log_weight[0])
    assert odds == pytest.approx(9, rel=0.25)
    assert (result.query("kept").doc_id % 2).mean() == pytest.approx(
        odds / (1 + odds), abs=0.05
    )
    repartitioned_result = resample_by_quality(
        docs.repartition(5), positive_labels, k=400, buckets=64
    )
    assert to_sorted_pandas(repartitioned_result, "doc_id").equals(result)


def test_repeated_word_ngrams_hash_identically_for_any_word():
    _, ngrams = hashed_ngrams(pa.array(["ba ba ba", "de de de"]), 1 << 14)
    assert (ngrams[:, 2] == ngrams[:, 5]).all() and (ngrams[:, 0] != ngrams[:, 3]).all()


def test_weight_threshold_separates_classes():
    weights = np.array([-900.0, -400.0, 0.0, 3.0, 3.0])
    assert -400 < find_weight_threshold(weights, weights >= 0) < -5
    assert find_weight_threshold(weights, np.ones(5, bool)) == -np.inf


def test_edge_case_rows(spark):
    rows = [
        (
            n,
            (
                make_random_text(200, n)
                if n % 5
                else "$$$ ".join(make_random_text(99, n).split())
            ),
        )
        for n in range(200)
    ]
    edge_cases = [(200, None), (201, " "), (202, make_random_text(200_000, 1))]
    edge_cases += [(None, rows[1][1]), rows[2], (3, rows[0][1])]
    label_rows = [(n, int(n % 5 > 0)) for n in range(100)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    docs = documents(spark, rows + edge_cases)
    filtered_df = drop_low_quality(docs, labels(spark, label_rows), buckets=512)
    assert filtered_df.columns == docs.columns
    expected = [None, *sorted([2, 202, *(n for n in range(200) if n % 5)])]
    assert [
        n for (n,) in collect_sorted_tuples(filtered_df.select("doc_id"))
    ] == expected


def test_empty_tables(spark):
    filtered_df = drop_low_quality(
        documents(spark, [(1, "any text"), (2, "")]), labels(spark, [])
    )
    assert collect_sorted_tuples(filtered_df.select("doc_id")) == [(1,)]
    assert (
        resample_by_quality(documents(spark, []), labels(spark, [(1, 1)])).count() == 0
    )
