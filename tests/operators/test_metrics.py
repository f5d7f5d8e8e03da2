"""Example-based tests for the evaluation metrics."""

import math

import numpy as np
import pandas as pd
import pytest

from assayer.operators import metrics, multilabel
from assayer.runtime import literal_table
from tests.helpers import to_sorted_pandas, rank_auc, collect_sorted_tuples


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(1, 0.9, 1, 100), (2, 0.8, 0, 50), (3, 0.8, 1, 200), (4, 0.1, 0, 10)]
    return literal_table(spark, rows, "id int, score double, label int, amount int")


def test_amount_capture(scored):
    (actual,) = collect_sorted_tuples(
        metrics.amount_capture(scored, "score", "label", "amount", "id", k=2)
    )
    assert actual == (2, 1, 150, 100, 300, pytest.approx(1 / 3), pytest.approx(2 / 3))


def test_auc_counts_ties_as_half_and_best_threshold_prefers_higher(scored):
    aggregations = [metrics.area_under_curve(), metrics.best_threshold()]
    assert collect_sorted_tuples(
        metrics.roc(scored, "score", "label").agg(*aggregations)
    ) == [(0.875, 0.9)]
    single_class_roc = metrics.roc(scored.where("label = 1"), "score", "label")
    assert collect_sorted_tuples(single_class_roc.agg(*aggregations)) == [(None, None)]


@pytest.mark.parametrize(
    ("inclusive", "cells"), [(True, [1, 1, 0, 2]), (False, [2, 0, 1, 1])]
)
def test_confusion_matrix_with_score_equal_to_threshold(scored, inclusive, cells):
    confusion_df = metrics.confusion_matrix(scored, "score", "label", 0.8, inclusive)
    assert [n for _, _, n in collect_sorted_tuples(confusion_df)] == cells


def test_predicted_class_without_support_has_zero_metrics(spark):
    df = literal_table(spark, [("a", "a"), ("a", "b")], "label string, said string")
    report = to_sorted_pandas(
        metrics.classification_report(df, "label", "said")
    ).set_index("scope")
    assert report.loc["b"].tolist() == [0, 1, 0, 0, 0, 0]
    assert report.f1[["micro", "macro", "weighted"]].tolist() == pytest.approx(
        [1 / 2, 1 / 3, 2 / 3]
    )


def test_pairwise_auc_skips_absent_classes(spark, either_size):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"label": rng.choice(["a", "c"], 300), "p": list(rng.random((300, 3)).round(1))}
    )
    (pair,) = metrics.multiclass_auc(
        spark.createDataFrame(pdf), "p", "label", "abc"
    ).collect()
    assert (pair.class_a, pair.class_b, pair.n_rows) == ("a", "c", 300)
    assert pair.auc_a == pytest.approx(rank_auc(pdf.p.str[0], pdf.label == "a"))
    assert pair.auc_b == pytest.approx(rank_auc(pdf.p.str[2], pdf.label == "c"))


def test_r_precision_and_label_weights(spark):
    schema = "id int, scores array<double>, truth array<boolean>"
    items = literal_table(spark, [(1, [1.0, 0.5, 0.5], [True, True, False])], schema)
    assert (
        multilabel.per_item_metrics(items, "id", ["a", "b", "c"]).first().r_precision
        == 0.5
    )
    losses = to_sorted_pandas(
        multilabel.log_loss(items, ["a", "b", "c"], {"a": 0, "b": 3})
    ).set_index("label")
    assert losses.log_loss["a"] == pytest.approx(1e-7)
    assert losses.loc["all"].tolist() == pytest.approx(
        [3, math.log(2), 0.41 * math.log(2)]
    )
