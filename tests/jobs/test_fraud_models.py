"""Tests for fraud model ranking quality on holdout data and consistency of outputs with scores."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from assayer import runtime
from assayer.plans.fraud import (
    end_to_end,
    sql,
    training,
)
from assayer.plans.fraud.claims import read_claims
from assayer.plans.fraud.end_to_end import train_from_claim_files
from assayer.sources.delimited import write_delimited
from tests.helpers import (
    read_csv_rows,
    to_sorted_pandas,
    rank_auc,
    report,
    run_sql,
    table,
)
from tests.odd_tables import variant


def load_claim_labels(data):
    select_clause = f"SELECT claim_id, {sql.LABEL_EXPR} AS y, coalesce({sql.AMOUNT_EXPR}, 0)::DOUBLE AS money"
    return (
        run_sql(f"{select_clause} FROM claims", data).to_pandas().set_index("claim_id")
    )


@pytest.fixture(scope="module")
def truth(data):
    return load_claim_labels(data)


@pytest.fixture(scope="module")
def many_frauds(data_root):
    """Return a dataset and its labels, with enough fraud cases per split for a meaningful AUC."""
    data = str(data_root / "sf0.1")
    return data, load_claim_labels(data)


def compute_claim_auc(predictions, truth, score_col="prob"):
    return rank_auc(predictions[score_col], truth.y[predictions.claim_id] == 1)


def test_train_from_claim_files_writes_holdout_metrics_and_scores(
    spark, data, truth, tmp_path
):
    paths = [str(tmp_path / name) for name in ("train_csv", "test_csv")]
    for claims, path, separator in zip(read_claims(spark, data), paths, ";,"):
        write_delimited(claims, path, separator)
    out = tmp_path / "out"
    result = to_sorted_pandas(train_from_claim_files(spark, *paths, str(out)))
    train = result.query("source == 'train' and status == 'ok'")
    holdout = result.query("split == 'holdout'")
    assert len(result) == len(truth) + len(table(data, "new_claims"))
    assert result.prob.notna().equals(
        result.status == "ok"
    ) and result.split.count() == len(train)
    assert (
        result.holdout_prob.count()
        == len(holdout)
        == len(pd.read_parquet(out / "holdout"))
    )
    assert set(pd.read_parquet(out / "remaining").claim_id) == {*train.claim_id} - {
        *holdout.claim_id
    }
    assert set(result.captured_share) == {
        report(out / "validation", "holdout")["amount_recall"]
    }
    assert (
        compute_claim_auc(holdout, truth, "holdout_prob") > 0.7
        and compute_claim_auc(train, truth) > 0.8
    )
    assert (
        len(read_csv_rows(out / "scoring" / "test" / "scores"))
        == (result.source == "test").sum()
    )


def test_forest_is_independent_of_new_claims_and_parallelism(
    spark, data, truth, tmp_path, monkeypatch
):
    result = to_sorted_pandas(
        training.fraud_score_new_claims(spark, data, str(tmp_path), trees=20),
        "claim_id",
    )
    train = result[result.source == "train"]
    test = result[result.source == "test"]
    assert result.prob.between(0, 1).all() and compute_claim_auc(train, truth) > 0.8
    assert [len(train), len(test)] == [truth.y.count(), len(table(data, "new_claims"))]
    assert abs(train.prob.mean() - test.prob.mean()) < 0.05
    np.testing.assert_allclose(
        read_csv_rows(tmp_path / "scores").sort_values("ID"), test[["claim_id", "prob"]]
    )

    subset_dir = variant(
        data, tmp_path / "data", new_claims=lambda claims: claims.slice(0, 10)
    )
    monkeypatch.setattr(runtime, "parallelism", lambda _: 2)
    rerun = to_sorted_pandas(
        training.fraud_score_new_claims(spark, subset_dir, str(tmp_path), trees=20),
        "claim_id",
    )
    assert rerun.prob[rerun.source == "train"].tolist() == train.prob.tolist()
    assert len(read_csv_rows(tmp_path / "scores")) == 10


def test_scoring_raises_on_missing_feature_column(spark, data, tmp_path):
    invalid_dir = variant(
        data, tmp_path / "data", new_claims=lambda c: c.drop_columns("claim_police")
    )
    with pytest.raises(ValueError, match="claim_police"):
        training.fraud_score_new_claims(spark, invalid_dir)


def test_holdout_validation_and_forest_share_training_inputs(
    spark, tmp_path, monkeypatch
):
    captured_inputs = []

    def capture_and_abort(inputs):
        captured_inputs.append(inputs)
        raise InterruptedError

    for step in ("ingest_claims", "read_table", "training_inputs"):
        monkeypatch.setattr(end_to_end, step, lambda *_: object())
    monkeypatch.setattr(
        end_to_end,
        "validate_on_holdout",
        lambda raw, inputs, *_: capture_and_abort(inputs),
    )
    monkeypatch.setattr(
        end_to_end, "fit_fraud_forest", lambda inputs, _: capture_and_abort(inputs)
    )
    with pytest.raises(InterruptedError):
        train_from_claim_files(spark, "train.csv", "test.csv", str(tmp_path))
    assert len(captured_inputs) == 2 and captured_inputs[0] is captured_inputs[1]
