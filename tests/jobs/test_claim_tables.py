"""Tests for the invariants and outputs of the claim loading, encoding and resampling jobs."""

import numpy as np
import pandas as pd
import pytest

from assayer.plans.fraud import encoding, sql
from assayer.plans.fraud.claims import NUMERIC_FEATURES, read_claims
from assayer.sources.models import load_model
from tests.helpers import assert_same_rows, to_sorted_pandas, report, run_sql, table
from tests.odd_tables import variant


@pytest.fixture(scope="module")
def claims(data):
    """Return the label and amount of each labelled claim, ordered by claim id."""
    columns = f"claim_id, {sql.LABEL_EXPR} AS label, coalesce({sql.AMOUNT_EXPR}, 0)::DOUBLE AS amount"
    rows = run_sql(
        f"SELECT {columns} FROM claims WHERE label IS NOT NULL ORDER BY 1", data
    )
    return rows.to_pandas()


def resampled(job, spark, data, output_dir, claims):
    """Run a resampling job and check that its output has the planned copies of each claim."""
    plan = to_sorted_pandas(job(spark, data, str(output_dir)), "claim_id")
    assert plan[["claim_id", "label"]].equals(claims[["claim_id", "label"]])
    result = pd.read_parquet(output_dir / "resampled")
    assert set(table(data, "claims").columns) < set(result.columns)
    expected = [
        (key, n + 1)
        for key, copies in zip(plan.claim_id, plan.copies)
        for n in range(copies)
    ]
    assert sorted(zip(result.claim_id, result.copy_no)) == expected
    return plan


def matches_expected_by_decile(copies, expected):
    """Return whether total copy counts are within tolerance in each decile of ``expected``."""
    deciles = np.array_split(np.argsort(np.asarray(expected)), 10)
    sums = [
        (np.asarray(copies)[idx].sum(), np.asarray(expected)[idx].sum())
        for idx in deciles
    ]
    return all(
        abs(actual - target) <= 5 * np.sqrt(target) + 3 for actual, target in sums
    )


def test_overlap_screen_and_one_hot_encoding_outputs(spark, data, tmp_path):
    screen = to_sorted_pandas(encoding.id_overlap_screen(spark, data, str(tmp_path)))
    dropped_cols = set(table(data, "claims")) - set(pd.read_parquet(tmp_path / "train"))
    assert dropped_cols == set(screen.column_name[screen.dropped]) != set()
    encoding.one_hot_encode(spark, data, str(tmp_path))
    train, test = (
        pd.read_parquet(tmp_path / name).set_index("claim_id")
        for name in ("train", "test")
    )
    assert list(train) == list(test) and (test.sum(axis=1) == 3).all()


def test_index_levels_uses_configured_ordering(spark, data, tmp_path):
    explicit_levels = {"claim_cause": ["fire", "theft"]}
    levels = to_sorted_pandas(
        encoding.index_levels(
            spark, data, str(tmp_path), order="by_name", listed=explicit_levels
        )
    )
    raw = table(data, "new_claims").set_index("claim_id").sort_index()
    encoded = pd.read_parquet(tmp_path / "test").set_index("claim_id").sort_index()
    codes = levels[levels.column_name == "driver_id"].set_index("level").by_name
    np.testing.assert_array_equal(encoded.driver_id, raw.driver_id.map(codes))
    np.testing.assert_array_equal(
        encoded.claim_cause, raw.claim_cause.map({"fire": 0, "theft": 1})
    )


def test_saved_encoder_reproduces_new_claim_features(spark, data, tmp_path):
    result = encoding.claims_feature_matrix(spark, data, str(tmp_path))
    encoder = load_model(spark, str(tmp_path / "matrix"))
    encoded = encoder.transform(read_claims(spark, data)[1]).select(
        "claim_id", "features"
    )
    assert_same_rows(encoded, result.where("source = 'test'").drop("source"))
    assert encoder.names[:7] == list(NUMERIC_FEATURES) and len(encoder.names) == len(
        encoded.first().features
    )


def test_id_target_encoding_is_fitted_on_balanced_sample(spark, data, claims, tmp_path):
    result = to_sorted_pandas(encoding.balanced_id_encode(spark, data, str(tmp_path)))
    raw = pd.concat(
        {"train": table(data, "claims"), "test": table(data, "new_claims")},
        names=["source"],
    )
    joined = result.merge(raw, on=["source", "claim_id"]).assign(
        y=lambda df: df.fraud == "Y"
    )
    sample = joined[joined.in_sample]
    is_train = joined.source == "train"
    assert [sample.y.sum(), len(sample)] == [claims.label.sum(), 3 * claims.label.sum()]
    columns = report(tmp_path, "columns")
    assert list(columns) == sorted(columns) and len(columns) == 16
    for name, encoded in zip(columns, np.stack(joined.encoded).T):
        levels = sample.y.groupby(sample[name].fillna("<null>")).agg(["size", "mean"])
        weight = (levels["size"] > 1) / (1 + np.exp(1 - levels["size"]))
        rates = (
            joined[name]
            .fillna("<null>")
            .map(weight * levels["mean"] + (1 - weight) / 3)
        )
        unseen = rates[~is_train].isna().mean()
        assert columns[name] == {
            "unseen_share": pytest.approx(unseen),
            "dropped": unseen > 0.2,
        }
        rates = rates.fillna(rates[is_train].median()) - rates[is_train].min()
        expected = rates / rates[is_train].max() if rates.max() > 1e-12 else 0
        np.testing.assert_allclose(
            encoded, np.nan if unseen > 0.2 else expected, atol=1e-9
        )


def test_approximate_quartiles_are_within_rank_error(spark, data):
    rows = encoding.measure_quartiles_approximate(spark, data).collect()
    assert len(rows) == 14
    for row in rows:
        column = table(data, "claims" if row.source == "train" else "new_claims")[
            row.measure
        ]
        values = column[np.isfinite(column)]
        assert (row.n_values, row.n_missing) == (len(values), len(column) - len(values))
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for prob, quartile in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (
                (values < quartile).mean() - 0.001
                <= prob
                <= (values <= quartile).mean() + 0.001
            )


def test_principal_components_match_svd(spark, data):
    result = to_sorted_pandas(
        encoding.claims_principal_components(spark, data), "source", "claim_id"
    )
    reference = run_sql(
        f"{sql.CLAIMS_FEATURE_MATRIX_SQL} ORDER BY 1, 2", data
    ).to_pandas()
    matrix = np.stack(reference.features)
    is_train = reference.source == "train"
    matrix -= matrix[is_train].mean(axis=0)
    _, singular_values, components = np.linalg.svd(
        matrix[is_train], full_matrices=False
    )
    components = [c * np.sign(c[np.abs(c).argmax()]) for c in components[:8]]
    np.testing.assert_allclose(
        np.stack(result.projection), matrix @ np.transpose(components), atol=1e-8
    )
    cumulative_variance_ratio = (
        np.cumsum(singular_values**2)[:8] / (singular_values**2).sum()
    )
    np.testing.assert_allclose(result.cumulative_share[0], cumulative_variance_ratio)


def test_binned_density_ratios_approximate_exact_values(spark, data):
    expected = run_sql(sql.EXACT_DENSITY_RATIOS_SQL, data)
    assert_same_rows(
        encoding.density_ratio_features(spark, data), expected, tolerance=0.01
    )


def test_features_are_aligned_across_train_and_test(spark, data, tmp_path):
    subset_dir = variant(
        data, tmp_path / "data", new_claims=lambda claims: claims.slice(0, 3)
    )
    result = to_sorted_pandas(encoding.claims_aligned_features(spark, subset_dir))
    wide = result.pivot(index=["source", "claim_id"], columns="feature", values="value")
    assert wide.notna().all(axis=None) and set(NUMERIC_FEATURES) < set(wide.columns)
    power = table(data, "claims").set_index("claim_id").claim_vehicle_power.sort_index()
    power = power.where(np.isfinite(power))
    np.testing.assert_allclose(
        wide.claim_vehicle_power["train"], power.fillna(power.median())
    )
    causes = wide.filter(like="claim_cause_")
    assert causes.shape[1] == table(data, "claims").claim_cause.nunique(dropna=False)
    assert (causes.sum(axis=1) == 1).all()


def test_fold_features_are_fitted_on_resampled_training_rows(spark, data):
    result = to_sorted_pandas(encoding.claims_fold_features(spark, data, folds=2))
    claims = table(data, "claims").query("fraud in ('Y', 'N') and claim_id != 45622")
    assert sorted(result.claim_id[result.role == "validation"]) == sorted(
        claims.claim_id
    )
    assert (result.role == "test").sum() == 2 * len(table(data, "new_claims"))
    assert result.copies.notna().equals(result.role == "fit")

    fold_df = result.query("fold == 1 and source == 'train'").merge(
        claims, on="claim_id"
    )
    fold_df = fold_df.assign(
        y=fold_df.fraud == "Y", cause=fold_df.claim_cause.fillna("null level")
    )
    train = fold_df.loc[fold_df.index.repeat(fold_df.copies.fillna(0))]
    assert train.y.mean() == 0.5
    levels = train.groupby("cause").y.agg(["sum", "count"])
    rates = ((levels["sum"] + 0.5) / (levels["count"] + 1)).where(
        levels["count"] > 1, 0.5
    )
    imputed = fold_df.cause.map(rates).fillna(train.cause.map(rates).median())
    expected = (imputed - rates.min()) / (rates.max() - rates.min())
    np.testing.assert_allclose(
        np.stack(fold_df.features)[:, len(NUMERIC_FEATURES)], expected, atol=1e-9
    )
