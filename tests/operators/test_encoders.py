"""Example-based tests for the encoders and scalers."""

import math

import pytest

from assayer.operators import encoders, scalers
from assayer.operators.features import FeatureMatrix, FeatureSpec, prepare_features
from assayer.runtime import literal_table
from tests.helpers import collect_sorted_tuples


@pytest.fixture(scope="module")
def train(spark):
    rows = [("a", 1), ("a", 1), ("a", 0), (None, 0), (None, 0), ("", 1)]
    return literal_table(
        spark, [(i, *row) for i, row in enumerate(rows)], "id int, c string, label int"
    )


def codes(encoder, spark):
    """Return the encodings of a frequent level, null, a single-row level and an unseen level."""
    df = literal_table(spark, enumerate(["a", None, "", "A"]), "id int, c string")
    return [
        code
        for _, code in collect_sorted_tuples(
            encoder.transform(df, "id").select("id", "c")
        )
    ]


def test_target_m_estimate_and_count_encoders(spark, train):
    target = codes(encoders.target_encode(train, ["c"], "label"), spark)
    assert target == pytest.approx([0.646800, 0.134471, 0.5, 0.5], abs=1e-6)
    m_estimate = codes(encoders.m_estimate_encode(train, ["c"], "label"), spark)
    assert m_estimate == [0.625, pytest.approx(1 / 6), 0.5, None]
    assert codes(encoders.count_encode(train, ["c"]), spark) == [3, 2, 1, 0]


def test_target_encodings_are_null_without_training_rows(spark, train):
    assert (
        codes(encoders.target_encode(train.limit(0), ["c"], "label"), spark)
        == [None] * 4
    )


def test_ordinal_encoding_maps_unlisted_levels_to_null(spark):
    assert codes(encoders.encoder_from_levels(spark, {"c": ["A", "a"]}), spark) == [
        1,
        None,
        None,
        0,
    ]


def test_one_hot_rejects_too_many_levels(train):
    assert encoders.one_hot(train, ["c"]).levels == {"c": [None, "", "a"]}
    with pytest.raises(ValueError, match="one-hot levels"):
        encoders.one_hot(train, ["c"], max_levels=2)


def test_median_imputation_and_min_max_scaling(spark):
    rows = [
        (i, x, 4.0, None) for i, x in enumerate([1.0, 2.0, 3.0, 10.0, None, math.inf])
    ]
    df = literal_table(spark, rows, "id int, x double, constant double, empty double")
    columns = ["x", "constant", "empty"]
    assert scalers.impute_median(df, columns).fills == {
        "x": 2.5,
        "constant": 4,
        "empty": 0,
    }
    inverted_df = scalers.min_max_scale(df, columns, invert=True).transform(
        df.filter("id in (0, 3)")
    )
    assert collect_sorted_tuples(inverted_df) == [(0, 1, 0, 0), (3, 0, 0, 0)]


def test_feature_matrix_reports_missing_columns(train):
    matrix = prepare_features(train, FeatureSpec(count=["c"], scaling="standard"), "id")
    with pytest.raises(ValueError, match="lacks the feature columns c"):
        matrix.transform(train.drop("c"))


def test_feature_matrix_imputes_and_scales_in_single_lambda(spark):
    one_hot = encoders.OneHotEncoder({"kind": [None, "a"]})
    names = ["x", "flat", *one_hot.names("kind")]
    fill_values, offsets, scales = (
        dict(zip(names, values))
        for values in ((5, 0, 0, 0), (1, 7, 0.5, 0), (2, 0, 0.5, 4))
    )
    steps = [scalers.Imputer(fill_values), scalers.Scaler(offsets, scales)]
    rows = [
        (0, 3.0, 1, "a"),
        (1, None, None, None),
        (2, math.nan, 2, "b"),
        (3, -math.inf, 2, "a"),
    ]
    df = literal_table(spark, rows, "id int, x double, flat int, kind string")
    encoded_df = FeatureMatrix("id", names[:2], [], one_hot, steps).transform(df)
    actual = [row.features for row in encoded_df.orderBy("id").collect()]
    assert actual == [[1, 0, -1, 0.25], [2, 0, 1, 0], [2, 0, -1, 0], [2, 0, -1, 0.25]]
    assert (
        encoded_df._jdf.queryExecution().analyzed().toString().count("lambdafunction")
        == 1
    )
