"""Example-based tests for the column expressions."""

import math
from decimal import Decimal

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, corr, lit

from assayer.functions import fields, text, vectors
from assayer.functions.numbers import finite, ratio
from assayer.functions.randomness import uniform
from assayer.runtime import literal_table

# Each case is (column data type, expression over column x, list of (input, expected) pairs).
CASES = {
    "amounts": (
        "string",
        fields.parse_amount,
        [("1234,56", Decimal("1234.56")), ("12,5", Decimal("12.50")), ("7", Decimal(7))]
        + [
            (invalid, None)
            for invalid in (
                "x",
                "",
                None,
                "-1",
                "1,",
                "1,234",
                "1.5",
                " 1",
                "1\n",
                "9" * 17,
            )
        ],
    ),
    "codes": (
        "string",
        lambda x: fields.map_codes(x, {"P": 1, None: 0}),
        [("P", 1), (None, 0), ("p", None), ("P ", None)],
    ),
    "day gaps": (
        "int",
        lambda x: fields.days_between(lit(20170301), x),
        [
            (20170227, -2),
            (20160229, -366),
            (20170229, None),
            (20171301, None),
            (170301, None),
        ],
    ),
    "month gaps": (
        "int",
        lambda x: fields.month_diff(lit(201611), x),
        [(201802, 15), (201610, -1), (201699, 88), (None, None)],
    ),
    "ages": (
        "int",
        lambda x: fields.age_at(x, 2017, absolute=True),
        [(1980, 37), (2049, 32)],
    ),
    "hours": (
        "int",
        lambda x: fields.extract_date_parts(x, x)["hour"],
        [(5, 0), (930, 9), (1745, 17), (2400, 0), (2575, 1), (None, None)],
    ),
    "regions": (
        "int",
        lambda x: fields.postal_region(x, country=lit(1)),
        [(3001, 13), (7, 10)],
    ),
    "areas": (
        "int",
        lambda x: fields.postal_region(x, "prefix"),
        [(3001, 30), (7, 7), (None, None)],
    ),
    "digits": (
        "string",
        fields.code_digits,
        [
            ("#101", [1, 0, 1]),
            ("#1?😀", [1, None, None]),
            ("#", []),
            ("", []),
            (None, None),
        ],
    ),
    "finite": ("double", finite, [(1.5, 1.5), (math.nan, None), (-math.inf, None)]),
    "ratios": ("int", lambda x: ratio(lit(1), x, 0), [(4, 0.25), (0, 0), (None, 0)]),
    "cleaning": (
        "string",
        text.clean_text,
        [
            ("It's #COVID19, don't panic!", "its covid dont panic"),
            ("a-b/c_d é", "ab cd"),
        ],
    ),
    "contractions": (
        "string",
        text.expand_contractions,
        [
            ("it's Ann's, can't", "it is ann ca not"),
            ("I'm 2 sure we'd've", "i am sure we would have"),
        ],
    ),
    "words": (
        "string",
        text.extract_words,
        [("Don't, Zoë 42x", "don't zo x"), ("123", "")],
    ),
    "tokens": (
        "string",
        lambda x: text.tokenize(x, drop=["the"], min_length=3),
        [("the  cat is out", ["cat", "out"]), ("", [])],
    ),
    "ngrams": (
        "array<string>",
        lambda x: text.ngrams(x, 1, 3),
        [
            ([], []),
            (["a"], ["a"]),
            (list("aab"), ["a", "a", "b", "a a", "a b", "a a b"]),
        ],
    ),
    "stems": (
        "string",
        text.file_stem,
        [("a.b.png", "a.b"), ("a", "a"), (".png", ""), ("a.", "a")],
    ),
    "extensions": (
        "string",
        text.file_extension,
        [("a.b.png", "png"), ("a", None), ("a.", "")],
    ),
    "softmax": (
        "array<double>",
        vectors.softmax,
        [([-9e3, -9e3], [0.5, 0.5]), (None, None)],
    ),
    "shares": (
        "array<double>",
        vectors.normalised,
        [([1, 3], [0.25, 0.75]), ([0, 0], [0.5, 0.5])],
    ),
    "medians": (
        "array<double>",
        lambda x: vectors.array_median(x, 4),
        [([10, 1, 3, 2], 2.5)],
    ),
    "winners": (
        "array<double>",
        lambda x: vectors.argmax_label(x, "abc"),
        [([1, 2, 2], "b"), (None, None)],
    ),
    "sparse vectors": (
        "array<struct<index: int, value: double>>",
        lambda x: vectors.sparse_vector(x, 4),
        [([(1, 1 / 3)], SparseVector(4, {1: 1 / 3})), (None, SparseVector(4, {}))],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    data_type, expression, examples = CASES[case]
    df = literal_table(spark, [[value] for value, _ in examples], f"x {data_type}")
    assert [row[0] for row in df.select(expression("x")).collect()] == [
        r for _, r in examples
    ]


def test_uniform_is_evenly_distributed_and_independent_across_seeds(spark):
    samples_df = spark.range(20_000).select(
        "id", uniform(1, "id").alias("a"), uniform(2, "id").alias("b")
    )
    low, high, mean, seed_corr, id_corr = samples_df.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b"), corr("a", "id")
    ).first()
    assert 0 <= low < 0.001 and 0.999 < high < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(seed_corr) < 0.03 and abs(id_corr) < 0.03
