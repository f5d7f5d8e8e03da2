"""Tests for parallel reads of CSV files with multiline values. All test data is synthetic."""

import random

import pytest

from assayer.plans.tweets.corpus import load_raw_tweets, tweet_dedupe
from assayer.sources.delimited import read_delimited
from assayer.sources.records import split_records
from tests.helpers import report, collect_sorted_tuples

CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\n\n",
    "\r\n",
    "\\",
    " ",
    "é😀",
    "\uffff",
    "a,b\n",
    '1,"x"\n',
    "w",
]


def record(*values: str | None, ending: str = "\n") -> str:
    def format_field(value: str | None) -> str:
        is_plain = value is None or value and not set(value) & set(',"\r\n')
        return value or "" if is_plain else '"' + value.replace('"', '""') + '"'

    return ",".join(map(format_field, values)) + ending


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_preserves_record_order_across_split_boundaries(
    spark, tmp_path, setting, ending
):
    rng = random.Random(ending)
    texts = [
        None,
        "",
        *("".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(1, 9))) for _ in range(300)),
    ]
    rows = [(rng.choice(texts), rng.choice(texts)) for _ in range(900)]
    # One value spans several byte ranges that contain no quotes and look like CSV records.
    rows[400], rows[401] = ("a,b\n" * 5000, "after"), (None, None)
    for filename, file_rows in (
        ("1.csv", rows[:800]),
        ("2.csv", []),
        ("3.csv", rows[800:]),
    ):
        lines = [record(*row, ending=ending) for row in [("a", "b"), *file_rows]]
        content = "".join([*lines[:50], ending, *lines[50:]]).removesuffix(ending)
        (tmp_path / filename).write_bytes(b"\xef\xbb\xbf" + content.encode())
    setting("spark.sql.files.maxPartitionBytes", 6007)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    loaded_df = read_delimited(
        spark, str(tmp_path), schema="a string, b string", number="n"
    )
    actual_rows = collect_sorted_tuples(
        loaded_df.selectExpr("*", "spark_partition_id()")
    )
    assert [row[:3] for row in actual_rows] == [
        (n, *row) for n, row in enumerate(rows, start=1)
    ]
    assert len({row[3] for row in actual_rows}) > 6


def test_infers_schema_with_multiline_values(spark, tmp_path, as_if_huge):
    (tmp_path / "a.csv").write_text('id;text\n1;"x\ny"\n2;z\n')
    assert collect_sorted_tuples(read_delimited(spark, str(tmp_path), ";")) == [
        (1, "x\ny"),
        (2, "z"),
    ]


def test_detects_unescaped_quote_without_merging_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n5" disk,x\n"two\nlines",y\n3" nail,z\n')
    assert split_records(spark, str(tmp_path), "a,b", ",") is None
    loaded_df = read_delimited(
        spark, str(tmp_path), schema="a string, b string", number="n"
    )
    assert collect_sorted_tuples(loaded_df) == [
        (1, '5" disk', "x"),
        (2, "two\nlines", "y"),
        (3, '3" nail', "z"),
    ]


@pytest.mark.parametrize("count", [0, 6])
def test_loads_tweets_without_unique_key_into_data_directory(spark, tmp_path, count):
    header = record("tweet_id", "tweet_text", "label")
    texts = [None, "", "None", None, "", ""][:count]
    (tmp_path / "raw.csv").write_text(
        header + "".join(record(header, t, None) for t in texts)
    )
    loaded_df = load_raw_tweets(spark, str(tmp_path / "raw.csv"), str(tmp_path))
    first_occurrence_ids = [1, 2, 3, 1, 2, 2]
    assert collect_sorted_tuples(loaded_df) == [
        (n + 1, header, t, None, first_occurrence_ids[n]) for n, t in enumerate(texts)
    ]
    assert list(report(tmp_path, "records").values()) == [count, count // 2, count // 3]
    assert tweet_dedupe(spark, str(tmp_path)).count() == count // 2
