"""Tests for exact deduplication and the extendible hashing directory."""

import pytest
from pyspark.sql.functions import shiftleft, xxhash64

from assayer.llm.exact_dedup import (
    build_directory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from assayer.llm.queries import exact_copies
from assayer.llm.sql import EXACT_DUPLICATES_SQL
from tests.helpers import assert_same_rows, run_sql, collect_sorted_tuples
from tests.llm.corpora import documents, make_random_text

LONG_TEXT = make_random_text(200_000, 1)
EDGE_CASE_ROWS = [
    *[(1, "a"), (2, "a"), (2, "a"), (3, "A"), (3, "a "), (4, None), (5, "")],
    *[
        (None, "a"),
        (None, "lone"),
        (6, LONG_TEXT),
        (7, LONG_TEXT),
        (8, LONG_TEXT + "!"),
    ],
]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        exact_copies(spark, data_dir), run_sql(EXACT_DUPLICATES_SQL, data_dir)
    )


def test_directory_splits_only_buckets_over_capacity():
    directory = build_directory([1, 1, 1, 1, 4, 4, 9, 1], capacity=8)
    buckets = [(bucket.prefix, bucket.depth) for bucket in directory]
    assert buckets == [(0, 1)] * 4 + [(2, 2)] * 2 + [(6, 3), (7, 3)]
    assert len(build_directory([1] * 8, capacity=4)) == 2


def test_edge_case_rows(spark):
    result_df = find_exact_duplicates(documents(spark, EDGE_CASE_ROWS)).drop(
        "text_hash"
    )
    assert collect_sorted_tuples(result_df) == [
        (None, None, 1, True),
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (2, 2, 4, True),
        (3, 3, 1, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
    ]


def test_deduplication_keeps_one_full_row_per_text(spark, either_size):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id")) == [
        (None,),
        (2,),
        (3,),
        (3,),
        (5,),
        (7,),
        (8,),
    ]


@pytest.mark.parametrize("key_bits", [2, 64])
def test_skew_and_hash_collisions_do_not_merge_groups(spark, key_bits):
    texts = [make_random_text(100, 0 if n % 3 == 0 else n % 400) for n in range(1500)]
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts)),
        bucket_bytes=50_000,
        fingerprint=lambda text: shiftleft(xxhash64(text), 64 - key_bits),
    )
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    expected = [
        (doc_id, max_id_by_text[text], texts.count(text))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(result_df.select("doc_id", "keep_id", "group_size"))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
