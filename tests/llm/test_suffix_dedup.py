"""Tests for substring deduplication against a brute-force reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from assayer.llm import suffix_dedup
from assayer.llm.queries import repeated_passages
from assayer.llm.suffix_dedup import remove_duplicate_substrings
from assayer.llm.suffixes import multikey_quicksort
from tests.helpers import table, collect_sorted_tuples
from tests.llm.corpora import documents, sort_rows, make_random_text


def brute_force_suffix_dedup(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in sort_rows(rows)]
    first_doc_ids, results = {}, []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for offset in range(0 if doc_id is None else len(text) - length + 1):
            if (
                first_doc_ids.setdefault(text[offset : offset + length], doc_id)
                < doc_id
            ):
                duplicate_mask[offset : offset + length] = b"x" * length
        spans = [run.span() for run in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    b
                    for b, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return sort_rows(results)


def run_suffix_dedup(spark, rows: list[tuple], length: int, **kwargs) -> list[tuple]:
    result = remove_duplicate_substrings(
        documents(spark, rows), length, **kwargs
    ).collect()
    return sort_rows(
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in result
    )


@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 1, 255]), min_size=19, max_size=19),
        min_size=1,
    )
)
def test_multikey_quicksort_ranks_match_builtin_sort(strings):
    ranks = multikey_quicksort(
        np.array(strings, np.uint8), np.zeros(len(strings), np.int64)
    )
    assert ranks.tolist() == [sorted(strings).index(string) for string in strings]


def test_repeated_passages_matches_brute_force(spark, data_root):
    docs = table(data_root / "sf0.01", "documents")
    sizes = dict(zip(docs.doc_id, (len(text.encode()) for text in docs.text)))
    expected = [
        (
            n,
            sizes[n],
            sizes[n] - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for n, spans, deduped in brute_force_suffix_dedup(
            list(zip(docs.doc_id, docs.text)), 50
        )
    ]
    assert (
        collect_sorted_tuples(repeated_passages(spark, str(data_root / "sf0.01")))
        == expected
    )


def make_overlapping_docs(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    fragments = [
        "a" * 30,
        "ab" * 12,
        "\0" * 20,
        "é" * 9,
        make_random_text(8, 1),
        make_random_text(3, 2),
        "b",
        "c",
        "d",
    ]
    rows = [
        (n - 50, "".join(rng.choices(fragments, k=rng.randint(0, 14))))
        for n in range(150)
    ]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("length", [1, 7, 16, 50])
def test_finds_duplicates_across_bucket_boundaries(spark, length):
    rows = make_overlapping_docs(length)
    bucket_size = 150 if length == 50 else 1200
    assert run_suffix_dedup(
        spark, rows, length, bucket_suffixes=bucket_size
    ) == brute_force_suffix_dedup(rows, length)


@pytest.mark.parametrize("fan_out", [2, 5])
def test_multi_level_shuffle_matches_brute_force(
    spark, as_if_huge, monkeypatch, fan_out
):
    monkeypatch.setattr(suffix_dedup, "BUCKETS_PER_LANE", 2)
    monkeypatch.setattr(suffix_dedup, "MAX_TASKS", 7)
    send_calls, original_send = [], suffix_dedup._send
    monkeypatch.setattr(
        suffix_dedup,
        "_send",
        lambda *args: send_calls.append(1) or original_send(*args),
    )
    rows = make_overlapping_docs(fan_out) + [
        (200 + n, make_random_text(30, 3)) for n in range(75)
    ]
    assert run_suffix_dedup(
        spark, rows, 50, bucket_suffixes=64, fan_out=fan_out
    ) == brute_force_suffix_dedup(rows, 50)
    assert len(send_calls) >= 3


def test_shuffle_plan_minimizes_levels_with_uniform_fan_out():
    plans = [
        suffix_dedup._plan_shuffle_levels(buckets, 100)
        for buckets in (1, 100, 101, 10_000, 10_001)
    ]
    assert plans == [(1, 1), (1, 100), (2, 11), (2, 100), (3, 22)]


def test_edge_case_rows(spark, either_size):
    passage = make_random_text(30, 1)
    long_text = make_random_text(60_000, 2)
    rows = [
        *[
            (1, passage + passage),
            (1, passage + passage),
            (1, "x" + passage),
            (None, passage),
        ],
        *[(2, None), (3, ""), (4, passage[:49]), (5, passage[:50])],
        *[(6, "!" + passage), (6, make_random_text(40, 3))],
        *[
            (7, long_text),
            (8, long_text[:200_000] + "?" + long_text[200_000:]),
            (9, "z" * 70_000),
            (10, "z" * 51),
        ],
    ]
    assert run_suffix_dedup(spark, rows, 50) == brute_force_suffix_dedup(rows, 50)


def test_matches_do_not_cross_document_boundaries(spark):
    text = make_random_text(20, 1)[:60]
    rows = [(1, text[:30]), (2, text[30:]), (3, text)]
    assert (
        not remove_duplicate_substrings(documents(spark, rows).coalesce(1))
        .filter("size(spans) > 0")
        .count()
    )


def test_empty_input_returns_no_rows(spark):
    assert run_suffix_dedup(spark, [], 50) == []
