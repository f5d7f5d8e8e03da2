"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import itertools
import os
import random
import string
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from assayer.llm import bpe
from assayer.llm.bpe import BpeTokenizer, Vocabulary, decode_ids, encode_texts
from assayer.llm.queries import token_round_trip
from tests.helpers import get_physical_plan, table, collect_sorted_tuples
from tests.llm.corpora import documents, sort_rows, make_random_text


def make_tiktoken_encoder(vocabulary: Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    encoding_kwargs = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **encoding_kwargs).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary)


@pytest.fixture(scope="module")
def coder(vocabulary) -> BpeTokenizer:
    return BpeTokenizer(vocabulary)


def test_query_matches_tiktoken(spark, data_root, expected_ids):
    expected = []
    for doc in table(data_root / "sf0.01", "documents").itertuples():
        ids = expected_ids(doc.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_tuples(
        token_round_trip(spark, str(data_root / "sf0.01"))
    ) == sorted(expected)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"])), max_size=20))
def test_arbitrary_text_matches_tiktoken_and_round_trips(coder, expected_ids, texts):
    ids = coder.encode(texts)
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert coder.decode(ids) == [text.encode() for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_long_words_and_whitespace_match_tiktoken(name):
    vocabulary = Vocabulary.read(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
    )
    rng = random.Random(1)
    alphabets = (
        "ab",
        "acgt",
        "01",
        "=-",
        " \n",
        "éß",
        "漢字かな",
        string.ascii_lowercase,
    )
    texts = ["".join(rng.choices(alphabet, k=3000)) for alphabet in alphabets]
    texts += [unit * 50_001 for unit in ("a", "ha", "0", "=", " ", "😀")]
    texts += [
        f"a{chr(n) * 2}b {chr(n)}1"
        for n in range(0x3001)
        if n < 256 or chr(n).isspace()
    ]
    assert BpeTokenizer(vocabulary).encode(texts).to_pylist() == list(
        map(make_tiktoken_encoder(vocabulary), texts)
    )


@pytest.mark.parametrize("seed", range(6))
def test_arbitrary_merge_ranks_match_tiktoken_across_word_lengths(seed):
    rng = random.Random(seed)
    candidate_tokens = [
        bytes(ngram)
        for size in (2, 3, 4, 5)
        for ngram in itertools.product(b"ab", repeat=size)
    ]
    merged_tokens = rng.sample(candidate_tokens, 45) if seed else [b"aba", b"ab"]
    vocabulary = Vocabulary((*(bytes([byte]) for byte in range(256)), *merged_tokens))
    texts = ["ab" * 32, "ab" * 33, "a" * 99]
    texts += ["".join(rng.choices("ab", k=rng.randint(6, 130))) for _ in range(40)]
    assert BpeTokenizer(vocabulary).encode(texts).to_pylist() == list(
        map(make_tiktoken_encoder(vocabulary), texts)
    )


def test_word_cache_eviction_does_not_change_ids(coder, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED_WORDS", 10)
    for text in (
        make_random_text(30, 1),
        make_random_text(5, 2),
        make_random_text(40, 1),
    ):
        assert coder.encode([text]).to_pylist() == [expected_ids(text)]


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    rows = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|>\0"),
        (None, "it's"),
        (4, "twice"),
        (4, "twice"),
    ]
    rows.append((5, make_random_text(200_000, 1)))
    encoded_df = encode_texts(documents(spark, rows), vocabulary)
    assert collect_sorted_tuples(encoded_df) == sort_rows(
        (doc_id, expected_ids(text or "")) for doc_id, text in rows
    )
    decoded_rows = collect_sorted_tuples(decode_ids(encoded_df, vocabulary))
    assert decoded_rows == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_encoding_replaces_invalid_utf8_and_avoids_shuffle(spark, vocabulary):
    docs_df = spark.sql("select 1 as doc_id, cast(x'61ff' as string) as text")
    encoded_df = encode_texts(docs_df, vocabulary, decode=True)
    assert encoded_df.first().decoded == "a\ufffd".encode()
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_decode_rejects_unknown_ids(coder):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        coder.decode(pa.array([[1, 60_000]], pa.list_(pa.int32())))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary).count()
        == 0
    )
