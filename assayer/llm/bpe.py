"""Byte-level BPE, implemented as recursive queries that each task runs in an embedded DuckDB.

Each task pre-tokenizes its texts into words and encodes every distinct word once. Uncached words
are expanded to one row per byte, with its token and position. Adjacent pairs are joined to the
merge table, and each word's leftmost lowest-rank pair is merged until no merges remain. Decoding
is an ordered aggregation. No shuffle is required.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from assayer.batches import batch_slices
from assayer.llm.corpus import doc_id, map_texts, text_string

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Limit the vocabulary size because it is serialized into the task closure.
MAX_TOKENS = 1 << 20
MAX_REMEMBERED_WORDS = 500_000
# Use large batches to amortize the recursive query's fixed cost per iteration.
ENCODE_BATCH_BYTES = 4 << 20
DECODE_BATCH_TOKENS = 1 << 18
DECODE_BATCH_TEXTS = 256
# Both merge queries produce the same tokens; MERGE_REPEATS_SQL is faster above this word length.
LONG_WORD_BYTES = 64

# Each row holds a token, its byte offsets ``start`` and ``stop``, and the ``next`` token.
# When a pair is merged, its second row is extended to span both and its first row is dropped.
MERGE_LEFTMOST_SQL = """
WITH RECURSIVE state AS (
    SELECT word, start, start + 1 AS stop, token, next, false AS settled FROM symbols
    UNION ALL (
        WITH lowest AS (
            SELECT word, min(merged::BIGINT << 32 | start) AS choice,
                arg_min(stop, merged::BIGINT << 32 | start) AS middle
            FROM state JOIN merges ON head = token AND tail = next GROUP BY word
        ),
        chosen AS (
            SELECT word, (choice >> 32)::INT AS merged, (choice & 4294967295)::INT AS first, middle
            FROM lowest
        )
        SELECT word, if(start = middle, first, start), stop, if(start = middle, merged, token),
            if(stop = first, merged, next), merged IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT settled AND start IS DISTINCT FROM first
    )
)
SELECT start, token FROM state WHERE settled
"""

# Applies the same merges in fewer iterations, avoiding runtime quadratic in word length. Each
# iteration merges occurrences of the lowest-rank pair from left to right, skipping every other one
# where they overlap, and stops once a merge forms an even lower-rank pair with an adjacent token.
MERGE_REPEATS_SQL = """
WITH RECURSIVE state AS (
    SELECT word, start, start + 1 AS stop, token, false AS settled FROM symbols
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT a.word, a.start, b.start AS middle, b.stop, merged
            FROM state a
            JOIN state b ON b.start = a.stop AND b.word = a.word
            JOIN merges ON head = a.token AND tail = b.token
        ),
        lowest AS MATERIALIZED (SELECT word, min(merged) AS merged FROM pairs GROUP BY word),
        repeats AS (
            SELECT *, row_number() OVER along AS nth,
                start IS DISTINCT FROM lag(middle) OVER along AS is_apart
            FROM pairs JOIN lowest USING (word, merged) WINDOW along AS (ORDER BY start)
        ),
        due AS MATERIALIZED (
            FROM repeats QUALIFY (nth - max(nth) FILTER (is_apart) OVER (ORDER BY start)) % 2 = 0
        ),
        made AS (
            SELECT due.word, due.start, due.merged AS rank,
                coalesce(twin.merged, earlier.token) AS head, due.merged AS tail
            FROM due
            JOIN state earlier ON earlier.stop = due.start AND earlier.word = due.word
            LEFT JOIN due twin ON twin.stop = due.start
            UNION ALL
            SELECT due.word, due.start, merged, merged, later.token
            FROM due JOIN state later ON later.start = due.stop AND later.word = due.word
        ),
        halts AS (
            SELECT word, min(start) AS halt
            FROM made JOIN undercuts USING (head, tail) WHERE merged < rank GROUP BY word
        ),
        chosen AS MATERIALIZED (
            FROM due LEFT JOIN halts USING (word) WHERE halt IS NULL OR start <= halt
        )
        SELECT state.word, state.start, coalesce(chosen.stop, state.stop),
            coalesce(chosen.merged, token), lowest.word IS NULL
        FROM state
        LEFT JOIN lowest ON lowest.word = state.word
        LEFT JOIN chosen ON chosen.start = state.start
        ANTI JOIN chosen absorbed ON absorbed.middle = state.start
        WHERE NOT settled
    )
)
SELECT start, token FROM state WHERE settled
"""

DECODE_TOKENS_SQL = """
SELECT unhex(string_agg(spelling, '' ORDER BY position)) FROM encoded JOIN vocabulary USING (token)
"""


@dataclass(frozen=True)
class Vocabulary:
    """A trained byte-level BPE vocabulary: tokens in rank order and a pre-tokenization pattern."""

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if len(self.tokens) > MAX_TOKENS:
            raise ValueError(f"expected at most {MAX_TOKENS} tokens")
        if sum(len(token) == 1 for token in set(self.tokens)) < 256:
            raise ValueError("a byte-level vocabulary has a token for every byte")

    @classmethod
    def read(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a tiktoken rank file, defaulting to ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``.

        The file only needs to exist on the driver.
        """
        ranks_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        )
        entries = map(bytes.split, ranks_path.read_bytes().splitlines())
        tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
        return cls(tuple(tokens[rank] for rank in range(len(tokens))), pattern)

    def merges(self) -> pa.Table:
        """Build the merge table of all token pairs whose concatenation is also a token."""
        ranks = {token: rank for rank, token in enumerate(self.tokens)}
        rows = [
            (ranks[token[:split_index]], ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        ]
        columns = np.array(rows, np.int32).reshape(-1, 3).T
        return pa.table(list(columns), names=["head", "tail", "merged"])


class BpeTokenizer:
    """Task-local BPE encoder and decoder with a lazily opened DuckDB connection."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = vocabulary.tokens
        self._pattern = regex.compile(vocabulary.pattern)
        self._merges = vocabulary.merges()
        self._spellings = pa.array([token.hex() for token in tokens])
        self._sizes = np.array([len(token) for token in tokens], np.int32)
        self._byte_tokens = np.array(
            [tokens.index(bytes([byte])) for byte in range(256)], np.int32
        )
        self._inside_token = np.zeros((256, 256), bool)
        for pair in {pair for token in tokens for pair in zip(token, token[1:])}:
            self._inside_token[pair] = True
        self._forget()

    def _forget(self) -> None:
        self._words, self._encoded = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        conn = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        ranks = np.arange(len(self._spellings), dtype=np.int32)
        vocabulary = pa.table({"token": ranks, "spelling": self._spellings})
        conn.from_arrow(vocabulary).create("vocabulary")
        conn.from_arrow(self._merges).create("merges")
        conn.sql("FROM merges WHERE merged < greatest(head, tail)").create("undercuts")
        return conn

    def _contract(self, words: Sequence[bytes]) -> pa.ListArray:
        """Apply BPE merges and return the token IDs for each word."""
        data = np.frombuffer(b"".join(words), np.uint8)
        word_offsets = np.cumsum([0, *map(len, words)])
        # Bytes that are never adjacent within a token cannot merge, so split words there too.
        is_word_start = ~self._inside_token[np.roll(data, 1), data]
        is_word_start[word_offsets[:-1]] = True
        word_ids = np.cumsum(is_word_start, dtype=np.int32)
        tokens = self._byte_tokens[data]
        symbols = {
            "word": word_ids,
            "start": np.arange(len(data), dtype=np.int32),
            "token": tokens,
            "next": np.roll(np.where(is_word_start, -1, tokens), -1),
        }
        is_long = np.bincount(word_ids)[word_ids] > LONG_WORD_BYTES
        token_by_offset = np.full_like(tokens, -1)
        for query, mask in (
            (MERGE_LEFTMOST_SQL, ~is_long),
            (MERGE_REPEATS_SQL, is_long),
        ):
            if mask.any():
                self._database.register("symbols", pa.table(symbols).filter(mask))
                result = self._database.execute(query).fetchnumpy()
                token_by_offset[result["start"]] = result["token"]
        starts = np.flatnonzero(token_by_offset >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, word_offsets), token_by_offset[starts]
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        words_per_text = [
            pa.array(self._pattern.findall(t, concurrent=False), pa.binary())
            for t in texts
        ]
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget()
        # Dictionary indices are assigned in first-seen order, so cached words keep their indices.
        num_cached = len(self._words)
        words = pa.concat_arrays([self._words, *words_per_text]).dictionary_encode()
        new_ids = self._contract(
            words.dictionary[num_cached:].to_numpy(zero_copy_only=False)
        )
        self._words, self._encoded = words.dictionary, pa.concat_arrays(
            [self._encoded, new_ids]
        )
        ids = self._encoded.take(words.indices[num_cached:])
        offsets = ids.offsets.take(np.cumsum([0, *map(len, words_per_text)]))
        return pa.ListArray.from_arrays(offsets, ids.values)

    def _join(self, tokens: np.ndarray) -> bytes:
        positions = np.arange(len(tokens), dtype=np.int32)
        self._database.register(
            "encoded", pa.table({"position": positions, "token": tokens})
        )
        return self._database.execute(DECODE_TOKENS_SQL).fetchall()[0][0]

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of token IDs to bytes."""
        tokens = ids.flatten().fill_null(-1).to_numpy()
        if ((tokens < 0) | (tokens >= len(self._sizes))).any():
            raise ValueError("a token id is not in the vocabulary")
        chunks = batch_slices(len(tokens), DECODE_BATCH_TOKENS)
        decoded = b"".join(self._join(tokens[chunk]) for chunk in chunks)
        token_offsets = np.cumsum([0, *ids.value_lengths().to_numpy()])
        byte_offsets = np.append(0, np.cumsum(self._sizes[tokens]))[token_offsets]
        return [decoded[start:end] for start, end in pairwise(byte_offsets)]


def encode_texts(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Encode each text to the same token IDs as tiktoken, without special tokens.

    Returns one row per input row with ``doc_id`` and ``ids``. ``ids`` is an array or, if
    ``packed``, little-endian uint32 bytes as stored in training shards. If ``decode`` is set, the
    same task also decodes the IDs into a binary ``decoded`` column.

    Null and empty texts produce no IDs, and invalid UTF-8 is replaced with U+FFFD. Long texts and
    words are not truncated, and ties between pairs are resolved leftmost first. Duplicate rows are
    preserved, other columns are ignored, and empty input produces an empty DataFrame.
    """
    tokenizer = BpeTokenizer(vocabulary)

    def encode_batch(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts.to_pylist())
        output_ids = (
            [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
            if packed
            else ids
        )
        return [output_ids, tokenizer.decode(ids)] if decode else [output_ids]

    output_schema = (
        "ids binary" if packed else "ids array<int>"
    ) + ", decoded binary" * decode
    return map_texts(
        docs_df.select(doc_id(), text_string()),
        encode_batch,
        output_schema,
        ENCODE_BATCH_BYTES,
    )


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, decoded)`` rows.

    Null or empty lists decode to empty bytes. A null or out-of-vocabulary ID raises an error.
    """
    tokenizer = BpeTokenizer(vocabulary)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[rows] for rows in batch_slices(len(batch), DECODE_BATCH_TEXTS)
            ):
                decoded = tokenizer.decode(chunk["ids"])
                yield pa.record_batch({"doc_id": chunk["doc_id"], "decoded": decoded})

    ids = coalesce("ids", array()).cast("array<int>").alias("ids")
    return encoded_df.select(doc_id(), ids).mapInArrow(
        decode_partition, "doc_id bigint, decoded binary"
    )
