"""Detect benchmark items in a corpus, even with changed numbers, names, units or pronouns.

Items and documents are split into verbatim and template token windows, then joined on the window
hashes. A size-bounded Bloom filter discards nearly all corpus windows on the map side, so the
texts are read once and never shuffled.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    inline,
    least,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
)

from assayer.llm.corpus import (
    doc_id,
    drop_rows,
    map_texts,
    with_join_hint,
    row_key,
    small_batches,
    text_hash,
    text_string,
    checkpoint_to_parquet,
)
from assayer.llm.templates import (
    NAME,
    PRONOUN,
    TYPE_BITS,
    WORD,
    Canonicaliser,
    TokenizedTexts,
)
from assayer.operators.joins import lookup_join
from assayer.sizes import row_count, store

# The Bloom filter has at most 2 ** 22 64-bit words and sets three bits of one word per window.
MAX_FILTER_DEPTH = 22
FILTER_SHIFTS = (0, 6, 12)
WINDOWS_SCHEMA = (
    "windows array<struct<hash: bigint, is_template: boolean, length: int, position: int,"
    " start: int, end: int, slots: array<bigint>>>"
)

# Given the hashes of all windows of one kind and length, returns the start token indices to keep.
WindowSelector = Callable[[TokenizedTexts, int, int, np.ndarray], np.ndarray]


def _build_window_structs(
    tokenized: TokenizedTexts,
    is_template: bool,
    length: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.StructArray:
    """Build a struct per window. Slots pack a token's value above its type bits; words are 0."""
    indices = (starts[:, None] + np.arange(length)).ravel()
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * length
    types = tokenized.types[indices]
    slots = (tokenized.values[indices] << TYPE_BITS | types) * (types != WORD)
    fields = {
        "hash": hashes[starts].view(np.int64),
        "is_template": np.full(len(starts), is_template),
        "length": np.full(len(starts), length),
        "position": starts - np.searchsorted(tokenized.text, tokenized.text[starts]),
        "start": tokenized.starts[starts],
        "end": tokenized.ends[starts + length - 1],
        "slots": pa.ListArray.from_arrays(offsets, slots.view(np.int64)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _extract_windows(
    texts: pa.Array,
    canonicaliser: Canonicaliser,
    lengths: Sequence[Sequence[int]],
    choose: WindowSelector,
) -> list[pa.Array]:
    """Extract each text's selected windows. ``lengths`` holds verbatim, then template lengths."""
    text_index_chunks, window_chunks = [], []
    for is_template, tokenized in enumerate(canonicaliser.read(texts.to_pylist())):
        for length, hashes in tokenized.windows(lengths[is_template]):
            starts = choose(tokenized, is_template, length, hashes)
            starts = starts[
                tokenized.text[starts] == tokenized.text[starts + length - 1]
            ]
            text_index_chunks.append(tokenized.text[starts])
            window_chunks.append(
                _build_window_structs(
                    tokenized, bool(is_template), length, starts, hashes
                )
            )
    text_indices = np.concatenate(text_index_chunks)
    order = np.argsort(text_indices, kind="stable")
    offsets = np.searchsorted(text_indices[order], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return [
        pa.ListArray.from_arrays(offsets, pa.concat_arrays(window_chunks).take(order))
    ]


def _item_windows(
    benchmark: DataFrame, canonicaliser: Canonicaliser, max_lengths: tuple[int, int]
) -> DataFrame:
    """Return all items' verbatim and template windows. An item below the window size yields one."""

    def select_windows(
        tokenized: TokenizedTexts, is_template: int, length: int, hashes: np.ndarray
    ) -> np.ndarray:
        window_lengths = np.minimum(
            np.bincount(tokenized.text), max_lengths[is_template]
        )
        return np.flatnonzero(window_lengths[tokenized.text[: len(hashes)]] == length)

    lengths = [range(1, length + 1) for length in max_lengths]
    extract = partial(
        _extract_windows,
        canonicaliser=canonicaliser,
        lengths=lengths,
        choose=select_windows,
    )
    items = benchmark.select(
        col("item_id").cast("bigint"), text_hash(), text_string()
    ).distinct()
    windows = map_texts(items, extract, WINDOWS_SCHEMA).selectExpr(
        "*", "size(filter(windows, one -> one.is_template)) as in_template"
    )
    # Drop placeholder-only windows, such as a single number: they cannot identify an item.
    word_windows = windows.selectExpr("*", "inline(windows)").filter(
        array_contains("slots", WORD)
    )
    return store(
        word_windows.selectExpr(
            "hash",
            "is_template",
            "length",
            "item_id",
            "text_hash as item_hash",
            "in_template + length - 1 as item_tokens",
            "position as item_position",
            "slots as item_slots",
        )
    )


def _build_bloom_filter(item_windows: DataFrame) -> WindowSelector:
    """Build a selector that keeps all windows with an item's hash, plus a few false positives."""
    depth = min((4 * row_count(item_windows) + 1).bit_length(), MAX_FILTER_DEPTH)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in FILTER_SHIFTS
    )
    word_index = shiftrightunsigned("hash", 64 - depth).alias("word")
    masks = (
        item_windows.groupBy(word_index)
        .agg(bit_or(expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(1 << depth, np.uint64)
    bitset[masks["word"].to_numpy()] = masks["bits"].to_numpy().view(np.uint64)

    def select_candidates(
        _tokenized: TokenizedTexts, _is_template: int, _length: int, hashes: np.ndarray
    ) -> np.ndarray:
        words = bitset.take((hashes >> 64 - depth).view(np.int64))
        is_candidate = np.uint64(1)
        for shift in FILTER_SHIFTS:
            is_candidate = is_candidate & words >> (hashes >> shift & 63)
        return np.flatnonzero(is_candidate)

    return select_candidates


def _merge_window_hits(
    hits: DataFrame, required_tokens: Column, min_tokens: int, min_consistency: float
) -> DataFrame:
    """Merge window hits by document, item and alignment offset, and check slot consistency."""
    offset = (col("position") - col("item_position")).alias("offset")
    positions = expr("sequence(position, position + length - 1) as places")
    tokens = flatten(collect_set(arrays_zip(positions, "item_slots", "slots")))
    aligned = hits.groupBy(
        "row_key", "item_id", "item_hash", "item_tokens", "is_template", offset
    )
    aligned = aligned.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        array_distinct(tokens).alias("tokens"),
    )

    def filter_by_type(predicate: Callable[[Column], Column]) -> Column:
        return F.filter(
            "tokens", lambda token: predicate(token.slots.bitwiseAND(2**TYPE_BITS - 1))
        )

    def is_consistent(slots: Column) -> Column:
        old, new = slots["item_slots"], slots["slots"]
        *value_counts, pair_count = (
            size(array_distinct(c)) for c in (old, new, arrays_zip(old, new))
        )
        return least(*value_counts) >= min_consistency * pair_count

    # Pronouns need not map one-to-one: "her" corresponds to both "him" and "his".
    parameters = filter_by_type(lambda kind: ~kind.isin(WORD, PRONOUN))
    consistent = is_consistent(parameters) & is_consistent(
        filter_by_type(lambda kind: kind == NAME)
    )
    valid = aligned.filter(
        ~col("is_template") | (size("tokens") >= required_tokens) & consistent
    )
    is_weak = (size(filter_by_type(lambda kind: kind == WORD)) < min_tokens).alias(
        "weak"
    )
    match = struct(
        "start", "end", "item_id", col("is_template").alias("reparameterised"), is_weak
    )
    is_primary_match = expr("not is_template or tokens.item_slots != tokens.slots")
    doc_matches = valid.groupBy("row_key").agg(
        collect_set(when(is_primary_match, match)).alias("news"),
        collect_set(when(~is_primary_match, match)).alias("same_slots"),
    )
    # Keep template matches with unchanged slots only if the item was not matched any other way.
    fallback_matches = expr(
        "filter(same_slots, one -> not exists(news, n -> n.item_id <=> one.item_id))"
    )
    return doc_matches.select(
        "row_key", sort_array(concat("news", fallback_matches)).alias("matches")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    template_window: int = 4,
    min_coverage: float = 0.7,
    min_consistency: float = 0.75,
    min_tokens: int = 6,
    canonicaliser: Canonicaliser = Canonicaliser(),
) -> DataFrame:
    """Find the documents that share ``window`` tokens with a benchmark item ``(item_id, text)``.

    A verbatim match requires consecutive tokens, and a shorter item must appear in full. Templates
    are aligned with a document in runs of ``template_window`` tokens, so individual words may
    differ. The runs must cover ``window`` tokens or a ``min_coverage`` fraction of the item, and
    fill its slots consistently: on each side, the ratio of distinct values to distinct (old, new)
    pairs must be at least ``min_consistency``, both overall and for names alone.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``contaminated``, the sorted
    ``item_ids`` and all ``matches``. A match has ``start`` and ``end`` in code points, ``item_id``,
    and a ``reparameterised`` flag. It is ``weak`` if fewer than ``min_tokens`` words match. A match
    with both flags may be coincidental, so it is reported but does not count as contamination.

    Null and empty texts never match, on either side. Very long texts are tokenised in blocks and
    searched in full. Duplicate items count once and duplicate documents get the same result. Other
    columns are ignored. An empty benchmark flags nothing, and empty ``docs`` returns no rows.
    """
    item_windows = _item_windows(benchmark, canonicaliser, (window, template_window))
    window_specs = item_windows.select("is_template", "length").distinct().collect()
    lengths = [
        {n for kind, n in window_specs if kind == is_template} or {window}
        for is_template in (False, True)
    ]
    extract = partial(
        _extract_windows,
        canonicaliser=canonicaliser,
        lengths=lengths,
        choose=_build_bloom_filter(item_windows),
    )
    texts = docs.select(doc_id(), text_hash(), text_string())
    with small_batches(docs.sparkSession):
        scanned = checkpoint_to_parquet(
            map_texts(texts, extract, WINDOWS_SCHEMA), "windows"
        )

    doc_windows = scanned.select(row_key(), inline("windows"))
    hits = lookup_join(
        doc_windows,
        item_windows,
        ["hash", "is_template", "length"],
        ["row_key"],
        "inner",
    )
    required_tokens = least(lit(window), min_coverage * col("item_tokens"))
    matches = store(
        _merge_window_hits(hits, required_tokens, min_tokens, min_consistency)
    )
    result = scanned.select("doc_id", "text_hash", row_key()).join(
        with_join_hint(matches), "row_key", "left"
    )
    result = result.withColumn("matches", coalesce("matches", array()))
    leaked_item_ids = expr(
        "filter(matches, one -> not (one.weak and one.reparameterised)).item_id"
    )
    return result.select(
        "doc_id",
        "text_hash",
        (size(leaked_item_ids) > 0).alias("contaminated"),
        sort_array(array_distinct(leaked_item_ids)).alias("item_ids"),
        "matches",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated."""
    return drop_rows(
        docs, find_contamination(docs, benchmark, **settings).filter("contaminated")
    )
