"""Cross-document substring deduplication using a distributed suffix array.

Sampled splitters range-partition the suffixes into equal-sized buckets; even the duplicates of a
single passage are spread over as many buckets as needed. Each task sorts one bucket and finds the
duplicate substrings within it. The few substrings that could also occur beyond either bucket
boundary are deferred and resolved across buckets with a grouped minimum.

Suffixes are shuffled in compressed blocks, one per destination. To keep blocks large, a task writes
to a bounded number of bucket *ranges*, which are repartitioned until each is a single bucket. A
range's splitters are shuffled with its blocks, so no process holds all splitters and bucket size is
independent of corpus size.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    expr,
    octet_length,
    spark_partition_id,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.llm.corpus import (
    doc_id,
    with_join_hint,
    text_bytes,
    text_hash,
    slice_text_batches,
    checkpoint_to_parquet,
)
from assayer.llm.suffixes import (
    SuffixLayout,
    SortedStrings,
    Suffixes,
    common_prefix_lengths,
)
from assayer.operators.ordering import with_row_number
from assayer.runtime import collect_bounded, get_shuffle_partitions
from assayer.sizes import row_count, store

SAMPLES_PER_BUCKET = 64
BUFFERED_SUFFIXES = 400_000
# Repartitioning a range uses one task (a lane) per this many buckets.
BUCKETS_PER_LANE = 16
# Above this limit, a task processes several buckets or lanes sequentially.
MAX_TASKS = 1 << 17
BLOCKS_SCHEMA = "range bigint, heads binary, text binary"
# ``string`` is null for a confirmed duplicate span; otherwise it holds the unresolved substring.
FINDINGS_SCHEMA = "doc_id bigint, variant bigint, start int, end int, string binary"
RESULT_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_bytes bigint,"
    " spans array<struct<start: int, end: int>>, kept binary"
)


def _with_variants(docs: DataFrame) -> DataFrame:
    """Add a ``variant`` to distinguish texts sharing an id. Others get 0, which compresses away."""
    texts = docs.select(doc_id(), text_bytes())
    duplicate_ids = store(texts.groupBy("doc_id").count().where("count > 1"))
    variant = when(col("count") > 1, text_hash()).otherwise(0).alias("variant")
    return texts.join(with_join_hint(duplicate_ids), "doc_id", "left").select(
        "doc_id", variant, "text"
    )


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], layout: SuffixLayout
) -> Iterator[Suffixes]:
    for batch in slice_text_batches(batches):
        texts = batch["text"].to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        yield from layout.cut(
            data, bounds, batch["doc_id"].to_numpy(), batch["variant"].to_numpy()
        )


def _compute_splitters(
    texts: DataFrame, layout: SuffixLayout, bucket_suffixes: int
) -> DataFrame:
    """Return a materialised table of the lower-bound ``key`` of each ``bucket`` except bucket 0."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    expected_suffixes = 2 * total_bytes // (layout.before + 2)
    bucket_size = min(
        bucket_suffixes, expected_suffixes // get_shuffle_partitions(texts.sparkSession)
    )
    sample_fraction = SAMPLES_PER_BUCKET / max(bucket_size, SAMPLES_PER_BUCKET)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for suffixes in _extract_suffixes(batches, layout):
            sampled = suffixes.take(rng.random(len(suffixes.heads)) < sample_fraction)
            yield pa.record_batch(
                {"key": pa.array(layout.keys(sampled).tolist(), pa.binary())}
            )

    sample = with_row_number(
        texts.mapInArrow(sample_keys, "key binary").distinct(), ["key"]
    )
    splitters = sample.where(f"position % {SAMPLES_PER_BUCKET} = 0")
    return store(
        splitters.selectExpr(f"position div {SAMPLES_PER_BUCKET} as bucket", "key")
    )


def _partition_suffixes(
    chunks: Iterable[Suffixes],
    layout: SuffixLayout,
    splitters: np.ndarray,
    first_range: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Range-partition suffixes into ``BLOCKS_SCHEMA`` rows, numbered from ``first_range``."""

    def pack_blocks(suffixes: Suffixes) -> pa.RecordBatch:
        range_ids = first_range + np.searchsorted(
            splitters, layout.keys(suffixes), "right"
        )
        order = np.argsort(range_ids, kind="stable")
        nonempty_ranges, starts = np.unique(range_ids[order], return_index=True)
        heads, text = zip(
            *(layout.pack(suffixes.take(idx)) for idx in np.split(order, starts[1:]))
        )
        return pa.record_batch({"range": nonempty_ranges, "heads": heads, "text": text})

    buffer, count = [], 0
    for suffixes in chunks:
        buffer.append(suffixes)
        count += len(suffixes.heads)
        if count >= BUFFERED_SUFFIXES:
            combined = Suffixes.concatenate(buffer)
            buffer = []
            count = 0
            yield pack_blocks(combined)
    if count:
        yield pack_blocks(Suffixes.concatenate(buffer))


def _send(blocks: DataFrame, keys: DataFrame, ranges: int, lanes: int = 1) -> DataFrame:
    """Shuffle each block to one lane of its ``range``, sorted after all ``keys`` of that range."""
    # A retried task may split its blocks differently, but always writes to the same lane.
    assigned_blocks = blocks.withColumn("lane", spark_partition_id() % lanes)
    replicated_keys = keys.selectExpr("*", f"explode(sequence(0, {lanes - 1})) as lane")
    num_partitions = min(ranges * lanes, MAX_TASKS)
    partition_id = expr(f"int((range * {lanes} + lane) % {num_partitions})")
    shuffled = assigned_blocks.unionByName(
        replicated_keys, allowMissingColumns=True
    ).repartitionById(num_partitions, partition_id)
    return shuffled.sortWithinPartitions("range", "lane", asc_nulls_last("key"))


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], layout: SuffixLayout
) -> Iterator[tuple[int, np.ndarray, Iterator[Suffixes]]]:
    """Yield the range id, keys and a suffix iterator for each lane that received blocks."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (range_id, _), lane_rows in groupby(rows, itemgetter("range", "lane")):
        keys = []
        while (row := next(lane_rows, None)) and row["key"] is not None:
            keys.append(row["key"])
        if row:
            chunks = (
                layout.unpack(block["heads"], block["text"])
                for block in chain([row], lane_rows)
            )
            yield range_id, np.array(keys, layout.key_type), chunks


def _repartition_suffixes(
    batches: Iterator[pa.RecordBatch], layout: SuffixLayout, fan_out: int
) -> Iterator[pa.RecordBatch]:
    for range_id, keys, chunks in _unpack_blocks(batches, layout):
        yield from _partition_suffixes(chunks, layout, keys, range_id * fan_out)


def _plan_shuffle_levels(buckets: int, max_fan_out: int) -> tuple[int, int]:
    """Return the fewest shuffle levels that cover all buckets, and the smallest fan-out needed."""
    levels = 1
    while max_fan_out**levels < buckets:
        levels += 1
    return levels, bisect_left(
        range(max_fan_out), buckets, key=lambda fan_out: fan_out**levels
    )


def _shuffle_to_buckets(
    texts: DataFrame, splitters: DataFrame, layout: SuffixLayout, max_fan_out: int
) -> DataFrame:
    """Shuffle all suffixes to their buckets, along with each bucket's boundary keys."""
    num_buckets = row_count(splitters) + 1
    levels, fan_out = _plan_shuffle_levels(num_buckets, max_fan_out)
    range_size = fan_out ** (levels - 1)
    top_splitters = collect_bounded(
        splitters.where(f"bucket % {range_size} = 0"), fan_out, "splitters"
    )
    keys = np.sort(np.array([bytes(row.key) for row in top_splitters], layout.key_type))
    blocks = texts.mapInArrow(
        lambda batches: _partition_suffixes(
            _extract_suffixes(batches, layout), layout, keys
        ),
        BLOCKS_SCHEMA,
    )
    while range_size > 1:
        inner_splitters = splitters.where(
            f"bucket % {range_size // fan_out} = 0 and bucket % {range_size} > 0"
        )
        inner_splitters = inner_splitters.selectExpr(
            f"bucket div {range_size} as range", "key"
        )
        shuffled = _send(
            blocks,
            inner_splitters,
            math.ceil(num_buckets / range_size),
            math.ceil(range_size / BUCKETS_PER_LANE),
        )
        blocks = shuffled.mapInArrow(
            partial(_repartition_suffixes, layout=layout, fan_out=fan_out),
            BLOCKS_SCHEMA,
        )
        range_size //= fan_out
    boundaries = splitters.selectExpr(
        "explode(array(bucket - 1, bucket)) as range", "key"
    )
    return _send(blocks, boundaries, num_buckets)


def _build_findings_batch(
    heads: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    substrings: list[bytes] | None = None,
) -> pa.RecordBatch:
    """Build a ``FINDINGS_SCHEMA`` batch from span offsets relative to the anchors."""
    return pa.record_batch(
        {
            "doc_id": heads["doc_id"],
            "variant": heads["variant"],
            "start": (heads["position"] + start).astype(np.int32),
            "end": (heads["position"] + end).astype(np.int32),
            "string": (
                pa.array(substrings)
                if substrings
                else pa.nulls(len(heads), pa.binary())
            ),
        }
    )


def _search_bucket(
    suffixes: Suffixes, boundaries: np.ndarray, layout: SuffixLayout
) -> Iterator[pa.RecordBatch]:
    """Find a bucket's substrings that occur in an earlier document or need a cross-bucket check."""
    length, anchor = layout.length, layout.before
    forward = SortedStrings(
        suffixes.text[:, anchor:], np.zeros(len(suffixes.heads), np.int64)
    )
    # A substring can occur in another bucket only if its bytes from the anchor prefix a splitter.
    boundary_lcp = np.zeros(len(suffixes.heads), np.int64)
    for boundary in boundaries.view(np.uint8).reshape(-1, length + 8):
        boundary_lcp = np.maximum(
            boundary_lcp,
            common_prefix_lengths(suffixes.text[:, anchor:], boundary[:length]),
        )

    is_candidate = (
        np.maximum(forward.longest_match, boundary_lcp)
        >= length - suffixes.heads["far"]
    )
    if not is_candidate.any():
        return
    (heads, text), boundary_lcp = (
        suffixes.take(is_candidate),
        boundary_lcp[is_candidate],
    )
    forward_rank = forward.place[is_candidate]
    forward_lcp = forward.longest_match[is_candidate]
    backward = SortedStrings(
        text[:, :anchor][:, ::-1], forward.classes(layout.lead)[forward_rank]
    )

    min_left = np.full(len(heads), length)
    max_left = np.full(len(heads), -1)
    for left in range(anchor + 1):
        right = length - left
        has_match = (forward_lcp >= right) & (backward.longest_match >= left)
        covers_offset = (heads["near"] <= left) & (left <= heads["far"])
        indices = np.flatnonzero(covers_offset & (has_match | (boundary_lcp >= right)))
        right_class = forward.classes(right)[forward_rank[indices]]
        left_class = backward.classes(left)[backward.place[indices]]
        substring_keys, substring_ids = np.unique(
            right_class << 32 | left_class, return_inverse=True
        )
        min_doc_ids = np.full(len(substring_keys), np.iinfo(np.int64).max)
        doc_ids = heads["doc_id"][indices]
        np.minimum.at(min_doc_ids, substring_ids, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[substring_ids]

        duplicates = indices[is_duplicate]
        min_left[duplicates], max_left[duplicates] = (
            np.minimum(min_left[duplicates], left),
            left,
        )
        if len(unresolved := indices[~is_duplicate & (boundary_lcp[indices] >= right)]):
            substrings = [
                row.tobytes()
                for row in text[unresolved, anchor - left : anchor + right]
            ]
            yield _build_findings_batch(heads[unresolved], -left, right, substrings)
    # All substrings of a suffix cover its anchor, so its duplicates form a single span.
    has_duplicate = max_left >= 0
    yield _build_findings_batch(
        heads[has_duplicate], -max_left[has_duplicate], length - min_left[has_duplicate]
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch], layout: SuffixLayout
) -> Iterator[pa.RecordBatch]:
    """Search the buckets in a partition, holding one in memory at a time."""
    for _, boundaries, chunks in _unpack_blocks(batches, layout):
        yield from _search_bucket(
            Suffixes.concatenate(list(chunks)), boundaries, layout
        )


def _resolve_boundary_spans(findings: DataFrame) -> DataFrame:
    """Return confirmed spans plus unresolved ones another bucket found in an earlier document."""
    unresolved = findings.where("string is not null")
    min_doc_ids = unresolved.groupBy("string").agg(F.min("doc_id").alias("earliest"))
    duplicates = (
        unresolved.join(min_doc_ids, "string")
        .where("doc_id > earliest")
        .drop("earliest")
    )
    return findings.where("string is null").unionByName(duplicates).drop("string")


def _remove_spans(
    text: bytes, packed_spans: np.ndarray
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge overlapping or adjacent spans and return them with the remaining bytes."""
    packed_spans = np.sort(packed_spans)
    starts, ends = packed_spans >> 32, np.maximum.accumulate(packed_spans & 0xFFFFFFFF)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts, ends = (
        starts[np.append(0, gaps + 1)].tolist(),
        ends[np.append(gaps, -1)].tolist(),
    )
    remaining = b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return list(zip(starts, ends)), remaining


def _remove_repeated_spans(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    packed_span = expr("shiftleft(bigint(start), 32) | end")
    doc_spans = duplicates.groupBy("doc_id", "variant").agg(
        collect_list(packed_span).alias("marks")
    )
    texts_with_spans = texts.join(
        doc_spans.hint("merge"), ["doc_id", "variant"], "left"
    ).select(
        "doc_id", text_hash(), octet_length("text").cast("bigint"), "marks", "text"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(RESULT_SCHEMA))

    def strip_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            results = [
                (
                    _remove_spans(text, spans.values.to_numpy())
                    if spans.is_valid
                    else ([], text)
                )
                for text, spans in zip(batch["text"].to_pylist(), batch["marks"])
            ]
            yield pa.record_batch(
                [*batch.columns[:3], *zip(*results)], schema=arrow_schema
            )

    return texts_with_spans.mapInArrow(strip_spans, RESULT_SCHEMA)


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    *,
    bucket_suffixes: int = 250_000,
    fan_out: int = 1 << 17,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs under a smaller ``doc_id``.

    The result is exact. Substrings never span documents and are matched against the original input,
    so the first document containing a passage keeps every occurrence of it. Returns one row per
    input row: ``doc_id``, ``text_hash``, ``n_bytes``, the maximal removed ``spans`` as byte offsets
    and the ``kept`` bytes, which may be split mid-character. Each task sorts about
    ``bucket_suffixes`` suffixes, at roughly 500 bytes of memory each. Suffixes are shuffled once
    for up to ``fan_out`` buckets, twice for up to its square, and so on. An extra shuffle is only
    worthwhile when blocks would otherwise shrink to a few suffixes.

    A null text is treated as empty, and a text shorter than ``length`` is unchanged. Rows with the
    same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Suffixes of a very long text are extracted in chunks. Other columns are ignored, and
    empty input produces empty output.
    """
    if not 0 < length < 1 << 14:
        raise ValueError("length must be between 1 and 16383 bytes")
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    layout = SuffixLayout(length)
    texts = _with_variants(docs)
    texts_with_id = texts.where("doc_id is not null")
    buckets = _shuffle_to_buckets(
        texts_with_id,
        _compute_splitters(texts_with_id, layout, bucket_suffixes),
        layout,
        fan_out,
    )
    bucket_findings = buckets.mapInArrow(
        partial(_search_partition, layout=layout), FINDINGS_SCHEMA
    )
    findings = checkpoint_to_parquet(bucket_findings, "repeats")
    return _remove_repeated_spans(texts, _resolve_boundary_spans(findings))
