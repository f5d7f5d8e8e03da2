"""Exact deduplication using an extendible hash index in shared storage.

The leading bits of a text's hash select a directory slot, which points to a bucket. Each bucket
covers a hash range and is processed by one task, which chains entries with equal hashes and
compares their bytes. Splitting cannot fix skew caused by a single text, so such a bucket gets
overflow pages with one task each, and only their chain heads are compared afterwards.

Documents are processed entirely with built-in DataFrame operations.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    expr,
    from_json,
    lit,
    octet_length,
    pmod,
    posexplode,
    rank,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from assayer.llm.corpus import (
    doc_id,
    select_kept_rows,
    text_bytes,
    text_hash,
    checkpoint_to_parquet,
)
from assayer.runtime import checkpoint, get_shuffle_partitions

# The directory is broadcast and is capped at 2 ** MAX_DEPTH slots.
MAX_DEPTH = 20
# Extra doublings beyond what uniform keys need; a bucket still over capacity holds a hot key.
SPARE_DEPTH = 2
MIN_BUCKET_BYTES = 1 << 16
ENTRY_BYTES = 64


class HashBucket(NamedTuple):
    """A bucket of hashes whose first ``depth`` bits are ``prefix``; ``load`` is its byte size."""

    prefix: int
    depth: int
    load: int


def build_directory(loads: Sequence[int], capacity: int) -> list[HashBucket]:
    """Double the directory and split oversized buckets until all fit or the depth limit is hit.

    ``loads`` holds the bytes per slot of the largest allowed directory. Slots whose bucket was not
    split keep pointing to the same bucket.
    """
    max_depth = len(loads).bit_length() - 1
    prefix_sums = [0, *accumulate(loads)]

    def make_bucket(prefix: int, depth: int) -> HashBucket:
        shift = max_depth - depth
        return HashBucket(
            prefix,
            depth,
            prefix_sums[(prefix + 1) << shift] - prefix_sums[prefix << shift],
        )

    directory, depth = [make_bucket(0, 0)], 0
    while depth < max_depth and any(entry.load > capacity for entry in directory):
        depth += 1
        doubled = enumerate(entry for entry in directory for _ in range(2))
        directory = [
            make_bucket(slot, depth) if b.load > capacity else b for slot, b in doubled
        ]
    return directory


def _slot(depth: int) -> Column:
    """Return the key's first ``depth`` bits. Uses two shifts because a shift by 64 is a no-op."""
    return shiftrightunsigned(shiftrightunsigned("key", 1), 63 - depth).alias("slot")


def _fit_directory(
    entries: DataFrame, bucket_bytes: int
) -> tuple[list[HashBucket], int]:
    """Return a directory sized for the entries, and its bucket capacity."""
    load = F.sum(octet_length("text") + ENTRY_BYTES).alias("load")
    slot_loads = checkpoint(entries.groupBy(_slot(MAX_DEPTH)).agg(load))
    total_bytes = slot_loads.agg(F.sum("load")).first()[0] or 0
    bytes_per_partition = total_bytes // get_shuffle_partitions(entries.sparkSession)
    capacity = min(bucket_bytes, max(bytes_per_partition, MIN_BUCKET_BYTES))
    depth = min((total_bytes // capacity).bit_length() + SPARE_DEPTH, MAX_DEPTH)
    loads = dict(
        slot_loads.groupBy(shiftright("slot", MAX_DEPTH - depth)).sum("load").collect()
    )
    return (
        build_directory([loads.get(slot, 0) for slot in range(1 << depth)], capacity),
        capacity,
    )


def _partition_by_bucket(
    entries: DataFrame, directory: Sequence[HashBucket], capacity: int
) -> DataFrame:
    """Repartition the entries into one partition per bucket page, with buckets in key order."""
    page_counts = {
        bucket: max(math.ceil(bucket.load / capacity), 1) for bucket in directory
    }
    first_pages = dict(zip(page_counts, accumulate(page_counts.values(), initial=0)))
    directory_json = json.dumps(
        [[first_pages[bucket], page_counts[bucket]] for bucket in directory]
    )
    slots = entries.sparkSession.range(1, numPartitions=1).select(
        posexplode(from_json(lit(directory_json), "array<array<int>>"))
    )
    slots = slots.selectExpr("pos as slot", "col[0] as first_page", "col[1] as pages")
    bucketed = entries.withColumn("slot", _slot(len(directory).bit_length() - 1)).join(
        broadcast(checkpoint_to_parquet(slots, "hash-directory")), "slot"
    )
    page = col("first_page") + pmod(F.hash("doc_id"), col("pages"))
    bucketed = bucketed.select(
        *entries.columns, page.alias("page"), expr("pages > 1 as overflow")
    )
    return bucketed.repartitionById(sum(page_counts.values()), "page")


def _resolve_hash_collisions(partitioned: DataFrame) -> DataFrame:
    """Assign each distinct text a position in its key's collision chain, and count its duplicates.

    Bytes are compared only between entries with the same key. The index retains them only for the
    first row of each group on an overflow page, as those still need comparing across pages.
    """
    chain_window = Window.partitionBy("page", "key").orderBy("text")
    text_window = chain_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_first_in_group = row_number().over(chain_window) == rank().over(chain_window)
    return partitioned.withColumns(
        {
            "link": dense_rank().over(chain_window),
            "keep_id": F.max("doc_id").over(text_window),
            "group_size": count("*").over(text_window),
            "text": when(col("overflow") & is_first_in_group, col("text")),
        }
    )


def _merge_overflow(index: DataFrame) -> DataFrame:
    """Return overflow entries with ``keep_id`` and ``group_size`` aggregated across pages."""
    text_window = Window.partitionBy("key", "text")
    merged_groups = index.filter("text is not null").select(
        "page",
        "key",
        "link",
        F.max("keep_id").over(text_window).alias("keep_id"),
        F.sum("group_size").over(text_window).alias("group_size"),
    )
    entries = index.filter("overflow").drop("keep_id", "group_size")
    return entries.join(merged_groups, ["page", "key", "link"])


def find_exact_duplicates(
    docs: DataFrame,
    extra_columns: Mapping[str, Column] | None = None,
    *,
    bucket_bytes: int = 64 << 20,
    fingerprint: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Group documents with byte-identical texts and mark each group's largest ``doc_id`` as kept.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``, ``kept``
    and the ``extra_columns`` expressions, evaluated on ``docs``. ``fingerprint`` maps bytes to a
    long; collisions cost time but never merge different texts.

    Null text is treated as empty. Duplicate rows all count towards ``group_size`` and get the same
    result. A null id is kept only if its group has no other id. Empty input returns no rows.
    """
    extra_columns = extra_columns or {}
    entries = docs.select(
        doc_id(),
        text_hash(),
        text_bytes(),
        fingerprint(text_bytes()).alias("key"),
        *[column.alias(f"carried_{name}") for name, column in extra_columns.items()],
    )
    partitioned = _partition_by_bucket(entries, *_fit_directory(entries, bucket_bytes))
    index = checkpoint_to_parquet(_resolve_hash_collisions(partitioned), "hash-buckets")
    resolved = index.filter("not overflow").unionByName(_merge_overflow(index))
    return resolved.select(
        "doc_id",
        "text_hash",
        "keep_id",
        "group_size",
        expr("doc_id <=> keep_id as kept"),
        *[col(f"carried_{name}").alias(name) for name in extra_columns],
    )


def drop_exact_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep exactly one row of ``docs`` per text, as selected by ``find_exact_duplicates``."""
    return select_kept_rows(docs, find_exact_duplicates(docs, **settings))
