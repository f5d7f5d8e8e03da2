"""Split multiline CSV files into records in parallel.

A line break ends a record if and only if it is preceded by an even number of quotes. Tasks read
byte ranges as plain lines, group them into chunks, and count the quotes and record endings in each
chunk for both possible starting states: outside and inside quotes. Prefix sums over these counts
then give each chunk its actual starting state and the number of its first record. Only fragments
of records that span a chunk boundary are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, collect_list, expr, sort_array, struct

from assayer.operators.joins import lookup_join
from assayer.operators.ordering import running_totals
from assayer.runtime import checkpoint
from assayer.sizes import store

QUOTE, LINE_FEED, CARRIAGE_RETURN = b'"\n\r'
CHUNK_KEY_COLUMNS = ["file", "range_start", "serial"]
# ``records`` and ``irregular`` are indexed by starting state: 0 outside quotes, 1 inside.
CHUNK_SCHEMA = (
    "file string, range_start bigint, serial bigint, text binary, quotes bigint,"
    " records array<bigint>, irregular array<boolean>"
)
FRAGMENT_SCHEMA = "number bigint, chunk_no bigint, piece binary"


def _find_record_boundaries(
    data: np.ndarray, in_quotes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets just past unquoted line breaks, and a mask of which lines are blank."""
    line_ends = np.flatnonzero(data == LINE_FEED)
    line_lengths = np.diff(line_ends, prepend=-1)
    is_blank = (line_lengths == 1) | (line_lengths == 2) & (
        data[line_ends - 1] == CARRIAGE_RETURN
    )
    is_unquoted = (
        np.searchsorted(np.flatnonzero(data == QUOTE), line_ends) + in_quotes
    ) % 2 == 0
    return line_ends[is_unquoted] + 1, is_blank[is_unquoted]


def _compute_chunk_stats(text: bytes, separator: str) -> dict:
    """Count a chunk's quotes and records, flagging it irregular if a quote would open mid-field."""
    data = np.frombuffer(text, np.uint8)
    quote_offsets = np.flatnonzero(data == QUOTE)
    can_open = np.isin(
        data[quote_offsets - 1], [separator.encode()[-1], LINE_FEED, QUOTE]
    )
    return {
        "text": text,
        "quotes": len(quote_offsets),
        "records": [
            int((~_find_record_boundaries(data, in_quotes)[1]).sum())
            for in_quotes in (0, 1)
        ],
        "irregular": [not can_open[in_quotes::2].all() for in_quotes in (0, 1)],
    }


def _build_chunks(
    batches: Iterator[pa.RecordBatch], header: bytes, separator: str
) -> Iterator[pa.RecordBatch]:
    """Group consecutive lines of each byte range into chunk rows, dropping file headers."""
    previous_key, serial = None, 0
    for batch in batches:
        run_ends = [
            pc.run_end_encode(batch[name]).run_ends for name in CHUNK_KEY_COLUMNS[:2]
        ]
        for begin, end in pairwise([0, *np.union1d(*run_ends)]):
            file, range_start = range_key = (
                batch["file"][begin].as_py(),
                batch["range_start"][begin].as_py(),
            )
            previous_key, serial = range_key, (
                serial + 1 if range_key == previous_key else 0
            )
            lines = batch["line"][begin:end].to_pylist()
            is_first_chunk = range_start == serial == 0
            chunk = _compute_chunk_stats(
                b"\n".join([*lines[is_first_chunk:], b""]), separator
            )
            if is_first_chunk:
                chunk["irregular"] = [chunk["irregular"][0] or lines[0] != header, True]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(CHUNK_KEY_COLUMNS, (file, range_start, serial))) | chunk]
            )


def _split_chunks(
    batches: Iterator[pa.RecordBatch], whole: bool
) -> Iterator[pa.RecordBatch]:
    """Split chunks at record boundaries, yielding complete records if ``whole``, else fragments."""
    for batch in batches:
        for chunk in batch.to_pylist():
            text, in_quotes = chunk["text"], chunk["inside"]
            boundaries, is_blank = _find_record_boundaries(
                np.frombuffer(text, np.uint8), in_quotes
            )
            offsets = np.concatenate([[0], boundaries, [len(text)]], dtype=np.int32)
            has_content = np.append(~is_blank, offsets[-1] > offsets[-2])
            is_complete = np.ones(len(has_content), bool)
            is_complete[:in_quotes] = is_complete[-1] = False
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
            columns = {
                "number": chunk["before"] + np.cumsum(has_content),
                "chunk_no": np.full(len(has_content), chunk["chunk_no"]),
                "piece": pa.Array.from_buffers(pa.binary(), len(has_content), buffers),
            }
            yield pa.record_batch(columns).filter(has_content & (is_complete == whole))


def split_records(
    spark: SparkSession, path: str, header: str, separator: str
) -> DataFrame | None:
    """Return ``(number, record)`` rows, numbered from 1 in file order, with line endings kept.

    Files are ordered by name. Header lines and blank lines are skipped. Returns None if quote
    counting is unreliable: a quote appears inside an unquoted field or is never closed, or a file
    does not start with ``header``.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path as file",
        "_metadata.file_block_start as range_start",
        "binary(value) as line",
    )
    build_chunks = partial(_build_chunks, header=header.encode(), separator=separator)
    # Byte ranges depend on cluster size, so checkpoint the chunks before computing totals.
    chunks = checkpoint(lines.mapInArrow(build_chunks, CHUNK_SCHEMA))

    quote_totals = running_totals(chunks.drop("text"), ["quotes"], CHUNK_KEY_COLUMNS)
    resolved_stats = quote_totals.withColumn(
        "inside", expr("int((quotes_so_far - quotes) % 2)")
    ).selectExpr(
        *CHUNK_KEY_COLUMNS,
        "inside",
        "records[inside] as records",
        "irregular[inside] or quotes_total % 2 = 1 as irregular",
        "1 as chunks",
    )
    start_states = store(
        running_totals(
            resolved_stats, ["records", "chunks"], CHUNK_KEY_COLUMNS
        ).selectExpr(
            *CHUNK_KEY_COLUMNS,
            "inside",
            "irregular",
            "records_so_far - records as before",
            "chunks_so_far",
        )
    )
    if not start_states.filter("irregular").isEmpty():
        return None

    indexed_chunks = lookup_join(
        chunks, start_states, CHUNK_KEY_COLUMNS, CHUNK_KEY_COLUMNS, "inner"
    )
    indexed_chunks = indexed_chunks.selectExpr(
        "text", "inside", "before", "chunks_so_far as chunk_no"
    )
    complete_records = indexed_chunks.mapInArrow(
        partial(_split_chunks, whole=True), FRAGMENT_SCHEMA
    )
    fragments = indexed_chunks.mapInArrow(
        partial(_split_chunks, whole=False), FRAGMENT_SCHEMA
    )
    sorted_fragments = sort_array(collect_list(struct("chunk_no", "piece")))["piece"]
    reassembled = fragments.groupBy("number").agg(
        array_join(sorted_fragments.cast("array<string>"), "")
    )
    return complete_records.selectExpr("number", "string(piece) as record").union(
        reassembled
    )
