"""Shared helpers for corpus operators: reading text, batch processing and filtering by results.

A document table has an integer ``doc_id`` and a ``text`` column. Operators read only these two, so
other column names are unrestricted. Ids may be duplicated or null, so results use the composite
key ``(doc_id, text_hash)``, and rows with the same key get the same result.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.batches import batch_slices
from assayer.runtime import scratch_path
from assayer.sizes import is_broadcastable, store
from assayer.sources.files import remove_folder

SLICE_BYTES = 1 << 19
ROW_BYTES = 64
MAX_BATCH_ROWS = 128
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Directories created by ``write_intermediate`` during the current ``run_stages`` call.
_run_output_dirs: ContextVar[list[str]] = ContextVar("own_folders")


def doc_id() -> Column:
    """Return the document id cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_bytes() -> Column:
    """Return the text as raw UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def text_string() -> Column:
    """Return the text with invalid UTF-8 replaced so Python can decode it; null becomes empty."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows with the same ``doc_id``."""
    return xxhash64(text_bytes()).alias("text_hash")


def row_key() -> Column:
    """Return a result row's join key, wrapped in a struct so a null ``doc_id`` also matches."""
    return struct("doc_id", "text_hash").alias("row_key")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row so that working memory scales with ``slice_bytes`` plus one text."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    transform: Callable[[pa.Array], Sequence],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the ``output_ddl`` columns that ``transform`` returns per slice."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            passthrough = batch.drop_columns("text").columns
            yield pa.record_batch(
                [*passthrough, *transform(batch["text"])], schema=arrow_schema
            )

    return df.mapInArrow(transform_batches, schema)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform``, in small batches to limit memory use."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[s]
            for batch in batches
            for s in batch_slices(len(batch), MAX_BATCH_ROWS)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for output_rows in batched(transform(rows), MAX_BATCH_ROWS):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    return df.mapInArrow(transform_batches, output_ddl)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size, unless the user has configured one.

    Executors retain much of the off-heap memory allocated for their largest batches.
    """
    if is_unset := spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(BATCH_SETTING)


def write_intermediate(
    df: DataFrame, name: str, partition_by: str | None = None
) -> str:
    """Write Parquet to a new scratch path, clean up upstream shuffle files and return the path."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, partitionBy=partition_by)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    _run_output_dirs.get([]).append(path)
    return path


def checkpoint_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Truncate lineage by writing ``df`` with ``write_intermediate`` and reading it back."""
    return df.sparkSession.read.schema(df.schema).parquet(write_intermediate(df, name))


def run_stages(
    df: DataFrame, stages: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Run named stages in order, passing each the checkpointed output of the previous one.

    After each checkpoint, this run's earlier ``write_intermediate`` outputs are deleted, so the
    scratch directory does not accumulate a copy of the corpus per stage.
    """
    token = _run_output_dirs.set(output_dirs := [])
    try:
        for name, stage in stages:
            df = checkpoint_to_parquet(stage(df), name)
            while len(output_dirs) > 1:
                remove_folder(df.sparkSession, output_dirs.pop(0))
    finally:
        _run_output_dirs.reset(token)
    return df


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialised table is small enough, else a sort-merge join."""
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(
        struct(doc_id(), text_hash()).alias("row_key"), struct("*").alias("row")
    )


def drop_rows(docs: DataFrame, rows_to_drop: DataFrame) -> DataFrame:
    """Remove documents whose row key appears in ``rows_to_drop``, preserving all columns."""
    keys = store(rows_to_drop.select(row_key()).distinct())
    return (
        _with_row_key(docs)
        .join(with_join_hint(keys), "row_key", "left_anti")
        .select("row.*")
    )


def select_kept_rows(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the documents marked as ``kept`` in ``results``, deduplicated by id and text."""
    key_counts = results.groupBy(row_key(), "kept").count()
    flagged_keys = store(key_counts.where("not kept or count > 1").drop("count"))
    keyed = _with_row_key(docs)
    dup_keys = flagged_keys.where("kept")
    kept_docs = keyed.join(with_join_hint(flagged_keys), "row_key", "left_anti")
    if not dup_keys.isEmpty():
        dup_groups = keyed.join(
            with_join_hint(dup_keys), "row_key", "left_semi"
        ).groupBy("row_key")
        kept_docs = kept_docs.union(
            dup_groups.agg(min_by("row", xxhash64(to_json("row"))))
        )
    return kept_docs.select("row.*")
