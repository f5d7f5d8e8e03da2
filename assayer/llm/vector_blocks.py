"""Labelled integer vectors stored as Hilbert-ordered Parquet blocks with zone maps.

Neighbours on the Hilbert curve are close in space, so each block has a small bounding box. Its zone
map stores that box as a minimum and maximum per dimension. Interval arithmetic on the zone map
bounds the inner product of any vector with every row in the block, without reading the rows.

Each block is a single-row row group in a Parquet file (a shard), so it can be read independently.
The ``shelf`` column holds the shard's file name.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    col,
    concat,
    expr,
    lit,
    size,
)

from assayer.batches import batch_udf, batch_slices, to_matrix
from assayer.llm.hilbert import hilbert_keys
from assayer.runtime import parallelism, scratch_path
from assayer.sources.files import resolve_arrow_uri

CURVE_BITS = 6
# Approximate maximum and minimum vector components per shard. The minimum keeps small tables from
# being split into tiny files.
SHELF_VALUES, MIN_SHELF_VALUES = 1 << 24, 1 << 16
# Exclusive upper bounds for scores and for exact floating-point products, respectively.
SCORE_LIMIT, EXACT_IN_DOUBLES = 1 << 62, 1 << 53
CONTENT_COLUMNS = ["ids", "labels", "components"]
ZONE_MAP_COLUMNS = ["lows", "highs", "least_id", "least_label", "greatest_label"]
BLOCK_SCHEMA = (
    "ids array<bigint>, labels array<bigint>, components array<bigint>, marked array<int>,"
    " lows array<bigint>, highs array<bigint>, least_id bigint, least_label bigint,"
    " greatest_label bigint"
)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products between the rows of two integer matrices."""
    upper_bound = (
        int(abs(left).max(initial=0)) * int(abs(right).max(initial=0)) * left.shape[1]
    )
    if upper_bound < EXACT_IN_DOUBLES:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def score_bounds(
    vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> list[np.ndarray]:
    """Return lower and upper inner product bounds for each vector and bounding box."""
    signed = np.hstack([np.maximum(vectors, 0), np.minimum(vectors, 0)])
    return [
        inner_products(signed, np.hstack(corners))
        for corners in ((lows, highs), (highs, lows))
    ]


def shard_zone_maps(zone_maps: DataFrame) -> DataFrame:
    """Merge block zone maps into one per shard. The number of blocks per shard is bounded."""

    def merge_bounds(name: str, sql_func: str) -> Column:
        bounds = f"collect_list({name})"
        merge_expr = f"(box, other) -> zip_with(box, other, (x, y) -> {sql_func}(x, y))"
        return expr(f"aggregate({bounds}, {bounds}[0], {merge_expr}) as {name}")

    return zone_maps.groupBy("shelf").agg(
        merge_bounds("lows", "least"),
        merge_bounds("highs", "greatest"),
        F.min("least_id").alias("least_id"),
        F.min("least_label").alias("least_label"),
        F.max("greatest_label").alias("greatest_label"),
    )


class VectorBlock(NamedTuple):
    """The ids, labels and vectors of one block."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Shard:
    """Executor-side reader for one Parquet file of blocks."""

    def __init__(self, directory_uri: str, name: str):
        filesystem, directory = fs.FileSystem.from_uri(directory_uri)
        self._file = pq.ParquetFile(f"{directory}/{name}", filesystem=filesystem)

    def read(self, block_id: int) -> VectorBlock:
        """Read a single block by its row group index."""
        row = self._file.read_row_group(block_id, CONTENT_COLUMNS, use_threads=False)
        ids, labels, components = (
            column[0].values.to_numpy() for column in row.columns
        )
        return VectorBlock(ids, labels, components.reshape(len(ids), -1))


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = []
        for rows in (
            batch[row_slice] for row_slice in batch_slices(len(batch), block_rows)
        ):
            ids = rows["id"].to_numpy()
            labels = rows["label"].to_numpy()
            vectors = to_matrix(rows["vector"], np.int64)
            marked = np.flatnonzero(
                rows["marked"].to_numpy(zero_copy_only=False)
            ).astype(np.int32)
            zone_map = (
                vectors.min(0),
                vectors.max(0),
                ids.min(),
                labels.min(),
                labels.max(),
            )
            blocks.append((ids, labels, vectors.ravel(), marked, *zone_map))
        yield pa.record_batch(
            [*map(pa.array, zip(*blocks))],
            [*CONTENT_COLUMNS, "marked", *ZONE_MAP_COLUMNS],
        )


@dataclass(frozen=True)
class BlockIndex:
    """Persisted ``blocks``, keyed by ``(shelf, block)``, and the URI of their directory."""

    blocks: DataFrame
    uri: str

    @classmethod
    def build(cls, df: DataFrame, block_rows: int) -> "BlockIndex":
        """Write distinct ``(id, label, vector, marked)`` rows as blocks, zero-padding vectors."""
        spark, vector = df.sparkSession, col("vector")
        stats = F.max(size(vector)), F.min(array_min(vector)), F.max(array_max(vector))
        count, dim, low, high = (
            value or 0 for value in df.agg(F.count("*"), *stats).first()
        )
        dim, max_abs = max(dim, 1), max(-low, high, 1)
        if dim * max_abs**2 >= SCORE_LIMIT:
            raise ValueError(
                "inner products could overflow 64 bits; use a smaller scale"
            )

        def compute_hilbert_keys(vectors: pa.Array) -> pa.Array:
            cells = ((to_matrix(vectors, np.int64) + max_abs) << CURVE_BITS) // (
                2 * max_abs + 1
            )
            return pa.array(map(bytes, hilbert_keys(cells, CURVE_BITS)), pa.binary())

        padded_vector = concat(vector, array_repeat(lit(0), dim - size(vector)))
        keyed = df.withColumn("vector", padded_vector)
        keyed = keyed.withColumn(
            "position", batch_udf(compute_hilbert_keys, "binary")("vector")
        )
        target_parallelism = min(parallelism(spark), count * dim // MIN_SHELF_VALUES)
        num_shards = max(math.ceil(count * dim / SHELF_VALUES), target_parallelism, 1)
        # Include the id so that many identical vectors can be spread across shards.
        keys = "position", "id"
        ordered = (
            keyed.repartitionByRange(num_shards, *keys)
            .distinct()
            .sortWithinPartitions(*keys)
        )
        packed = ordered.mapInArrow(
            lambda batches: _pack_blocks(batches, block_rows), BLOCK_SCHEMA
        )
        output_dir = scratch_path(spark, "blocks")
        packed.write.option("parquet.block.row.count.limit", 1).parquet(output_dir)
        blocks = spark.read.schema(BLOCK_SCHEMA).parquet(output_dir)
        location_exprs = "_metadata.file_name as shelf", "_metadata.row_index as block"
        return cls(
            blocks.selectExpr("*", *location_exprs),
            resolve_arrow_uri(spark, output_dir),
        )

    def zone_maps(self) -> DataFrame:
        """Return ``shelf``, ``block`` and the ``ZONE_MAP_COLUMNS`` for each block."""
        return self.blocks.select("shelf", "block", *ZONE_MAP_COLUMNS)

    def marked_rows(self) -> DataFrame:
        """Return ``(id, label, vector, shelf)`` for each marked row."""
        return self.blocks.selectExpr("*", "explode(marked) as at").selectExpr(
            "ids[at] as id",
            "labels[at] as label",
            "slice(components, at * size(lows) + 1, size(lows)) as vector",
            "shelf",
        )
