"""Helpers for using NumPy in Spark tasks: Arrow conversions and aggregation across partitions."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, unwrap_udt
from pyspark.sql.types import DataType

from assayer.functions.randomness import seeded_hash
from assayer.runtime import checkpoint
from assayer.sizes import row_count

FAN_IN = 32
# Partial results above this total size are merged on the executors before being collected.
MAX_COLLECT_BYTES = 1 << 20
MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 1_000_000
# A training table is split into up to this many small partitions before partition size increases.
SMALL_TASKS = 64
BLOCK_ROWS = 256


def batch_slices(count: int, size: int = BLOCK_ROWS) -> list[slice]:
    """Return consecutive slices that split ``count`` rows into batches of at most ``size``."""
    return [slice(start, start + size) for start in range(0, count, size)]


def to_matrix(
    list_array: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix; ``dtype=None`` keeps its type."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = np.asarray(list_array.flatten().to_numpy(zero_copy_only=False), dtype)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


class FeatureBlock(NamedTuple):
    """A subset of feature rows, stored as a dense matrix over their active columns."""

    columns: np.ndarray | slice
    values: np.ndarray


@dataclass(frozen=True)
class FeatureRows:
    """A batch of dense or sparse feature vectors in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    values: np.ndarray
    columns: np.ndarray | None

    @classmethod
    def from_arrow(cls, features: pa.Array) -> "FeatureRows":
        """Build a batch from numeric arrays or MLlib vectors unwrapped by ``feature_column``."""
        is_vector = pa.types.is_struct(features.type)
        list_array = features.field("values") if is_vector else features
        lengths = list_array.value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        columns = None
        if is_vector and (is_sparse := features.field("type").to_numpy() == 0).any():
            columns = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
            columns[np.repeat(is_sparse, lengths)] = (
                features.field("indices").flatten().to_numpy()
            )
        return cls(offsets, list_array.flatten().to_numpy(), columns)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, column indices and values of the nonzero entries."""
        rows = np.repeat(np.arange(len(self)), np.diff(self.offsets))
        nonzero = np.flatnonzero(self.values)
        columns = (
            nonzero - self.offsets[rows[nonzero]]
            if self.columns is None
            else self.columns[nonzero]
        )
        return rows[nonzero], columns, self.values[nonzero]

    def block(self, row_indices: np.ndarray | slice) -> FeatureBlock:
        """Return the selected rows as a dense block."""
        if self.columns is None:
            return FeatureBlock(
                slice(None), self.values.reshape(len(self), -1)[row_indices]
            )
        ends = self.offsets[1:][row_indices]
        lengths = ends - self.offsets[:-1][row_indices]
        entry_indices = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )
        active_columns, block_columns = np.unique(
            self.columns[entry_indices], return_inverse=True
        )
        dense = np.zeros((len(lengths), len(active_columns)))
        dense[np.repeat(np.arange(len(lengths)), lengths), block_columns] = self.values[
            entry_indices
        ]
        return FeatureBlock(active_columns, dense)

    def blocks(self) -> Iterator[FeatureBlock]:
        """Iterate over all rows in order, in blocks of at most ``BLOCK_ROWS``."""
        return map(self.block, batch_slices(len(self)))


def feature_column(df: DataFrame, name: str = "features") -> Column:
    """Return a feature column for ``FeatureRows``, unwrapping MLlib vectors to structs."""
    is_vector = isinstance(df.schema[name].dataType, VectorUDT)
    return (unwrap_udt(name) if is_vector else col(name)).alias(name)


def batch_udf(
    func: Callable[..., pa.Array], kind: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF, marked nondeterministic so Spark evaluates it only once per row."""
    return arrow_udf(lambda *columns: func(*columns), kind).asNondeterministic()


def score_batches(
    df: DataFrame,
    input_col: str,
    model: Callable[[np.ndarray], np.ndarray],
    output_col: str,
) -> DataFrame:
    """Score an array column with a matrix-to-matrix model, adding an ``array<double>`` column."""

    def predict_batch(inputs: pa.Array) -> pa.Array:
        return to_list_array(np.asarray(model(to_matrix(inputs)), dtype=np.float64))

    return df.withColumn(
        output_col, batch_udf(predict_batch, "array<double>")(input_col)
    )


def materialize_training_table(
    df: DataFrame, *keys: str, min_task_rows: int = MIN_TASK_ROWS
) -> DataFrame:
    """Repartition and sort rows by key hash, then checkpoint them for iterative training.

    The layout depends only on the data, so a seeded estimator produces the same model regardless
    of the cluster or input partitioning. Lower ``min_task_rows`` if rows are expensive to process.
    """
    num_rows = row_count(df)
    num_partitions = max(
        math.ceil(num_rows / MAX_TASK_ROWS),
        min(num_rows // min_task_rows, SMALL_TASKS),
        1,
    )
    key_hash = seeded_hash("layout", *keys)
    return checkpoint(
        df.repartition(num_partitions, key_hash).sortWithinPartitions(key_hash)
    )


def reduce_batches(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    merge: np.ufunc,
    dtype: type,
) -> np.ndarray:
    """Tree-reduce one array per Arrow batch of a materialized DataFrame, starting from zeros.

    Each array must have the given shape. Every tree node merges at most ``FAN_IN`` partial results
    in a fixed order, so the result is deterministic. The driver collects either a single array or
    several small ones totalling at most ``MAX_COLLECT_BYTES``.
    """
    schema = "part int, total binary"

    def merge_arrays(arrays: Iterable[np.ndarray]) -> np.ndarray:
        return reduce(merge, map(np.ravel, arrays), np.zeros(math.prod(shape), dtype))

    def merge_and_serialize(part_id: int, arrays: Iterable[np.ndarray]) -> pa.Table:
        return pa.table(
            {
                "part": pa.array([part_id], pa.int32()),
                "total": [merge_arrays(arrays).tobytes()],
            }
        )

    def deserialize_partials(partials: pa.Table) -> Iterator[np.ndarray]:
        totals = partials.sort_by("part")["total"]
        return (np.frombuffer(total.as_buffer(), dtype) for total in totals)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from merge_and_serialize(
            TaskContext.get().partitionId(), map(aggregate_batch, batches)
        ).to_batches()

    def reduce_branch(branch_key: tuple, partials: pa.Table) -> pa.Table:
        return merge_and_serialize(
            branch_key[0].as_py(), deserialize_partials(partials)
        )

    partials_df = df.mapInArrow(reduce_partition, schema)
    num_partials = df.rdd.getNumPartitions()
    array_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    while num_partials > FAN_IN or (
        num_partials > 1 and num_partials * array_bytes > MAX_COLLECT_BYTES
    ):
        branches = partials_df.selectExpr("*", f"part div {FAN_IN} as branch").groupBy(
            "branch"
        )
        partials_df = branches.applyInArrow(reduce_branch, schema)
        num_partials = math.ceil(num_partials / FAN_IN)
    return merge_arrays(deserialize_partials(partials_df.toArrow())).reshape(shape)


def sum_batches(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum one array of the given shape per Arrow batch of a materialized DataFrame."""
    return reduce_batches(df, aggregate_batch, shape, np.add, np.float64)
