"""Table size statistics used to decide when to broadcast or run a step in a single task."""

from typing import NamedTuple
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from assayer.functions.numbers import quoted
from assayer.runtime import checkpoint

SMALL_TABLE_SETTING = "spark.assayer.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 32
# Partitions smaller than this do not justify the overhead of a separate task.
MIN_TASK_BYTES = 1 << 18


class TableSize(NamedTuple):
    """A table's row count and estimated in-memory size in bytes."""

    rows: int
    bytes: int


_size_cache: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()
_stored_tables: WeakSet[DataFrame] = WeakSet()


def _fixed_bytes(dtype: DataType) -> int | None:
    """Return the estimated byte size of a fixed-width type, or None for a variable-width type."""
    if isinstance(dtype, StructType):
        field_sizes = [_fixed_bytes(field.dataType) for field in dtype]
        return None if None in field_sizes else 16 + sum(field_sizes)
    is_fixed = isinstance(dtype, AtomicType) and not isinstance(
        dtype, StringType | BinaryType
    )
    return 8 if is_fixed else None


def row_bytes(schema: StructType) -> Column:
    """Build an expression that estimates a row's size in a hash table, in bytes."""
    terms = [f"{ROW_OVERHEAD_BYTES + 8 * len(schema)}L"]
    for field in schema:
        name, dtype = quoted(field.name), field.dataType
        if isinstance(dtype, StringType | BinaryType):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(dtype, ArrayType) and (
            element_bytes := _fixed_bytes(dtype.elementType)
        ):
            terms.append(f"{element_bytes}L * coalesce(array_size({name}), 0)")
        elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StringType):
            terms.append(f"octet_length(concat_ws(space(12), {name}))")
        elif not _fixed_bytes(dtype):
            terms.append(f"octet_length(to_json(struct({name})))")
    return expr(" + ".join(terms))


def _size_aggregates(df: DataFrame) -> list[Column]:
    total_bytes = coalesce(F.sum(row_bytes(df.schema)), lit(0))
    return [count(lit(1)).alias("rows"), total_bytes.alias("bytes")]


def store(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and cache its size in the same pass, so ``get_table_size`` needs no job."""
    if df in _stored_tables:
        return df
    # Use a named metric because an ``Observation`` makes the session unserialisable in
    # Spark 4.1, which breaks any later use of MLlib's linear models.
    observed = df.observe("size", *_size_aggregates(df))
    checkpointed = checkpoint(observed)
    metrics = observed._jdf.queryExecution().observedMetrics()
    if metrics.contains("size"):
        size_row = metrics.apply("size")
        _size_cache[checkpointed] = TableSize(size_row.getLong(0), size_row.getLong(1))
    _stored_tables.add(checkpointed)
    return checkpointed


def mark_stored(df: DataFrame) -> DataFrame:
    """Mark a cheap projection of a materialised table as stored so that ``store`` skips it."""
    _stored_tables.add(df)
    return df


def store_compact(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with ``store`` and coalesce it to fewer partitions if it is small."""
    checkpointed = store(df)
    coalesced = checkpointed.coalesce(
        get_table_size(checkpointed).bytes // MIN_TASK_BYTES + 1
    )
    _size_cache[coalesced] = get_table_size(checkpointed)
    _stored_tables.add(coalesced)
    return coalesced


def get_table_size(df: DataFrame) -> TableSize:
    """Return the size of ``df``, computing and caching it on first use."""
    if df not in _size_cache:
        _size_cache[df] = TableSize(*df.agg(*_size_aggregates(df)).first())
    return _size_cache[df]


def row_count(df: DataFrame) -> int:
    """Return the row count, using the cached size when available to avoid a Spark job."""
    return _size_cache[df].rows if df in _size_cache else df.count()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the broadcast threshold."""
    return get_table_size(df).bytes <= get_broadcast_threshold(df.sparkSession)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough that a single-task sort is faster than a shuffle."""
    return get_table_size(df).bytes <= get_broadcast_threshold(df.sparkSession) // 4
