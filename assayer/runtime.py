"""Checkpointing, bounded collects and concurrent job submission."""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which must be accessible to all executors.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    # A module-level lock would prevent classes that call this from being pickled for tasks.
    with SparkContext._lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not _is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder shared by the cluster"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="assayer-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet, which is far more compact for narrow, repetitive rows."""
    path = scratch_path(df.sparkSession, "columns")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Force garbage collection so that Spark removes unused shuffles and broadcasts from executors.

    The ContextCleaner only acts after a GC, which an idle driver may not run for 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def bucketed_table(
    spark: SparkSession, buckets: int, keys: Sequence[str], parts: Sequence[str] = ()
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Manage a temporary bucketed table for shuffle-free joins and aggregations on ``keys``.

    Yields a function that appends a DataFrame and returns the full table. The input should already
    be partitioned to match the buckets. Files are written under the checkpoint directory and
    partitioned by the ``parts`` columns to allow partition pruning.
    """
    table_name = f"assayer_{uuid.uuid4().hex}"
    path = scratch_path(spark, "buckets")

    def append(df: DataFrame) -> DataFrame:
        writer = df.write.partitionBy(*parts).bucketBy(buckets, *keys).sortBy(*keys)
        writer.saveAsTable(
            table_name, "parquet", "append", path=path, compression="zstd"
        )
        return spark.table(table_name)

    try:
        yield append
    finally:
        # The table is external, so this removes the catalog entry but keeps the data files.
        spark.sql(f"drop table if exists {table_name}")


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for large shuffles, capped in local mode to limit overhead."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(partitions, 2 * parallelism(spark)) if _is_local(spark) else partitions, 2
    )


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan to one partition per core before expensive per-row work.

    A scan that already has enough partitions, as any large one does, is not shuffled.
    """
    num_cores = parallelism(df.sparkSession)
    if df.isStreaming or df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, *keys)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values, with size statistics for the optimiser."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_concurrently[T, R](action: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """Run one Spark action per item concurrently so that small jobs share the cluster."""
    wrap_target = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(wrap_target(action), item) for item in items]
        return [future.result() for future in futures]


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(lambda action: action(), actions)
