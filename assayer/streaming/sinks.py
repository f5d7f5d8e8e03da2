"""Streaming sinks and query helpers with exactly-once semantics across restarts."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from assayer.runtime import literal_table, get_shuffle_partitions
from assayer.sources.delivery import OutputWriter
from assayer.sources.files import exists

FILES_PER_BATCH = 1000
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_start_lock = threading.Lock()


@contextmanager
def _apply_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the RocksDB state store and partition count that a query copies on start."""
    settings = {
        STATE_STORE_SETTING: DISK_STATE_STORE,
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
    }
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def run_stream(writer: DataStreamWriter, out: OutputWriter, follow: bool) -> None:
    """Run a query until all available files are processed, or until stopped if ``follow`` is set."""
    writer = writer.option("checkpointLocation", out.path("progress"))
    with _start_lock, _apply_stream_settings(out.spark):
        query = (writer if follow else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    stream: DataFrame, out: OutputWriter, name: str, follow: bool = False
) -> DataFrame:
    """Append a stateless stream to the table ``name`` exactly once, and return that table."""
    run_stream(
        stream.writeStream.format("parquet").option("path", out.path(name)), out, follow
    )
    return out.spark.read.schema(stream.schema).parquet(out.path(name))


def append_batches(
    stream: DataFrame,
    transform: Callable[[DataFrame], Mapping[str, DataFrame]],
    out: OutputWriter,
    follow: bool = False,
) -> None:
    """Apply ``transform`` to each micro-batch and append the results to one or more tables.

    Each micro-batch writes its own partition of every table, which is overwritten on replay.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out.tables(
            **{f"{name}/batch={batch_id}": df for name, df in transform(batch).items()}
        )

    run_stream(stream.writeStream.foreachBatch(write_batch), out, follow)


def read_appended(out: OutputWriter, name: str, schema: str) -> DataFrame:
    """Read a table written by ``append_batches``. The result is empty before the first batch."""
    if not exists(out.spark, out.path(name)):
        return literal_table(out.spark, [], schema)
    return out.spark.read.schema(schema).parquet(out.path(name)).drop("batch")
