"""Stream raw files from a drop folder.

A file's modification time does not reflect its arrival time, so offsets cannot identify new files.
Instead, each micro-batch lists the whole folder in a task, and one of the output tables serves as
the log of processed files.
"""

import re
import time
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from assayer.runtime import checkpoint, literal_table
from assayer.sources.delivery import OutputWriter
from assayer.sources.files import (
    join_path,
    exists,
    list_names,
    resolve_arrow_uri,
    write_bytes,
)
from assayer.sources.folders import (
    repartition_for_read,
    iter_file_name_batches,
    read_files,
)
from assayer.streaming.sinks import run_stream

COMPLETION_MARKER = "_COMPLETE"


class _FolderListingStreamReader(DataSourceStreamReader):
    def __init__(self, uri: str):
        self.uri = uri

    def initialOffset(self) -> dict:
        return {"look": 0}

    def latestOffset(self) -> dict:
        return {"look": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(end["look"])]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return iter_file_name_batches(self.uri)


class FolderListingDataSource(DataSource):
    """A streaming source that emits all file names currently at ``uri`` in every micro-batch."""

    def schema(self) -> str:
        return "file_name string"

    def streamReader(self, schema) -> _FolderListingStreamReader:
        return _FolderListingStreamReader(self.options["uri"])


def stream_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's file listings using ``FolderListingDataSource``."""
    if not exists(spark, folder):
        raise FileNotFoundError(folder)
    spark.dataSource.register(FolderListingDataSource)
    return spark.readStream.load(
        format=FolderListingDataSource.name(), uri=resolve_arrow_uri(spark, folder)
    )


def _count_complete_batches(out: OutputWriter, log_table: str) -> int:
    names = list_names(out.spark, out.path(log_table))
    last_id = max(
        (int(name[6:]) for name in names if re.fullmatch(r"batch=\d+", name)), default=0
    )
    return last_id + exists(
        out.spark, join_path(out.path(log_table), f"batch={last_id}", COMPLETION_MARKER)
    )


def read_processed_log(out: OutputWriter, log_table: str, schema: str) -> DataFrame:
    """Read the committed batches of the log table written by ``process_new_files``."""
    if not (num_committed := _count_complete_batches(out, log_table)):
        return literal_table(out.spark, [], schema)
    batches = out.spark.read.schema(f"{schema}, batch int").parquet(out.path(log_table))
    return batches.filter(f"batch < {num_committed}").drop("batch")


def process_new_files(
    folder: str,
    transform: Callable[[DataFrame], Mapping[str, DataFrame]],
    log_table: str,
    out: OutputWriter,
    follow: bool = False,
    poll_seconds: int = 10,
) -> None:
    """Apply ``transform`` to a folder's new files and append the results to tables exactly once.

    ``transform`` receives checkpointed rows from ``read_files``. Its ``log_table`` output must
    include a row for every input ``file_name``. After all tables are written, a completion marker
    in that table commits the batch; interrupted batches are rewritten. Each file name is processed
    only once.
    """

    def process_batch(listing: DataFrame, _batch_id: int) -> None:
        processed = read_processed_log(out, log_table, "file_name string")
        new_names = repartition_for_read(
            listing.join(processed.hint("merge"), "file_name", "left_anti")
        )
        if new_names.isEmpty():
            return
        partition = f"batch={_count_complete_batches(out, log_table)}"
        tables = transform(checkpoint(read_files(new_names, folder)))
        out.tables(**{f"{name}/{partition}": df for name, df in tables.items()})
        write_bytes(
            out.spark, join_path(out.path(log_table), partition, COMPLETION_MARKER), b""
        )

    writer = stream_listings(out.spark, folder).writeStream.foreachBatch(process_batch)
    run_stream(writer.trigger(processingTime=f"{poll_seconds} seconds"), out, follow)
