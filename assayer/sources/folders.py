"""Distributed listing, reading and writing of folders with many small files.

Spark's built-in file sources hold the listing on the driver, and skip empty files and names that
start with ``_`` or ``.``. This module includes every file. Tasks access the folder through Arrow
file systems, so it must be mounted on every executor or stored in HDFS or an object store.
"""

import os
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from assayer.runtime import checkpoint, get_shuffle_partitions
from assayer.sources.files import exists, resolve_arrow_uri

FILE_SCHEMA = (
    "file_name string, size_bytes bigint, modified_at timestamp_ntz, content binary"
)
FILE_ARROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "content": pa.binary(),
    }
)
FILE_NAME_BATCH_SIZE = 10_000
BYTES_AT_ONCE = 8 << 20


def _names(uri: str) -> Iterator[str]:
    filesystem, folder = fs.FileSystem.from_uri(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        # Unlike Arrow's listing, os.scandir yields entries lazily.
        with os.scandir(folder.encode()) as entries:
            yield from (
                e.name.decode(errors="backslashreplace") for e in entries if e.is_file()
            )
    else:
        yield from (
            e.base_name
            for e in filesystem.get_file_info(fs.FileSelector(folder))
            if e.is_file
        )


def iter_file_name_batches(uri: str) -> Iterator[pa.RecordBatch]:
    """Yield ``file_name`` batches for a folder's top-level files. Runs inside a task."""
    for names in batched(_names(uri), FILE_NAME_BATCH_SIZE):
        yield pa.record_batch({"file_name": pa.array(names, pa.string())})


def repartition_for_read(names: DataFrame) -> DataFrame:
    """Repartition file names into one partition per read task and checkpoint them."""
    return checkpoint(
        names.repartition(get_shuffle_partitions(names.sparkSession), "file_name")
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a checkpointed ``file_name`` listing of a folder's top-level files."""
    if not exists(spark, folder):
        raise FileNotFoundError(folder)
    uri = resolve_arrow_uri(spark, folder)
    seed_df = spark.range(1, numPartitions=1)
    return repartition_for_read(
        seed_df.mapInArrow(lambda _: iter_file_name_batches(uri), "file_name string")
    )


def read_files(
    names: DataFrame, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Read the named files as ``FILE_SCHEMA`` rows, optionally only the first ``max_bytes``.

    ``modified_at`` is in UTC. ``content`` is null if a file is missing or permission is denied.
    """
    uri = resolve_arrow_uri(names.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            rows, buffered_bytes = [], 0
            for name in batch["file_name"].to_pylist():
                row = {"file_name": name}
                try:
                    file_info = filesystem.get_file_info(f"{root}/{name}")
                    row |= {
                        "size_bytes": file_info.size,
                        "modified_at": file_info.mtime,
                    }
                    with filesystem.open_input_file(file_info.path) as file:
                        row["content"] = file.read(max_bytes)
                except (FileNotFoundError, PermissionError):
                    pass
                rows.append(row)
                if (
                    buffered_bytes := buffered_bytes + len(row.get("content", b""))
                ) >= BYTES_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, FILE_ARROW_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, FILE_ARROW_SCHEMA)

    return names.select("file_name").mapInArrow(read_partition, FILE_SCHEMA)


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to ``<folder>/<file_name>``.

    On a mounted file system, an optional ``modified_at`` column (UTC) sets the file timestamps.
    """
    uri = resolve_arrow_uri(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(root)
        for batch in batches:
            paths = [f"{root}/{name}" for name in batch["file_name"].to_pylist()]
            for path, content in zip(paths, batch["content"]):
                with filesystem.open_output_stream(path, compression=None) as file:
                    file.write(content.as_py())
            if "modified_at" in batch.schema.names and isinstance(
                filesystem, fs.LocalFileSystem
            ):
                for path, modified_at in zip(paths, batch["modified_at"]):
                    os.utime(path.encode(), ns=(1000 * modified_at.value,) * 2)
            yield batch.select(["file_name"])

    files.mapInArrow(write_partition, "file_name string").write.format("noop").mode(
        "append"
    ).save()
