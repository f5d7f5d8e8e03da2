"""Small-file I/O and directory operations for any Hadoop-compatible file system."""

from urllib.parse import quote

from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(directory: str, *names: str) -> str:
    """Join path components onto ``directory``."""
    return "/".join([str(directory).rstrip("/"), *names])


def resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Python workers can open with ``pyarrow.fs``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, str(path))
    uri = fs.makeQualified(hadoop_path).toUri()
    scheme = ARROW_SCHEMES.get(uri.getScheme(), uri.getScheme())
    return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def remove_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory, which the caller must have created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or directory and return whether the operation succeeded."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    return fs.rename(source_path, _resolve_hadoop_path(spark, target)[1])


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
