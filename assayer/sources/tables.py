"""Read input tables, each stored as a ``<name>.parquet`` file or folder in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assayer.sources.files import join_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | str,
    files_per_batch: int,
) -> DataFrame:
    """Read a table as a file stream with an explicit schema."""
    # The streaming file source rejects a single file path but accepts a glob that matches one.
    pattern = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Include late files: by default Spark ignores files over a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(pattern)
