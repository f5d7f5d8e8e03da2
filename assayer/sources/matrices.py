"""Weight matrices that tasks load lazily from shared storage."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer.batches import to_matrix
from assayer.functions.vectors import label_index
from assayer.runtime import scratch_path
from assayer.sources.files import join_path, resolve_arrow_uri

ROW_SCHEMA = "unit string, weights array<double>"
VALUES_PER_BATCH = 1 << 20


class SharedMatrix:
    """A NumPy-compatible matrix backed by Parquet ``(unit, weights)`` rows, in ``units`` order.

    Tasks are serialized with the location, not the values. Each Python worker loads the values on
    first use into ``cache``, an initially empty broadcast that lives as long as its tasks use it.
    """

    def __init__(
        self, path: str, uri: str, units: Sequence[str], width: int, cache: Broadcast
    ):
        self.path = path
        self.uri = uri
        self.units = list(units)
        self.cache = cache
        self.shape = (len(units), width)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the matrix as a DataFrame."""
        return spark.read.schema(ROW_SCHEMA).parquet(self.path)

    def _read(self) -> np.ndarray:
        filesystem, folder = fs.FileSystem.from_uri(self.uri)
        paths = [e.path for e in filesystem.get_file_info(fs.FileSelector(folder))]
        matrix = np.empty(self.shape)
        unit_index = {unit: i for i, unit in enumerate(self.units)}
        missing_units = set(self.units)
        batch_size = VALUES_PER_BATCH // max(self.shape[1], 1) + 1
        for part_file in (path for path in paths if path.endswith(".parquet")):
            for batch in pq.ParquetFile(part_file, filesystem=filesystem).iter_batches(
                batch_size
            ):
                units = batch["unit"].to_pylist()
                if (batch["weights"].value_lengths().to_numpy() != self.shape[1]).any():
                    raise ValueError(
                        f"a stored unit does not have {self.shape[1]} weights"
                    )
                matrix[[unit_index[unit] for unit in units]] = to_matrix(
                    batch["weights"]
                )
                missing_units -= set(units)
        if missing_units:
            raise ValueError(
                f"no weights are stored for the unit {min(missing_units)!r}"
            )
        return matrix

    def __array__(
        self, dtype: type | None = None, copy: bool | None = None
    ) -> np.ndarray:
        loaded = self.cache.value
        if self.uri not in loaded:
            loaded[self.uri] = self._read()
        return np.asarray(loaded[self.uri], dtype, copy=copy)


def share_matrices(
    weights_df: DataFrame, layouts: Mapping[str, tuple[Sequence[str], int]]
) -> list[SharedMatrix]:
    """Snapshot ``(model, unit, weights)`` rows to shared storage as one matrix per model.

    ``layouts`` maps each model to its units and width. The snapshot makes the weights accessible
    to every task and keeps them consistent even if the model is replaced during a run.
    """
    spark = weights_df.sparkSession
    models = list(layouts)
    folder = scratch_path(spark, "weights")
    cache = spark.sparkContext.broadcast({})
    weights = col("weights").cast("array<double>")
    indexed = weights_df.filter(col("model").isin(models)).select(
        label_index("model", models).alias("matrix"), "unit", weights
    )
    indexed.write.parquet(folder, partitionBy="matrix")
    paths = [join_path(folder, f"matrix={index}") for index in range(len(models))]
    return [
        SharedMatrix(path, resolve_arrow_uri(spark, path), *layout, cache)
        for path, layout in zip(paths, layouts.values())
    ]
