"""Writer for a job's output tables, models and reports."""

import json
import logging
import threading
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from assayer.runtime import map_concurrently, scratch_path
from assayer.sources.delimited import write_delimited
from assayer.sources.files import join_path, exists, write_bytes
from assayer.sources.models import load_model, save_model

OUTPUT_MARKERS_DIR = "_delivered"

log = logging.getLogger(__name__)


class OutputWriter:
    """Writes each job output under its own name, overwriting the output of a previous run.

    Existing paths that were not written by a previous run are never overwritten. If no location
    is given, outputs go to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, location: str | None, job: str):
        self.spark = spark
        self.location = str(location) if location else scratch_path(spark, job)
        self._is_new = not location
        self._lock = threading.Lock()
        log.info("%s delivers to %s", job, self.location)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return join_path(self.location, name)

    def reserve(self, name: str) -> str:
        """Reserve and return an output path, failing if it holds files not written by a job run."""
        root_name = name.partition("/")[0]
        marker_path = join_path(self.location, OUTPUT_MARKERS_DIR, root_name)
        with self._lock:
            if not self._is_new and not exists(self.spark, marker_path):
                if exists(self.spark, self.path(root_name)):
                    raise FileExistsError(
                        f"{self.path(root_name)} is not from an earlier run"
                    )
                write_bytes(self.spark, marker_path, b"")
        return self.path(name)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back to avoid recomputing it."""
        df.write.parquet(self.reserve(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def tables(self, **dfs: DataFrame) -> list[DataFrame]:
        """Write several Parquet tables concurrently, using the keywords as table names."""
        return map_concurrently(lambda name: self.table(name, dfs[name]), dfs)

    def sort_out(self, table_name: str, df: DataFrame, status: Column) -> DataFrame:
        """Write rows with status ``ok`` to ``<table_name>.parquet`` and the rest to ``quarantine``.

        Returns the union of both written tables, with a ``status`` column.
        """
        rejected = df.filter(status != "ok").withColumn("status", status)
        outputs = {
            f"{table_name}.parquet": df.filter(status == "ok"),
            "quarantine": rejected,
        }
        accepted, quarantined = self.tables(**outputs)
        return accepted.withColumn("status", lit("ok")).unionByName(quarantined)

    def csv(self, name: str, df: DataFrame) -> None:
        """Write a directory of CSV files with headers."""
        write_delimited(df, self.reserve(name), mode="overwrite")

    def json(self, name: str, df: DataFrame) -> None:
        """Write a directory of JSON Lines files."""
        df.write.json(self.reserve(name), mode="overwrite", ignoreNullFields=False)

    def model[M](self, name: str, model: M) -> M:
        """Save a fitted model and return the reloaded copy."""
        save_model(self.spark, model, self.reserve(name))
        return load_model(self.spark, self.path(name))

    def report(self, name: str, metrics: Any) -> None:
        """Log summary metrics and write them to ``<name>.json``."""
        text = json.dumps(metrics, indent=2, default=str)
        log.info("%s: %s", name, text)
        write_bytes(self.spark, self.reserve(f"{name}.json"), text.encode())
