"""Save and load fitted models.

A fitted model is a dataclass. Plain values are saved to ``model.json``, arrays to ``arrays.npz``,
mapping tables and shared weights to Parquet, and MLlib models in their native format. Nothing is
pickled, so loading a model never executes code from the model folder.
"""

import dataclasses
import importlib
import io
import itertools
import json
from typing import Any

import numpy as np
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assayer.sources.files import join_path, exists, read_bytes, write_bytes
from assayer.sources.matrices import ROW_SCHEMA, SharedMatrix, share_matrices

TRUSTED_PACKAGES = ("assayer.", "pyspark.ml.")
METADATA_FILE = "model.json"


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Save a fitted encoder, vocabulary or classifier, or a list or dict of them."""
    arrays: dict[str, np.ndarray] = {}
    names = (f"part_{index}" for index in itertools.count())

    def serialize(value: Any) -> Any:
        if isinstance(value, list | tuple):
            return [serialize(item) for item in value]
        if isinstance(value, dict):
            return {"kind": "dict", "items": serialize(list(value.items()))}
        if isinstance(value, np.ndarray):
            arrays[name := next(names)] = value
            return {"kind": "array", "name": name}
        if isinstance(value, DataFrame):
            value.write.parquet(join_path(path, name := next(names)), mode="overwrite")
            return {"kind": "table", "name": name, "schema": value.schema.jsonValue()}
        if isinstance(value, SharedMatrix):
            value.rows(spark).write.parquet(
                join_path(path, name := next(names)), mode="overwrite"
            )
            return {
                "kind": "matrix",
                "name": name,
                "units": value.units,
                "width": value.shape[1],
            }
        if isinstance(value, MLWritable):
            value.write().overwrite().save(join_path(path, name := next(names)))
            return {"kind": "mllib", "name": name, "class": _get_class_name(value)}
        if dataclasses.is_dataclass(value):
            fields = {
                f.name: serialize(getattr(value, f.name))
                for f in dataclasses.fields(value)
            }
            return {"kind": "object", "class": _get_class_name(value), "fields": fields}
        return value.item() if isinstance(value, np.generic) else value

    metadata = serialize(model)
    if arrays:
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        write_bytes(spark, join_path(path, "arrays.npz"), buffer.getvalue())
    write_bytes(
        spark, join_path(path, METADATA_FILE), json.dumps(metadata, indent=1).encode()
    )


def is_saved_model(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a model written by ``save_model``."""
    return exists(spark, join_path(path, METADATA_FILE))


def load_model(spark: SparkSession, path: str) -> Any:
    """Load a model written by ``save_model``."""
    npz_path = join_path(path, "arrays.npz")
    arrays = (
        np.load(io.BytesIO(read_bytes(spark, npz_path)))
        if exists(spark, npz_path)
        else {}
    )

    def deserialize(value: Any) -> Any:
        match value:
            case list():
                return [deserialize(item) for item in value]
            case {"kind": "dict", "items": items}:
                return dict(deserialize(items))
            case {"kind": "array", "name": name}:
                return arrays[name]
            case {"kind": "table", "name": name, "schema": schema}:
                return spark.read.schema(StructType.fromJson(schema)).parquet(
                    join_path(path, name)
                )
            case {"kind": "matrix", "name": name, "units": units, "width": width}:
                weights_df = spark.read.schema(ROW_SCHEMA).parquet(
                    join_path(path, name)
                )
                return share_matrices(
                    weights_df.selectExpr("'' as model", "*"), {"": (units, width)}
                )[0]
            case {"kind": "mllib", "name": name, "class": class_name}:
                return _load_trusted_class(class_name).load(join_path(path, name))
            case {"kind": "object", "class": class_name, "fields": fields}:
                return _load_trusted_class(class_name)(
                    **{name: deserialize(v) for name, v in fields.items()}
                )
        return value

    return deserialize(json.loads(read_bytes(spark, join_path(path, METADATA_FILE))))


def _get_class_name(value: Any) -> str:
    return f"{type(value).__module__}.{type(value).__name__}"


def _load_trusted_class(name: str) -> type:
    module, _, attribute = name.rpartition(".")
    if name.startswith(TRUSTED_PACKAGES):
        model_class = getattr(importlib.import_module(module), attribute)
        if dataclasses.is_dataclass(model_class) or issubclass(model_class, MLWritable):
            return model_class
    raise ValueError(f"{name} is not a model class")
