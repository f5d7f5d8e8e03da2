"""Pretrained linear layers, loaded from a table ``(model, unit, bias, weights)``.

Only unit names and biases are collected to the driver. Weights are written from the table to
the shared directory, where the executors read them.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from assayer.batches import batch_slices
from assayer.functions.numbers import double_sql, quoted
from assayer.runtime import collect_bounded
from assayer.sources.matrices import SharedMatrix, share_matrices

MAX_UNITS = 100_000
MAX_NARROW_INPUTS = 2048
# Tile dimensions for layers wider than MAX_NARROW_INPUTS, chosen to fit in the CPU cache.
# The input count is a multiple of three so that a pixel's channels stay in the same tile.
ROWS_AT_ONCE, INPUTS_AT_ONCE = 16, 768

Convert = Callable[[np.ndarray], np.ndarray]


def logistic(margins: np.ndarray) -> np.ndarray:
    """Compute the sigmoid, clipping large negative margins to avoid overflow."""
    return 1 / (1 + np.exp(-np.maximum(margins, -80)))


def softmax(margins: np.ndarray) -> np.ndarray:
    """Compute a numerically stable softmax along the last axis."""
    exp_margins = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=-1, keepdims=True)


def _tiled_products(
    inputs: np.ndarray, weights: np.ndarray, convert: Convert
) -> np.ndarray:
    """Compute ``convert(inputs) @ weights.T``, converting one slice of columns at a time."""
    # BLAS summation order depends on the shape, so pad the last tile with repeated rows.
    rows = np.resize(
        np.arange(len(inputs)), (math.ceil(len(inputs) / ROWS_AT_ONCE), ROWS_AT_ONCE)
    )
    column_slices = batch_slices(weights.shape[1], INPUTS_AT_ONCE)
    products = sum(
        convert(inputs[rows, cols]) @ weights[:, cols].T for cols in column_slices
    )
    return products.reshape(rows.size, len(weights))[: len(inputs)]


@dataclass(frozen=True)
class LinearUnits:
    """A linear layer of named units, each with a bias and one row of ``weights``."""

    names: list[str]
    weights: np.ndarray | SharedMatrix
    biases: np.ndarray

    @property
    def matrix(self) -> np.ndarray:
        """The weights as a local NumPy array."""
        return np.asarray(self.weights)

    def require_inputs(self, count: int) -> "LinearUnits":
        """Return ``self``, or raise ``ValueError`` if the layer does not take ``count`` inputs."""
        if self.weights.shape[1] != count:
            raise ValueError(
                f"the model takes {self.weights.shape[1]} inputs but gets {count}"
            )
        return self

    def margins(self, inputs: np.ndarray, convert: Convert = np.asarray) -> np.ndarray:
        """Compute each unit's margin per row. Identical rows give identical results in any batch.

        ``convert`` maps compact inputs, such as 8-bit pixel values, to the layer's input values.
        """
        weights = self.require_inputs(inputs.shape[1]).matrix
        if weights.shape[1] > MAX_NARROW_INPUTS:
            return _tiled_products(inputs, weights, convert) + self.biases
        return np.einsum("ni,ui->nu", convert(inputs), weights) + self.biases

    def activations(
        self, inputs: np.ndarray, convert: Convert = np.asarray
    ) -> np.ndarray:
        """Compute each unit's ReLU activation per row."""
        return np.maximum(self.margins(inputs, convert), 0)

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Compute each unit's sigmoid output per row."""
        return logistic(self.margins(inputs))

    def probability_array(self, columns: Sequence[str]) -> Column:
        """Build a SQL array of the sigmoid outputs. Intended for models with few input columns."""
        self.require_inputs(len(columns))
        outputs = []
        for weights, bias in zip(self.matrix, self.biases):
            dot = " + ".join(
                f"{double_sql(w)} * {quoted(c)}" for w, c in zip(weights, columns)
            )
            outputs.append(f"1D / (1D + exp(-({double_sql(bias)} + ({dot}))))")
        return expr(f"array({', '.join(outputs)})")


def load_units(weights_df: DataFrame, *models: str) -> list[LinearUnits]:
    """Load the given models, each with its units sorted by name."""
    models_df = weights_df.filter(col("model").isin(*models))
    metadata_df = models_df.selectExpr(
        "model", "unit", "bias", "size(weights) as width"
    )
    rows = collect_bounded(metadata_df, MAX_UNITS, "saved units")
    layouts, biases = {}, []
    for model in models:
        units = dict(sorted((row.unit, row) for row in rows if row.model == model))
        if len(widths := {row.width for row in units.values()}) != 1:
            raise ValueError(
                f"the saved model {model!r} is absent or has units of unequal size"
            )
        layouts[model] = (list(units), *widths)
        biases.append(np.array([row.bias for row in units.values()]))
    matrices = share_matrices(weights_df, layouts)
    return [
        LinearUnits(matrix.units, matrix, bias)
        for matrix, bias in zip(matrices, biases)
    ]


def load_layers(weights_df: DataFrame) -> dict[str, LinearUnits]:
    """Load all layers from a table ``(layer, unit, bias, weights)``, sorted by name."""
    layer_rows = collect_bounded(
        weights_df.select("layer").distinct(), MAX_UNITS, "layers"
    )
    names = sorted(row.layer for row in layer_rows)
    return dict(
        zip(names, load_units(weights_df.withColumnRenamed("layer", "model"), *names))
    )
