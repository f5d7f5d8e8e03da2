"""Column expressions for score arrays and feature vectors."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    exp,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
)
from pyspark.sql.types import StructField, StructType

from assayer.functions.numbers import ColumnOrName, as_column, string_array_literal


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def array_median(values: ColumnOrName, length: int) -> Column:
    """Return the median of an array, averaging the two middle values if ``length`` is even."""
    sorted_values = sort_array(values)
    return (sorted_values[(length - 1) // 2] + sorted_values[length // 2]) / 2


def normalised(values: ColumnOrName) -> Column:
    """L1-normalize non-negative values, returning a uniform distribution if all are zero."""
    values = as_column(values)
    return aggregate(
        values,
        lit(0.0),
        lambda acc, value: acc + value,
        lambda total: transform(
            values,
            lambda value: coalesce(try_divide(value, total), 1.0 / F.size(values)),
        ),
    )


def softmax(margins: ColumnOrName) -> Column:
    """Convert margins to probabilities with a numerically stable softmax."""
    return normalised(
        transform(margins, lambda margin: exp(margin - array_max(margins)))
    )


def array_argmax(scores: ColumnOrName) -> Column:
    """Return the zero-based index of the highest score, taking the first on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def argmax_label(scores: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the label with the highest score, taking the first on ties."""
    return get(string_array_literal(names), array_argmax(scores))


def label_index(label: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the zero-based index of ``label`` in ``names``, or -1 if it is not found."""
    return (array_position(string_array_literal(names), as_column(label)) - 1).cast(
        "int"
    )


def sparse_vector(entries: ColumnOrName, size: int) -> Column:
    """Build an MLlib sparse vector from ``(index, value)`` structs in ascending index order.

    Spark SQL has no sparse vector constructor, so a JSON round trip is used to keep the
    conversion in the JVM. A null array produces the zero vector.
    """
    entries = as_column(entries)
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        coalesce(entries["index"], array()).alias("indices"),
        coalesce(entries["value"], array()).alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector_struct.alias("vector"))), schema)["vector"]
