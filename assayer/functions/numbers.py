"""Numeric expressions shared by all workloads."""

import json
import math
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    from_json,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing existing columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def double_sql(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal."""
    return expr(f"cast(array({', '.join(map(double_sql, values))}) as array<double>)")


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a single constant of the given SQL type from a list or dict of any size."""
    return from_json(lit(json.dumps(value)), data_type)


def string_array_literal(values: Iterable[str | None]) -> Column:
    """Build an ``array<string>`` literal."""
    return typed_literal(list(values), "array<string>")


def finite(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def truncating_divide(value: ColumnOrName, divisor: int) -> Column:
    """Divide a 32-bit integer by ``divisor``, truncating towards zero."""
    return (as_column(value) / divisor).cast("int")


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float | None = None
) -> Column:
    """Divide as doubles, returning ``default`` on a zero denominator or a null operand."""
    quotient = try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
    return quotient if default is None else coalesce(quotient, lit(float(default)))


def sigmoid(margin: ColumnOrName) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + exp(-as_column(margin)))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip a value to the range ``[low, high]``."""
    return least(greatest(as_column(value), lit(low)), lit(high))
