"""Imputation and scaling of numeric features. Null and non-finite values count as missing.

A fitted transformer applies either to named columns or, with ``over``, to an array of their
values in column order. The array form keeps the query plan and generated code small regardless
of the number of features. ``sql`` applies it to a single value and is the fastest form per row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    when,
    zip_with,
)

from assayer.functions.numbers import double_sql, double_array_literal, finite, quoted
from assayer.operators.statistics import MEDIAN, describe


@dataclass(frozen=True)
class Imputer:
    """Fitted imputer with a fill value for each column."""

    fills: dict[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values in every fitted column."""
        return df.withColumns(
            {
                name: coalesce(finite(quoted(name)), lit(v))
                for name, v in self.fills.items()
            }
        )

    def over(self, values: Column) -> Column:
        """Impute missing values in an array column."""
        fills = double_array_literal(self.fills.values())
        return zip_with(
            values, fills, lambda value, fill: coalesce(finite(value), fill)
        )

    def sql(self, name: str, value: str) -> str:
        """Return SQL that imputes the double ``value`` with the fill value of column ``name``."""
        return (
            f"if(abs({value}) < double('inf'), {value}, {double_sql(self.fills[name])})"
        )


@dataclass(frozen=True)
class Scaler:
    """Fitted scaler that computes ``(value - origin) / span`` for each column.

    Results are not clipped. A column that was constant in training is scaled to 0.
    """

    origins: dict[str, float]
    spans: dict[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale every fitted column."""
        return df.withColumns(
            {
                name: _scale_value(
                    col(quoted(name)), lit(origin), lit(self.spans[name])
                )
                for name, origin in self.origins.items()
            }
        )

    def over(self, values: Column) -> Column:
        """Scale the values in an array column."""
        origins = double_array_literal(self.origins.values())
        spans = double_array_literal(self.spans.values())
        return F.transform(
            values, lambda value, i: _scale_value(value, origins[i], spans[i])
        )

    def sql(self, name: str, value: str) -> str:
        """Return SQL that scales the double ``value`` with the parameters of column ``name``."""
        origin = self.origins[name]
        span = self.spans[name]
        return (
            f"(({value} - {double_sql(origin)}) / {double_sql(span)})" if span else "0D"
        )


def _scale_value(value: Column, origin: Column, span: Column) -> Column:
    return when(span == 0, 0.0).otherwise(try_divide(value - origin, span))


def as_array(columns: Sequence[str]) -> Column:
    """Assemble the columns into an array of doubles."""
    values = ", ".join(f"double({quoted(name)})" for name in columns)
    return expr(f"cast(array({values}) as array<double>)")


def _values(df: DataFrame, columns: Sequence[str], array: Column | None) -> DataFrame:
    """Explode ``array`` if given, otherwise ``columns``, into ``(place, value)`` rows."""
    values = as_array(columns) if array is None else array
    return df.select(posexplode(values).alias("place", "value"))


def _collect_column_stats(
    summary_df: DataFrame, columns: Sequence[str]
) -> list[dict[str, float]]:
    """Collect ``(place, statistic...)`` rows into one dict per statistic, keyed by column name.

    Statistics of empty columns default to 0.
    """
    stats = {row.place: row for row in summary_df.collect()}
    return [
        {
            name: (i in stats and stats[i][stat_index]) or 0.0
            for i, name in enumerate(columns)
        }
        for stat_index in range(1, len(summary_df.columns))
    ]


def impute_and_scale(
    df: DataFrame, columns: Sequence[str], array: Column | None = None
) -> tuple[Imputer, Scaler]:
    """Fit an exact median imputer and a min-max scaler together."""
    summary_df = describe(_values(df, columns, array), "value", ["place"], MEDIAN)
    stats_df = summary_df.selectExpr("place", "median", "min", "max - min")
    medians, mins, spans = _collect_column_stats(stats_df, columns)
    return Imputer(medians), Scaler(mins, spans)


def impute_median(
    df: DataFrame, columns: Sequence[str], array: Column | None = None
) -> Imputer:
    """Fit an imputer that uses each column's exact, interpolated training median."""
    return impute_and_scale(df, columns, array)[0]


def min_max_scale(
    df: DataFrame, columns: Sequence[str], invert: bool = False
) -> Scaler:
    """Fit a scaler that maps the training range to [0, 1]; ``invert`` maps the maximum to 0."""
    min_value = F.min(finite("value"))
    max_value = F.max(finite("value"))
    start, end = (max_value, min_value) if invert else (min_value, max_value)
    summary_df = _values(df, columns, None).groupBy("place").agg(start, end - start)
    return Scaler(*_collect_column_stats(summary_df, columns))


def standardise(
    df: DataFrame, columns: Sequence[str], array: Column | None = None
) -> tuple[Imputer, Scaler]:
    """Fit a mean imputer and a standard scaler (zero mean, unit variance) in one pass."""
    # Cast to float32 to drop the low-order bits, which vary with row order.
    moments = [agg_fn(finite("value")).cast("float") for agg_fn in (avg, stddev_pop)]
    summary_df = _values(df, columns, array).groupBy("place").agg(*moments)
    means, stddevs = _collect_column_stats(summary_df, columns)
    return Imputer(means), Scaler(means, stddevs)
