"""Numeric encoders for categorical and identifier columns.

Each function fits on training rows and returns an encoder with a ``transform`` method. Null is
treated as a regular level, and levels are matched exactly.
"""

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    struct,
    when,
)

from assayer.functions.numbers import sigmoid, string_array_literal
from assayer.operators.joins import HotKeys, null_safe_join, lookup_join
from assayer.operators.ordering import with_row_number
from assayer.operators.relational import cells
from assayer.runtime import checkpoint, collect_bounded, literal_table
from assayer.sizes import mark_stored, row_bytes, get_broadcast_threshold

LEVEL_ORDERS = ("by_name", "by_frequency", "by_first_seen")


@dataclass(frozen=True)
class LevelEncoder:
    """An encoder backed by a distributed table ``(column_name, level, code)`` of any size."""

    codes: DataFrame
    column_bytes: dict[str, int]
    unseen: float | None = None

    @classmethod
    def of(
        cls, codes: DataFrame, columns: Sequence[str], unseen: float | None = None
    ) -> "LevelEncoder":
        """Create an encoder from a materialised lookup table, measuring its bytes per column."""
        sizes = dict(
            codes.groupBy("column_name").agg(F.sum(row_bytes(codes.schema))).collect()
        )
        return cls(codes, {name: sizes.get(name, 0) for name in columns}, unseen)

    def only(self, columns: Sequence[str]) -> "LevelEncoder":
        """Return a copy of the encoder restricted to ``columns``."""
        return replace(
            self, column_bytes={name: self.column_bytes[name] for name in columns}
        )

    def transform(self, df: DataFrame, key: str, *, wide: bool = False) -> DataFrame:
        """Replace the levels of every fitted column with their codes.

        Set ``wide`` when rows are much larger than a code, to avoid sorting them in the join.
        """
        sizes = self.column_bytes
        limit = get_broadcast_threshold(df.sparkSession)
        columns = sorted(sizes, key=sizes.get)
        # The smallest lookups share one broadcast; each remaining column uses a salted join.
        broadcast_cols = [
            c
            for c, n in zip(columns, accumulate(map(sizes.get, columns)))
            if n <= limit
        ]
        broadcast_lookup = self._lookup(broadcast_cols)
        result = df
        for name in columns:
            join_key = _level_join_key(lit(name), col(name).cast("string"))
            joined = lookup_join(
                result.withColumn("_level", join_key),
                broadcast_lookup if name in broadcast_cols else self._lookup([name]),
                ["_level"],
                [key],
                small=name in broadcast_cols,
                hot=None if name in broadcast_cols else HotKeys.find(df, [join_key]),
                table_bytes=sizes[name] if wide else None,
            )
            code = coalesce("_code", lit(self.unseen))
            result = joined.withColumn(name, code).drop("_level", "_code")
        return result

    def _lookup(self, columns: list[str]) -> DataFrame:
        join_key = _level_join_key(col("column_name"), col("level"))
        codes = self.codes.filter(col("column_name").isin(columns))
        return codes.select(join_key.alias("_level"), col("code").alias("_code"))


def _level_join_key(column_name: Column, level: Column) -> Column:
    """Build a non-null join key: ``name=level``, or just the name when the level is null."""
    return concat_ws("=", column_name, level)


def _group_by_level(
    df: DataFrame, columns: Sequence[str], extra_cols: Sequence[str] = ()
) -> GroupedData:
    unpivoted = cells(df, columns, "string", extra_cols).withColumnRenamed(
        "value", "level"
    )
    return unpivoted.groupBy("column_name", "level")


def _label_statistics(
    train: DataFrame, columns: Sequence[str], label: str
) -> tuple[DataFrame, float | None]:
    """Return the row count ``n`` and label sum ``s`` per level, plus the global label mean."""
    totals = _group_by_level(train, columns, [label]).agg(
        count("*").alias("n"), F.sum(label).alias("s")
    )
    return checkpoint(totals), train.agg(avg(label)).first()[0]


def _rate_encoder(
    statistics: DataFrame,
    columns: Sequence[str],
    rate: Column,
    prior: float | None,
    unseen: float | None,
) -> LevelEncoder:
    # Use the prior for single-row levels, whose rate would leak that row's label.
    code = when(col("n") == 1, lit(prior)).otherwise(rate).cast("double")
    return LevelEncoder.of(
        statistics.select("column_name", "level", code.alias("code")), columns, unseen
    )


def target_encode(
    train: DataFrame,
    columns: Sequence[str],
    label: str,
    min_samples_leaf: int = 1,
    smoothing: float = 1.0,
    unseen: Literal["prior", "null"] = "prior",
) -> LevelEncoder:
    """Fit a target encoder that blends each level's label mean with the global mean.

    The level's mean is weighted by a sigmoid of its row count.
    """
    statistics, prior = _label_statistics(train, columns, label)
    weight = sigmoid((col("n") - min_samples_leaf) / smoothing)
    rate = weight * col("s") / col("n") + (1 - weight) * lit(prior)
    return _rate_encoder(
        statistics, columns, rate, prior, prior if unseen == "prior" else None
    )


def m_estimate_encode(
    train: DataFrame, columns: Sequence[str], label: str, prior_weight: float = 1.0
) -> LevelEncoder:
    """Fit an M-estimate encoder. Unseen levels are encoded as null.

    Each level's label mean is smoothed with ``prior_weight`` pseudo-rows at the global mean.
    """
    statistics, prior = _label_statistics(train, columns, label)
    rate = (col("s") + lit(prior) * prior_weight) / (col("n") + prior_weight)
    return _rate_encoder(statistics, columns, rate, prior, None)


def count_encode(train: DataFrame, columns: Sequence[str]) -> LevelEncoder:
    """Fit an encoder that maps each level to its training row count, or 0 if unseen."""
    counts = checkpoint(_group_by_level(train, columns).agg(count("*").alias("code")))
    return LevelEncoder.of(counts, columns, unseen=0)


def count_unseen_rows(
    encoder: LevelEncoder, df: DataFrame
) -> dict[str, tuple[int, int]]:
    """Return ``(rows with an unseen level, total rows)`` for each fitted column."""
    columns = list(encoder.column_bytes)
    levels = null_safe_join(
        _group_by_level(df, columns).count(),
        encoder.codes,
        ["column_name", "level"],
        "left",
    )
    unseen_count = F.sum(when(col("code").isNull(), col("count")).otherwise(0))
    totals = levels.groupBy("column_name").agg(struct(unseen_count, F.sum("count")))
    counts_by_column = dict(totals.collect())
    return {name: tuple(counts_by_column.get(name, (0, 0))) for name in columns}


def index_levels(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Assign each column's non-null levels a zero-based index in each of the ``LEVEL_ORDERS``.

    First-seen order uses each level's minimum integer ``key``. Ties are broken by name.
    """
    levels = _group_by_level(df, columns, [key]).agg(
        count("*").alias("n_rows"), F.min(key).alias("first")
    )
    levels = levels.filter(col("level").isNotNull())
    # Apply the orderings sequentially to keep one row per level and avoid another aggregation.
    orders = (["level"], [col("n_rows").desc(), "by_name"], ["first", "by_name"])
    for name, order in zip(LEVEL_ORDERS, orders):
        indexed = with_row_number(
            levels, order, ["column_name"], name, start=0, few_groups=True
        )
        levels = mark_stored(indexed)
    return levels.drop("first")


def index_encoder(index: DataFrame, columns: Sequence[str], order: str) -> LevelEncoder:
    """Build an ordinal encoder from one ordering of a materialised ``index_levels`` table."""
    return LevelEncoder.of(
        index.select("column_name", "level", col(order).alias("code")), columns
    )


def encoder_from_levels(
    spark: SparkSession, levels: Mapping[str, Sequence[str]]
) -> LevelEncoder:
    """Build an ordinal encoder using the given level order. Other levels are encoded as null."""
    rows = [
        (name, level, i)
        for name, values in levels.items()
        for i, level in enumerate(values)
    ]
    codes = literal_table(spark, rows, "column_name string, level string, code bigint")
    return LevelEncoder.of(codes, list(levels))


@dataclass(frozen=True)
class OneHotEncoder:
    """A one-hot encoder. Each column's levels are in code point order, null first if present."""

    levels: dict[str, list[str | None]]

    def indicators(self, column: str) -> Column:
        """Return a 0/1 array with one element per level. Unseen levels give all zeros."""
        value = col(column).cast("string")
        levels = string_array_literal(self.levels[column])
        return F.transform(levels, lambda level: level.eqNullSafe(value).cast("int"))

    def choices(self, column: str, on_values: Column, off_values: Column) -> Column:
        """Return ``off_values`` with the element for the row's level taken from ``on_values``."""
        value = col(column).cast("string")
        levels = string_array_literal(self.levels[column])
        return F.transform(
            levels,
            lambda level, i: when(level.eqNullSafe(value), on_values).otherwise(
                off_values
            )[i],
        )

    def names(self, column: str) -> list[str]:
        """Return the indicator column name for each level."""
        return [_indicator_name(column, level) for level in self.levels[column]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace every fitted column with one 0/1 indicator column per level."""
        indicator_cols = {}
        for column, levels in self.levels.items():
            value = col(column).cast("string")
            for name, level in zip(self.names(column), levels):
                indicator_cols[name] = value.eqNullSafe(level).cast("int")
        return df.withColumns(indicator_cols).drop(*self.levels)


def _indicator_name(column: str, level: str | None) -> str:
    """Build an indicator column name that is independent of the other levels.

    A hash suffix prevents collisions between levels that sanitise to the same string.
    """
    if level is None:
        return f"{column}__null"
    sanitised = re.sub("[^a-z0-9]", "", level.lower())[:24]
    digest = (
        ""
        if sanitised == level
        else f"_{hashlib.sha256(level.encode()).hexdigest()[:12]}"
    )
    return f"{column}_{sanitised}{digest}"


def one_hot(
    df: DataFrame, columns: Sequence[str], max_levels: int = 10_000
) -> OneHotEncoder:
    """Fit a one-hot encoder.

    Fails above ``max_levels`` levels in total; use a ``LevelEncoder`` for high cardinality.
    """
    if not columns:
        return OneHotEncoder({})
    rows = collect_bounded(
        cells(df, columns, "string").distinct(), max_levels, "one-hot levels"
    )
    sorted_rows = sorted(rows, key=lambda row: (row.value is not None, row.value or ""))
    return OneHotEncoder(
        {
            name: [row.value for row in sorted_rows if row.column_name == name]
            for name in columns
        }
    )
