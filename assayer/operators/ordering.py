"""Distributed ranking, running totals and top-k for groups too large for a single task.

A window partitioned by group sorts each group in a single task. These operators instead
range-partition the rows by sort order, number each partition independently, and add an offset
from the totals of the preceding partitions. Only small tables use a plain window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
)

from assayer.functions.numbers import ColumnOrName, string_array_literal
from assayer.operators.joins import null_safe_join
from assayer.runtime import checkpoint
from assayer.sizes import fits_one_task, store


def _ranges(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort, adding a partition ID and consecutive row IDs per partition."""
    ordered = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    # Range boundaries are sampled, so checkpoint to keep them stable for downstream steps.
    return checkpoint(
        ordered.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )


def _sum_preceding_ranges(value: ColumnOrName, by: Sequence[str]) -> Column:
    """Sum ``value`` over a group's preceding ranges. Expects one row per group and range."""
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding), lit(0))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_row_number(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "position",
    start: int = 1,
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Add a row number within each group, sorted by ``order``, which should end in a unique key.

    Set ``few_groups`` if the number of groups does not grow with the data. The offsets, one per
    group and range, are then broadcast to avoid reshuffling the sorted rows.
    """
    df = store(df)
    if fits_one_task(df):
        row_number = (
            F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("bigint")
        )
        return df.coalesce(1).withColumn(name, row_number + (start - 1))
    partitioned = _ranges(df, by, order)
    range_stats = partitioned.groupBy(*by, "_range").agg(
        count("*").alias("_n"), F.min("_serial").alias("_low")
    )
    offsets = range_stats.select(
        *by, "_range", (_sum_preceding_ranges("_n", by) - col("_low")).alias("_shift")
    )
    if few_groups:
        offsets = broadcast(checkpoint(offsets))
    position = col("_serial") + col("_shift") + start
    return null_safe_join(partitioned, offsets, [*by, "_range"]).select(
        *df.columns, position.alias(name)
    )


def running_totals(
    df: DataFrame,
    values: Sequence[str],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each value's inclusive running total ``<value>_so_far`` and group ``<value>_total``."""
    df = store(df)
    group_window = Window.partitionBy(*by)
    totals = [
        F.sum(value).over(group_window).alias(f"{value}_total") for value in values
    ]
    if fits_one_task(df):
        running_window = _cumulative_window(group_window.orderBy(*order))
        sums = [
            F.sum(value).over(running_window).alias(f"{value}_so_far")
            for value in values
        ]
        return df.coalesce(1).select("*", *sums, *totals)
    partitioned = _ranges(df, by, order)
    sums = partitioned.groupBy(*by, "_range").agg(
        *[F.sum(value).alias(value) for value in values]
    )
    preceding_sums = [
        _sum_preceding_ranges(value, by).alias(f"_before_{value}") for value in values
    ]
    offsets = sums.select(*by, "_range", *preceding_sums, *totals)
    running_window = _cumulative_window(
        Window.partitionBy(*by, "_range").orderBy("_serial")
    )
    return null_safe_join(partitioned, offsets, [*by, "_range"]).select(
        *df.columns,
        *[
            (col(f"_before_{v}") + F.sum(v).over(running_window)).alias(f"{v}_so_far")
            for v in values
        ],
        *[f"{value}_total" for value in values],
    )


def top_k(
    df: DataFrame, score: str, key: str, k: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` highest-scoring rows of each group with their ``position``.

    Ties are broken by ascending key. Each task applies the limit locally, so at most ``k`` rows
    per task and group are shuffled.
    """
    order = [col(score).desc(), col(key)]
    if not by:
        df = df.orderBy(*order).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_row_number(df, order, by).filter(col("position") <= k)
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)


def top_labels(
    df: DataFrame,
    scores: str,
    labels: Sequence[str],
    k: int | None = None,
    name: str = "label",
) -> DataFrame:
    """Explode a score array into ``(position, score, name)`` rows, highest score first.

    Ties are broken by label name in descending order. Each array is sorted within its row, so no
    shuffle is needed.
    """
    pairs = arrays_zip(
        col(scores).alias("score"), string_array_literal(labels).alias(name)
    )
    ranking = F.slice(sort_array(pairs, asc=False), 1, len(labels) if k is None else k)
    other_cols = [column for column in df.columns if column != scores]
    return df.select(*other_cols, posexplode(ranking).alias("_at", "_pair")).select(
        *other_cols, (col("_at") + 1).alias("position"), "_pair.*"
    )
