"""Exact and approximate summary statistics.

Spark's ``median`` and ``percentile`` gather all distinct values of a group in one task. The
exact quantiles here compute value counts first and then locate the target ranks with
distributed running totals, so they scale to groups of any size.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from assayer.functions.numbers import finite, ratio
from assayer.operators.ordering import running_totals, with_row_number
from assayer.runtime import checkpoint

MEDIAN = {"median": 0.5}
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def describe(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, ``min``, ``max`` and the named quantiles per group.

    Only finite values are included. Quantiles are exact and linearly interpolated.
    """
    x = col("_value")
    n = col("_n")
    total = col("_n_total")
    # Drop missing values after aggregating; filtering first would evaluate each value twice.
    values_df = df.select(*by, finite(column).alias("_value"))
    counts_df = values_df.groupBy(*by, x).agg(count(x).alias("_n")).filter(n > 0)
    ranked_df = running_totals(
        counts_df.withColumn("_sum", x * n), ["_n", "_sum"], ["_value"], by
    )

    def compute_quantile(q: float) -> Column:
        rank = (total - 1) * q
        lower = F.min(when(col("_n_so_far") > floor(rank), x))
        upper = F.min(when(col("_n_so_far") > ceil(rank), x))
        fraction = F.max(rank - floor(rank))
        return when(lower == upper, lower).otherwise(
            (1 - fraction) * lower + fraction * upper
        )

    mean = col("_sum_total") / total
    return ranked_df.groupBy(*by).agg(
        coalesce(F.sum(n), lit(0)).alias("n"),
        F.max(mean).alias("mean"),
        sqrt(ratio(F.sum(n * (x - mean) * (x - mean)), F.sum(n) - 1)).alias("std"),
        F.min(x).alias("min"),
        *[compute_quantile(q).alias(name) for name, q in quantiles.items()],
        F.max(x).alias("max"),
    )


def exact_quantile(df: DataFrame, column: str, q: float) -> float | None:
    """Return the exact, interpolated ``q`` quantile of a column."""
    return describe(df, column, quantiles={"quantile": q}).first()["quantile"]


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Compute counts, exact min and max, and approximate quartiles per column in one pass."""
    accuracy = int(2 / rank_error)

    def summarize_column(name: str) -> Column:
        value = finite(name)
        quartiles = percentile_approx(value, list(QUARTILES.values()), accuracy)
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n_values"),
            (count("*") - count(value)).alias("n_missing"),
            F.min(value).alias("min_value"),
            *[quartiles[i].alias(quartile) for i, quartile in enumerate(QUARTILES)],
            F.max(value).alias("max_value"),
        )

    return df.agg(array(*map(summarize_column, columns)).alias("all")).select(
        inline("all")
    )


def summarize_trials(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return the count and exact median of the finite values in each group."""
    return describe(df, column, by, MEDIAN).select(
        *by, col("n").alias("n_values"), col("median").alias("median_value")
    )


def rank_importance(
    df: DataFrame,
    feature: str,
    importance: str,
    by: Sequence[str] = (),
    how: Literal["median", "mean"] = "median",
) -> DataFrame:
    """Rank each group's features by importance across fits, breaking ties by descending name."""
    summary = describe(df, importance, [*by, feature], MEDIAN).select(
        *by,
        feature,
        col("n").alias("n_values"),
        col("mean").alias("mean_importance"),
        F.round("median", 4).alias("median_importance"),
    )
    order = [col(f"{how}_importance").desc(), col(feature).desc()]
    return with_row_number(summary, order, by).withColumn(
        "position", col("position").cast("int")
    )


def amount_weights(df: DataFrame, amount: str) -> DataFrame:
    """Add each row's ``log_amount`` and its ``share`` of the total; a null amount has share 0."""
    checkpointed_df = checkpoint(df)
    total = checkpointed_df.agg(F.sum(amount)).first()[0] or 0
    return checkpointed_df.withColumns(
        {
            "log_amount": log(col(amount).cast("double")),
            "share": ratio(coalesce(amount, lit(0)), lit(float(total))),
        }
    )
