"""Projections, filters, set operations and checks on keyed tables."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from assayer.functions.fields import is_present, ids_match
from assayer.functions.numbers import quoted, ratio
from assayer.functions.text import is_missing
from assayer.operators.joins import HotKeys, lookup_join
from assayer.runtime import literal_table
from assayer.sizes import is_broadcastable, store


def select_columns(
    df: DataFrame,
    keep: Sequence[str | int] | None = None,
    drop: Sequence[str | int] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select columns by name, by position or by a prefix pattern ending in ``*``."""

    def resolve_pattern(pattern: str | int) -> list[str]:
        if isinstance(pattern, int):
            return [df.columns[pattern]]
        if pattern.endswith("*"):
            return [name for name in df.columns if name.startswith(pattern[:-1])]
        return [pattern]

    included = (
        df.columns
        if keep is None
        else [name for p in keep for name in resolve_pattern(p)]
    )
    excluded = {name for pattern in drop for name in resolve_pattern(pattern)}
    selected = [
        quoted(name) for name in dict.fromkeys(included) if name not in excluded
    ]
    return df.selectExpr(*selected).withColumnsRenamed(dict(rename or {}))


def is_complete(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all ``columns`` are non-null."""
    return expr(" and ".join(f"{quoted(name)} is not null" for name in columns))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    return df.filter(is_complete(columns or df.columns))


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls in each given column with its default value."""
    return df.fillna(dict(defaults))


def add_relation_flags(
    df: DataFrame,
    equality_flags: Mapping[str, tuple[str, str]] | None = None,
    presence_flags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add flag columns indicating whether two identifiers match or a value is present."""
    return df.withColumns(
        {name: ids_match(*pair) for name, pair in (equality_flags or {}).items()}
        | {name: is_present(column) for name, column in (presence_flags or {}).items()}
    )


def filter_labelled(
    df: DataFrame, label: str, allowed: Collection[str], required: Sequence[str] = ()
) -> DataFrame:
    """Keep rows that have an allowed label and all of the ``required`` text fields."""
    labelled = df.filter(col(label).isin(*allowed))
    return reduce(lambda acc, name: acc.filter(~is_missing(name)), required, labelled)


def dedupe_first(df: DataFrame, on: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by ``on``, keeping the first row and counting its duplicates in ``removed``."""
    other_cols = [name for name in df.columns if name not in on and name != order_by]
    first_row = F.min(struct(order_by, *other_cols)).alias("_first")
    groups = df.groupBy(*on).agg(first_row, (F.count("*") - 1).alias("removed"))
    return groups.select(*on, "_first.*", "removed").select(*df.columns, "removed")


def with_canonical_key(
    df: DataFrame, on: Sequence[str], key: str, output_col: str
) -> DataFrame:
    """Add the minimum ``key`` among rows with the same ``on`` values, treating nulls as equal."""
    rows = df.withColumn("_values", struct(*on))
    groups = rows.groupBy("_values").agg(
        F.min(key).alias(output_col), F.count("*").alias("_rows")
    )
    joined = lookup_join(
        rows, store(groups.filter("_rows > 1").drop("_rows")), ["_values"], [key]
    )
    return joined.select(*df.columns, coalesce(output_col, key).alias(output_col))


def join_labels(scores: DataFrame, labels: DataFrame, on: str | list[str]) -> DataFrame:
    """Join scores to labels by key rather than by row position."""
    return scores.join(labels, on)


def anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key does not appear in ``other``."""
    return df.join(other.select(key), key, "left_anti")


def exclude_keys(df: DataFrame, excluded_keys: Collection, key: str) -> DataFrame:
    """Drop rows whose key is in ``excluded_keys``, a short list of known bad records."""
    return df.filter(~coalesce(col(key).isin(list(excluded_keys)), lit(False)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_splits(dfs: Mapping[str, DataFrame], source_col: str = "source") -> DataFrame:
    """Combine splits with ``union_all``, recording each row's source in ``source_col``."""
    return union_all(
        df.select(lit(source).alias(source_col), "*") for source, df in dfs.items()
    )


def align_features(dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Align columns across DataFrames: fill missing ones with 0 and drop any with null or NaN."""
    dtypes = {name: dtype for df in dfs.values() for name, dtype in df.dtypes}
    filled = {
        source: df.withColumns(
            {
                name: lit(0).cast(dtype)
                for name, dtype in dtypes.items()
                if name not in df.columns
            }
        )
        for source, df in dfs.items()
    }
    missing_checks = [
        f"bool_or({quoted(name)} is null"
        + (f" or isnan({quoted(name)}))" if dtype in ("float", "double") else ")")
        for name, dtype in dtypes.items()
    ]
    missing_flags = union_splits(filled, "_origin").selectExpr(*missing_checks).first()
    complete_cols = [
        quoted(name)
        for name, has_missing in zip(dtypes, missing_flags)
        if not has_missing
    ]
    return {source: df.selectExpr(*complete_cols) for source, df in filled.items()}


def cells(
    df: DataFrame, columns: Sequence[str], dtype: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``(keep..., column_name, value)`` rows, cast to ``dtype``."""
    cast_exprs = [
        f"cast({quoted(name)} as {dtype}) as {quoted(name)}" for name in columns
    ]
    return df.selectExpr(*map(quoted, keep), *cast_exprs).unpivot(
        list(keep), [quoted(name) for name in columns], "column_name", "value"
    )


def class_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the rows in each ``by`` group as ``n_rows``."""
    return df.groupBy(*by).agg(F.count("*").alias("n_rows"))


def audit_dataset(
    train: DataFrame, test: DataFrame, label: Column, strict: bool = False
) -> DataFrame:
    """Return one row with row counts, class counts and the columns unique to each split.

    ``label`` is a 0/1 expression that is null for invalid labels. If ``strict`` is set, any
    invalid label raises ``ValueError``.
    """
    combined = union_splits(
        {"train": train.select(label.alias("label")), "test": test.select()}, "source"
    )
    is_train = col("source") == "train"
    invalid_count = count_if(is_train & col("label").isNull())
    audit = combined.agg(
        count_if(is_train).alias("train_rows"),
        count_if(~is_train).alias("test_rows"),
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
        invalid_count.alias("bad_labels"),
        (invalid_count == 0).alias("labels_complete"),
        lit(",".join(sorted(set(train.columns) - set(test.columns)))).alias(
            "only_train"
        ),
        lit(",".join(sorted(set(test.columns) - set(train.columns)))).alias(
            "only_test"
        ),
    )
    if strict and (count := audit.first().bad_labels):
        raise ValueError(f"{count} training rows have no valid label")
    return audit


def check_id_overlap(
    train: DataFrame, test: DataFrame, columns: Sequence[str], max_overlap: float = 0.2
) -> DataFrame:
    """Compute, per column, the fraction of non-null test rows whose value appears in ``train``.

    A column is flagged as ``dropped`` if that fraction exceeds ``max_overlap`` or it has no
    non-null values in ``test``.
    """
    combined = union_splits(
        {"train": train.select(*columns), "test": test.select(*columns)}
    )
    return check_id_overlap_by_split(
        combined, [col("source") == "test"], columns, max_overlap
    ).drop("split_no")


def check_id_overlap_by_split(
    df: DataFrame,
    test_conditions: Sequence[Column],
    columns: Sequence[str],
    max_overlap: float = 0.2,
) -> DataFrame:
    """Compute ``check_id_overlap`` for several splits of one table, indexed by ``split_no``.

    Rows are pre-aggregated by value before the shuffle, so heavily skewed values add no extra
    cost.
    """
    flags = {f"_test{i}": condition for i, condition in enumerate(test_conditions)}
    value_counts = (
        cells(df.withColumns(flags), columns, "string", keep=list(flags))
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("_all"), *[count_if(flag).alias(flag) for flag in flags]
        )
    )

    def aggregate_split(flag: str) -> Column:
        overlap_count = when(col("_all") > col(flag), col(flag))
        sums = {"test_values": F.sum(flag), "seen_values": F.sum(overlap_count)}
        return struct(*[coalesce(total, lit(0)).alias(n) for n, total in sums.items()])

    placeholder_rows = literal_table(
        df.sparkSession, [[name] for name in columns], "column_name string"
    )
    test_count = col("test_values")
    overlap_count = col("seen_values")
    threshold = Fraction(str(max_overlap))
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(array(*map(aggregate_split, flags)).alias("splits"))
        .select("column_name", posexplode("splits").alias("split_no", "totals"))
        .select("split_no", "column_name", "totals.*")
        .withColumn("share", ratio(overlap_count, test_count))
        .withColumn(
            "dropped",
            (test_count == 0)
            | (
                overlap_count * threshold.denominator > test_count * threshold.numerator
            ),
        )
    )


def entity_frequency(
    df: DataFrame, entities: Mapping[str, Sequence[str]], value_col: str, key: str
) -> DataFrame:
    """Add columns that count the non-null ``value_col`` values for each row's entity.

    ``entities`` maps each output column to the columns that identify the entity. Rows with a
    null in any of those columns get a null count.
    """
    result = df
    for name, columns in entities.items():
        counts = df.groupBy(*columns).agg(F.count(value_col).alias(name))
        # Omit counts of 1 to keep the lookup table small; unmatched entities default to 1.
        counts = store(counts.filter(col(name) != 1))
        # Detect hot keys on the input, since scanning the result would recompute earlier joins.
        hot_keys = None if is_broadcastable(counts) else HotKeys.find(df, columns)
        has_entity_key = reduce(and_, [col(column).isNotNull() for column in columns])
        count = coalesce(name, when(has_entity_key, 1))
        result = lookup_join(result, counts, columns, [key], hot=hot_keys).withColumn(
            name, count
        )
    return result
