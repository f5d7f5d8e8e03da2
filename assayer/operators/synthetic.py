"""Synthetic minority oversampling (SMOTE: Chawla, Bowyer, Hall and Kegelmeyer, 2002)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, size, zip_with

from assayer.functions.randomness import Seed, uniform
from assayer.operators.joins import lookup_join
from assayer.operators.neighbours import nearest_others
from assayer.operators.ordering import with_row_number
from assayer.sizes import is_broadcastable, row_count, store


def smote(minority_df: DataFrame, n_samples: int, seed: Seed, k: int = 5) -> DataFrame:
    """Generate ``n_samples`` synthetic minority rows.

    Each is interpolated between a random minority row and one of its ``k`` nearest neighbours.
    ``minority_df`` is a stored ``(id, vector)`` table; with fewer than two rows the result is
    empty. Returns ``(sample_no, base_id, neighbour_id, gap, features)``.
    """
    indexed_df = with_row_number(minority_df, ["id"], name="base_no", start=0)
    base_df = store(
        indexed_df.join(nearest_others(minority_df, k).drop("distances"), "id")
    )
    n_rows = row_count(base_df)

    ids_df = minority_df.sparkSession.range(
        1, n_samples + 1 if n_rows >= 2 else 1
    ).toDF("sample_no")
    draws_df = ids_df.withColumn(
        "base_no", floor(uniform(f"base:{seed}", "sample_no") * n_rows)
    )
    index = floor(uniform(f"neighbour:{seed}", "sample_no") * size("neighbours")).cast(
        "int"
    )
    samples_df = lookup_join(
        draws_df, base_df, ["base_no"], ["sample_no"], "inner"
    ).select(
        "sample_no",
        col("id").alias("base_id"),
        col("vector").alias("start"),
        col("neighbours")[index].alias("neighbour_id"),
        uniform(f"gap:{seed}", "sample_no").alias("gap"),
    )
    neighbours_df = base_df.select(
        col("id").alias("neighbour_id"), col("vector").alias("end")
    )
    features = zip_with("start", "end", lambda a, b: a + col("gap") * (b - a))
    pairs_df = lookup_join(
        samples_df,
        neighbours_df,
        ["neighbour_id"],
        ["sample_no"],
        "inner",
        small=is_broadcastable(base_df),
    )
    return pairs_df.select(
        "sample_no", "base_id", "neighbour_id", "gap", features.alias("features")
    )
