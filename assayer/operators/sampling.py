"""Resampling of imbalanced tables with a unique key and a binary label.

Resamplers add a ``copies`` column to their input instead of duplicating rows. Estimators use it
as a sample weight; ``replicate_by_plan`` materialises the duplicates when they are needed.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    sequence,
    when,
)

from assayer.functions.numbers import quoted
from assayer.functions.randomness import Seed, create_rng, seeded_hash
from assayer.operators.splits import random_parts, fraction_to_count
from assayer.runtime import checkpoint, collect_bounded, get_shuffle_partitions
from assayer.sizes import is_broadcastable, store

BUCKET_ROWS = 50_000
MAX_BUCKETS = 1 << 17
COPIES_PER_TASK = 100_000
MAX_CLASSES = 1000

# Negative-to-positive ratios for twenty bags: ten balanced bags, then 1.1 up to 2.
BAG_RATIOS = (*[Fraction(1)] * 10, *[Fraction(tenths, 10) for tenths in range(11, 21)])


def sample_with_replacement(
    df: DataFrame, key: str, weight: str, n_draws: int, seed: Seed, n_samples: int = 1
) -> DataFrame:
    """Return ``(key, drawn)`` with the per-sample draw counts of each row with positive weight.

    Each sample is exactly ``n_draws`` independent draws proportional to ``weight``. Draws are
    first allocated to hash buckets by total bucket weight, then to the rows within each bucket.
    Individual draws are never materialised, so skewed weights add no cost.
    """
    rows = df.select(key, col(weight).cast("double").alias("_weight")).filter(
        "_weight > 0"
    )
    n_buckets = min(math.ceil(rows.count() / BUCKET_ROWS), MAX_BUCKETS)
    if n_buckets == 0:
        raise ValueError(f"nothing can be drawn: the total of {weight} is 0")
    rows = rows.withColumn(
        "_bucket", pmod(seeded_hash(f"bucket:{seed}", key), lit(n_buckets))
    )
    totals = np.ones(1)
    if n_buckets > 1:
        sums = dict(rows.groupBy("_bucket").sum("_weight").collect())
        # Cast to float32 to drop the low-order bits, which vary with summation order.
        totals = np.float32(
            [sums.get(bucket, 0) for bucket in range(n_buckets)]
        ).astype(float)
    quotas = create_rng(f"quota:{seed}").multinomial(
        n_draws, totals / totals.sum(), size=n_samples
    )

    def sample_bucket(group_key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by(key)
        bucket_id = group_key[0].as_py()
        weights = table["_weight"].to_numpy()
        counts = create_rng(f"draw:{seed}:{bucket_id}").multinomial(
            quotas[:, bucket_id], weights / weights.sum()
        )
        offsets = np.arange(0, counts.size + 1, n_samples)
        return pa.table(
            {
                key: table[key],
                "drawn": pa.ListArray.from_arrays(offsets, counts.T.ravel()),
            }
        )

    schema = rows.select(key, array(col("_bucket")).alias("drawn")).schema.toNullable()
    return rows.groupBy("_bucket").applyInArrow(sample_bucket, schema)


def weighted_resample(
    df: DataFrame, key: str, weight: str, n_draws: int, seed: Seed
) -> DataFrame:
    """Add ``copies``, each row's count in exactly ``n_draws`` weighted draws with replacement."""
    return _join_sample_counts(
        df, checkpoint(sample_with_replacement(df, key, weight, n_draws, seed)), key
    )


def _join_sample_counts(df: DataFrame, drawn: DataFrame, key: str) -> DataFrame:
    copies = coalesce(col("drawn")[0], lit(0))
    return df.join(drawn, key, "left").withColumn("copies", copies).drop("drawn")


def class_sizes(df: DataFrame, label: str) -> dict:
    """Return the row count of each class."""
    return dict(collect_bounded(df.groupBy(label).count(), MAX_CLASSES, "classes"))


def _sample_positives(
    df: DataFrame, key: str, label: str, amount: str, n_draws: int, seed: Seed
) -> DataFrame:
    weighted_df = df.withColumn("positive_amount", when(col(label) == 1, col(amount)))
    drawn = store(
        sample_with_replacement(weighted_df, key, "positive_amount", n_draws, seed)
    )
    # Spark cannot estimate how few positives there are; broadcast them to avoid a full shuffle.
    return _join_sample_counts(
        df, broadcast(drawn) if is_broadcastable(drawn) else drawn, key
    )


def rebalance_by_amount(
    df: DataFrame,
    key: str,
    label: str,
    amount: str,
    seed: Seed,
    oversample_factor: float = 5,
    negatives_per_positive: float = 4,
) -> DataFrame:
    """Add ``copies`` to keep all positives, oversample them by amount and downsample negatives."""
    n_positives = class_sizes(df, label).get(1, 0)
    target_positives = fraction_to_count(n_positives, oversample_factor)
    part_sizes = {0: [fraction_to_count(target_positives, negatives_per_positive)]}
    is_sampled = (
        random_parts(df, key, lambda _: part_sizes, f"negatives:{seed}", label) == 0
    )
    sampled_df = _sample_positives(
        df, key, label, amount, target_positives - n_positives, seed
    )
    copies = when(col(label) == 1, col("copies") + 1).otherwise(
        is_sampled.cast("bigint")
    )
    return sampled_df.withColumn("copies", copies)


def oversample_by_amount(
    df: DataFrame,
    key: str,
    label: str,
    amount: str,
    seed: Seed,
    draws_per_negative: float = 1,
) -> DataFrame:
    """Add ``copies`` to keep each negative once and sample positives in proportion to amount."""
    n_draws = fraction_to_count(class_sizes(df, label).get(0, 0), draws_per_negative)
    sampled_df = _sample_positives(df, key, label, amount, n_draws, seed)
    return sampled_df.withColumn(
        "copies", when(col(label) == 1, col("copies")).otherwise(1)
    )


def replicate_and_downsample(
    df: DataFrame,
    key: str,
    label: str,
    seed: Seed,
    extra: int = 3,
    negatives_per_positive: float = 1,
    within: str | None = None,
) -> DataFrame:
    """Add ``copies`` to replicate positives ``1 + extra`` times and downsample negatives to match.

    ``within`` names a column of small integer group IDs, such as folds. Each group is balanced
    exactly.
    """
    factor = (1 + extra) * Fraction(str(negatives_per_positive))
    stratum = col(label) + (2 * col(within) if within else 0)

    def get_part_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            s - 1: [math.floor(n * factor)] for s, n in counts.items() if s % 2 == 1
        }

    is_sampled = (
        random_parts(df, key, get_part_sizes, f"negatives:{seed}", stratum) == 0
    )
    copies = when(col(label) == 1, 1 + extra).otherwise(is_sampled.cast("bigint"))
    return df.withColumn("copies", copies)


def negative_bags(
    df: DataFrame,
    key: str,
    label: str,
    seed: Seed,
    ratios: Sequence[Fraction] = BAG_RATIOS,
) -> DataFrame:
    """Add ``bags`` (1-based IDs), assigning positives to all bags and negatives to at most one."""

    def get_part_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            0: [math.floor(counts.get(1, 0) * Fraction(str(ratio))) for ratio in ratios]
        }

    all_bags = sequence(lit(1), lit(len(ratios)))
    row_bag = F.slice(
        all_bags, random_parts(df, key, get_part_sizes, f"bags:{seed}", label) + 1, 1
    )
    return df.withColumn("bags", when(col(label) == 1, all_bags).otherwise(row_bag))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Add ``weight``, the inverse of the row's class size."""
    cases = [
        when(col(label).eqNullSafe(c), 1 / n) for c, n in class_sizes(df, label).items()
    ]
    return df.withColumn("weight", coalesce(*cases, lit(0.0)))


def bootstrap(df: DataFrame, key: str, n_rounds: int, seed: Seed) -> DataFrame:
    """Return each row once per ``round_no``, with its ``copies`` in that full-size resample."""
    weights = df.select(key, lit(1).alias("rows"))
    drawn = df.join(
        sample_with_replacement(weights, key, "rows", df.count(), seed, n_rounds), key
    )
    exploded_df = drawn.select(
        *df.columns, posexplode("drawn").alias("round_no", "copies")
    )
    return exploded_df.withColumn("round_no", col("round_no") + 1)


def assign_disjoint_subsets(
    df: DataFrame, key: str, n_subsets: int, seed: Seed
) -> DataFrame:
    """Add ``portion``, a 1-based subset ID that is null for unassigned rows.

    Each subset in turn takes ``1/n_subsets`` of the remaining rows.
    """

    def get_part_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        sizes: list[int] = []
        for _ in range(n_subsets):
            sizes.append(
                fraction_to_count(counts.get(0, 0) - sum(sizes), Fraction(1, n_subsets))
            )
        return {0: sizes}

    subset_id = random_parts(df, key, get_part_sizes, f"portions:{seed}") + 1
    return df.withColumn("portion", nullif(subset_id, lit(n_subsets + 1)))


def repeat_rows(
    df: DataFrame, copies: str, max_copies: int, keys: Sequence[str]
) -> DataFrame:
    """Explode the ``copies`` count column into that many rows, numbered by ``copy_no``.

    ``max_copies`` is an upper bound on the counts. Rows with very large counts are expanded
    across several tasks to avoid skew.
    """
    block_starts = expr(f"sequence(1L, {quoted(copies)}, {COPIES_PER_TASK}L)")
    blocks = df.filter(col(copies) > 0).withColumn("_first", explode(block_starts))
    if max_copies > COPIES_PER_TASK:
        blocks = blocks.repartition(
            get_shuffle_partitions(df.sparkSession), *keys, "_first"
        )
    end = least(col("_first") + (COPIES_PER_TASK - 1), col(copies))
    return blocks.withColumn("copy_no", explode(sequence("_first", end))).drop(
        "_first", copies
    )


def replicate_by_plan(df: DataFrame, plan_df: DataFrame, key: str) -> DataFrame:
    """Replicate each row of ``df`` by its ``copies`` count in ``plan_df``, adding ``copy_no``."""
    counts_df = plan_df.select(key, "copies").filter("copies > 0")
    max_copies = counts_df.agg(F.max("copies")).first()[0] or 0
    return repeat_rows(df.join(counts_df, key), "copies", max_copies, [key])
