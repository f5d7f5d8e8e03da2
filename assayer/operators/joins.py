"""Joins that handle skewed join keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from assayer.functions.numbers import ColumnOrName, quoted
from assayer.runtime import get_shuffle_partitions
from assayer.sizes import (
    ROW_OVERHEAD_BYTES,
    is_broadcastable,
    get_broadcast_threshold,
    store,
)

MAX_TRACKED_KEYS = 1_000_000
# A hash join cannot spill, so limit the build side to roughly this many bytes per task.
MAX_HASHED_BYTES = 16 << 20


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets (shards) for each hot key, indexed by the key's hash."""

    shards: dict[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[ColumnOrName]) -> "HotKeys":
        """Estimate in one pass which keys have more rows than an average shuffle partition."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        max_tracked = min(max(16 * num_partitions, 4096), MAX_TRACKED_KEYS)
        hashed = df.select(xxhash64(*keys).alias("key"))
        top_k_expr = (
            f"approx_top_k(key, {min(num_partitions, max_tracked)}, {max_tracked})"
        )
        total_rows, frequent_keys = hashed.selectExpr("count(*)", top_k_expr).first()
        shards = {
            key: math.ceil(count * num_partitions / total_rows)
            for key, count in frequent_keys or []
        }
        return cls({key: count for key, count in shards.items() if count > 1})

    def one_shard(
        self, keys: Sequence[ColumnOrName], salt_by: Sequence[ColumnOrName]
    ) -> Column:
        """Return the salt value for a row on the skewed side of the join."""
        return pmod(F.hash(*salt_by), self.count(keys))

    def every_shard(self, keys: Sequence[ColumnOrName]) -> Column:
        """Return a generator column that replicates a lookup row for each salt value of its key."""
        return explode(sequence(lit(0), self.count(keys) - 1))

    def count(self, keys: Sequence[ColumnOrName]) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        entries = ", ".join(f"{key}L, {count}" for key, count in self.shards.items())
        counts = expr(f"cast(map({entries}) as map<bigint, int>)")
        return coalesce(try_element_at(counts, xxhash64(*keys)), lit(1))


@dataclass(frozen=True)
class KeySieve:
    """A Bloom filter over a table's keys, stored as a DataFrame small enough to broadcast."""

    key: str
    slots: int
    marks: DataFrame

    @classmethod
    def of(cls, table: DataFrame, key: str) -> "KeySieve":
        """Build the filter by setting two bits in one slot for each key."""
        slots = (
            get_broadcast_threshold(table.sparkSession)
            // 2
            // (ROW_OVERHEAD_BYTES + 16)
            + 1
        )
        bitmasks = (
            cls._marked(table, key, slots)
            .groupBy("_slot")
            .agg(bit_or("_bits").alias("_set"))
        )
        return cls(key, slots, store(bitmasks))

    def sift(self, df: DataFrame) -> DataFrame:
        """Keep rows whose key passes the filter, without a shuffle. May include false positives."""
        joined = self._marked(df, self.key, self.slots).join(
            broadcast(self.marks), "_slot"
        )
        return joined.filter("_set & _bits = _bits").drop("_slot", "_set", "_bits")

    @staticmethod
    def _marked(df: DataFrame, key: str, slots: int) -> DataFrame:
        bits = expr(
            " | ".join(
                f"shiftleft(1L, hash({seed}, {quoted(key)}) & 63)" for seed in (1, 2)
            )
        )
        return df.withColumns({"_slot": pmod(xxhash64(key), lit(slots)), "_bits": bits})


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    *,
    small: bool | None = None,
    hot: HotKeys | None = None,
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to a materialised lookup ``table``, handling key skew in ``df``.

    The table is broadcast if it is small enough. Otherwise hot keys are salted with a hash of
    the ``salt_by`` columns, and the matching lookup rows are replicated for each salt value.
    ``how`` must be an inner, left, semi or anti join. Pass ``small`` and ``hot`` to reuse a
    precomputed size check and hot keys.

    For a table with unique keys, pass ``table_bytes`` to use a shuffle hash join and avoid
    sorting: each task holds a bounded partition of the table and streams the rows of ``df``.
    """
    join_keys = list(on)
    if is_broadcastable(table) if small is None else small:
        return df.join(broadcast(table), join_keys, how)
    if (hot := hot or HotKeys.find(df, on)).shards:
        df = df.withColumn("_shard", hot.one_shard(on, salt_by))
        table = table.withColumn("_shard", hot.every_shard(on))
        join_keys.append("_shard")
    if table_bytes is not None:
        num_partitions = max(
            get_shuffle_partitions(df.sparkSession),
            math.ceil(table_bytes / MAX_HASHED_BYTES),
        )
        df = df.repartition(num_partitions, *join_keys)
        table = table.repartition(num_partitions, *join_keys)
        return df.join(table.hint("shuffle_hash"), join_keys, how).drop("_shard")
    # Force a sort-merge join so Spark cannot broadcast a table whose size it underestimates.
    return df.join(table.hint("merge"), join_keys, how).drop("_shard")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in on}
    condition = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()]
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
