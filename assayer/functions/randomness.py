"""Deterministic pseudorandom numbers generated by hashing row keys.

The values do not depend on partitioning or row order, so a task retried after executor loss
produces exactly the same results.
"""

import hashlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from assayer.functions.numbers import ColumnOrName

Seed = int | str


def seeded_hash(seed: Seed, *keys: ColumnOrName) -> Column:
    """Hash the keys to a signed 64-bit integer. Use a different seed for each independent draw."""
    return xxhash64(lit(str(seed)), *keys)


def uniform(
    seed: Seed, *keys: ColumnOrName, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a deterministic value per key, uniformly distributed in ``[low, high)``."""
    standard_uniform = shiftrightunsigned(seeded_hash(seed, *keys), 11) / float(1 << 53)
    return low + standard_uniform * (high - low)


def integer_seed(seed: Seed) -> int:
    """Hash a seed to an integer that MLlib and NumPy accept."""
    return int.from_bytes(hashlib.sha256(str(seed).encode()).digest()[:7])


def create_rng(seed: Seed) -> np.random.Generator:
    """Create a seeded NumPy random number generator."""
    return np.random.default_rng(integer_seed(seed))
