"""Deterministic pseudo-random values.

``rand`` depends on how rows are partitioned, and can change when a task is retried. These functions
hash a seed and the row's key instead, so a row always gets the same value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def seeded_hash(key: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniformly distributed 64-bit hash of the key. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *key)


def uniform(key: Sequence[str], seed: int, salt: str) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(seeded_hash(key, seed, salt), 11) / float(1 << 53)
