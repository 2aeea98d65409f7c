"""Deterministic pseudo-random values generated by hashing a row's key.

Unlike `rand`, the values do not depend on storage layout or partitioning, and a task retried
after an executor failure produces the same values. The `salt` names the sampling decision,
which keeps different decisions about the same row independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.basics import ColumnOrName

SEED = 42


def random_bits(salt: str, *keys: ColumnOrName, seed: int = SEED) -> Column:
    """Return 64 pseudo-random bits, for use as a random sort key."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def uniform(salt: str, *keys: ColumnOrName, seed: int = SEED) -> Column:
    """Return a uniform sample from [0, 1)."""
    return F.shiftrightunsigned(random_bits(salt, *keys, seed=seed), 11) / float(2**53)


def random_index(
    salt: str, size: Column, *keys: ColumnOrName, seed: int = SEED
) -> Column:
    """Return a pseudo-random integer in [0, size)."""
    return F.pmod(random_bits(salt, *keys, seed=seed), size)
