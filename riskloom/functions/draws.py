"""Deterministic pseudorandom column expressions.

Each value is a hash of the seed, a salt and the row's key. Unlike ``rand()``, it is stable across
row ordering, partitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42


def random_rank(key_col: str, salt: str, seed: int = SEED) -> Column:
    """Return a pseudorandom 64-bit integer per key. Distinct integer keys never collide."""
    return xxhash64(lit(f"{seed}:{salt}"), key_col)


def uniform(
    key_col: str, salt: str, seed: int = SEED, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a pseudorandom double in ``[low, high)`` per key."""
    unit_uniform = shiftrightunsigned(random_rank(key_col, salt, seed), 12) / float(
        2**52
    )
    return low + unit_uniform * (high - low)
