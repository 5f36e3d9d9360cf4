"""Deterministic random numbers derived from a seed and row keys.

Unlike ``rand()``, the values don't depend on row order or partitioning and are stable across task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def random_long(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return 64 pseudorandom bits. Different salts or keys give independent values."""
    return xxhash64(lit(seed).cast("long"), lit(salt), *keys)


def uniform(bits: Column) -> Column:
    """Map random bits to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(bits, 12) + 0.5) / float(1 << 52)
